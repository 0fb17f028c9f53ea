import codecs
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foldwise.llm import transducers
from foldwise.llm.bpe import SPLIT_PATTERN, BytePairCodec, build_word_encoder
from foldwise.llm.texts import Texts
from foldwise.llm.transducers import (
    EncodingTransducer,
    StreamingDecoder,
    recover_merges,
)
from foldwise.llm.word_cache import resolve_tokenizer_path
from foldwise.runtime import create_small_df
from tests.llm.corpus import documents, generate_corpus_with_duplicates

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.=-0é中🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "aaa",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(st.characters(max_codepoint=0x52F), max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.of_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def machines(codec):
    return build_word_encoder(codec.ranks, codec.merges), StreamingDecoder(codec.ranks)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_tiktoken(library, machines, texts):
    ids, offsets = machines[0].encode(Texts.of(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library.encode_ordinary, texts))


def test_concatenated_tokens_encode_correctly_with_state_eviction(
    codec, library, monkeypatch
):
    monkeypatch.setattr(transducers, "MAX_MOVES", 500)
    rng = random.Random(0)
    transducer = EncodingTransducer(codec.ranks, codec.merges)
    alpha_tokens = [token for token in codec.ranks if token.isalpha()]
    for piece in (b"".join(rng.choices(alpha_tokens, k=4)) for _ in range(3000)):
        assert transducer.encode([piece]) == library.encode_ordinary(piece.decode())
    assert transducer.n_states < 510


def test_lookahead_does_not_grow_with_input_length(codec, library):
    transducer = EncodingTransducer(codec.ranks, codec.merges)
    assert transducer.encode([b"=" * 1001]) == library.encode_ordinary("=" * 1001)
    n_states = transducer.n_states
    transducer.encode([b"=" * 200_000])
    assert transducer.n_states == n_states


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    data=st.lists(
        st.sampled_from(b"a\x80\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff")
    ).map(bytes)
)
def test_streaming_decode_matches_batch_decode(codec, machines, data):
    decoder = machines[1]
    streamed = (
        "".join(decoder.feed([codec.ranks[bytes([byte])]]) for byte in data)
        + decoder.finish()
    )
    assert streamed == codecs.decode(data, errors="replace")


def test_decoder_buffers_incomplete_utf8_sequence(codec, machines):
    assert [
        machines[1].feed([codec.ranks[bytes([byte])]]) for byte in "🙂".encode()
    ] == ["", "", "", "🙂"]


def test_recover_merges_rejects_unreachable_token():
    with pytest.raises(ValueError):
        recover_merges({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_round_trip_handles_edge_cases_and_duplicate_rows(spark, codec, library):
    rows = [*generate_corpus_with_duplicates(1), (None, "twice"), (None, "twice")]
    docs_df = documents(spark, rows).withColumn("ids", lit("replaced"))
    result = codec.decode(codec.encode(docs_df), text_column="decoded").collect()
    assert len(result) == len(rows)
    assert all(
        (row.ids, row.decoded)
        == (library.encode_ordinary(row.text or ""), row.text or "")
        for row in result
    )
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_decode_handles_null_and_unknown_ids(spark, codec):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([codec.ranks[b"a"], None, 10**6],)], "ids array<int>"
    )
    assert [row.text for row in codec.decode(ids_df.coalesce(1)).collect()] == [
        "",
        "",
        "a��",
    ]
