import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from foldwise.llm import packing
from foldwise.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_pieces,
    tokenize_and_split,
)
from foldwise.llm.word_cache import resolve_tokenizer_path
from foldwise.runtime import create_small_df
from tests.llm.corpus import documents, generate_corpus_with_duplicates

TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_open_bins_match_naive_best_fit(max_open):
    rng, bins, fill_levels = random.Random(max_open), OpenBins(100, max_open), []
    for length in (rng.randint(1, 100) for _ in range(2000)):
        offset = max(
            (level for level in fill_levels if level + length <= 100), default=0
        )
        if offset or len(fill_levels) == max_open:
            fill_levels.remove(offset or max(fill_levels))
        fill_levels += [offset + length] * (offset + length < 100)
        assert (bins.place(length)[1], bins.n_open) == (offset, len(fill_levels))


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2)
    assert [bins.place(length) for length in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


def test_packing_preserves_all_tokens_with_high_utilization(spark):
    rows = [*generate_corpus_with_duplicates(2), (999, "a <|endoftext|> b")]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    tokenizer.encode_special_tokens = True
    packed = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 256
        ),
        256,
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for piece in packed.orderBy("piece").collect():
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 256
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for key, text in rows
    }
    n_tokens = sum(map(len, restored.values()))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) <= 256
    )
    assert len(sequences) <= 1.02 * n_tokens / 256


def test_packing_is_deterministic_with_duplicate_rows_and_column_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_LANE", 20)
    pieces = create_small_df(
        spark,
        [(None, 5)] * 4 + [(key, key % 9 + 1) for key in range(90)],
        "doc_id int, length int",
    )
    pieces = pieces.withColumns({"lane": lit("mine"), "offset": lit(-1)})
    packed = pack_pieces(pieces, 10).orderBy("sequence_id", "offset").collect()
    assert (
        packed
        == pack_pieces(pieces.repartition(3), 10)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    fill_levels = defaultdict(int)
    for row in packed:
        assert (row.offset, row.lane) == (fill_levels[row.sequence_id], "mine")
        fill_levels[row.sequence_id] += row.length
    assert len(packed) == 94 and max(fill_levels.values()) == 10


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), resolve_tokenizer_path(TOKENIZER))
        ).collect()
        == []
    )
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        pack_pieces(create_small_df(spark, [(11,)], "length int"), 10)


def test_duplicate_rows_are_spread_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_LANE", 1000)
    pieces = create_small_df(
        spark,
        [(None, 7)] * 3000 + [(key, 3) for key in range(3000)],
        "doc_id bigint, length int",
    )
    packed = pack_pieces(pieces, capacity=10).toPandas()
    fill_levels = packed.groupby("sequence_id").length.sum()
    # If the long pieces were skewed into one shard, there would be few short pieces to pack them with.
    assert len(packed) == 6000 and fill_levels.max() == 10 and len(fill_levels) < 3100
