"""Test that corpus jobs read tables from a directory and return digests of the operator output."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from foldwise.llm import queries
from foldwise.llm.__main__ import main
from foldwise.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    deduplicate_word_spans,
    find_repeated_byte_ranges,
    generate_corpus_with_duplicates,
    split_words,
)

ROWS = generate_corpus_with_duplicates(9)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, ROWS).withColumn("lang", lit("en")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return lambda job: sorted(map(tuple, job(spark, data_dir).collect()))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_substring_digests(run):
    deduplicated = deduplicate_word_spans(ROWS, 50)
    word_counts = {key: len(split_words(text)) for key, text in ROWS}
    expected = [
        (key, word_counts[key], word_counts[key] - len(words), digest(" ".join(words)))
        for key, words in deduplicated.items()
    ]
    assert run(queries.substring_dedup) == expected


def test_suffix_array_digests(run):
    ranges = find_repeated_byte_ranges(ROWS, 400)
    expected = []
    for key, text in sorted(ROWS):
        data = (text or "").encode()
        offsets = [0, *(offset for span in ranges[key] for offset in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        expected.append(
            (
                key,
                len(data),
                len(data) - len(deduplicated),
                len(ranges[key]),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert run(queries.suffix_array_dedup) == expected


def test_token_digests_and_checksums(run):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER_FILE)))
    ids = {
        key: tokenizer.encode(text or "", add_special_tokens=False).ids
        for key, text in ROWS
    }
    assert run(queries.bpe_round_trip) == [
        (key, len(ids[key]), digest(" ".join(map(str, ids[key]))), digest(text or ""))
        for key, text in sorted(ROWS)
    ]
    for key, _, start, length, checksum, *_ in run(queries.packed_pieces):
        assert checksum == crc32(
            np.array([*ids[key], 0][start : start + length], "<u4")
        )


def test_cli_detects_all_license_notices_in_sample_data(spark, test_data, tmp_path):
    main(["license_scan", str(test_data / "sf0.1"), "--output-dir", str(tmp_path)])
    docs = pd.read_parquet(test_data / "sf0.1" / "documents.parquet")
    result = pd.read_parquet(tmp_path / "result")
    expected_ids = set(
        docs.doc_id[
            docs.text.str.contains("license|rights reserved", case=False, na=False)
        ]
    )
    assert (
        len(result) == len(docs)
        and expected_ids
        and set(result.doc_id[result.licenses.map(len) > 0]) == expected_ids
    )
