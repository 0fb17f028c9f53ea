"""Corpus operators exposed as jobs over a directory of tables. Large outputs are reported as checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from foldwise.llm.bpe import BytePairCodec
from foldwise.llm.frames import WHITESPACE_PATTERN, text_of
from foldwise.llm.html_extraction import MainTextExtractor
from foldwise.llm.jaccard_join import cluster_near_duplicates
from foldwise.llm.labelled_pages import generate_labelled_pages
from foldwise.llm.language import LanguageLearner
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.packing import pack_pieces, tokenize_and_split
from foldwise.llm.quality import COUNT_COLUMNS, QualityRules
from foldwise.llm.suffix_dedup import remove_repeated_bytes
from foldwise.llm.window_dedup import remove_repeated_windows
from foldwise.llm.word_cache import resolve_tokenizer_path
from foldwise.runtime import repartition_if_needed
from foldwise.sources.tables import load_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def extract_html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping boilerplate."""
    pages = repartition_if_needed(load_table(spark, data_dir, "pages"), "page_id")
    extracted = MainTextExtractor.train(generate_labelled_pages(spark)).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and the decoded text."""
    codec = BytePairCodec.of_file(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return codec.decode(
        codec.encode(_load_repartitioned_documents(spark, data_dir))
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document, with the position and text of each match."""
    license_names = sort_array(array_distinct("findings.license")).alias("licenses")
    return scan_licenses(_load_repartitioned_documents(spark, data_dir)).select(
        "doc_id", license_names, "findings"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and reject low-quality ones, bounding the false rejection rate per language."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    verdicts = QualityRules().judge(docs, load_table(spark, data_dir, "labels"))
    return verdicts.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "severity",
        "cutoff",
        "worst_rule"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        _load_repartitioned_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates."""
    return cluster_near_duplicates(load_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that appear in an earlier document and checksum the remaining words."""
    deduplicated = remove_repeated_windows(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(text_of("text"), WHITESPACE_PATTERN, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and run it on all of them."""
    docs = _load_repartitioned_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = LanguageLearner().fit(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus and checksum the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(load_table(spark, data_dir, "documents"), "doc_id")
