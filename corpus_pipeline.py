"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All stages except the
last preserve the input columns, including any extra ones. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from foldwise.llm.frames import Carried
from foldwise.llm.jaccard_join import drop_near_duplicates
from foldwise.llm.language import LanguageLearner
from foldwise.llm.packing import pack_pieces, tokenize_and_split
from foldwise.llm.quality import QualityRules
from foldwise.llm.queries import TOKENIZER_FILE
from foldwise.llm.window_dedup import remove_repeated_windows
from foldwise.llm.word_cache import resolve_tokenizer_path
from foldwise.sources.outputs import JobOutput
from foldwise.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return QualityRules().filter(docs, load_table(spark, sf_dir, "labels"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus and keep documents in a recognized language.

    Drops texts that have no letters, have no likely language, or appear to be in a language outside the corpus.
    Documents with a null `lang` are excluded from training but are still filtered.
    """
    return LanguageLearner().fit(docs).filter(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and recompute `n_chars`. Rows left with empty text are kept."""
    carried = Carried.of(docs, doc_id=col("doc_id"), text=col("text"))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    output_cols = (
        updated_cols.get(name, col(alias)).alias(name)
        for alias, name in carried.names.items()
    )
    passthrough_cols = [
        alias for alias, name in carried.names.items() if name not in updated_cols
    ]
    return remove_repeated_windows(
        carried.frame.select(*passthrough_cols, "doc_id", "text")
    ).select(*output_cols)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their IDs, into sequences. Empty text yields only the EOS token."""
    return pack_pieces(tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    output = JobOutput(spark, None, "corpus_pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(stage(spark, docs, sf_dir), name)
    return docs
