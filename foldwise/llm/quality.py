"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

A document's severity is the maximum ratio of any quality metric to its nominal limit. For each stratum, exact
binomial tests on labelled documents determine which multiples of the limits satisfy the bound, and the cutoff is
selected from those (Angelopoulos et al., "Learn then test", 2021). Everything runs as DataFrame expressions.
"""

from dataclasses import dataclass
from math import log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    flatten,
    get,
    greatest,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from foldwise.functions.columns import column
from foldwise.llm.frames import Carried, text_of
from foldwise.operators.relational.joins import join_lookup
from foldwise.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Candidate cutoffs as multiples of the nominal limits: 0.5x to 8x, in steps of about 20%.
CUTOFFS = tuple(2 ** (step / 4) for step in range(-4, 13))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = (*COUNT_COLUMNS, "base_failed", "severity", "worst_rule")


def _rule_severities() -> dict[str, Column]:
    """Return each rule's metric divided by its nominal limit. The limits are those commonly used for web text."""
    return {
        "symbols": try_divide("n_symbols", "n_words") / 0.1,
        "duplicate_lines": try_divide("n_dup_lines", "n_lines") / 0.3,
        "repeated_words": try_divide("n_repeat_words", "n_words") / 0.3,
        "capitals": try_divide("n_capitals", "word_chars") / 0.2,
        "long_words": try_divide("word_chars", "n_words") / 10,
        "short_words": try_divide("n_words", "word_chars") * 3,
    }


def measure_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text column with `METRIC_COLUMNS` and materialize the result, as it is expensive to compute.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by a repeated trigram. A text fails the base rules if it has fewer
    than 50 words or more than half are repeated. Null text is treated as empty: zero counts and a null severity.
    """
    carried = Carried.of(
        docs, [text_column, *METRIC_COLUMNS], text=text_of(text_column)
    )
    words, trigrams = col("words"), col("triples")

    def build_trigram(word: Column, index: Column) -> Column:
        return struct(
            xxhash64(word, words[index + 1], words[index + 2]).alias("hash"),
            index.alias("at"),
        )

    def is_duplicate(trigram: Column, index: Column) -> Column:
        return (trigram.hash == get(trigrams, index - 1).hash) | (
            trigram.hash == get(trigrams, index + 1).hash
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    repeated_positions = transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: sequence(trigram.at, trigram.at + 2),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(flatten(repeated_positions))),
    }
    severities = (
        struct(ratio.alias("severity"), lit(name).alias("worst_rule"))
        for name, ratio in _rule_severities().items()
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics_df = (
        carried.frame.withColumn("words", regexp_extract_all("text", lit(WORD), 0))
        .withColumn(
            "lines", F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
        )
        .withColumn("triples", sort_array(transform(start_words, build_trigram)))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("worst", when(col("n_words") > 0, greatest(*severities)))
    )
    return carried.restore(
        materialize(
            metrics_df.select(*carried.names, *COUNT_COLUMNS, "base_failed", "worst.*")
        )
    )


def binomial_cdf(k: Column, n: Column, rate: float) -> Column:
    """Return the exact probability of at most `k` events in `n` trials.

    Assumes `k` is below the mean, where the terms are still increasing.
    """

    def add_term(acc: Column, n_events: Column) -> Column:
        log_pmf = (
            acc.term + F.log((n - n_events + 1) / n_events) + log(rate / (1 - rate))
        )
        return struct(
            log_pmf.alias("term"),
            (log_pmf + F.log1p(exp(acc.total - log_pmf))).alias("total"),
        )

    log_p0 = n * log1p(-rate)
    event_counts = F.slice(sequence(lit(0), k.cast("int")), 2, k.cast("int"))
    return exp(
        aggregate(
            event_counts, struct(log_p0.alias("term"), log_p0.alias("total")), add_term
        ).total
    )


@dataclass(frozen=True)
class QualityRules:
    """A quality filter with a calibrated severity cutoff per stratum.

    With probability `confidence`, no stratum rejects more than `max_false_rejection` of the good documents that
    pass the base rules, provided the labelled documents are a random sample. The nominal limits are fixed, so all
    labels serve as holdout data.

    A cutoff is valid if the exact (Clopper-Pearson) upper bound on its false rejection rate is within the limit.
    The significance level is split equally across strata (Bonferroni). Cutoffs within a stratum need no further
    correction, because rejections are monotonic in the cutoff. Strata with fewer than `min_labels` good labels are
    pooled, and the guarantee applies to the pool. If no cutoff is valid, only the base rules apply.

    Labels are joined by id, with `label_column` set to 1 (good) or 0 (bad). Other values and null ids are ignored,
    and a document with both labels counts as good. Null is treated as its own stratum. Texts are never truncated.
    Every row is evaluated, including duplicates and rows with a null id. Empty input gives empty output.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_labels: int = 150
    stratum_column: str = "lang"
    label_column: str = "quality"
    id_column: str = "doc_id"
    text_column: str = "text"

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Drop the text and add `METRIC_COLUMNS`, `cutoff` and `kept`, overwriting columns with the same names."""
        metrics_df = measure_quality(docs, self.text_column)
        inputs = {
            "stratum": self._stratum(),
            "severity": col("severity"),
            "base_failed": col("base_failed"),
        }
        carried = Carried.of(metrics_df, ["cutoff", "kept"], **inputs)
        joined_df = join_lookup(
            carried.frame,
            self.calibrate(metrics_df, labels).select("stratum", "cutoff"),
            ["stratum"],
        )
        passes_rules = ~col("base_failed") & coalesce(
            col("severity") <= col("cutoff"), lit(True)
        )
        return carried.restore(
            joined_df.select(*carried.names, "cutoff", passes_rules.alias("kept"))
        )

    def filter(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the input rows that `judge` marks as `kept`, unchanged."""
        input_columns = [
            column(name)
            for name in (self.id_column, self.stratum_column, self.text_column)
        ]
        join_key = struct(
            xxhash64(*input_columns).alias("row"),
            xxhash64(input_columns[-1]).alias("text"),
        )
        evaluated_df = self.judge(
            docs.select(*input_columns, join_key.alias("_identity")), labels
        )
        carried = Carried.of(docs, _identity=join_key)
        rejected_df = evaluated_df.filter(~col("kept")).select("_identity")
        return carried.restore(
            carried.frame.join(rejected_df, "_identity", "left_anti").drop("_identity")
        )

    def calibrate(self, metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the valid cutoff with the fewest errors for each `stratum` that has one, with its test statistics.

        Ties are broken by taking the median cutoff, which leaves a margin on both sides.
        """
        label = column(self.label_column).try_cast("int")
        labels_by_id = labels.filter(label.isin(0, 1)).groupBy(
            column(self.id_column).alias("id")
        )
        base_passed_df = metrics_df.filter(~col("base_failed"))
        n_exceeded = sum((col("severity") > cutoff).cast("int") for cutoff in CUTOFFS)
        histogram_df = materialize(
            base_passed_df.select(column(self.id_column), self._stratum(), n_exceeded)
            .toDF("id", "stratum", "n_exceeded")
            .join(labels_by_id.agg((F.max(label) == 1).alias("good")), "id", "left")
            .groupBy("stratum", "n_exceeded")
            .agg(
                count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad")
            )
        )
        pool_key = when(F.sum("n_good") >= self.min_labels, col("stratum")).otherwise(
            "pooled"
        )
        pools_df = materialize(
            histogram_df.groupBy("stratum").agg(pool_key.alias("pool"))
        )
        alpha = (1 - self.confidence) / max(
            pools_df.select("pool").distinct().count(), 1
        )

        is_rejected = col("n_exceeded") > col("step")
        k = col("n_good_rejected")
        n = col("n_good")
        p_value = when(
            k < n * self.max_false_rejection,
            binomial_cdf(k, n, self.max_false_rejection),
        )
        test_results_df = (
            histogram_df.join(pools_df, "stratum")
            .select("*", posexplode(array(*map(lit, CUTOFFS))).alias("step", "cutoff"))
            .groupBy("pool", "cutoff")
            .agg(
                F.sum("n_good").alias("n_good"),
                F.sum(when(is_rejected, col("n_good")).otherwise(0)).alias(
                    "n_good_rejected"
                ),
                F.sum(when(is_rejected, 0).otherwise(col("n_bad"))).alias("n_bad_kept"),
            )
            .withColumn("p_value", p_value)
        )
        tied_cutoffs = sort_array(
            collect_list(
                struct("cutoff", "n_good", "n_good_rejected", "n_bad_kept", "p_value")
            )
        )
        best_cutoffs_df = (
            test_results_df.filter(col("p_value") <= alpha)
            .groupBy("pool", (k + col("n_bad_kept")).alias("n_errors"))
            .agg(tied_cutoffs.alias("tied"))
            .groupBy("pool")
            .agg(
                min_by(get("tied", (size("tied") / 2).cast("int")), "n_errors").alias(
                    "best"
                )
            )
        )
        return pools_df.join(best_cutoffs_df, "pool").select(
            "stratum", "pool", "best.*"
        )

    def _stratum(self) -> Column:
        """Encode the stratum as JSON, giving a null-safe join key that cannot collide with the "pooled" key."""
        return to_json(array(column(self.stratum_column)))
