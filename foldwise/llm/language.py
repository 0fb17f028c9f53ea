"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with FTRL-Proximal and an elastic-net penalty (McMahan et al., "Ad click prediction: a view
from the trenches", 2013). Probabilities are calibrated with temperature scaling (Guo et al., "On calibration of
modern neural networks", 2017).
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from foldwise.functions.columns import column
from foldwise.llm.frames import (
    Carried,
    apply_arrow_udf,
    cache_per_worker,
    text_of,
    use_small_batches,
    with_struct_fields,
)
from foldwise.llm.texts import iter_chunks, run_starts
from foldwise.runtime import collect_bounded

UNDETERMINED = "und"
FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
MAX_LANGUAGES = 250
# An n-gram is known if it occurs in at least this fraction of any one language's training texts.
KNOWN_NGRAM_THRESHOLD = 0.01

_BLANK = np.uint32(N_FEATURES)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Vector = tuple[np.ndarray, np.ndarray]


class _Example(NamedTuple):
    features: np.ndarray
    counts: np.ndarray
    values: np.ndarray
    label: int


def count_ngrams(texts: pa.Array) -> Iterator[Vector]:
    """Yield the hashed character 1- to 3-grams of each full text, along with their counts.

    Letters are lowercased, and any character that is not a Unicode letter or mark is treated as a blank.
    Texts with no letters yield empty vectors.
    """
    for chunk in iter_chunks(texts, 2**18):
        padded = [f" {text}  " for text in chunk.to_numpy(zero_copy_only=False)]
        code_points = np.frombuffer(
            ("".join(padded) + "  ").encode("utf-32-le"), np.uint32
        )
        normalized, is_letter = _fold(code_points)
        ngrams = np.empty((len(code_points) - 2, MAX_NGRAM_LENGTH), np.uint32)
        rolling_hash = np.zeros(len(ngrams), np.uint32)
        has_nonblank = np.zeros(len(ngrams), bool)
        for offset in range(MAX_NGRAM_LENGTH):
            next_chars = normalized[offset : offset + len(ngrams)]
            rolling_hash = (
                (rolling_hash ^ rolling_hash >> np.uint32(15))
                + next_chars
                + np.uint32(1)
            )
            rolling_hash *= _HASH_MULTIPLIER
            has_nonblank |= next_chars != 0
            ngrams[:, offset] = np.where(
                has_nonblank, rolling_hash >> np.uint32(32 - FEATURE_BITS), _BLANK
            )
        stop = 0
        for text in padded:
            start, stop = stop, stop + len(text)
            # Each text ends in all-blank n-grams. They sort last and act as a sentinel ending the last feature's run.
            sorted_ngrams = np.sort(
                ngrams[start if is_letter[start:stop].any() else stop - 2 : stop - 1],
                axis=None,
            )
            run_offsets = run_starts(sorted_ngrams)
            yield sorted_ngrams[run_offsets[:-1]].astype(np.intp), np.diff(run_offsets)


def _fold(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(code_points)
    normalized = np.zeros(len(counts), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            normalized[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalized.take(code_points), is_letter.take(code_points)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[features]
    return values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _known_ngram_ratio(
    features: np.ndarray, counts: np.ndarray, is_known: np.ndarray
) -> float:
    return counts[is_known[features]].sum() / counts.sum()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has a row per nonzero feature (see `features`) and a column per language.

    Probabilities are relative to the trained languages, so they cannot detect text in an unseen language. For that,
    the model stores a mask of known n-grams (`is_familiar`) and their median ratio per language (`usual_shares`).
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float
    is_familiar: np.ndarray
    usual_shares: list[float]

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `lang_pred`, its probability `score`, and `familiarity`, using only the full text.

        `familiarity` is the text's known n-gram ratio divided by the median for the predicted language, capped at 1.
        It is 1 if that language had too few texts to estimate a median. Columns with the same names are overwritten.

        Null texts and texts with no letters get `und` with both values 0, as do all texts if the model is empty.
        Ties are broken by language name. Returns one row per input row, so empty input gives empty output.
        """
        return with_struct_fields(docs, self._prediction(text_column))

    def filter(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        wanted: Sequence[str] | None = None,
        text_column: str = "text",
        min_familiarity: float = 0.5,
    ) -> DataFrame:
        """Keep rows in a trained (or `wanted`) language that meet both the score and familiarity thresholds.

        Rows are returned unchanged. An empty model cannot classify anything, so it keeps all rows.
        """
        if not self.languages:
            return docs
        carried = Carried.of(docs, found=self._prediction(text_column))
        prediction = col("found")
        meets_thresholds = (prediction.score >= min_score) & (
            prediction.familiarity >= min_familiarity
        )
        is_accepted = (
            prediction.lang_pred.isin(list(wanted or self.languages)) & meets_thresholds
        )
        return carried.restore(carried.frame.filter(is_accepted).drop("found"))

    def _prediction(self, text_column: str) -> Column:
        languages = self.languages
        median_ratios = self.usual_shares
        get_tables = cache_per_worker(
            (
                self.idf,
                self.is_familiar,
                self.features,
                self.weights / self.temperature,
            ),
            _build_weight_index,
        )

        def predict_language(
            features: np.ndarray, counts: np.ndarray
        ) -> tuple[str, float, float]:
            if not len(features) or not languages:
                return UNDETERMINED, 0.0, 0.0
            idf, is_known, row_index, weights = get_tables()
            probabilities = _softmax(
                _tf_idf(features, counts, idf)
                @ weights.take(row_index[features], axis=0)
            )
            label = probabilities.argmax()
            ratio = _known_ngram_ratio(features, counts, is_known)
            median_ratio = median_ratios[label]
            return (
                languages[label],
                probabilities[label],
                ratio / median_ratio if ratio < median_ratio else 1.0,
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            arrow_type = pa.struct(
                {
                    "lang_pred": pa.string(),
                    "score": pa.float64(),
                    "familiarity": pa.float64(),
                }
            )
            return pa.array(
                [predict_language(*vector) for vector in count_ngrams(texts)],
                arrow_type,
            )

        result_type = "struct<lang_pred: string, score: double, familiarity: double>"
        return apply_arrow_udf(predict_batch, result_type, text_of(text_column))


def _build_weight_index(model: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Map each feature to a row of the weight matrix. Features without weights share one all-zero row."""
    idf, is_known, features, weights = model
    row_index = np.full(N_FEATURES, len(features))
    row_index[features] = np.arange(len(features))
    return idf, is_known, row_index, np.vstack([weights, np.zeros(weights.shape[1])])


@dataclass(frozen=True)
class LanguageLearner:
    """Trains a `LanguageModel`.

    Document frequencies are computed over all labelled rows. The classifier is fitted on a hash-based sample of at
    most `max_training_rows` distinct texts, with an equal quota per language. Every fifth text of each language is
    held out to calibrate the temperature and estimate the typical known n-gram ratio of unseen text.
    """

    max_training_rows: int = 4000
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def fit(
        self, docs: DataFrame, label_column: str = "lang", text_column: str = "text"
    ) -> LanguageModel:
        """Fit a model on rows with a non-null label and at least one letter in the text."""
        use_small_batches(docs.sparkSession)
        labelled_df = docs.select(
            column(label_column).cast("string"), text_of(text_column)
        ).toDF("language", "text")
        labelled_df = labelled_df.filter(
            col("language").isNotNull() & col("text").rlike(r"\p{L}")
        )
        doc_counts = dict(
            collect_bounded(
                labelled_df.groupBy("language").count(), "languages", MAX_LANGUAGES
            )
        )
        languages = sorted(doc_counts)
        idf = (
            np.log(
                (1 + sum(doc_counts.values()))
                / (1 + _document_frequencies(labelled_df))
            )
            + 1
        )
        if not languages:
            return LanguageModel(
                [],
                idf,
                np.empty(0, int),
                np.empty((0, 0)),
                1.0,
                np.zeros(N_FEATURES, bool),
                [],
            )

        training, calibration = [], []
        for row in self._sample(labelled_df, doc_counts):
            features, counts = np.frombuffer(row.grams, np.int32).reshape(2, -1)
            example = _Example(
                features,
                counts,
                _tf_idf(features, counts, idf),
                languages.index(row.language),
            )
            (training if row.place % 5 else calibration).append(example)
        weights = self._follow_the_leader(training, len(languages))
        logits = np.array(
            [values @ weights[features] for features, _, values, _ in calibration]
        )
        temperature = fit_temperature(
            logits, np.array([label for *_, label in calibration])
        )
        active_features = np.flatnonzero(weights.any(axis=1))
        ngram_stats = _fit_known_ngrams(training, calibration, len(languages))
        return LanguageModel(
            languages,
            idf,
            active_features,
            weights[active_features],
            temperature,
            *ngram_stats,
        )

    def _sample(self, labelled_df: DataFrame, doc_counts: dict[str, int]) -> list:
        quota = max(self.max_training_rows // len(doc_counts), 1)
        # Downsample to about twice the quota first, so each language is small enough to rank in a single task.
        rates = create_map(
            *(
                lit(item)
                for lang, count in doc_counts.items()
                for item in (lang, 2 * quota / count)
            )
        )
        hashed_df = labelled_df.withColumn(
            "draw", pmod(xxhash64("text"), lit(2**52)) / 2**52
        )
        row_number = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
        sample_df = (
            hashed_df.filter(col("draw") < rates[col("language")])
            .distinct()
            .withColumn("place", row_number)
        )

        def serialize_ngrams(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    np.array(vector, np.int32).tobytes()
                    for vector in count_ngrams(texts)
                ],
                pa.binary(),
            )

        vectors_df = sample_df.filter(col("place") <= quota).withColumn(
            "grams", apply_arrow_udf(serialize_ngrams, "binary", col("text"))
        )
        return sorted(
            vectors_df.drop("text").collect(), key=lambda row: (row.place, row.language)
        )

    def _follow_the_leader(
        self, examples: list[_Example], n_classes: int
    ) -> np.ndarray:
        linear_terms, grad_norms = np.zeros((2, N_FEATURES, n_classes), np.float32)
        for _ in range(self.epochs):
            for features, _, values, label in examples:
                old_norms = grad_norms[features]
                weights = self._leader(linear_terms[features], old_norms)
                residuals = _softmax(values @ weights)
                residuals[label] -= 1
                gradient = np.outer(values, residuals)
                grad_norms[features] = new_norms = np.sqrt(old_norms**2 + gradient**2)
                linear_terms[features] += (
                    gradient - (new_norms - old_norms) / self.learning_rate * weights
                )
        return self._leader(linear_terms, grad_norms)

    def _leader(self, linear_terms: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Return the FTRL weights minimising the regularised loss so far (zero where `abs(linear_terms) <= l1`)."""
        soft_thresholded = linear_terms - linear_terms.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + grad_norms) / self.learning_rate + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    Label smoothing (one pseudo-count per class) keeps the temperature above zero when every prediction is correct.
    """
    if not len(labels):
        return 1.0
    n_rows, n_classes = logits.shape
    targets = (n_rows * np.eye(n_classes)[labels] + 1) / (n_rows + n_classes)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.02, 50, 160), key=loss))


def _fit_known_ngrams(
    training: list[_Example], held_out: list[_Example], n_languages: int
) -> tuple[np.ndarray, list[float]]:
    """Return the known n-gram mask and each language's median known n-gram ratio on held-out texts (0 if none)."""
    is_known = np.zeros(N_FEATURES, bool)
    ratios_by_language = [[] for _ in range(n_languages)]
    for label in {example.label for example in training}:
        doc_features = [
            example.features for example in training if example.label == label
        ]
        is_known |= np.bincount(
            np.concatenate(doc_features), minlength=N_FEATURES
        ) >= KNOWN_NGRAM_THRESHOLD * len(doc_features)
    for example in held_out:
        ratios_by_language[example.label].append(
            _known_ngram_ratio(example.features, example.counts, is_known)
        )
    return is_known, [float(np.median(ratios or [0])) for ratios in ratios_by_language]


def _document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for features, _ in count_ngrams(batch["text"]):
                partial_counts[features] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        labelled_df.select("text")
        .mapInArrow(count_partition, "feature bigint, n bigint")
        .groupBy("feature")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), N_FEATURES)
