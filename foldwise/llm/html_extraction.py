"""Extract the main text of web pages with a decision tree over their text blocks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    contains,
    inline,
    lit,
    regexp_replace,
    when,
)

from foldwise.llm.frames import apply_arrow_udf, text_of
from foldwise.llm.html_blocks import page_title, split_blocks
from foldwise.llm.html_features import FEATURES, block_features
from foldwise.llm.texts import list_array, sizes_to_offsets


def extract_page_blocks(html: Column) -> Column:
    """Return a page's blocks in document order, each with its `text` and `features`."""

    def split_batch(pages: pa.Array) -> pa.Array:
        texts, features, block_counts = [], [], []
        for page in pages:
            source = page.as_buffer().to_pybytes().decode(errors="replace")
            blocks = split_blocks(source)
            texts += [block.text for block in blocks]
            features += block_features(blocks, page_title(source))
            block_counts.append(len(blocks))
        vectors = list_array(
            np.arange(len(texts) + 1) * len(FEATURES),
            np.array(features, np.float64).ravel(),
        )
        records = pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), vectors], ["text", "features"]
        )
        return list_array(sizes_to_offsets(block_counts), records)

    return apply_arrow_udf(
        split_batch, "array<struct<text: string, features: array<double>>>", html
    )


@dataclass(frozen=True)
class Split:
    """A decision tree node. Each branch is another node or a boolean leaf indicating whether a block is main text."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


@dataclass(frozen=True)
class MainTextExtractor:
    """A trained decision tree, applied to each page's blocks as a column expression so no shuffle is needed."""

    tree: Split | bool

    @classmethod
    def train(cls, labelled_df: DataFrame, max_depth: int = 7) -> "MainTextExtractor":
        """Train on rows of `html` and `main_text`. A block is labelled as main text if `main_text` contains it."""
        expected_text = regexp_replace(text_of("main_text"), r"(?U)\s+", " ").alias(
            "wanted"
        )
        pages = labelled_df.select(
            extract_page_blocks(text_of("html")).alias("blocks"), expected_text
        )
        training_df = pages.select("wanted", inline("blocks")).select(
            array_to_vector("features").alias("features"),
            contains("wanted", "text").cast("double").alias("label"),
        )
        training_df = training_df.persist()
        try:
            model = DecisionTreeClassifier(
                maxDepth=max_depth, maxBins=64, minInstancesPerNode=2, seed=0
            ).fit(training_df)
        finally:
            training_df.unpersist()
        return cls(_parse_tree(iter(model.toDebugString.splitlines()[1:])))

    def extract(self, pages: DataFrame, html_column: str = "html") -> DataFrame:
        """Add or replace the `text` column with all of the page's main content blocks, in order and one per line.

        Null, empty and textless pages produce an empty string. Each row is processed independently, including
        duplicates. All other columns pass through, and empty input produces empty output.
        """
        main_blocks = F.filter(
            "text", lambda block: _is_main_content(self.tree, block.features)
        )
        blocks_df = pages.withColumn("text", extract_page_blocks(text_of(html_column)))
        return blocks_df.withColumn("text", array_join(main_blocks.text, "\n"))


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse a decision tree from the nested `If`, `Else` and `Predict` lines of MLlib's debug string."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return line.endswith("1.0")
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_subtree = _parse_tree(lines)
    next(lines)
    return Split(
        FEATURES[int(feature_index)], float(threshold), left_subtree, _parse_tree(lines)
    )


def _is_main_content(node: Split | bool, features: Column) -> Column:
    if isinstance(node, bool):
        return lit(node)
    goes_left = features[FEATURES.index(node.feature)] <= node.threshold
    return when(goes_left, _is_main_content(node.at_most, features)).otherwise(
        _is_main_content(node.above, features)
    )
