"""Document fingerprints that approximate compression-based similarity without pairwise compression.

Two texts are similar if their Lempel-Ziv phrase sets overlap (Raff and Nicholas, "An alternative to NCD
for large sequences, Lempel-Ziv Jaccard distance", 2017). Each set is represented by a bottom-k MinHash sketch.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    sort_array,
    try_divide,
    when,
)

from foldwise.functions.columns import ColumnOrName, column
from foldwise.llm.frames import apply_arrow_udf, text_of
from foldwise.llm.texts import list_array, sizes_to_offsets, run_starts

SIGNATURE_SIZE = 256


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by scanning left to right and adding the shortest unseen phrase at each step."""
    phrases, phrase = set(), ""
    for char in text:
        phrase += char
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the `size` smallest distinct 31-bit hashes of the text's phrases, in ascending order."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, lz78_phrases(text))), np.uint64
    )
    sorted_hashes = np.sort((hashes >> np.uint64(33)).astype(np.int32))
    return sorted_hashes[run_starts(sorted_hashes)[:size]]


def with_fingerprints(
    docs: DataFrame, size: int = SIGNATURE_SIZE, /, **text_columns: str
) -> DataFrame:
    """Add signature columns. Each keyword maps an output column to a text column, e.g. `fingerprint="text"`.

    Texts are never truncated, and identical texts have identical signatures. Null and empty texts yield an empty
    signature. Output columns overwrite existing columns with the same name; all others pass through. Rows are
    processed independently, including duplicates, and empty input produces empty output. No shuffle is required.
    """

    def compute_signatures(text_lists: pa.Array) -> pa.Array:
        signatures = [signature(text.as_py(), size) for text in text_lists.flatten()]
        flat = list_array(
            sizes_to_offsets([len(hashes) for hashes in signatures]),
            np.concatenate(signatures),
        )
        return list_array(np.arange(len(text_lists) + 1) * len(text_columns), flat)

    first_col, *other_cols = text_columns
    texts = array(*map(text_of, text_columns.values()))
    signatures_df = docs.withColumn(
        first_col, apply_arrow_udf(compute_signatures, "array<array<int>>", texts)
    )
    return signatures_df.withColumns(
        {name: column(first_col)[i] for i, name in enumerate([first_col, *other_cols])}
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from the bottom-k hashes of their union.

    The result is exact for short texts, 1 if both are empty, and null if either signature is null.
    """
    left, right = column(left), column(right)
    union_sketch = F.slice(sort_array(array_union(left, right)), 1, size)
    n_shared = F.size(array_intersect(union_sketch, array_intersect(left, right)))
    return when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        try_divide(n_shared, F.size(union_sketch))
    )


def signature_to_string(fingerprint: ColumnOrName) -> Column:
    """Format a signature as a space-separated string of hashes."""
    return array_join(column(fingerprint).cast("array<string>"), " ")
