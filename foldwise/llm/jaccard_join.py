"""Cluster near-duplicate documents with an exact, grouped prefix join on their word shingle sets.

When every set is sorted rarest shingle first, two similar sets must share a shingle in their prefixes. Sets with
the same size and prefix pass or fail all filters together, so they are filtered as one group before being
expanded and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

A thousand near-duplicates have half a million edges, but a thousand are enough to connect them. The join therefore
first compares each group with one central group per shingle, and then checks only pairs that are not yet connected.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldwise.functions.columns import column, aliased
from foldwise.llm.components import component_roots
from foldwise.llm.frames import Carried, store, text_of
from foldwise.llm.slabs import HashCounts, Slab, Slabs
from foldwise.llm.texts import (
    Texts,
    list_array,
    sizes_to_offsets,
    run_starts,
    window_hashes,
)

MAX_POSTINGS_TOGETHER = 512
_SHINGLE_SETS_SCHEMA = "row bigint, digest binary, size bigint, shared array<bigint>"
_JOIN_SIDE_COLUMNS = ("group", "component", "size", "reach")


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct
    sequences of `n_words` words, or its whole word sequence if that is shorter. Two documents are connected if the
    Jaccard similarity of their sets is at least `threshold`. Shingles are compared by 64-bit hashes.

    Null, empty or blank text has an empty set and matches nothing. Text is never truncated. Each row is a separate
    document, so duplicate rows match each other and are all returned. A `component_id` is null only if all ids in
    the component are null. Other columns are ignored, and empty input produces empty output.
    """
    clusters = _cluster_rows(
        _label_by_id(docs, id_column, text_column), threshold, n_words
    )
    return clusters.select("label", "size", "first_label").toDF(
        id_column, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text are deduplicated even if
    they have no words; all other rows without words are kept.
    """
    carried = Carried.of(
        docs, id=column(id_column).cast("bigint"), text=text_of(text_column)
    )
    non_null_id = coalesce("id", lit(0)).alias("id")
    label = struct(
        col("id").isNull().alias("last"), non_null_id, xxhash64("text").alias("text")
    )
    rows = carried.frame.withColumn("label", label)
    clusters = _cluster_rows(rows.select("id", "text", "label"), threshold, n_words)
    canonical_labels = clusters.filter(col("label") == col("first_label")).select(
        "label"
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("label"))
    deduplicated = (
        rows.drop("id", "text")
        .join(canonical_labels, "label", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return carried.restore(deduplicated.select(*carried.names))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `left_id`, `right_id` and `similarity` for every `cluster_near_duplicates` edge between distinct sets.

    Each shingle set is represented by its smallest id, and other ids with the same set are paired only with that id.
    Rows with a null id cannot be identified and are dropped. Unlike the clustering output, the result can grow
    quadratically with the size of a near-duplicate cluster.
    """
    similarity = _Similarity.of(threshold)
    rows = _label_by_id(docs, id_column, text_column).dropna(subset="id")
    documents, sets = _distinct_sets(rows, similarity, n_words)
    canonical_ids = sets.select("digest", col("label").alias("name"))
    duplicate_pairs = (
        documents.join(canonical_ids, "digest")
        .filter("NOT label <=> name")
        .select("name", "label", lit(1.0))
    )
    edges = _PrefixJoin.of(sets, similarity).all_links()
    for side in ("left", "right"):
        edges = edges.join(sets.select("node", "label").toDF(side, f"{side}_id"), side)
    ordered_ids = [least("left_id", "right_id"), greatest("left_id", "right_id")]
    return (
        edges.select(*ordered_ids, "similarity")
        .union(duplicate_pairs)
        .toDF("left_id", "right_id", "similarity")
    )


def _label_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id = column(id_column).cast("bigint")
    return docs.select(*aliased(id=doc_id, text=text_of(text_column), label=doc_id))


def _distinct_sets(
    rows: DataFrame, similarity: "_Similarity", n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows' `_shingle_sets` and the distinct matchable sets, each with a `node` id and its smallest `label`."""
    if n_words < 1:
        raise ValueError("A shingle needs a word.")
    documents = store(_shingle_sets(rows, similarity, n_words))
    aggregations = aliased(
        node=F.min("row"), label=F.min("label"), shared=first("shared")
    )
    return documents, store(
        documents.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(*aggregations)
    )


def _cluster_rows(rows: DataFrame, threshold: float, n_words: int) -> DataFrame:
    """Return each row's `label`, `size` and `first_label`, the smallest label in its connected component."""
    similarity = _Similarity.of(threshold)
    documents, sets = _distinct_sets(rows, similarity, n_words)
    singletons = documents.filter("digest IS NULL")
    candidates = documents.filter("digest IS NOT NULL")
    nodes = _PrefixJoin.of(sets, similarity).components()
    component_labels = store(
        nodes.groupBy("component").agg(F.min("label").alias("first_label"))
    )
    digest_labels = nodes.join(component_labels, "component").select(
        "digest", "first_label"
    )
    clustered = candidates.join(digest_labels, "digest").select(
        "label", "size", "first_label"
    )
    return clustered.unionByName(
        singletons.select("label", "size", col("label").alias("first_label"))
    )


@dataclass(frozen=True)
class _Similarity:
    """The Jaccard threshold as the fraction `parts / whole`, with its filter bounds computed in integer arithmetic."""

    parts: int
    whole: int

    @classmethod
    def of(cls, threshold: float) -> "_Similarity":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and at most at 1.")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def prefix(self) -> Column:
        """Return a set's prefix: the shared shingles that could be its first match with a similar set."""
        min_overlap = expr(f"(size * {self.parts} + {self.whole - 1}) div {self.whole}")
        return F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))

    def reach(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that is similar to one of `size`, given `overlap` shingles in common."""
        return (
            call_function(
                "div",
                overlap.cast("bigint") * (self.parts + self.whole),
                lit(self.parts),
            )
            - size
        )


def _shingles(slab: Slab, n_words: int) -> list[np.ndarray]:
    """Return each document's distinct shingle hashes in ascending order."""
    words = Texts.of(pc.ascii_lower(slab.rows["text"])).words()
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, n_words)
    sets = []
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if stop - start >= n_words:
            sorted_hashes = np.sort(shingle_hashes[start : stop - n_words + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(word_hashes[start:stop])]
                    * (stop > start),
                    np.uint64,
                )
            )
    return sets


def _shingle_sets(rows: DataFrame, similarity: _Similarity, n_words: int) -> DataFrame:
    """Return each row's `label`, a unique `row` number and the `size` of its shingle set.

    Shingles unique to one document cannot contribute to an overlap, so `shared` lists only the others, rarest
    first. If there are too few of those to meet the threshold, `shared` is empty and the set's `digest` is null.
    """
    slabs = Slabs.of(rows)
    hash_counts = HashCounts(slabs.n_buckets)

    def build_set_records(slab: Slab, counts_table: pa.Table) -> pa.Table:
        sets = _shingles(slab, n_words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        frequencies = np.split(
            hash_counts.counts(np.concatenate(sets), counts_table),
            np.cumsum(sizes)[:-1],
        )
        digests, shared_lists = [], []
        for shingles, counts in zip(sets, frequencies):
            n_shared = np.count_nonzero(counts > 1)
            can_match = (
                n_shared
                and n_shared * similarity.whole >= len(shingles) * similarity.parts
            )
            digests.append(xxhash.xxh3_128_digest(shingles) if can_match else None)
            shared_lists.append(
                shingles[np.argsort(counts, kind="stable")[-n_shared:]]
                if can_match
                else shingles[:0]
            )
        return slab.result(
            row=(slab.number << 32) + np.arange(len(sets)),
            digest=pa.array(digests, pa.binary()),
            size=sizes,
            shared=list_array(
                sizes_to_offsets([len(shared) for shared in shared_lists]),
                np.concatenate(shared_lists).view(np.int64),
            ),
        )

    frequencies = hash_counts.take(
        slabs, lambda slab: np.concatenate(_shingles(slab, n_words))
    )
    return slabs.map_with(
        frequencies,
        build_set_records,
        StructType([rows.schema["label"], *StructType.fromDDL(_SHINGLE_SETS_SCHEMA)]),
    )


@dataclass(frozen=True)
class _PrefixJoin:
    """A prefix-filter join over distinct sets, each a `node` in a `group`. `postings` indexes groups by prefix shingle."""

    similarity: _Similarity
    sets: DataFrame
    postings: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, similarity: _Similarity) -> "_PrefixJoin":
        prefixed = sets.withColumns(
            {"prefix": similarity.prefix(), "n_shared": F.size("shared")}
        )
        prefixed = prefixed.withColumn(
            "key", unhex(md5(to_json(struct("size", "prefix"))))
        )
        grouped_sets = prefixed.groupBy("key", "size", "n_shared")
        groups = store(
            grouped_sets.agg(
                *aliased(group=F.min("node"), n_sets=count("*"), prefix=first("prefix"))
            )
        )
        members = store(
            prefixed.drop("prefix", "n_shared")
            .join(groups.select("key", "group"), "key")
            .drop("key")
        )

        exploded = groups.select("*", posexplode("prefix").alias("position", "shingle"))
        max_match_size = similarity.reach(
            col("n_shared") - col("position"), col("size")
        )
        postings = exploded.select(
            "shingle", "group", "size", "n_sets", max_match_size.alias("reach")
        )
        centrality = (col("reach") / col("size")).alias("centrality")
        shingle_stats = postings.groupBy("shingle").agg(
            F.sum("n_sets").alias("n_sets"),
            bit_xor(xxhash64("group")).alias("groups_hash"),
            F.min("group").alias("first_group"),
            F.max(struct(centrality, "group", "size", "reach")).alias("centre"),
        )
        # Deduplicate posting lists with the same groups: the earliest shingle yields every pair that the others do.
        earliest_shingles = (
            shingle_stats.filter("n_sets > 1")
            .groupBy("n_sets", "groups_hash", "first_group")
            .agg(F.max(struct("centre", "shingle")).alias("chosen"))
        )
        selected_shingles = store(earliest_shingles.select("chosen.*"))
        return cls(
            similarity,
            members,
            store(postings.drop("n_sets").join(selected_shingles, "shingle")),
        )

    def components(self) -> DataFrame:
        """Return the `digest`, `label` and connected `component` of every set."""
        nodes = _merged(self._apart(), self._verified(self._pairs_with_centres()))
        edges = self._verified(self._unconnected_pairs(nodes))
        return _merged(
            nodes,
            edges.select("left_component", "right_component").toDF("left", "right"),
        )

    def all_links(self) -> DataFrame:
        """Return every similar pair of nodes exactly once."""
        return self._verified(self._unconnected_pairs(self._apart()))

    def _apart(self) -> DataFrame:
        return self.sets.select(
            "digest", "label", "node", "group", col("node").alias("component")
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each set with its group's representative, and each representative with those of its central groups."""
        within_size_bounds = (col("size") <= col("centre.reach")) & (
            col("centre.size") <= col("reach")
        )
        inter_group_pairs = (
            self.postings.filter(within_size_bounds)
            .select("centre.group", "group")
            .toDF("left", "right")
        )
        intra_group_pairs = self.sets.select("group", "node").toDF("left", "right")
        return (
            inter_group_pairs.unionByName(intra_group_pairs)
            .filter("left != right")
            .distinct()
        )

    def _unconnected_pairs(self, nodes: DataFrame) -> DataFrame:
        """Return all pairs of sets in different components whose groups pass the prefix, size and position filters."""
        group_components = nodes.select("group", "component").distinct()
        postings = store(self.postings.drop("centre").join(group_components, "group"))
        cross_component_shingles = store(
            postings.groupBy("shingle", "component")
            .agg(
                count("*").alias("n"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
            )
            .groupBy("shingle")
            .agg(
                count("*").alias("n_components"),
                F.max(struct("n", "component")).component.alias("largest"),
                ceil(F.sum("n") / MAX_POSTINGS_TOGETHER).alias("n_salts"),
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
            )
            .filter("n_components > 1")
        )
        candidates = store(
            postings.join(cross_component_shingles, "shingle").filter(
                "least_size <= reach AND size <= most_reach"
            )
        )

        # Every unconnected pair has a node outside the shingle's largest component, so that component needs no self-join.
        outside_largest = candidates.filter("component != largest").withColumn(
            "salt", explode(expr("sequence(0, n_salts - 1)"))
        )
        salted_candidates = candidates.withColumn(
            "salt", pmod(xxhash64("group", "component"), "n_salts")
        )
        join_sides = {"left": outside_largest, "right": salted_candidates}
        left, right = (
            df.select(
                "shingle",
                "salt",
                "largest",
                *(col(field).alias(f"{side}_{field}") for field in _JOIN_SIDE_COLUMNS),
            )
            for side, df in join_sides.items()
        )
        pairs = (
            left.join(right, ["shingle", "salt", "largest"])
            .filter("right_component = largest OR left_component < right_component")
            .filter("left_size <= right_reach AND right_size <= left_reach")
            .select("left_group", "left_component", "right_group", "right_component")
            .distinct()
        )
        for side in join_sides:
            join_keys = [f"{side}_group", f"{side}_component"]
            pairs = pairs.join(
                nodes.select("group", "component", "node").toDF(*join_keys, side),
                join_keys,
            )
        return pairs

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the (`left`, `right`) node pairs that meet the threshold and add their Jaccard `similarity`."""
        for side in ("left", "right"):
            pairs = pairs.join(
                self.sets.select("node", "size", "shared").toDF(
                    side, f"{side}_n", f"{side}_set"
                ),
                side,
            )
        overlap = F.size(array_intersect("left_set", "right_set"))
        similar_pairs = pairs.filter(
            col("right_n") <= self.similarity.reach(overlap, col("left_n"))
        )
        return similar_pairs.withColumn(
            "similarity", overlap / (col("left_n") + col("right_n") - overlap)
        )


def _merged(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and return the updated nodes."""
    roots = component_roots(edges).toDF("component", "root")
    nodes_with_roots = nodes.join(roots, "component", "left")
    return store(
        nodes_with_roots.withColumn("component", coalesce("root", "component")).drop(
            "root"
        )
    )
