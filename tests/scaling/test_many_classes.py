"""Test that per-class tasks built from the same rows share partitions and data passes."""

from pyspark.sql.functions import expr

from foldwise.operators.learning import examples
from foldwise.operators.learning.examples import Examples, FeatureLayout


def test_variants_of_large_table_do_not_increase_partition_count(table, monkeypatch):
    monkeypatch.setattr(examples, "_CELLS_IN_ONE_PARTITION", 150)
    monkeypatch.setattr(examples, "_CELLS_IN_EIGHT_PARTITIONS", 0)
    variants = expr(
        "transform(sequence(1, 4), number -> named_struct('task', string(number)))"
    )
    data = Examples.of_table(
        table, FeatureLayout(["full"]), variants=variants, n_variants=4
    )
    assert (data.rows.rdd.getNumPartitions(), data.rows.count()) == (2, 2_400)
