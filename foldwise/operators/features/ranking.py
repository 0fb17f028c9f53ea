"""Rank features by score and select the top fraction."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, coalesce, col, lit, row_number, when

from foldwise.functions.columns import ColumnOrName, column


def select_top_fraction(
    scores_df: DataFrame,
    by: Sequence[str],
    score_col: ColumnOrName,
    columns: Sequence[str],
    share: float = 0.5,
) -> DataFrame:
    """Add each feature's rank by descending score (`position`) and flag the top `share` as `selected`.

    Expects one row per `column_name` in each group. Ties are broken by the order of `columns`.
    Features with a null score get a null position and are not selected.
    """
    column_order = array_position(lit(list(columns)), col("column_name"))
    rank_window = Window.partitionBy(*by).orderBy(
        column(score_col).desc_nulls_last(), column_order
    )
    ranked_df = scores_df.withColumn(
        "position", when(column(score_col).isNotNull(), row_number().over(rank_window))
    )
    is_selected = col("position") <= math.ceil(round(share * len(columns), 9))
    return ranked_df.withColumn("selected", coalesce(is_selected, lit(False)))
