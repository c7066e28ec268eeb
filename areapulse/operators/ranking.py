"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies this limit before and after the shuffle, so a large group is never sent to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)
