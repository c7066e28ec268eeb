"""Skew-tolerant joins for data in which one area or key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.operators.layout import union_by_name


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group summary back to ``df`` using null-safe equality.

    This replaces a window over the group, which would send a hot group to a single task. Null-safe
    keys also force a separate shuffle of the summary. Adaptive query execution (AQE) can only split
    a skewed partition when both sides of the join are plain shuffles.
    """
    key_aliases = {name: f"_summary_{name}" for name in join_keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def skew_aware_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, right_skewed: bool = False
) -> DataFrame:
    """Left join, allowing hot keys to be split on the left side or, with ``right_skewed``, on either side.

    AQE can split the right side of an inner join, but not of a left join.
    """
    if not right_skewed:
        return left_df.join(right_df, join_key, "left")
    return union_by_name(
        [
            left_df.join(right_df, join_key),
            left_df.join(right_df.select(join_key).distinct(), join_key, "left_anti"),
        ]
    )


def with_area_name(df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Add ``area_name`` for ``area_cd``; null for areas that are not listed."""
    return df.join(
        areas_df.select(F.col("area_id").alias("area_cd"), "area_name"),
        "area_cd",
        "left",
    )
