"""Select a table's latest batch, latest batch per area, or latest row per key."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, BATCH_TIMESTAMP_COLUMN
from areapulse.functions.clock import (
    INVALID_HOUR,
    is_valid_batch_timestamp,
    batch_epoch_seconds,
)
from areapulse.functions.values import evaluate_once
from areapulse.operators.dedup import dedup_sort_key, deduplicate_hourly
from areapulse.operators.joins import join_group_summary
from areapulse.sources.scratch import checkpoint

# Length of the "yyyy-MM-dd-HH" prefix shared by all batch timestamps in an hour.
_HOUR_PREFIX_LENGTH = 13


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, usable in a filter pushed down to a scan."""
    return df.agg(agg_expr).scalar()


def newest_batch(df: DataFrame) -> DataFrame:
    """Among rows with a non-null area, return those with the lexicographically greatest batch timestamp.

    Areas missing from the latest batch have no rows in the result.
    """
    with_area_df = df.filter(F.col(AREA_COLUMN).isNotNull())
    return with_area_df.filter(
        F.col(BATCH_TIMESTAMP_COLUMN)
        == scalar_aggregate(with_area_df, F.max(BATCH_TIMESTAMP_COLUMN))
    )


def read_latest_hours(
    hours: Iterable[int], read_hours: Callable[[list[int]], DataFrame]
) -> DataFrame:
    """Use ``read_hours`` to read just enough of a table's ``hours`` to cover its ``newest_batch``.

    This reads the latest hours, looking back until a row with an area is found, plus the rows with
    invalid timestamps, whose strings may sort anywhere.
    """
    hours_desc = sorted(set(hours) - {INVALID_HOUR}, reverse=True)
    num_hours = 1
    while True:
        df = read_hours([*hours_desc[:num_hours], INVALID_HOUR])
        if (
            num_hours >= len(hours_desc)
            or not df.filter(
                F.col(AREA_COLUMN).isNotNull() & is_valid_batch_timestamp()
            ).isEmpty()
        ):
            return df
        num_hours *= 4


def deduplicate_latest_hours(
    df: DataFrame, key: Sequence[str], output_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate just enough of a raw table to cover the ``newest_batch`` of its deduplicated rows.

    One scan of the area and timestamp columns finds the latest hours. Other columns are read only for
    those hours, and the lookback grows only while deduplication leaves no row with an area.
    """
    timestamps_df = (
        df.filter(F.col(AREA_COLUMN).isNotNull())
        .select(BATCH_TIMESTAMP_COLUMN)
        .distinct()
    )
    hours = timestamps_df.groupBy(
        F.substring(BATCH_TIMESTAMP_COLUMN, 1, _HOUR_PREFIX_LENGTH).alias("prefix")
    )
    hours = checkpoint(hours.agg(F.every(is_valid_batch_timestamp()).alias("is_dated")))
    num_hours = 1
    while latest_hours := hours.orderBy(F.desc("prefix")).take(num_hours):
        recent_df = checkpoint(
            deduplicate_since(
                df,
                key,
                output_columns,
                latest_hours[-1].prefix,
                not all(row.is_dated for row in latest_hours),
            )
        )
        if (
            len(latest_hours) < num_hours
            or not recent_df.filter(F.col(AREA_COLUMN).isNotNull()).isEmpty()
        ):
            return recent_df
        num_hours *= 4
    return df.select(*output_columns).limit(0)


def deduplicate_since(
    df: DataFrame,
    key: Sequence[str],
    output_columns: Sequence[str],
    hour_prefix: str,
    include_invalid: bool = False,
) -> DataFrame:
    """Return the deduplicated rows from ``hour_prefix`` onwards, using predicate pushdown.

    A key's rows with invalid timestamps are deduplicated together wherever those timestamps sort,
    so ``include_invalid`` requires a full table scan.
    """
    is_recent = F.col(BATCH_TIMESTAMP_COLUMN) >= hour_prefix
    candidates_df = df.filter(
        is_recent | ~is_valid_batch_timestamp()
        if include_invalid
        else is_recent & is_valid_batch_timestamp()
    )
    return deduplicate_hourly(candidates_df, key, output_columns).filter(is_recent)


def get_latest_batch_per_area(df: DataFrame) -> DataFrame:
    """Return the distinct rows with the latest valid batch timestamp for each area.

    Rows repeated across hours are first collapsed to their latest occurrence.
    """
    value_columns = [name for name in df.columns if name != BATCH_TIMESTAMP_COLUMN]
    valid_df = df.filter(F.col(AREA_COLUMN).isNotNull() & is_valid_batch_timestamp())
    last_seen_df = valid_df.groupBy(*value_columns).agg(
        F.max(BATCH_TIMESTAMP_COLUMN).alias(BATCH_TIMESTAMP_COLUMN)
    )
    max_timestamps_df = last_seen_df.groupBy(AREA_COLUMN).agg(
        F.max(BATCH_TIMESTAMP_COLUMN).alias(BATCH_TIMESTAMP_COLUMN)
    )
    return join_group_summary(
        last_seen_df,
        max_timestamps_df,
        [AREA_COLUMN, BATCH_TIMESTAMP_COLUMN],
        "left_semi",
    ).select(*df.columns)


def get_latest_row_per_key(
    df: DataFrame, key: Sequence[str], output_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the row with the latest valid batch timestamp per key, breaking ties as in deduplication."""
    output_columns = output_columns or df.columns
    sort_key = F.struct(
        "_age", dedup_sort_key(df.columns, key, output_columns).alias("row")
    )
    valid_df = df.withColumn("_age", evaluate_once(-batch_epoch_seconds())).dropna(
        subset="_age"
    )
    latest_df = valid_df.groupBy(*key).agg(F.min(sort_key)["row"].alias("_newest"))
    return latest_df.select(*key, "_newest.*").select(*output_columns)
