"""Flag documents whose area is listed for collection, using either a static list or a changelog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapulse.feeds import BATCH_TIMESTAMP_COLUMN
from areapulse.functions.clock import is_valid_batch_timestamp
from areapulse.operators.layout import broadcast_if_small, fits_broadcast, union_by_name
from areapulse.sources.scratch import checkpoint


def flag_listed(documents: DataFrame, areas: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the document's ``area_id`` is in ``areas``, a static list or a changelog.

    Document rows are wide, so shuffling them is avoided where possible. A small static list is
    broadcast directly. For a large list or a changelog, the unlisted areas are broadcast if they fit.
    """
    if "action" in areas.columns:
        join_keys = ["area_id", BATCH_TIMESTAMP_COLUMN]
        unlisted = _find_unlisted_as_of_batch(documents.select(*join_keys), areas)
    elif fits_broadcast(listed := areas.select("area_id", F.lit(True).alias("listed"))):
        return documents.join(F.broadcast(listed), "area_id", "left").fillna(
            False, "listed"
        )
    else:
        join_keys = ["area_id"]
        unlisted = (
            documents.select(*join_keys).distinct().join(areas, join_keys, "left_anti")
        )
    flags = broadcast_if_small(checkpoint(unlisted.withColumn("listed", F.lit(False))))
    return documents.join(flags, join_keys, "left").withColumn(
        "listed", F.coalesce("listed", F.isnotnull("area_id"))
    )


def _find_unlisted_as_of_batch(
    area_batches: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Return the (area, batch timestamp) pairs whose latest change as of that timestamp is missing or not an ``add``.

    Only ``add`` and ``remove`` changes with a valid timestamp apply, and ``remove`` takes precedence on
    a tie. The window has one row per area and timestamp, regardless of the number of documents and changes.
    """
    valid_changes = changelog.filter(
        is_valid_batch_timestamp("changed_at") & F.col("action").isin("add", "remove")
    )
    changes = valid_changes.select(
        "area_id",
        F.col("changed_at").alias(BATCH_TIMESTAMP_COLUMN),
        (F.col("action") == "add").alias("adds"),
    )
    timeline = union_by_name(
        [changes, area_batches.withColumn("is_visit", F.lit(True))]
    ).groupBy("area_id", BATCH_TIMESTAMP_COLUMN)
    timeline = timeline.agg(
        F.min("adds").alias("adds"), F.max("is_visit").alias("is_visit")
    )
    is_listed = F.last("adds", ignorenulls=True).over(
        Window.partitionBy("area_id").orderBy(BATCH_TIMESTAMP_COLUMN)
    )
    return (
        timeline.withColumn("adds", is_listed)
        .filter("is_visit AND adds IS NOT TRUE")
        .select("area_id", BATCH_TIMESTAMP_COLUMN)
    )
