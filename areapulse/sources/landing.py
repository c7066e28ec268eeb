"""Writers the collector uses to add batches of responses to the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.functions.clock import format_batch_timestamp
from areapulse.operators.layout import broadcast_if_small
from areapulse.sources.folders import Folder, OwnedFolder
from areapulse.sources.inputs import PAYLOADS, list_batches, read_payloads


def land_batch(responses: DataFrame, data_dir: str, batch_id: int) -> None:
    """Land ``responses`` (``area_id``, a ``fetched_at`` timestamp and ``body``) as one new batch.

    The batch is staged and then renamed, so readers never see a partial batch if renames are atomic.
    """
    payloads = responses.select(
        F.xxhash64(F.lit(batch_id), F.monotonically_increasing_id()).alias("fetch_id"),
        "area_id",
        format_batch_timestamp(F.col("fetched_at")).alias("fetched_at"),
        "body",
    )
    staging_dir = OwnedFolder(responses.sparkSession, f"{data_dir}/_drafts")
    try:
        payloads.write.parquet(staging_dir.uri)
        staging_dir.move_to(f"{data_dir}/{PAYLOADS}.parquet/batch_id={batch_id}")
    except Exception:
        staging_dir.remove()
        raise


def land_payloads(payloads: DataFrame, data_dir: str) -> None:
    """Land payloads from any number of batches unchanged, partitioned by ``batch_id``.

    All partitions are staged in one job and then renamed one by one. Batches that have already
    landed are skipped, so reruns and restarts are idempotent.
    """
    spark = payloads.sparkSession
    landing_dir = Folder(spark, f"{data_dir}/{PAYLOADS}.parquet")
    staging_dir = OwnedFolder(spark, f"{data_dir}/_drafts")
    landing_dir.create()
    if landing_dir.names():
        landed_df = list_batches(spark, data_dir) or read_payloads(spark, data_dir)
        payloads = payloads.join(
            broadcast_if_small(landed_df.select("batch_id").distinct()),
            "batch_id",
            "left_anti",
        )
    try:
        payloads.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(
            staging_dir.uri
        )
        for partition in staging_dir.names():
            staging_dir.move_to(f"{landing_dir.uri}/{partition}", partition)
    finally:
        staging_dir.remove()
