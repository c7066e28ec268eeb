"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from areapulse.sources.folders import Folder, OwnedFolder
from areapulse.sources.parquet import write_parquet


def scratch_root(spark: SparkSession) -> str:
    """This application's folder within ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        Folder(spark, configured_dir).uri
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="areapulse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(spark, scratch_root(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. The result survives executor loss."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but round-trip through Parquet so the actual size replaces Spark's estimate.

    A checkpoint retains the size estimate. In iterative self-joins its number of digits grows
    exponentially, until query planning hangs.
    """
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a scratch table that is deleted on exit.

    Unlike a cache, where each task reads a whole block, the table is compressed, splittable and allows column pruning.
    """
    folder = new_scratch_folder(rows.sparkSession)
    try:
        write_parquet(rows, folder.uri)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
    finally:
        folder.remove()
