"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areapulse.operators.joins import join_group_summary
from areapulse.operators.layout import broadcast_if_small
from areapulse.sources.scratch import materialize


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` as a 32-byte binary column."""
    return F.unhex(F.sha2(text, 256))


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions (at least one) needed to keep each within ``partition_size``."""
    return max(1, -(-total_size // partition_size))


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def create_broadcast_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a broadcast DataFrame from a bounded number of rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return F.broadcast(spark.createDataFrame(table))


def materialise_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its measured size is small enough."""
    return broadcast_if_small(materialize(df))


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str,
    salt_buckets: int = 1024,
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``, in a pseudorandom order set by ``order_cols``.

    Each group is hashed into ``salt_buckets`` buckets to spread skewed groups across tasks. Buckets are
    numbered independently, then offset by the total row count of the preceding buckets.
    """
    salt_col, offset_col = unique_column_names(df, "lane", "before")
    df = df.withColumn(salt_col, F.pmod(F.xxhash64(*order_cols), F.lit(salt_buckets)))
    bucket_sizes = df.groupBy(group_col, salt_col).agg(F.count("*").alias(offset_col))
    offsets = bucket_sizes.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group_col).orderBy(salt_col))
        - F.col(offset_col),
    )
    row_in_bucket = (
        F.row_number().over(
            Window.partitionBy(group_col, salt_col).orderBy(
                F.xxhash64(*order_cols), *order_cols
            )
        )
        - 1
    )
    numbered = join_group_summary(
        df, materialise_lookup_table(offsets), [group_col, salt_col]
    ).withColumn(output_col, F.col(offset_col) + row_in_bucket)
    return numbered.drop(salt_col, offset_col)


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Filter ``docs`` to those kept in ``dedup_results`` (``doc_id``, ``text_sha256``, ``kept``; one per input row).

    Documents are matched on both id and text, so ids may be duplicated or null. Rows with the same id
    and text are deduplicated.
    """
    id_col, digest_col, kept_col = unique_column_names(docs, "id", "digest", "kept")
    key_stats = dedup_results.groupBy(
        F.col("doc_id").alias(id_col), F.unhex("text_sha256").alias(digest_col)
    )
    key_stats = key_stats.agg(F.max("kept").alias(kept_col), F.count("*").alias("rows"))
    flagged_keys = materialise_lookup_table(
        key_stats.where(~F.col(kept_col) | (F.col("rows") > 1)).drop("rows")
    )

    keyed_docs = docs.withColumns(
        {id_col: F.col("doc_id"), digest_col: sha256(text_or_empty())}
    )
    kept_docs = join_group_summary(
        keyed_docs, flagged_keys, [id_col, digest_col], "left_anti"
    )
    if not (duplicate_keys := flagged_keys.where(F.col(kept_col))).isEmpty():
        duplicates = join_group_summary(
            keyed_docs, duplicate_keys, [id_col, digest_col], "left_semi"
        )
        kept_docs = kept_docs.unionByName(
            duplicates.dropDuplicates([id_col, digest_col])
        )
    return kept_docs.drop(id_col, digest_col)
