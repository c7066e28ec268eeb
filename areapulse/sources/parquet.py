"""Parquet writer tuned for tables of string columns."""

from pyspark.sql import DataFrame

# Dictionary encoding hashes and copies every value, including long lists, and rebuilds its dictionary per file.
# Zstandard compresses the same repeated values faster, and also handles repetition within values.
_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def write_parquet(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``df`` to a new directory, optionally partitioned by ``partition_columns``."""
    df.write.options(**_OPTIONS).parquet(
        path, partitionBy=list(partition_columns) or None
    )
