"""Publish tables to the catalog and report what consumers can look up by table name."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import FEEDS
from areapulse.operators.columns import count_populated_values
from areapulse.operators.layout import union_by_name
from areapulse.plans.refresh import hourly_refresh
from areapulse.plans.silver import MODELS
from areapulse.session import map_in_parallel
from areapulse.sources.inputs import register_bronze_history, read_areas, read_payloads
from areapulse.sources.warehouse import Warehouse


def catalog_report(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Return each column's data type, completeness and descriptions, reading the given tables from the catalog."""

    def describe_table(table_name: str) -> DataFrame:
        df = spark.table(f"{database}.{table_name}")
        description = spark.catalog.getTable(f"{database}.{table_name}").description

        def lookup_by_column_name(values: list[str]) -> Column:
            return F.map_from_arrays(F.lit(df.columns), F.lit(values))[
                F.col("column_name")
            ]

        column_comment = lookup_by_column_name(
            [field.metadata.get("comment", "") for field in df.schema]
        )
        return count_populated_values(df).select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            lookup_by_column_name([data_type for _, data_type in df.dtypes]).alias(
                "data_type"
            ),
            F.col("rows").alias("row_count"),
            "filled",
            F.lit(description or None).cast("string").alias("table_description"),
            F.nullif(column_comment, F.lit("")).alias("column_description"),
        )

    return union_by_name(map_in_parallel(spark, describe_table, table_names).values())


def run_publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze history to the catalog, run the hourly refresh and return the catalog report."""
    warehouse = Warehouse.in_scratch(spark, database=f"areapulse_{uuid4().hex}")
    register_bronze_history(warehouse, data_dir)
    hourly_refresh(
        warehouse, read_payloads(spark, data_dir), read_areas(spark, data_dir)
    )
    table_names = [*(feed.table for feed in FEEDS), *(model.name for model in MODELS)]
    return catalog_report(spark, warehouse.database, table_names)
