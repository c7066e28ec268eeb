"""Audits of the source payloads, used to detect malformed sections and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import FEEDS
from areapulse.operators.documents import with_paths, with_shapes
from areapulse.operators.layout import repartition_scan
from areapulse.sources.inputs import read_areas, read_payloads


def section_shapes(payloads: DataFrame, areas: DataFrame) -> DataFrame:
    """Count valid documents and their records by batch, section and JSON shape.

    The shape is one of ``missing``, ``null``, ``empty`` (``[]``, ``{}``, ``""``, zero or false),
    ``object``, ``array`` or ``scalar`` (any other value).
    """
    return (
        with_shapes(repartition_scan(payloads, "fetch_id"), areas, FEEDS)
        .select("batch_id", F.inline("shapes"))
        .groupBy("batch_id", "section", "shape")
        .agg(F.count("*").alias("documents"), F.sum("records").alias("records"))
    )


def discovered_fields(payloads: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the record count, non-null count and first-seen time of every field path in each section.

    Most records in a section share the same paths, so identical path lists are aggregated before exploding.
    """
    schema_counts = (
        with_paths(repartition_scan(payloads, "fetch_id"), areas, FEEDS)
        .select("fetched_at", F.inline("records"))
        .groupBy("section", "paths", "null_paths")
        .agg(F.count("*").alias("records"), F.min("fetched_at").alias("first_seen"))
    )
    non_null_count = F.when(F.array_contains("null_paths", F.col("path")), 0).otherwise(
        F.col("records")
    )
    return (
        schema_counts.withColumn("path", F.explode("paths"))
        .groupBy("section", "path")
        .agg(
            F.sum("records").alias("records"),
            F.sum(non_null_count).alias("filled"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def run_section_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON shapes and record counts of each section per batch."""
    return section_shapes(read_payloads(spark, data_dir), read_areas(spark, data_dir))


def run_payload_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source field with its non-null count and first-seen time to detect schema drift."""
    return discovered_fields(
        read_payloads(spark, data_dir), read_areas(spark, data_dir)
    )
