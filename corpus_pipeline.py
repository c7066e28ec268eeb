"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All
but the last return a subset of their input rows with the same schema, including any extra columns.
Null text is treated as empty, ids may be null or duplicated, and empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.llm.exact_dedup import deduplicate
from areapulse.llm.frames import filter_kept_documents
from areapulse.llm.jaccard_join import find_near_duplicate_groups
from areapulse.llm.language import fit_language_model, has_letter, identify_languages
from areapulse.llm.mixing import mix_sources, compute_tempered_weights
from areapulse.llm.queries import build_packing_plan, read_table
from areapulse.operators.joins import join_group_summary
from areapulse.operators.layout import repartition_scan
from areapulse.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang`` label. If there are none, only the letter filter applies.
    """
    docs = repartition_scan(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    predictions_df = identify_languages(_with_row_struct(docs, "text"), model)
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping one row with the largest id."""
    return filter_kept_documents(docs, deduplicate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(repartition_scan(docs))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave documents using tempered source weights, downsampling the large sources.

    The mix is planned without the text column. Rows with the same id, source and text share one position.
    """
    join_keys = ["doc_id", "source", "digest"]
    size_col = F.octet_length("text").alias("bytes")
    keyed_df = _with_row_struct(
        docs, "doc_id", "source", F.xxhash64("text").alias("digest"), size_col
    )
    metadata_df = materialize(keyed_df.drop("row").distinct())
    mixed_df = mix_sources(
        metadata_df, compute_tempered_weights(metadata_df, size="bytes")
    )
    positions_df = materialize(
        mixed_df.filter(F.col("position").isNotNull()).select(*join_keys, "position")
    )
    return (
        join_group_summary(keyed_df, positions_df, join_keys)
        .orderBy("position", "doc_id")
        .select("row.*")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _with_row_struct(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` plus a ``row`` struct of all columns, avoiding name collisions with columns operators add."""
    return docs.select(*cols, F.struct("*").alias("row"))
