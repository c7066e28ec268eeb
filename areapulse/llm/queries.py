"""Queries that apply the corpus operators to the tables in a data directory, as ``run_<name>(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.llm.embedding_dedup import embedding_duplicates
from areapulse.llm.exact_dedup import deduplicate
from areapulse.llm.frames import sha256, text_or_empty
from areapulse.llm.html_extraction import extract_main_text
from areapulse.llm.jaccard_join import find_near_duplicate_groups
from areapulse.llm.language import fit_language_model, identify_languages
from areapulse.llm.mixing import mix_sources, compute_tempered_weights
from areapulse.llm.packing import pack_chunks
from areapulse.llm.sharding import assign_shards
from areapulse.llm.surrogates import replace_personal_data
from areapulse.llm.tokens import tokenize_and_chunk
from areapulse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from areapulse.operators.layout import repartition_scan
from areapulse.sources.scratch import materialize

# Each rule is (action, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096
SHARD_COUNT = 16

# Spark config holding the surrogate generation key. Spark redacts configs with "secret" in their names from its logs.
SURROGATE_KEY_SETTING = "spark.areapulse.surrogates.secret"
_DEMO_KEY = "a public key, for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk with a checksum of its token IDs and its position in a training sequence."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        repartition_scan(docs), tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count at cosine similarity >= 0.9, connected component and keep flag."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(repartition_scan(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = repartition_scan(read_table(spark, data_dir, "documents")).withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's host, path, matching URL rule and verdict."""
    literals = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(literals))
        .toDF("action", "host", "path")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of up to 4096 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    text = text_or_empty()
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size, checksum, sha256(text).alias("digest")
    )
    shards = assign_shards(
        materialize(docs), SHARD_COUNT, group="digest", order=["doc_id", "digest"]
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block, scheduling window and position in a mix that downweights large sources."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, compute_tempered_weights(docs)).withColumn(
        "selected", F.col("position").isNotNull()
    )
    return mixed.select(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "position",
        "selected",
    )


def run_surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values, and return the text and replacement spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY).encode()
    docs = replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return docs.select(
        "doc_id", "text", F.size("spans").cast("long").alias("n_replaced"), "spans"
    )


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical document ID and size of its exact-duplicate group."""
    return deduplicate(read_table(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(
        repartition_scan(read_table(spark, data_dir, "documents"))
    ).drop("text_sha256")
