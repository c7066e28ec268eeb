"""Exact deduplication against historical documents, using a minimal perfect hash of their distinct digests.

The index has one row per shard, holding the shard's hash function and slots. Each slot stores a full
digest and the id of its canonical document (the winner). New documents are looked up once per distinct
digest. Index hits are duplicates of the slot's canonical document; misses are deduplicated among
themselves. To guard against hash collisions, every duplicate is compared byte for byte with the
retained text. Only the texts of candidate duplicates and their canonical documents are fetched for this.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.llm.frames import (
    materialise_lookup_table,
    num_partitions_for,
    sha256,
    text_or_empty,
)
from areapulse.llm.perfect_hash import PerfectHash
from areapulse.llm.tasks import prepare_workers
from areapulse.operators.joins import join_group_summary
from areapulse.sources.scratch import materialize

# Maps text to a 32-byte digest. Replacing SHA-256 only affects the ``text_sha256`` column, even with collisions.
DigestFunction = Callable[[Column], Column]

DIGESTS_PER_SHARD = 20_000

_INDEX_SCHEMA = "shard long, shard_count long, level_sizes array<long>, bits binary, digests binary, winners array<long>"
_LOOKUP_SCHEMA = (
    "digest binary, copies long, last_id long, is_member boolean, winner_id long"
)


def build_index(
    history: DataFrame,
    digest_fn: DigestFunction = sha256,
    digests_per_shard: int = DIGESTS_PER_SHARD,
) -> DataFrame:
    """Build a persistable index of ``history`` (``doc_id``, ``text``), keeping the largest id for each digest."""
    return _build_fingerprint_index(
        materialize(_compute_fingerprints(history, digest_fn)), digests_per_shard
    )


def deduplicate_against(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame,
    digest_fn: DigestFunction = sha256,
) -> DataFrame:
    """Like ``deduplicate``, but texts already in ``index`` resolve to their canonical document in ``history``.

    ``group_size`` counts only rows of ``docs``.
    """
    return _resolve_duplicates(
        docs,
        _look_up_digests(_compute_fingerprints(docs, digest_fn), index),
        history,
        digest_fn,
    )


def deduplicate(
    docs: DataFrame,
    digest_fn: DigestFunction = sha256,
    digests_per_shard: int = DIGESTS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among identical texts, the row with the largest ``doc_id`` is kept. Since larger ids take
    precedence, the upper half of the ids is indexed first and serves as the history against which
    all rows are looked up.

    Null text is treated as empty, and null ids have the lowest precedence. Only one row is kept among
    those with the same id and text. Other columns are ignored; empty input returns an empty result.
    """
    fingerprints = materialize(_compute_fingerprints(docs, digest_fn))
    median_id = fingerprints.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_history = F.col("doc_id") >= F.lit(median_id)
    index = materialize(
        _build_fingerprint_index(fingerprints.filter(is_history), digests_per_shard)
    )
    return _resolve_duplicates(
        docs, _look_up_digests(fingerprints, index), docs.filter(is_history), digest_fn
    )


def _texts(docs: DataFrame, digest_fn: DigestFunction) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        digest_fn(text).alias("digest"),
    )


def _compute_fingerprints(docs: DataFrame, digest_fn: DigestFunction) -> DataFrame:
    return _texts(docs, digest_fn).drop("text")


def _with_shard(df: DataFrame, shard_count: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shard_count)))


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _build_fingerprint_index(
    fingerprints: DataFrame, digests_per_shard: int
) -> DataFrame:
    prepare_workers(fingerprints.sparkSession)
    shard_count = num_partitions_for(fingerprints.count(), digests_per_shard)

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _digests_to_keys(b"".join(entries["digest"].to_pylist()))
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": entries["shard"][:1],
                "shard_count": [shard_count],
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits],
                "digests": [keys[slot_order].tobytes()],
                "winners": pa.array(
                    [entries["doc_id"].take(slot_order).to_pylist()],
                    pa.list_(pa.int64()),
                ),
            }
        )

    canonical_ids = fingerprints.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
    return (
        _with_shard(canonical_ids, shard_count)
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def _look_up_digests(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """Return each distinct digest with its row count (``copies``), index membership and canonical id.

    If digests far outnumber index slots, each shard is replicated across salt buckets so that no task
    processes more than a few shards' worth of digests.
    """
    prepare_workers(fingerprints.sparkSession)
    aggregations = F.count("*").alias("copies"), F.max("doc_id").alias("last_id")
    probes = materialize(fingerprints.groupBy("digest").agg(*aggregations))
    shard_count = index.agg(F.max("shard_count")).first()[0] or 1
    salt_buckets = num_partitions_for(
        probes.count(), 4 * DIGESTS_PER_SHARD * shard_count
    )

    probes = _with_shard(probes, shard_count).withColumn(
        "lane", F.pmod(F.hash("digest"), F.lit(salt_buckets))
    )
    shards = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    cogrouped = probes.groupBy("shard", "lane").cogroup(shards.groupBy("shard", "lane"))
    return materialize(cogrouped.applyInArrow(_probe_index, _LOOKUP_SCHEMA))


def _probe_index(wanted: pa.Table, shards: pa.Table) -> pa.Table:
    is_member = np.zeros(len(wanted), bool)
    canonical_ids = wanted["last_id"].combine_chunks()
    for shard in shards.to_pylist():
        keys = _digests_to_keys(b"".join(wanted["digest"].to_pylist()))
        slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(keys)
        is_member = (_digests_to_keys(shard["digests"])[slots] == keys).all(axis=1)
        canonical_ids = pc.if_else(
            is_member, pa.array(shard["winners"], pa.int64()).take(slots), canonical_ids
        )
    result = wanted.drop_columns(["shard", "lane"])
    return result.append_column("is_member", pa.array(is_member)).append_column(
        "winner_id", canonical_ids
    )


def _resolve_duplicates(
    docs: DataFrame, lookups: DataFrame, history: DataFrame, digest_fn: DigestFunction
) -> DataFrame:
    is_unique = (F.col("copies") == 1) & F.col("winner_id").eqNullSafe(F.col("last_id"))
    unique_docs = lookups.filter(is_unique).select(
        "last_id", "winner_id", "copies", F.lit(True), "digest"
    )

    verified_docs = _resolve_hash_collisions(
        docs, lookups.filter(~is_unique), history, digest_fn
    )
    can_keep = (
        F.col("doc_id").eqNullSafe(F.col("winner_id")) | F.col("winner_id").isNull()
    )
    groups = verified_docs.groupBy("digest", "other_text").agg(
        F.coalesce(F.max("winner_id"), F.max("doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
        F.max(F.when(can_keep, F.struct("doc_id", "row")))["row"].alias("kept_row"),
    )
    is_kept = F.col("row").eqNullSafe(F.col("kept_row")).alias("kept")
    duplicates = join_group_summary(verified_docs, groups, ["digest", "other_text"])
    dedup_results = duplicates.select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    ).union(unique_docs)
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def _resolve_hash_collisions(
    docs: DataFrame,
    candidates: DataFrame,
    history: DataFrame,
    digest_fn: DigestFunction,
) -> DataFrame:
    """Compare candidate duplicates with the canonical text, setting ``winner_id`` if equal, else ``other_text``."""
    candidates = materialise_lookup_table(
        candidates.select("digest", "is_member", "winner_id")
    )
    candidate_docs = materialize(_texts(docs, digest_fn).join(candidates, "digest"))
    history_docs = _texts(history, digest_fn).join(
        candidates.filter("is_member"), "digest"
    )
    canonical_docs = history_docs.unionByName(
        candidate_docs.filter("NOT is_member")
    ).filter(F.col("doc_id") == F.col("winner_id"))
    canonical_docs = canonical_docs.groupBy("digest").agg(
        F.max("text").alias("winner_text")
    )

    text_matches = F.col("text").eqNullSafe(F.col("winner_text"))
    verified_docs = join_group_summary(
        candidate_docs, canonical_docs, ["digest"], "left"
    ).select(
        "doc_id",
        "digest",
        F.when(text_matches, F.col("winner_id")).alias("winner_id"),
        F.when(~text_matches, F.col("text")).alias("other_text"),
        F.monotonically_increasing_id().alias("row"),
    )
    return materialize(verified_docs)
