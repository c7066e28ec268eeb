import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from areapulse.llm.exact_dedup import build_index, deduplicate, deduplicate_against
from areapulse.llm.frames import sha256
from areapulse.llm.perfect_hash import PerfectHash
from areapulse.llm.queries import run_exact_duplicates
from areapulse.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpora import assert_equals_sql, documents, with_conflicting_columns
from tests.support import to_multiset, collect_row_counts


def colliding_digest(text):
    """Return a digest that collides for all texts of the same length."""
    return sha256(F.length(text).cast("string"))


def expected_dedup_results(rows, digest):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        hash_input = text if digest is sha256 else str(len(text))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                hash_input.encode()
            ).hexdigest()


@pytest.mark.parametrize("count", [1, 2, 3, 50, 20_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys, unseen_keys = np.random.default_rng(count).integers(
        2**64, size=(2, count, 4), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert set(perfect_hash.slots(unseen_keys)) <= set(range(count))
    assert 8 * len(perfect_hash.bits) < 3.5 * count + 64


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_deduplicate_matches_group_by_text(spark, digest):
    rng = random.Random(1)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {rng.randrange(300)}")
        for doc_id in range(600)
    ]
    rows += [
        (601, None),
        (602, ""),
        (603, " "),
        (604, "Hot"),
        (605, "é"),
        (606, "e\u0301"),
        (1, "same id"),
    ]
    rows += [
        (607, "twice"),
        (607, "twice"),
        (2, "low twice"),
        (2, "low twice"),
        (None, "hot"),
        (None, "only"),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (608, "x" * 3_000_000),
        (4, "x" * 3_000_000),
        (5, "x" * 2_999_999 + "y"),
    ]

    docs = with_conflicting_columns(documents(spark, rows), "digest", "row", "kept")
    assert collect_row_counts(
        deduplicate(docs, digest, digests_per_shard=40)
    ) == to_multiset(*expected_dedup_results(rows, digest))


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_deduplicates_batch_against_persisted_index(spark, tmp_path, digest):
    history_df = documents(spark, [(1, "old"), (2, "old"), (3, "other")])
    build_index(history_df, digest).write.parquet(str(tmp_path / "index"))
    batch_df = documents(
        spark,
        [
            (10, "old"),
            (11, "other"),
            (12, "other"),
            (13, "new"),
            (14, "new"),
            (15, "single"),
        ],
    )

    result_df = deduplicate_against(
        batch_df, spark.read.parquet(str(tmp_path / "index")), history_df, digest
    )
    expected = [
        (10, 2, False),
        (11, 3, False),
        (12, 3, False),
        (13, 14, False),
        (14, 14, True),
        (15, 15, True),
    ]
    assert collect_row_counts(result_df, "doc_id", "keep_id", "kept") == to_multiset(
        *expected
    )


def test_handles_empty_input(spark):
    assert deduplicate(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        run_exact_duplicates(spark, sample_dir),
        EXACT_DUPLICATES,
        sample_dir,
        "documents",
    )
