import random
from collections import Counter

from areapulse.llm.queries import run_balanced_shards
from areapulse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, collect_row_counts

SCHEMA = "doc_id long, family string, size long"


def shard_sizes(rows):
    size_by_shard = Counter()
    for row in rows:
        size_by_shard[row.shard] += row.size or 0
    return sorted(size_by_shard.values())


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_single_heap_matches_sequential_greedy_and_multiple_heaps_approximate_it(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, f"g{rng.randrange(900)}", int(rng.lognormvariate(5, 1)))
        for doc_id in range(2000)
    ]
    group_sizes, expected_sizes = Counter(), [0] * 7
    for _, family, size in rows:
        group_sizes[family] += size
    for size in sorted(group_sizes.values(), reverse=True):
        expected_sizes[expected_sizes.index(min(expected_sizes))] += size

    docs_df = spark.createDataFrame(rows, SCHEMA)
    assert shard_sizes(
        assign_shards(docs_df, 7, "family", groups_per_heap=500).collect()
    ) == sorted(expected_sizes)

    multi_heap_rows = assign_shards(docs_df, 7, "family", groups_per_heap=100).collect()
    assert shard_sizes(multi_heap_rows)[-1] <= 1.005 * max(expected_sizes)
    assert len({(row.family, row.shard) for row in multi_heap_rows}) == len(group_sizes)
    assert_contiguous_slots(multi_heap_rows)


def test_skewed_group_gets_its_own_shard(spark):
    rows = [
        (doc_id, "hot" if doc_id < 300 else f"g{doc_id}", 10) for doc_id in range(900)
    ]
    sharded_rows = assign_shards(
        spark.createDataFrame(rows, SCHEMA), 5, "family", groups_per_heap=400
    ).collect()
    assert shard_sizes(sharded_rows) == [1500, 1500, 1500, 1500, 3000]
    assert_contiguous_slots(sharded_rows)


def test_writes_shards_with_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    rows = [
        (1, None, 5),
        (None, None, 5),
        (2, "a", None),
        (3, "b", 2**40),
        (3, "b", 2**40),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "shard", "key", "_key", "_lane"
    )
    write_shards(assign_shards(docs_df, 4, "family"), str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written_df, "doc_id", "shard") == to_multiset(
        (3, 0), (3, 0), (1, 1), (None, 1), (2, 2)
    )
    assert set(collect_row_counts(written_df, "_key", "_lane")) == {("clash", "clash")}
    assert_contiguous_slots(written_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA), 3, "family").collect() == []


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    rows = run_balanced_shards(spark, sample_dir).collect()
    sizes = shard_sizes(rows)
    assert len(sizes) == 16 and sizes[-1] - sizes[0] <= max(row.size for row in rows)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    assert_contiguous_slots(rows)
