from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areapulse.llm.mixing import (
    mix_sources,
    compute_tempered_weights,
    to_integer_shares,
)
from areapulse.llm.pfair import (
    earliest_deadline_first,
    min_backlogs,
    build_schedule,
    count_served_before,
)
from areapulse.llm.queries import run_source_mix
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import to_multiset, collect_row_counts


def make_source_documents(spark, counts, text="x"):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, text, None, source) for doc_id, source in enumerate(sources)]
    )


def sequential_schedule(shares, slot_count):
    return list(earliest_deadline_first(shares, range(slot_count), [0] * len(shares)))


def assert_fair(rows):
    """Assert one block per position, each within its window, and per-source lag below 1. Return blocks per source."""
    blocks = {
        (row.position, row.source, row.block, row.release, row.deadline)
        for row in rows
        if row.position is not None
    }
    weights = {row.source: row.weight for row in rows if row.weight}
    served = Counter()
    for slot, (position, source, block, release, deadline) in enumerate(sorted(blocks)):
        assert release <= position == slot < deadline and block == served[source]
        served[source] += 1
        assert all(
            abs(served[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
    return served


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_lag_stays_below_one_block_throughout_period(shares):
    served, period = [0] * len(shares), sum(shares)
    for slot, (source, _) in enumerate(sequential_schedule(shares, period), start=1):
        served[source] += 1
        assert all(
            abs(count * period - share * slot) < period
            for count, share in zip(served, shares, strict=True)
        )
    assert served == shares


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3) | st.integers(1, 40), min_size=1, max_size=9))
def test_reconstructs_scheduler_state_from_backlogs_at_any_slot(shares):
    served = [0] * len(shares)
    for slot, (source, _) in enumerate(
        sequential_schedule(shares, sum(shares) + 20), start=1
    ):
        served[source] += 1
        assert (
            count_served_before(shares, slot, min_backlogs(shares, range(slot)))
            == served
        )


def test_distributed_schedule_matches_sequential_when_windows_span_tasks(spark):
    for shares in ([1000, 500, 500, 1, 2, 3], [1, 977, 5, 313, 313, 2, 64]):
        slots = (
            build_schedule(spark, shares, 2500, slots_per_task=130)
            .orderBy("position")
            .collect()
        )
        assert slots == [
            (position, *slot)
            for position, slot in enumerate(sequential_schedule(shares, 2500))
        ]


def test_positive_weights_reduce_to_smallest_nonzero_integer_shares():
    assert to_integer_shares({"a": 0.5, "b": 0.3, "c": 0.2, "d": 0}) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    assert to_integer_shares({"a": 10**9, "b": 10**9 + 1, "c": 1}) == {
        "a": 10**9,
        "b": 10**9 + 1,
        "c": 1,
    }
    assert to_integer_shares({"a": 1, "b": 1e-30}) == {"a": 10**15, "b": 1}


def test_large_mix_keeps_all_rows_of_small_and_rare_sources(spark):
    small_sources = {"a": 10_007, "b": 10_007, "c": 211, None: 1}
    docs = make_source_documents(spark, {"hot": 40_028, **small_sources})
    weights_df = compute_tempered_weights(docs, block_rows=1)
    mixed_df = mix_sources(docs, weights_df, block_rows=1, slots_per_task=9000)
    assert assert_fair(mixed_df.collect()) == {
        "hot": dict(weights_df.collect())["hot"] + 1,
        **small_sources,
    }


def test_high_precision_weights_do_not_overflow(spark):
    docs = make_source_documents(spark, {"a": 12_000, "b": 12_000})
    assert (
        assert_fair(
            mix_sources(docs, {"a": 1 / 3, "b": 2**-0.5}, block_rows=1).collect()
        )["b"]
        == 12_000
    )


def test_mix_spans_multiple_periods_until_a_source_is_exhausted(spark):
    docs = make_source_documents(
        spark, {"hot": 700, "mid": 300, "rare": 61, "unwanted": 5}
    )
    weights = {"hot": 0.5, "mid": 0.3, "rare": 0.2, "absent": 0.4}
    mixed_df = mix_sources(docs, weights, block_rows=3)

    assert assert_fair(mixed_df.collect()) == {"hot": 55, "mid": 33, "rare": 21}
    assert mixed_df.count() == 1066 and collect_row_counts(
        mixed_df.filter("source = 'unwanted'"), "block", "position"
    ) == to_multiset(*[(None, None)] * 5)
    assert collect_row_counts(mixed_df) == collect_row_counts(
        mix_sources(docs.repartition(7), weights, block_rows=3)
    )


def test_tempering_downweights_only_large_sources(spark):
    docs = make_source_documents(
        spark,
        {"hot": 900, "a": 100, "b": 100, "c": 100, "tiny": 2, "tinier": 1, None: 1},
        "x" * 100,
    )
    weights = dict(compute_tempered_weights(docs, block_rows=1).collect())
    assert weights == {
        "hot": 300,
        "a": 100,
        "b": 100,
        "c": 100,
        "tiny": 2,
        "tinier": 1,
        None: 1,
    }


def test_downsamples_hot_source_and_keeps_all_rows_of_many_small_sources(spark):
    small_sources = {f"small{i}": 8 if i % 5 else 3 for i in range(2000)}
    docs = make_source_documents(spark, {"hot": 7200, **small_sources})
    rows = mix_sources(
        docs, compute_tempered_weights(docs), slots_per_task=1000
    ).collect()

    # Sizes include one extra byte, so the hot source gets 7200 * sqrt(9 / 7201) = 255 rows, rounded up to 64 blocks.
    selected_counts = Counter(row.source for row in rows if row.position is not None)
    assert (selected_counts.pop("hot"), selected_counts.total()) == (
        64 * 4,
        sum(small_sources.values()),
    )
    assert selected_counts == small_sources and len(assert_fair(rows)) == 2001


def test_equal_weight_sources_round_robin_until_one_is_exhausted(spark):
    docs = make_source_documents(
        spark, {"a": 50, "b": 7, None: 50, "c": 90, "unwanted": 2, "unlisted": 3}
    )
    weights = [("a", 2), ("b", 2), (None, 2), ("c", 5), ("unwanted", 0), ("absent", 2)]
    weights = spark.createDataFrame(weights, "source string, weight int")
    mixed_df = mix_sources(docs, weights, block_rows=1)

    assert assert_fair(mixed_df.collect())["b"] == 7 and mixed_df.count() == 202
    assert collect_row_counts(
        mixed_df.filter("source LIKE 'un%'"), "weight", "block", "position"
    ) == to_multiset(*[(None, None, None)] * 5)
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, weights.selectExpr("source", "weight / 2 AS weight"))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, "", None, "other"),
        (2, "x" * 10**6, None, "a"),
        (2, "x" * 10**6, None, "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "position", "_stream", "_rank", "_index"
    )
    mixed_df = mix_sources(docs, {"a": 1, None: 1}, block_rows=1)
    assert collect_row_counts(
        mixed_df.selectExpr("source <=> 'a'", "position", "_rank")
    ) == to_multiset(*((position % 2 == 0, position, "clash") for position in range(4)))


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mix_sources(docs, compute_tempered_weights(docs)).collect()
        == mix_sources(docs, {"a": 1}).collect()
        == []
    )


def test_query_produces_fair_schedule(spark, sample_dir):
    rows = run_source_mix(spark, sample_dir).collect()
    assert assert_fair(rows) and sum(row.selected for row in rows) > len(rows) / 2
