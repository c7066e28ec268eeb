import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from areapulse.llm import jaccard_join, segment_census
from areapulse.llm.frames import sha256
from areapulse.llm.jaccard_join import find_near_duplicate_groups
from areapulse.llm.pigeonhole import (
    Threshold,
    generate_candidates,
    fine_grained_signatures,
)
from areapulse.llm.queries import run_near_duplicates
from areapulse.llm.queries_sql import NEAR_DUPLICATES
from areapulse.llm.shingles import hashed_shingles, numbered_shingles
from tests.llm.corpora import (
    assert_equals_sql,
    documents,
    expected_components,
    with_conflicting_columns,
    random_words,
)
from tests.support import to_multiset, collect_row_counts


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(sets, percent=75):
    pairs = combinations(enumerate(sets), 2)
    return {
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    }


def make_near_duplicate_texts(seed):
    """Generate edited and truncated texts of varying length, a large loose cluster, a chain and a shared prefix."""
    rng, texts = random.Random(seed), []
    for length, num_variants in [
        *((length, 4) for length in (5, 7, 8, 11, 12, 20, 36, 70, 133, 270, 900)),
        (90, 120),
    ]:
        for _ in range(num_variants):
            variant = random_words(length, length)[
                : length - rng.choice([0, 0, 1, length // 5])
            ]
            for _ in range(rng.randrange(1 + length // 20)):
                variant[rng.randrange(len(variant))] = f"edit{rng.random()}"
            texts.append(variant)
    texts += [
        random_words(400, "chain")[start : start + 60] for start in range(0, 300, 8)
    ]
    texts += [
        random_words(60, "passage") + random_words(suffix_len, f"own{suffix_len}")
        for suffix_len in range(1, 40)
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_shingle_overlaps_match_reference_implementation():
    texts = [
        "",
        " \t",
        "A b",
        "a\x0bB ",
        "É é\u00a0x\x1c y",
        "a b c d e",
        "x x x x x x x",
        "\na b c d e f a b c d e\r",
    ]
    for sets in (
        hashed_shingles(pa.array(texts), 5),
        numbered_shingles(pa.array(texts), 5),
    ):
        overlaps = [
            [len(np.intersect1d(left, right)) for left in sets] for right in sets
        ]
        assert overlaps == [
            [len(shingles(left) & shingles(right)) for left in texts] for right in texts
        ]


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_candidate_filter_has_no_false_negatives_and_prunes_most_pairs(percent):
    rng = random.Random(percent)
    sets = [
        {
            200 * size + token
            for token in range(size)
            if token == 0 or rng.random() < 0.87
        }
        for size in (*range(1, 20), 36, 72, 150)
        for _ in range(12)
    ]
    candidates = generate_candidates(
        [np.array(sorted(tokens)) for tokens in sets], Threshold.of(percent / 100)
    )
    pairs = {
        (min(probe, candidate), max(probe, candidate))
        for probe, matches in candidates
        for candidate in matches
    }
    assert similar_pairs(sets, percent) <= pairs
    assert len(pairs) < len(sets) ** 2 / 10


def test_sets_skewed_to_one_segment_share_empty_segment_signatures():
    left = np.arange(100, 112, dtype=np.uint64)
    right = np.arange(101, 113, dtype=np.uint64)
    assert set(fine_grained_signatures(left, 4, Threshold(3, 4))) & set(
        fine_grained_signatures(right, 4, Threshold(3, 4))
    )


def test_prefilter_excludes_unrelated_texts(spark):
    texts = [
        random_words(60, "passage") + random_words(100 + 3 * i, i) for i in range(100)
    ] + [random_words(80, "twin")] * 2
    docs = documents(spark, enumerate(map(" ".join, texts))).select(
        "doc_id", "text", sha256(F.col("text")).alias("digest")
    )
    flagged_df = segment_census.flag_duplicate_candidates(docs, 5, Threshold(3, 4))
    assert collect_row_counts(flagged_df.filter("may_link"), "doc_id") == to_multiset(
        (100,), (101,)
    )


def test_prefilter_preserves_rows_and_candidates_when_task_retry_reorders_input():
    texts = [" ".join(random_words(80, min(doc_id, 38))) for doc_id in range(40)]
    rows = [
        {
            "doc_id": doc_id,
            "digest": text[:32].encode(),
            "text": text,
            "bucket": doc_id % 4,
            "task": 0,
        }
        for doc_id, text in enumerate(texts)
    ]
    attempts = [
        pa.Table.from_batches(
            segment_census._emit_signatures(
                5, Threshold(3, 4), 4, [pa.RecordBatch.from_pylist(attempt_rows)]
            )
        )
        for attempt_rows in (rows, rows[::-1])
    ]
    buckets = [
        attempts[bucket == 3].filter(pc.field("bucket") == bucket)
        for bucket in range(4)
    ]
    messages = pa.concat_tables(map(segment_census._filter_unique_signatures, buckets))
    chunks = [
        messages.filter(pc.field("chunk") == chunk_id)
        for chunk_id in messages["chunk"].unique()
    ]
    flagged = pa.concat_tables(
        segment_census._flag_by_unique_signatures(chunk, Threshold(3, 4))
        for chunk in chunks
    )

    assert sorted(flagged["doc_id"].to_pylist()) == list(range(40))
    assert {38, 39} <= set(flagged.filter(flagged["may_link"])["doc_id"].to_pylist())


@pytest.mark.parametrize(
    ("block_shingles", "percent", "width"),
    [(250_000, 75, 5), (1500, 75, 5), (3000, 85, 2)],
)
def test_components_match_brute_force(spark, block_shingles, percent, width):
    texts = make_near_duplicate_texts(block_shingles)
    sets = [shingles(text, width) for text in texts]
    components = expected_components(range(len(sets)), similar_pairs(sets, percent))

    result_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), percent / 100, width, False, block_shingles
    )
    expected = [
        (doc_id, len(sets[doc_id]), component, doc_id == component)
        for doc_id, component in components.items()
    ]
    assert collect_row_counts(result_df.drop("text_sha256")) == to_multiset(*expected)


def test_link_counts_match_brute_force(spark):
    texts = [*make_near_duplicate_texts(1), *make_near_duplicate_texts(1)[:40], "", ""]
    pairs = similar_pairs(list(map(shingles, texts)))
    components = expected_components(range(len(texts)), pairs)
    degrees = Counter(node for pair in pairs for node in pair)

    result_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), count_links=True, block_shingles=3000
    )
    expected = [
        (doc_id, component, degrees[doc_id]) for doc_id, component in components.items()
    ]
    assert collect_row_counts(
        result_df, "doc_id", "component_id", "n_links"
    ) == to_multiset(*expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(700_000, "long"))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS "),
        (6, "two\tWORDS "),
    ]
    rows += [
        (None, "two words"),
        (7, "a b c d e f g"),
        (8, "a b c d e f g h"),
        (9, long_text),
        (10, long_text + " end"),
    ]

    result_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "digest", "component_id")
    )
    assert collect_row_counts(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(
        *((doc_id, 0, doc_id) for doc_id in (1, 2, 3, 4)),
        *((doc_id, 1, 5) for doc_id in (5, 6, 6, None)),
        *[(7, 3, 7), (8, 4, 7), (9, 699_996, 9), (10, 699_997, 9)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        run_near_duplicates(spark, sample_dir), NEAR_DUPLICATES, sample_dir, "documents"
    )


def join_row_counts(plan):
    """Return the output row count of each join in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return join_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return join_row_counts(plan.plan())
    counts = (
        [plan.metrics().apply("numOutputRows").value()]
        if "Join" in plan.nodeName()
        else []
    )
    return counts + [
        count
        for i in range(plan.children().size())
        for count in join_row_counts(plan.children().apply(i))
    ]


@pytest.mark.parametrize("exhaustive", [False, True])
def test_build_tiles_avoids_join_explosion_for_group_spanning_blocks(spark, exhaustive):
    component = F.sign("node").cast("long") if exhaustive else F.col("node")
    nodes_df = spark.range(300).toDF("node")
    texts_df = nodes_df.withColumns({"copies": F.lit(1), "text": F.lit("")})
    signatures = F.lit(list(range(40))).cast("array<long>")
    probes_df = nodes_df.withColumns(
        {
            "component": component,
            "signatures": signatures,
            "block": F.expr("node div 100"),
        }
    )

    tile_counts_df = jaccard_join._build_tiles(texts_df, probes_df, exhaustive).count()
    assert collect_row_counts(tile_counts_df) == to_multiset(
        (0, 0, 100), (1, 1, 100), (2, 2, 100), (0, 1, 101), (0, 2, 101)
    )
    assert (
        max(join_row_counts(tile_counts_df._jdf.queryExecution().executedPlan())) == 300
    )
