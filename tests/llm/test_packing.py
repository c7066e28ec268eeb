import os
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from areapulse.llm.packing import (
    assemble_sequences,
    best_fit,
    improve_by_swaps,
    pack_chunks,
)
from areapulse.llm.queries import TOKENIZER_FILE, read_table, run_sequence_packing
from areapulse.llm.tokens import CachingEncoder, tokenize_and_chunk
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import to_multiset, collect_row_counts


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def packed_sequence_lengths(packed_df, capacity):
    seq_lengths = defaultdict(int)
    for row in (
        packed_df.select("sequence_id", "offset", "length").orderBy("offset").collect()
    ):
        assert row.offset == seq_lengths[row.sequence_id] <= capacity - row.length
        seq_lengths[row.sequence_id] += row.length
    return list(seq_lengths.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    symbols = [
        *map(chr, range(256)),
        *"   ..,'sΣς\u0301İ\u2003한😀",
        "'ll",
        "<|endoftext|>",
        *"thenou" * 30,
        *" " * 60,
    ]
    encoder = CachingEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"), most_words=2000
    )
    for _ in range(4):
        texts = ["".join(rng.choices(symbols, k=rng.randrange(80))) for _ in range(600)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@pytest.mark.parametrize(
    ("lengths", "capacity", "fewest"),
    [([5, 4, 3, 3, 3, 2], 10, 2), ([3, 3, 2, 2, 2, 2] * 9, 7, 18)],
)
def test_swaps_use_fewer_bins_than_best_fit(lengths, capacity, fewest):
    lengths = np.sort(lengths)[::-1]
    initial_bins = best_fit(lengths, capacity)
    assert (
        len(set(initial_bins))
        > len(set(improve_by_swaps(lengths, initial_bins, capacity)))
        == fewest
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_swap_search_stops_only_at_lower_bound_or_local_optimum(lengths):
    bins = improve_by_swaps(np.array(lengths), np.arange(len(lengths)), 30)
    contents = [
        [
            length
            for length, assigned_bin in zip(lengths, bins, strict=True)
            if assigned_bin == bin_id
        ]
        for bin_id in set(bins)
    ]
    assert max(map(sum, contents)) <= 30
    for target, source in (
        permutations(contents, 2) if 30 * (len(contents) - 1) >= sum(lengths) else ()
    ):
        for delta in (
            added - sum(removed)
            for added in source
            for size in range(3)
            for removed in combinations(target, size)
        ):
            assert (
                not max(sum(target), sum(source))
                < max(sum(target) + delta, sum(source) - delta)
                <= 30
            )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, "so very long " * 20_000),
        (None, "no id"),
    ]
    rows += [
        (6, "twice"),
        (6, "twice"),
        *((10 + count, "b " * (count % 50)) for count in range(300)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "length")
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(docs, tokenizer_path(), 1, 64),
        "offset",
        "_row",
        "lane",
        "count",
    )
    packed_df = pack_chunks(chunks_df, 64, pieces_per_lane=400)

    expected = list(expected_pieces(rows, 64))
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == to_multiset(*expected)
    assert (
        len(seq_lengths := packed_sequence_lengths(packed_df, 64))
        <= sum(seq_lengths) / 64 + 8
    )

    unpacked = [
        (doc_id, ids.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    assert to_multiset(*unpacked) == to_multiset(
        *((doc_id, ids) for doc_id, *_, ids in expected)
    )


@pytest.mark.parametrize("pieces_per_lane", [300, 40])
def test_repacks_underfilled_sequences_across_partitions(spark, pieces_per_lane):
    rows = [(doc_id, 0, 1 + doc_id % 7) for doc_id in range(3000)]
    packed_df = pack_chunks(
        spark.createDataFrame(rows, "doc_id long, piece int, length long"),
        512,
        pieces_per_lane,
    )
    assert collect_row_counts(packed_df, "doc_id", "piece", "length") == to_multiset(
        *rows
    )
    assert len(seq_lengths := packed_sequence_lengths(packed_df, 512)) == -(
        -sum(seq_lengths) // 512
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, []), tokenizer_path(), 1, 64), 64
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="1 to 64 tokens"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"),
            64,
        )


def test_query_matches_tokenizer_and_packing_is_near_optimal(spark, sample_dir):
    packed_df = run_sequence_packing(spark, sample_dir)
    expected = expected_pieces(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect(),
        4096,
    )
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == to_multiset(
        *((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    )
    assert (
        len(seq_lengths := packed_sequence_lengths(packed_df, 4096))
        <= 1.001 * sum(seq_lengths) / 4096 + 1
    )
