"""First pass of the Jaccard join: flag the documents that could have a near duplicate.

Every document adds its segment signatures to a corpus-wide index. A probe unit allocated to a segment
whose signature is unique in the corpus has zero cost and returns no candidates. A document with enough
unique signatures to cover its probe budget therefore has no match, which rules out most documents.

An index entry takes 8 bytes: 48 signature bits and a 16-bit owner ID that is local to a *chunk* of
documents. Entries are shuffled as packed arrays, first by signature bucket and then back by chunk.
Signatures are deduplicated within each chunk, so hot signatures do not cause skew. A signature
collision can only produce a false positive, which keeps a document in the join.

A task retried after executor loss may receive its rows in a different order. This is also safe:
a document's bucket is independent of its chunk, and chunk IDs are derived from content, so counts
may be lost but are never attributed to the wrong document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from areapulse.llm.frames import num_partitions_for
from areapulse.llm.pigeonhole import Threshold, fine_grained_signatures
from areapulse.llm.shingles import hashed_shingles
from areapulse.llm.tasks import iter_chunks, run_starts, mix64

_TEXT_BYTES_PER_BUCKET = 8 << 20

# Sentinel owner ID for a signature shared by several documents in a chunk. Other owner IDs are 2 * row + band_idx.
_MULTIPLE_OWNERS = np.uint64(0xFFFF)

# A row holds either packed entries or one document's metadata, which is passed through to be matched with its counts.
_METADATA_FIELDS = [
    ("row", pa.int64()),
    ("doc_id", pa.int64()),
    ("digest", pa.binary()),
    ("n_shingles", pa.int64()),
]
_MESSAGE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("chunk", pa.int64()),
        ("entries", pa.binary()),
        *_METADATA_FIELDS,
    ]
)


def flag_duplicate_candidates(
    docs: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Map each (``doc_id``, ``digest``, ``text``) row to ``doc_id``, ``digest``, ``n_shingles`` and ``may_link``."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        num_partitions_for(text_bytes, _TEXT_BYTES_PER_BUCKET),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    bucket = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(buckets))
    docs = docs.withColumns({"bucket": bucket, "task": F.spark_partition_id()})
    entries = docs.mapInArrow(
        partial(_emit_signatures, width, threshold, buckets), message_schema
    )
    unique_by_chunk = (
        entries.groupBy("bucket")
        .applyInArrow(_filter_unique_signatures, message_schema)
        .groupBy("chunk")
    )
    output_schema = "doc_id long, digest binary, n_shingles long, may_link boolean"
    return unique_by_chunk.applyInArrow(
        lambda messages: _flag_by_unique_signatures(messages, threshold), output_schema
    )


def _build_message_table(**columns: pa.Array | np.ndarray | list) -> pa.Table:
    num_rows = len(columns["chunk"])
    return pa.table(
        {
            field.name: columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _MESSAGE_SCHEMA
        },
        _MESSAGE_SCHEMA,
    )


def _emit_signatures(
    width: int, threshold: Threshold, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_idx, chunk in enumerate(iter_chunks(batches, "text")):
        sets, rows = hashed_shingles(chunk["text"], width), np.arange(len(chunk))

        seed = chunk["task"][0].as_py() << 32 | chunk_idx
        chunk_id = (
            xxhash.xxh3_64_intdigest(b"".join(chunk["digest"].to_pylist()), seed) >> 1
        )
        metadata = {
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "n_shingles": [len(tokens) for tokens in sets],
        }
        yield from _build_message_table(
            bucket=chunk["bucket"],
            chunk=np.full_like(rows, chunk_id),
            row=rows,
            **metadata
        ).to_batches()

        if any(metadata["n_shingles"]):
            entries = _distinct_entries(sets, threshold)
            bucket = ((entries >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
            starts = run_starts(bucket)
            packed = [part.tobytes() for part in np.split(entries, starts[1:])]
            yield from _build_message_table(
                bucket=bucket[starts],
                chunk=np.full_like(starts, chunk_id),
                entries=packed,
            ).to_batches()


def _distinct_entries(sets: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    signatures = {
        2 * row + band_idx: fine_grained_signatures(tokens, band, threshold)
        for row, tokens in enumerate(sets)
        for band_idx, band in enumerate(threshold.bands(len(tokens)))
    }
    owner_ids = np.repeat(
        np.array(list(signatures), np.uint64),
        [len(sigs) for sigs in signatures.values()],
    )
    entries = np.sort(
        mix64(np.concatenate(list(signatures.values()))) & ~_MULTIPLE_OWNERS | owner_ids
    )
    starts = run_starts(entries | _MULTIPLE_OWNERS)
    return entries[starts] | _MULTIPLE_OWNERS * (
        np.diff(starts, append=len(entries)) > 1
    )


def _filter_unique_signatures(messages: pa.Table) -> pa.Table:
    """Reduce each chunk's entries to the 16-bit owner IDs of signatures that occur in no other chunk."""
    metadata = messages.filter(messages["entries"].is_null())
    packed = messages.filter(messages["entries"].is_valid())
    if not len(packed):
        return metadata
    parts = [np.frombuffer(part, np.uint64) for part in packed["entries"].to_pylist()]
    signatures = np.concatenate(parts) | _MULTIPLE_OWNERS
    order = np.argsort(signatures, kind="stable")
    duplicate_indices = np.flatnonzero(np.diff(signatures[order]) == 0)
    is_unique = np.ones(len(order), bool)
    is_unique[order[duplicate_indices]] = is_unique[order[duplicate_indices + 1]] = (
        False
    )

    masks = np.split(is_unique, np.cumsum([len(part) for part in parts])[:-1])
    owner_ids = [
        part[mask].astype(np.uint16).tobytes()
        for part, mask in zip(parts, masks, strict=True)
    ]
    return pa.concat_tables(
        [
            metadata.cast(_MESSAGE_SCHEMA),
            _build_message_table(chunk=packed["chunk"], entries=owner_ids),
        ]
    )


def _flag_by_unique_signatures(messages: pa.Table, threshold: Threshold) -> pa.Table:
    metadata = messages.filter(messages["entries"].is_null())
    owner_ids = np.frombuffer(
        b"".join(messages["entries"].drop_null().to_pylist()), np.uint16
    )
    unique_counts = np.bincount(owner_ids, minlength=int(_MULTIPLE_OWNERS))

    def is_candidate(row: int, size: int) -> bool:
        bands = enumerate(threshold.bands(size))
        return any(
            unique_counts[2 * row + band_idx] < threshold.units_in_band(size, band)
            for band_idx, band in bands
        )

    may_link = map(
        is_candidate, metadata["row"].to_pylist(), metadata["n_shingles"].to_pylist()
    )
    return metadata.select(["doc_id", "digest", "n_shingles"]).append_column(
        "may_link", pa.array(may_link, pa.bool_())
    )
