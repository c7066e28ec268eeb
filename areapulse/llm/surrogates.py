"""Pseudonymise personal data (PII) and secrets with realistic surrogate values.

Each distinct entity in the corpus gets one surrogate, derived from a secret key. All mentions of an
entity use that surrogate in their original format, which preserves coreference within and across
documents. A corpus-wide collision check ensures that surrogates are unique and never equal a
detected value. Only documents with mentions are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from areapulse.llm.entities import find_mentions_batch
from areapulse.llm.frames import unique_column_names
from areapulse.llm.stand_ins import generate_surrogate, match_mention_format
from areapulse.llm.tasks import prepare_workers
from areapulse.operators.joins import join_group_summary
from areapulse.operators.layout import union_by_name
from areapulse.sources.scratch import materialize

_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_REWRITE_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", _SPANS_TYPE)])


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` and add the surrogates' ``spans`` (start, end, kind; in code points).

    Covers names, e-mail and IP addresses, phone, card, bank account and social security numbers,
    passwords and access keys. The result is deterministic for a given key and corpus.

    Text without mentions, including null or empty text, is unchanged and has no spans. All rows are
    preserved, and duplicates are rewritten identically. An existing ``spans`` column is overwritten.
    """
    if not key:
        raise ValueError("the key must not be empty")
    prepare_workers(docs.sparkSession)
    docs = docs.drop("spans")
    mentions_col, row_id_col, edits_col = unique_column_names(
        docs, "mentions", "row", "edits"
    )
    scanned = docs.withColumn(mentions_col, _detect_mentions(F.col("text")))
    affected = materialize(
        scanned.where(F.size(mentions_col) > 0).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    mentions = affected.select(row_id_col, F.inline(mentions_col))
    mentions = join_group_summary(
        mentions, assign_surrogates(mentions, key), ["kind", "value"]
    )
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "surrogate"))
    )
    rewritten = affected.join(
        mentions.groupBy(row_id_col).agg(sorted_edits.alias(edits_col)), row_id_col
    )
    rewritten = rewritten.withColumn(
        edits_col, _rewrite_text(F.col("text"), F.col(edits_col))
    )
    rewritten = rewritten.withColumns(
        {name: F.col(edits_col)[name] for name in ("text", "spans")}
    ).drop(row_id_col, edits_col)

    # Rerunning detection is cheaper than materialising or shuffling the many unchanged documents.
    unchanged = scanned.where(F.size(mentions_col) == 0).withColumn(
        "spans", F.array().cast(from_arrow_type(_SPANS_TYPE))
    )
    return unchanged.unionByName(rewritten).drop(mentions_col)


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that differs from every detected value.

    Each iteration generates candidates for the unassigned entities. An unused candidate goes to the
    entity that sorts first by attempt, kind and value, and each entity keeps the earliest one it gets.
    """
    entities = materialize(mentions.select("kind", "value").distinct())
    unassigned, attempts = entities, range(2)
    assigned = [entities.withColumn("surrogate", F.col("value")).limit(0)]
    while not unassigned.isEmpty():
        reserved = union_by_name(
            [
                entities.select(F.col("value").alias("surrogate")),
                union_by_name(assigned).select("surrogate"),
            ]
        )
        schema = "kind string, value string, attempt long, surrogate string"
        candidates = unassigned.mapInArrow(
            partial(_generate_surrogate_candidates, key, attempts), schema
        ).join(reserved, "surrogate", "left_anti")
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "kind", "value")).alias("claim")
        )
        first_surrogate = F.min_by("surrogate", "claim.attempt").alias("surrogate")
        assigned.append(
            materialize(
                deduplicated.groupBy("claim.kind", "claim.value").agg(first_surrogate)
            )
        )
        unassigned = materialize(
            unassigned.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        attempts = range(attempts.stop, attempts.stop + 4 * min(len(attempts), 8))
    return union_by_name(assigned)


def _generate_surrogate_candidates(
    key: bytes, attempts: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for attempt in attempts:
            candidates = [
                generate_surrogate(key, **entity, attempt=attempt)
                for entity in batch.to_pylist()
            ]
            with_attempt = batch.append_column(
                "attempt", pa.repeat(attempt, len(batch))
            )
            yield with_attempt.append_column(
                "surrogate", pa.array(candidates, pa.string())
            )


def _detect_mentions(text: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(find_mentions_batch(texts), _MENTIONS_TYPE)

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and evaluate it twice.
    return detect.asNondeterministic()(text)


def _rewrite_text(text: Column, edits: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array, edits_per_text: pa.Array) -> pa.Array:
        return pa.array(
            map(_apply_edits, texts.to_pylist(), edits_per_text.to_pylist()),
            _REWRITE_RESULT_TYPE,
        )

    return rewrite(text, edits)


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for edit in edits:
        unchanged = text[input_offset : edit["start"]]
        surrogate = match_mention_format(
            text[edit["start"] : edit["end"]], edit["kind"], edit["surrogate"]
        )
        parts += unchanged, surrogate
        input_offset = edit["end"]
        output_offset = output_offset + len(unchanged) + len(surrogate)
        spans.append((output_offset - len(surrogate), output_offset, edit["kind"]))
    return "".join([*parts, text[input_offset:]]), spans
