"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source is split into blocks, each block gets a release time and a deadline from its source's weight,
and a join with the earliest-deadline-first schedule assigns its position. The weights hold exactly,
regardless of how rare a source is or how long the mix is.

The schedule operates on *streams*. Given a weights table, the ``m`` sources with the same weight share a
round-robin stream of ``m`` times that weight: block ``j`` of source ``i`` is stream block ``j * m + i``, whose
window lies within that of the source's own block. Each source therefore meets its own release times and
deadlines, and integer weights that sum to ``n`` need fewer than ``sqrt(2 * n)`` streams.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from areapulse.llm.frames import (
    unique_column_names,
    materialise_lookup_table,
    with_row_number,
    num_partitions_for,
    create_broadcast_table,
)
from areapulse.llm.pfair import build_schedule
from areapulse.operators.joins import join_group_summary
from areapulse.sources.scratch import materialize

Weights = Mapping[str | None, float]

_ADDED_COLUMNS = ("weight", "block", "release", "deadline", "position")

# Matches the number of reliable significant digits in a floating-point weight.
_SHARE_RESOLUTION = 10**15


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_rows: int = 4,
    slots_per_task: int = 250_000,
) -> DataFrame:
    """Assign each row a position in a mix that keeps every ``source`` at its target weight throughout.

    Each source's rows are shuffled by ``doc_id`` and split into blocks of ``block_rows``; the last block
    may be partial. Adds the source's ``weight`` as a fraction of all blocks, the row's ``block`` within
    its source, that block's ``release`` and ``deadline``, and its ``position``, contiguous from 0. The
    mix ends as soon as any source is exhausted, and the remaining rows get a null position.
    ``slots_per_task`` affects performance only.

    ``weights`` is a mapping, or a table of any size with one row per ``source`` and its integer
    ``weight``. In a table, null is treated as a regular source. In a mapping, the None key covers all
    rows whose source is null or unlisted as a single source, and deadline ties are broken by
    mapping order.

    Rows without a positive weight get nulls in all five columns, and sources with no rows are excluded
    from the weights. Duplicate rows count separately. Existing columns with these five names are overwritten.
    """
    temp_cols = unique_column_names(
        docs, "source", "stream", "share", "members", "member", "rank", "turn"
    )
    (
        source_col,
        stream_col,
        share_col,
        member_count_col,
        member_col,
        rank_col,
        stream_block_col,
    ) = temp_cols
    if isinstance(weights, DataFrame):
        source_key = F.col("source")
        build_streams = _build_streams_by_weight
    else:
        named_sources = [name for name in weights if name is not None]
        source_key = F.when(F.col("source").isin(named_sources), F.col("source"))
        build_streams = _build_streams_by_source
    docs = docs.drop(*_ADDED_COLUMNS).withColumn(source_col, source_key)
    block_count = F.expr(f"(count(*) + {block_rows - 1}) div {block_rows}").alias(
        "blocks"
    )
    sources, shares, supply = build_streams(
        docs.groupBy(F.col(source_col).alias("source")).agg(block_count), weights
    )
    positions = _schedule_positions(docs.sparkSession, shares, supply, slots_per_task)
    period = sum(shares)

    sources = sources.toDF(
        source_col, stream_col, share_col, member_count_col, member_col
    )
    rows = join_group_summary(
        with_row_number(docs, source_col, ["doc_id"], rank_col),
        sources,
        [source_col],
        "left",
    )
    rows = rows.withColumns(
        {
            "weight": F.col(share_col) / max(period, 1),
            "block": F.expr(f"{rank_col} div {block_rows}"),
        }
    )

    # Use decimal arithmetic because the products may overflow a long.
    scaled_block = f"cast(block AS decimal(19)) * {period}BD"
    release = f"({scaled_block}) div {share_col}"
    deadline = f"({scaled_block} + {period} + {share_col} - 1) div {share_col}"
    rows = rows.withColumns({"release": F.expr(release), "deadline": F.expr(deadline)})
    rows = rows.withColumn(
        stream_block_col,
        F.coalesce(
            F.col("block") * F.col(member_count_col) + F.col(member_col), F.col("block")
        ),
    )
    rows = join_group_summary(
        rows,
        positions.withColumnsRenamed({"source": stream_col, "block": stream_block_col}),
        [stream_col, stream_block_col],
        "left",
    )

    # Null out the block numbers of unweighted sources only after the join, to avoid a skewed join key.
    return rows.withColumn(
        "block", F.when(F.col(share_col).isNotNull(), F.col("block"))
    ).drop(*temp_cols)


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = 4, size: str | None = None
) -> DataFrame:
    """Return a ``weight`` (the number of blocks to take) per ``source``, downsampling large sources.

    A source no larger than the median source is used in full. Above that, a source with ``k`` times the
    median's bytes counts as ``k ** exponent`` times the median. Rows with a null source count as one source.
    Byte counts come from ``text``, unless ``size`` names a column that holds them; null counts as 0.
    """
    text_bytes = F.coalesce(F.sum(size or F.octet_length("text")), F.lit(0)) + 1
    source_sizes = materialize(
        docs.groupBy("source").agg(
            F.count("*").alias("rows"), text_bytes.alias("bytes")
        )
    )
    median_bytes = F.lit(source_sizes.agg(F.median("bytes")).first()[0])
    target_rows = F.bround(
        F.col("rows")
        * F.least(F.lit(1.0), median_bytes / F.col("bytes")) ** (1 - exponent)
    )
    return source_sizes.select(
        "source", F.greatest(F.lit(1), F.ceil(target_rows / block_rows)).alias("weight")
    )


def to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """The smallest whole numbers in the proportions of the positive weights, to 15 digits. None of them is 0."""
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    if not exact_weights:
        return {}
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    scale /= Fraction(
        math.gcd(*(int(weight * scale) for weight in exact_weights.values()))
    )
    scale = min(scale, _SHARE_RESOLUTION / sum(exact_weights.values()))
    return {
        source: math.ceil(weight * scale) for source, weight in exact_weights.items()
    }


def _build_streams_by_source(
    supply: DataFrame, weights: Weights
) -> tuple[DataFrame, list[int], list[int]]:
    """Like ``_build_streams_by_weight``, but assign each source in the mapping its own stream."""
    block_counts = dict(supply.collect())
    shares = to_integer_shares(
        {source: weight for source, weight in weights.items() if source in block_counts}
    )
    stream_rows = [
        (source, stream_id, shares[source], 1, 0)
        for stream_id, source in enumerate(shares)
    ]
    schema = "source string, stream long, share long, members long, member long"
    return (
        create_broadcast_table(supply.sparkSession, stream_rows, schema),
        list(shares.values()),
        [block_counts[name] for name in shares],
    )


def _build_streams_by_weight(
    supply: DataFrame, weights: DataFrame
) -> tuple[DataFrame, list[int], list[int]]:
    """Return a source-to-stream lookup table, each stream's share, and each stream's available block count.

    A stream ends when its round-robin order first reaches an exhausted source.
    """
    if not isinstance(weights.schema["weight"].dataType, IntegralType):
        raise ValueError("the weights in a table must be whole numbers")
    shares = weights.filter("weight > 0").select(
        "source", F.col("weight").cast("long").alias("share")
    )
    sources = materialize(join_group_summary(supply, shares, ["source"]))
    sources = materialize(with_row_number(sources, "share", ["source"], "member"))
    streams = sources.groupBy("share").agg(
        F.count("*"), F.min(F.struct("blocks", "member"))
    )
    streams = sorted(streams.collect(), reverse=True)

    stream_rows = [
        (stream_id, share, member_count)
        for stream_id, (share, member_count, _) in enumerate(streams)
    ]
    sources = sources.join(
        create_broadcast_table(
            supply.sparkSession, stream_rows, "stream long, share long, members long"
        ),
        "share",
    )
    return (
        materialise_lookup_table(
            sources.select("source", "stream", "share", "members", "member")
        ),
        [share * member_count for share, member_count, _ in streams],
        [
            first_exhausted.blocks * member_count + first_exhausted.member
            for _, member_count, first_exhausted in streams
        ],
    )


def _schedule_positions(
    spark: SparkSession, shares: list[int], supply: list[int], slots_per_task: int
) -> DataFrame:
    """Return the schedule, truncated at the first slot that exceeds a stream's available blocks (``supply``)."""
    period = sum(shares)
    exhaustion_deadlines = (
        num_partitions_for((block_count + 1) * period, share)
        for block_count, share in zip(supply, shares, strict=True)
    )
    slot_count = min([sum(supply), *exhaustion_deadlines])
    slots = materialize(build_schedule(spark, shares, slot_count, slots_per_task))
    unfilled_slots = slots.join(
        create_broadcast_table(spark, enumerate(supply), "source long, block long"),
        ["source", "block"],
    )
    end_position = unfilled_slots.agg(
        F.coalesce(F.min("position"), F.lit(slot_count))
    ).first()[0]
    return slots.filter(F.col("position") < end_position)
