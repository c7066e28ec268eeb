"""Exact near-duplicate grouping of texts, using a Jaccard similarity join on word shingles with the partition filter.

1. Count all segment signatures to prune documents that cannot have a match.
2. Deduplicate the remaining texts. Each allocates its probe units to its shortest inverted lists.
3. Sort texts so that those sharing lists are adjacent, then split them into blocks. A text is routed to a
   *tile* (a pair of blocks) only if one of its selected lists also occurs in the other block.
4. Within each tile, index segment subsets and their one-deletion neighbourhoods, allocate units by cost,
   verify the candidates against the actual words, and return a spanning forest of the links.

Steps 3 and 4 run twice. In the first pass, a list that spans blocks is only compared with its first
member, which connects most of a large near-duplicate group at linear cost. The second pass covers
every list, but only between texts that are not yet connected. Candidate pairs are never materialised as rows.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from areapulse.llm.frames import (
    materialise_lookup_table,
    sha256,
    create_broadcast_table,
    text_or_empty,
)
from areapulse.llm.links import merge_components, union_groups
from areapulse.llm.pigeonhole import (
    Threshold,
    JaccardVerifier,
    generate_candidates,
    fine_grained_signatures,
)
from areapulse.llm.segment_census import flag_duplicate_candidates
from areapulse.llm.shingles import hashed_shingles, numbered_shingles
from areapulse.llm.tasks import iter_chunks, prepare_workers
from areapulse.operators.joins import join_group_summary
from areapulse.sources.scratch import materialize

_BAND_SIGNATURES_TYPE = pa.struct(
    [("band", pa.int64()), ("spare", pa.int64()), ("signatures", pa.list_(pa.int64()))]
)
_ROUTE_SCHEMA = "node long, component long, block long, partners array<long>"

# Fixed overhead added to each text's shingle count, so that a block cannot hold too many tiny texts.
_WEIGHT_PER_TEXT = 50


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = False,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether that is the row's own id) and ``text_sha256``. ``count_links`` adds
    ``n_links``, the number of other rows linked directly; this requires verifying even already connected pairs.
    ``block_shingles`` affects performance only.

    Texts that are null or contain no words have no shingles and are never linked. Duplicate rows link to
    each other and get identical results. A row with a null id is kept only if every id in its group is
    null. Other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    min_similarity = Threshold.of(threshold)
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    rows = rows.withColumn("digest", sha256(F.col("text")))
    flagged_docs = materialize(flag_duplicate_candidates(rows, width, min_similarity))

    agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    candidates = (
        flagged_docs.filter("may_link").groupBy("digest", "n_shingles").agg(*agg_exprs)
    )
    representatives = join_group_summary(
        rows.withColumnRenamed("doc_id", "first_id"),
        materialise_lookup_table(candidates),
        ["digest", "first_id"],
    )
    texts = _with_signatures(representatives.distinct(), width, min_similarity)
    probes = materialize(
        _select_probe_lists(texts).withColumn("component", F.col("node"))
    )
    nodes = texts.select(
        "digest", "first_id", "copies", "node", F.col("node").alias("component")
    )

    def find_links(probes: DataFrame, exhaustive: bool) -> DataFrame:
        return _build_tiles(
            texts, _assign_blocks(probes, block_shingles), exhaustive
        ).applyInArrow(
            lambda tile: _join_tile(tile, width, min_similarity, count_links),
            "a long, b long, links long",
        )

    if count_links:
        links = materialize(find_links(probes, exhaustive=True))
        nodes = nodes.join(
            links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
    else:
        nodes = materialize(
            merge_components(nodes, find_links(probes, exhaustive=False))
        )
        links = find_links(
            _filter_unresolved_probes(probes.drop("component"), nodes), exhaustive=True
        )
    nodes = materialize(merge_components(nodes, links))

    min_ids = nodes.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    component_id = F.coalesce("smallest_id", "doc_id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return join_group_summary(
        flagged_docs,
        join_group_summary(nodes, min_ids, ["component"]),
        ["digest"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def _with_signatures(texts: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Add a ``node`` id and, for each band of the text, its signatures and how many can be skipped (``spare``)."""

    def iter_band_signatures(tokens: np.ndarray) -> Iterator[tuple]:
        for band in threshold.bands(len(tokens)):
            signatures = fine_grained_signatures(tokens, band, threshold).view(np.int64)
            yield band, len(signatures) - threshold.units_in_band(
                len(tokens), band
            ), signatures

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            band_signatures = [
                list(iter_band_signatures(tokens))
                for tokens in hashed_shingles(chunk["text"], width)
            ]
            yield chunk.append_column(
                "visits", pa.array(band_signatures, pa.list_(_BAND_SIGNATURES_TYPE))
            )

    schema = f"{texts.schema.toDDL()}, visits array<struct<band long, spare long, signatures array<long>>>"
    return materialize(
        texts.mapInArrow(add_signatures, schema).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _select_probe_lists(texts: DataFrame) -> DataFrame:
    """Return each node's sort keys and the ``signatures`` of the shared inverted lists that it must probe.

    All nodes rank the lists in the same order, by length and then signature. This guarantees that two
    similar nodes both select a common list, rather than merely appearing in one that the other selected.
    """
    bands = texts.select("node", "n_shingles", F.inline("visits"))
    postings = bands.withColumn("signature", F.explode("signatures")).drop("signatures")
    shared_postings = join_group_summary(
        postings,
        postings.groupBy("signature").count().filter("count > 1"),
        ["signature"],
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct("count", "signature"))).alias(
        "lists"
    )
    bands = (
        shared_postings.groupBy("node", "n_shingles", "band", "spare")
        .agg(sorted_lists)
        .filter(F.size("lists") > F.col("spare"))
    )
    return bands.groupBy("node", "n_shingles").agg(
        F.max(F.array_max("lists")).alias("longest_list"),
        F.min(F.array_min("lists.signature")).alias("affinity"),
        F.flatten(
            F.collect_list(
                F.slice("lists.signature", 1, F.size("lists") - F.col("spare"))
            )
        ).alias("signatures"),
    )


def _filter_unresolved_probes(probes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each probe's ``component`` and keep only the inverted lists that span multiple components."""
    postings = probes.join(nodes.select("node", "component"), "node").withColumn(
        "signature", F.explode("signatures")
    )
    signature_flags = postings.groupBy("signature").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    postings = join_group_summary(
        postings, signature_flags.filter("is_mixed"), ["signature"], "left_semi"
    )
    probes = postings.groupBy("node", "component", "n_shingles", "longest_list")
    return probes.agg(F.collect_list("signature").alias("signatures")).withColumn(
        "affinity", F.col("component")
    )


def _assign_blocks(probes: DataFrame, block_shingles: int) -> DataFrame:
    """Sort probes to co-locate likely matches, then assign each a ``block`` by cumulative weight."""
    sort_keys = ["longest_list", "affinity", "node"]
    weight = F.col("n_shingles") + _WEIGHT_PER_TEXT
    probes = materialize(
        probes.repartitionByRange(*sort_keys).withColumn("part", F.spark_partition_id())
    )
    partition_weights = dict(
        sorted(probes.groupBy("part").agg(F.sum(weight)).collect())
    )
    partition_offsets = zip(
        partition_weights,
        accumulate(partition_weights.values(), initial=0),
        strict=False,
    )
    probes = probes.join(
        create_broadcast_table(
            probes.sparkSession, partition_offsets, "part int, before long"
        ),
        "part",
    )
    cumulative_weight = (
        F.col("before")
        + F.sum(weight).over(Window.partitionBy("part").orderBy(*sort_keys))
        - weight
    )
    block = F.floor(cumulative_weight / block_shingles).alias("block")
    return materialize(probes.select("node", "component", "signatures", block))


def _build_tiles(texts: DataFrame, probes: DataFrame, exhaustive: bool) -> GroupedData:
    """Group texts by tile: all texts of a single block, or those that share a selected list across two blocks."""
    postings = probes.select(
        "component", "block", F.explode("signatures").alias("signature")
    )
    spans = postings.groupBy("signature", "block").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    block_spans = F.sort_array(F.collect_list(F.struct("low", "high", "block"))).alias(
        "holders"
    )
    pivot = F.mode("low", deterministic=True) if exhaustive else F.min("low")
    shared_lists = materialize(
        spans.groupBy("signature")
        .agg(block_spans, pivot.alias("pivot"))
        .filter(F.size("holders") > 1)
    )

    def has_non_pivot_component(span: Column) -> Column:
        return (span["low"] != F.col("pivot")) | (span["high"] != F.col("pivot"))

    # Send each list once to every block it occurs in, regardless of its member count there. Most members are routed
    # to the same few blocks, so only blocks containing the remaining members need the full holders array.
    default_targets = (
        F.filter("holders", has_non_pivot_component)["block"]
        if exhaustive
        else F.slice("holders.block", 1, 1)
    )
    needs_all_spans = (
        has_non_pivot_component(F.col("span"))
        if exhaustive
        else F.col("span.low") == F.col("pivot")
    )
    block_lists = shared_lists.withColumn("few", default_targets).withColumn(
        "span", F.explode("holders")
    )
    block_lists = block_lists.select(
        "span.block",
        "signature",
        "pivot",
        "few",
        F.when(needs_all_spans, F.col("holders")).alias("holders"),
    )
    blocks = probes.groupBy("block").cogroup(block_lists.groupBy("block"))
    routes = blocks.applyInArrow(
        lambda probe_group, list_group: _route_block(
            probe_group, list_group, exhaustive
        ),
        _ROUTE_SCHEMA,
    )

    members = routes.join(texts.select("node", "copies", "text"), "node").withColumn(
        "partner", F.explode("partners")
    )
    members = members.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
    return members.select(
        "left", "right", "block", "component", "copies", "text"
    ).groupBy("left", "right")


def _route_block(
    probes: pa.Table, shared_lists: pa.Table, exhaustive: bool
) -> pa.Table:
    """Return a block's probes with their ``partners``: that block plus the blocks reached through ``shared_lists``."""
    signatures = probes["signatures"].combine_chunks()
    components = probes["component"].to_pylist()
    list_indices = pc.index_in(
        signatures.flatten(), shared_lists["signature"].combine_chunks()
    )
    probe_indices = pc.list_parent_indices(signatures).filter(list_indices.is_valid())
    pivots = shared_lists["pivot"].to_pylist()
    default_targets = shared_lists["few"].to_pylist()
    block_spans = shared_lists["holders"].combine_chunks()

    target_blocks = [{block} for block in probes["block"].to_pylist()]
    for probe_idx, list_idx in zip(
        probe_indices.to_pylist(), list_indices.drop_null().to_pylist(), strict=True
    ):
        if (components[probe_idx] == pivots[list_idx]) == exhaustive:
            target_blocks[probe_idx].update(default_targets[list_idx])
        else:
            low, high, blocks = (
                field.to_numpy() for field in block_spans[list_idx].values.flatten()
            )
            target_blocks[probe_idx].update(
                blocks[
                    (low != components[probe_idx]) | (high != components[probe_idx])
                ].tolist()
            )
    target_blocks = pa.array(map(sorted, target_blocks), pa.list_(pa.int64()))
    return probes.select(["node", "component", "block"]).append_column(
        "partners", target_blocks
    )


def _join_tile(
    tile: pa.Table, width: int, threshold: Threshold, count_links: bool
) -> pa.Table:
    """Map each component ``a`` of the tile to its smallest connected component ``b`` and verified ``links`` count."""
    shingle_sets = numbered_shingles(tile["text"].combine_chunks(), width)
    components, copies, blocks = (
        tile[name].to_numpy() for name in ("component", "copies", "block")
    )
    _, first_indices, group_indices = np.unique(
        components, return_index=True, return_inverse=True
    )
    verifier = JaccardVerifier(shingle_sets, threshold)
    labels = first_indices[group_indices]
    link_counts = np.zeros_like(copies)

    has_two_blocks = tile["left"][0] != tile["right"][0]
    for probe_idx, candidates in generate_candidates(shingle_sets, threshold):
        if has_two_blocks:
            candidates = candidates[blocks[candidates] != blocks[probe_idx]]
        # Verify in batches of increasing size, since a single link may connect all remaining candidates.
        batch_size = 8
        while len(
            candidates := (
                candidates
                if count_links
                else candidates[labels[candidates] != labels[probe_idx]]
            )
        ):
            matches = verifier.similar(probe_idx, candidates[:batch_size])
            union_groups(labels, matches, np.full_like(matches, probe_idx))
            link_counts[probe_idx] += copies[matches].sum()
            link_counts[matches] += copies[probe_idx]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size

    min_components = components.copy()
    np.minimum.at(min_components, labels, components)
    return pa.table(
        {
            "a": components[first_indices],
            "b": min_components[labels[first_indices]],
            "links": link_counts[first_indices],
        }
    )
