"""Partition documents into similarly sized shards, co-locating linked documents via balanced label propagation."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    max_by,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from stocktally.llm.corpus import select_texts
from stocktally.llm.steps import stored, stored_step
from stocktally.operators.joins import skew_aware_join, flag_matches, semi_join
from stocktally.operators.ranking import with_running_totals

# Maximum attempts to lower quotas to match each shard's actual outflow. The last attempt uses free capacity only.
MAX_QUOTA_ATTEMPTS = 6


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate (``doc_id``) to the lowest ID with the same text (``other_id``). Null text counts as empty."""
    digests = stored(
        select_texts(docs).select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    )
    canonical_docs = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("copies")
    )
    links = skew_aware_join(
        digests, canonical_docs.filter("copies > 1"), ["digest"], "inner"
    )
    return links.filter("doc_id != other_id").select("doc_id", "other_id")


@stored_step
def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int, slack: float = 0.02, passes: int = 8
) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (0-based per shard).

    Linked documents are initially distributed evenly. Each pass moves them to the shard with the most neighbours,
    provided no shard grows beyond the mean size by more than the fraction ``slack``. Unlinked documents then balance
    the shards, each to within one document. Groups too large for one shard are split. Ties favour the current shard
    and are otherwise broken by hash, so the result is independent of row order and partitioning.

    ``links`` has columns ``doc_id`` and ``other_id``. Links are undirected and deduplicated; self-links and links
    to null or unknown IDs are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sizes = stored(
        select_texts(docs).select(
            "doc_id", (octet_length("text").cast("long") + 1).alias("size")
        )
    )
    edges = _build_symmetric_edges(links, sizes)
    nodes = stored(flag_matches(sizes, edges, ["doc_id"], "linked"))
    nodes = stored(
        with_running_totals(
            nodes, [xxhash64("doc_id"), "doc_id"], {"end": col("size")}, ["linked"]
        )
    )
    midpoint = col("end") - col("size") / 2
    total_size = sizes.agg(F.sum("size")).first()[0] or 0

    initial_shard = floor(midpoint / col("end_total") * shards).cast("int")
    assignments = nodes.filter("linked").select(
        "doc_id", "size", initial_shard.alias("shard")
    )
    for _ in range(passes):
        proposals = _propose_moves(assignments, edges)
        if proposals.isEmpty():
            break
        moves = _admit_moves(
            _drop_conflicting_moves(proposals, edges),
            _compute_shard_loads(assignments, shards),
            (1 + slack) * total_size / shards,
        )
        if moves.isEmpty():
            break
        with_targets = assignments.join(
            moves.select("doc_id", "target"), "doc_id", "left"
        )
        assignments = stored(
            with_targets.select(
                "doc_id", "size", coalesce("target", "shard").alias("shard")
            )
        )

    boundaries = lit(
        _compute_fill_boundaries(_compute_shard_loads(assignments, shards), total_size)
    ).cast("array<double>")
    fill_shard = size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    assignments = assignments.union(
        nodes.filter("not linked").select("doc_id", "size", fill_shard)
    )
    numbered = with_running_totals(assignments, ["doc_id"], {"slot": lit(1)}, ["shard"])
    return numbered.select("doc_id", "size", "shard", (col("slot") - 1).alias("slot"))


@stored_step
def _build_symmetric_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    links = links.select(
        col("doc_id").cast("long"), col("other_id").cast("long")
    ).filter("doc_id != other_id")
    links = semi_join(
        semi_join(links, nodes, ["doc_id"]),
        nodes.withColumnRenamed("doc_id", "other_id"),
        ["other_id"],
    )
    return links.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) as (doc_id, other_id)"
    ).distinct()


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference."""
    neighbours = skew_aware_join(
        edges,
        assignments.selectExpr("doc_id as other_id", "shard as target"),
        ["other_id"],
    )
    neighbour_counts = (
        neighbours.groupBy("doc_id", "target").count().join(assignments, "doc_id")
    )
    current_shard_count = F.max(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    best_moves = neighbour_counts.groupBy("doc_id", "size", "shard").agg(
        max_by("target", struct("count", xxhash64("doc_id", "target"))).alias("target"),
        (F.max("count") - current_shard_count).alias("gain"),
    )
    return stored(best_moves.filter("gain > 0"))


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop a move if a neighbour in the target shard has a higher-priority move, so the two do not just swap shards."""
    priority = struct("gain", "doc_id")
    outgoing = proposals.select(
        col("doc_id").alias("other_id"),
        col("shard").alias("target"),
        priority.alias("claim"),
    )
    conflicts = skew_aware_join(edges, outgoing, ["other_id"], "inner").groupBy(
        "doc_id", "target"
    )
    with_conflicts = proposals.join(
        conflicts.agg(F.max("claim").alias("rival")), ["doc_id", "target"], "left"
    )
    return stored(
        with_conflicts.filter(col("rival").isNull() | (col("rival") < priority)).drop(
            "rival"
        )
    )


def _admit_moves(proposals: DataFrame, loads: list[int], capacity: float) -> DataFrame:
    """Admit moves by descending gain per byte, up to each shard's quota (its free capacity plus its outflow)."""
    free_capacity = [max(capacity - load, 0.0) for load in loads]
    moves, ranked, quotas = proposals, None, [float("inf")] * len(loads)
    for attempt in range(1, MAX_QUOTA_ATTEMPTS + 1):
        inflows, outflows = (
            _compute_shard_loads(moves, len(loads), shard_col)
            for shard_col in ("target", "shard")
        )
        if all(
            inflow <= free + outflow
            for inflow, free, outflow in zip(inflows, free_capacity, outflows)
        ):
            break
        if ranked is None:
            order_by = [-col("gain") / col("size"), "doc_id"]
            ranked = stored(
                with_running_totals(
                    proposals, order_by, {"queue": col("size")}, ["target"]
                )
            )
        quotas = [
            min(quota, free + outflow)
            for quota, free, outflow in zip(quotas, free_capacity, outflows)
        ]
        moves = ranked.filter(
            col("queue")
            <= _lookup_by_target(
                quotas if attempt < MAX_QUOTA_ATTEMPTS else free_capacity
            )
        )
    return moves


def _lookup_by_target(values: list[float]) -> Column:
    return lit(values)[col("target")]


def _compute_shard_loads(
    df: DataFrame, shards: int, shard_col: str = "shard"
) -> list[int]:
    loads = dict(df.groupBy(shard_col).sum("size").collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _compute_fill_boundaries(loads: list[int], total_size: int) -> list[float]:
    """Return cumulative size boundaries that split unlinked documents so the smaller shards reach an equal load."""
    unlinked_size = total_size - sum(loads)
    target_load = min(
        (unlinked_size + prefix_sum) / count
        for count, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    return list(accumulate(max(target_load - load, 0.0) for load in loads[:-1]))
