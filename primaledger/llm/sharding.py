"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start in random shards. In each pass they propose a move to the shard that holds
most of their neighbours, and each shard accepts the best proposals within its capacity (Ugander and
Backstrom, "Balanced label propagation for partitioning massive graphs", WSDM 2013). Unlinked
documents do not affect the edge cut, so they are assigned last, to balance the shard sizes.

Only ids and sizes are shuffled, and only one total per shard is collected. Neighbour counts are
partially aggregated within each task, and the joins qualify for adaptive skew join handling, so
one document may be linked to any fraction of the others.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from primaledger.llm.rows import (
    select_with_passthrough,
    join_group_aggregates,
    restore_with_results,
)
from primaledger.operators.running import with_running_totals
from primaledger.workspace import materialize

# Unlinked documents are assigned largest first, in rounds split at these cumulative fractions of
# their bytes, so that each round corrects the imbalance left by the coarser previous one.
_BALANCING_FRACTIONS = (0.0, 0.6, 0.9, 1.0)


def build_duplicate_edges(documents: DataFrame, content_col: str = "text") -> DataFrame:
    """Return edges (`a`, `b`, `weight`) from each `doc_id` to the smallest with equal `content_col`.

    Each group's edge weights sum to 1, so that a huge group cannot dominate the small ones. Null
    contents are treated as equal, and null ids get no edges.
    """
    digest = coalesce(sha2(col(content_col).cast("binary"), 256), lit(""))
    ids = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", digest.alias("digest")
    )
    groups = ids.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("n")
    )
    return (
        join_group_aggregates(ids, groups.filter(col("n") > 1), "digest")
        .filter(col("doc_id") != col("b"))
        .select(col("doc_id").alias("a"), "b", (1 / (col("n") - 1)).alias("weight"))
    )


def assign_shards(
    documents: DataFrame,
    size: Column,
    links: DataFrame,
    shards: int,
    max_imbalance: float = 0.01,
    max_passes: int = 10,
) -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based position in the shard by `doc_id`.

    `links` holds id pairs `a` and `b`, with an optional `weight`. Links to unknown ids are ignored,
    and duplicate links are summed. No move takes a shard more than `max_imbalance` above the mean
    size, so a group larger than a shard is split. Every move reduces the weight of the edge cut.

    All rows are preserved. Rows with the same `doc_id`, including null, get consecutive slots in the
    same shard. A null size counts as 0, and empty input gives empty output. Existing `shard` and
    `slot` columns are replaced, and all others pass through.
    """
    df = select_with_passthrough(
        documents, "doc_id", coalesce(size.cast("bigint"), lit(0)).alias("size")
    )
    sizes = df.groupBy(col("doc_id").alias("node")).agg(F.sum("size").alias("size"))
    edges = materialize(_symmetrize_edges(links))
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = materialize(sizes.join(degrees, "node", "left"))
    capacity = (nodes.agg(F.sum("size")).first()[0] or 0) / shards * (1 + max_imbalance)

    initial_shard = pmod(xxhash64("node"), lit(shards)).cast("int")
    linked = nodes.filter(col("degree").isNotNull()).withColumn("shard", initial_shard)
    for _ in range(max_passes):
        free_capacity = [
            capacity - load for load in _compute_shard_loads(linked, shards)
        ]
        updated = _propagate_labels(linked, edges, free_capacity)
        if updated is None:
            break
        linked = updated

    assignments = _balance_shards(
        linked, nodes.filter(col("degree").isNull()), shards
    ).select("node", "shard")
    sharded = df.join(assignments, col("doc_id").eqNullSafe(col("node")))
    numbered = with_running_totals(
        sharded, ["doc_id", "size"], {"rows": lit(1)}, ["shard"]
    )
    return restore_with_results(
        numbered, shard=col("shard"), slot=col("running_rows") - 1
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with file names that sort in slot order.

    Each shard can be written by multiple tasks in parallel.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    weight = coalesce("weight", lit(1)) if "weight" in links.columns else lit(1)
    directions = [
        struct(col(x).alias("node"), col(y).alias("neighbour")) for x, y in ("ab", "ba")
    ]
    # Decimal sums do not depend on summation order, so ties are preserved exactly.
    return links.filter(col("a") != col("b")).select(
        inline(array(*directions)), weight.cast("decimal(28,14)").alias("weight")
    )


def _compute_shard_loads(nodes: DataFrame, shards: int) -> list[int]:
    totals = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
    return [totals.get(shard, 0) for shard in range(shards)]


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, free_capacity: Sequence[float]
) -> DataFrame | None:
    """Run one propagation pass and return the updated nodes, or None if no move reduces the cut."""
    quota = lit(list(free_capacity))[col("target")]
    proposals = materialize(_propose_moves(nodes, edges, quota))
    if proposals.isEmpty():
        return None
    priority_order = [desc(col("gain") / (col("size") + 1)), "node"]
    ranked_proposals = with_running_totals(
        _drop_conflicting_moves(proposals, edges),
        priority_order,
        {"size": col("size")},
        ["target"],
    )
    moves = ranked_proposals.filter(col("running_size") <= quota).select(
        "node", "target"
    )
    updated = nodes.join(moves, "node", "left").withColumn(
        "shard", coalesce("target", "shard")
    )
    return materialize(updated.drop("target"))


def _propose_moves(nodes: DataFrame, edges: DataFrame, quota: Column) -> DataFrame:
    """Return the best `target` shard with enough capacity for each node with a positive gain."""
    targets = nodes.select(col("node").alias("neighbour"), col("shard").alias("target"))
    edges_by_target = edges.join(targets, "neighbour").groupBy("node", "target")
    is_current_shard = col("target") == col("shard")
    best_move = F.max(
        when(~is_current_shard & (col("size") <= quota), struct("pull", "target"))
    )
    current_weight = coalesce(F.max(when(is_current_shard, col("pull"))), lit(0))
    return (
        nodes.join(
            edges_by_target.agg(F.sum("weight").cast("double").alias("pull")), "node"
        )
        .groupBy("node", "size", "degree")
        .agg(
            best_move["target"].alias("target"),
            (best_move["pull"] - current_weight).alias("gain"),
        )
        .filter(col("gain") > 0)
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """If two neighbours both propose moves, defer the higher-degree node so they cannot just swap."""
    ranks = proposals.select(
        "node", struct("degree", xxhash64("node"), "node").alias("rank")
    )
    min_neighbour_ranks = (
        edges.join(ranks.toDF("neighbour", "rival"), "neighbour")
        .groupBy("node")
        .agg(F.min("rival").alias("rival"))
    )
    deferred = ranks.join(min_neighbour_ranks, "node").filter(
        col("rival") < col("rank")
    )
    return proposals.join(deferred, "node", "left_anti")


def _balance_shards(linked: DataFrame, unlinked: DataFrame, shards: int) -> DataFrame:
    """Sort unlinked nodes by size and assign each shard contiguous ranges that fill its deficit."""
    assignments = linked.select("node", "size", "shard")
    total_size = unlinked.agg(F.sum("size")).first()[0]
    if total_size is None:
        return assignments
    cumulative = with_running_totals(
        unlinked, [desc("size"), "node"], {"size": col("size")}
    )
    midpoint = col("running_size") - col("size") / 2
    midpoints = materialize(cumulative.select("node", "size", midpoint.alias("middle")))
    for start, stop in pairwise(
        (total_size + 1) * fraction for fraction in _BALANCING_FRACTIONS
    ):
        allocations = _water_fill(
            _compute_shard_loads(assignments, shards), stop - start
        )
        boundaries = lit(list(accumulate(allocations[:-1], initial=start)))
        shard = (
            F.size(F.filter(boundaries, lambda boundary: boundary <= col("middle"))) - 1
        )
        batch = midpoints.filter((col("middle") >= start) & (col("middle") < stop))
        assignments = assignments.union(batch.select("node", "size", shard))
    return assignments


def _water_fill(loads: Sequence[int], amount: float) -> list[float]:
    """Allocate `amount` by water-filling, raising the lowest loads to a common level."""
    prefix_sums = enumerate(accumulate(sorted(loads)), start=1)
    level = min((prefix_sum + amount) / count for count, prefix_sum in prefix_sums)
    return [max(level - load, 0.0) for load in loads]
