"""Sample a corpus to target weights over a tree of groups, using only built-in Spark functions.

A token budget is allocated top-down through levels such as domain, language and source. Siblings
split their parent's budget by weight, each capped at the capacity of its leaves. A leaf's shortfall
is therefore redistributed to its siblings first, and to other branches only once its whole branch
is exhausted. Each leaf then samples its documents in a new pseudorandom order for every epoch,
until it reaches its budget.

Window functions run only on sums per leaf and per bucket of that order. Texts are not shuffled
unless the leaf table is too large to broadcast, so skew between sources is not a problem.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from primaledger.llm.rows import select_with_passthrough, restore_with_results
from primaledger.operators.joins import lookup
from primaledger.workspace import materialize

# Prefix lengths of the 64-bit sample key used by successive passes of the cutoff search.
_SAMPLE_KEY_PREFIX_BITS = (8, 16, 24, 64)


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: a grouping column and the relative weights of its values.

    Unlisted and null values get `other_weight`. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            weight >= 0 for weight in (*self.weights.values(), self.other_weight)
        ):
            raise ValueError(f"The weights of {self.column} must not be negative")

    def weight_of(self, value: Column) -> Column:
        entries = [
            lit(x)
            for name, weight in self.weights.items()
            for x in (name, float(weight))
        ]
        weight_lookup = [try_element_at(create_map(*entries), value)] if entries else []
        return coalesce(*weight_lookup, lit(float(self.other_weight)))


@dataclass(frozen=True)
class MixConfig:
    """The mixture's levels, from the root down, and its token budget (default: the corpus size).

    No document is sampled more than `max_epochs` times, even if the budget then cannot be met.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def leaf(self) -> Column:
        """Return a document's path from the root as an array of its values at each level."""
        return array(*(col(level.column).cast("string") for level in self.levels))


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, which approximates token count without a tokenizer."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def sample_mixture(
    documents: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row each time a document is sampled, with its zero-based `epoch` and `n_tokens`.

    `tokens` is a document's token count, by default the word count of its `text`. Documents are
    never truncated, so a leaf can exceed its budget, by less than the size of its last document.
    The sample depends only on the seed, `doc_id` and `text`, not on row order or partitioning.

    Null values form their own group, and a null token count is treated as 0. Zero-token documents
    are sampled like any other, unless their whole leaf has no tokens. Duplicate rows share a sample
    key and are sampled together. Empty input gives empty output. Existing `epoch` and `n_tokens`
    columns are replaced, and all others pass through.
    """
    token_count = word_count(col("text")) if tokens is None else tokens
    keyed_documents = select_with_passthrough(
        documents,
        config.leaf().alias("leaf"),
        xxhash64("doc_id", "text").alias("identity"),
        greatest(token_count.cast("bigint"), lit(0)).alias("tokens"),
    )
    sizes = materialize(keyed_documents.select("leaf", "identity", "tokens"))
    leaves = allocate_leaf_budgets(
        sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply")), config
    )
    epochs = leaves.filter(col("budget") > 0).select(
        "leaf",
        expr("budget div supply").alias("whole_epochs"),
        (col("budget") % col("supply")).alias("wanted"),
    )
    sample_key = xxhash64(lit(config.seed), "whole_epochs", "identity")
    cutoffs = _find_sampling_cutoffs(
        lookup(sizes, epochs, ["leaf"]).withColumn("ticket", sample_key)
    )
    in_partial_epoch = (col("wanted") > 0) & (sample_key <= col("last_ticket"))
    num_epochs = coalesce(
        col("whole_epochs") + in_partial_epoch.cast("int"), lit(0)
    ).cast("int")
    epoch = explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    sampled = lookup(keyed_documents, cutoffs, ["leaf"]).withColumn("epoch", epoch)
    return restore_with_results(sampled, epoch=col("epoch"), n_tokens=col("tokens"))


def allocate_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add an integer token `budget` to each `leaf`, given its `supply` of tokens per epoch."""
    weights = [
        level.weight_of(col("leaf")[depth]) for depth, level in enumerate(config.levels)
    ]
    is_included = array_min(array(*weights)) > 0
    capacity = when(is_included, col("supply") * config.max_epochs).otherwise(0)
    leaves = materialize(leaves.select("leaf", "supply", capacity.alias("capacity")))

    target_tokens = (
        F.sum("supply") if config.total_tokens is None else lit(config.total_tokens)
    )
    budgets = leaves.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        least(target_tokens, F.sum("capacity")).alias("budget")
    )
    for depth, level in enumerate(config.levels):
        children = (
            leaves.filter(col("capacity") > 0)
            .groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("parent", F.slice("node", 1, depth))
            .withColumn("weight", level.weight_of(col("node")[depth]))
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").select(
        "leaf", "supply", coalesce("budget", lit(0)).alias("budget")
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by water-filling.

    Saturated children get their full capacity, and the others split the remainder by weight.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_order = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    running_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    capacity = col("capacity")
    weight = col("weight")
    is_saturated = col("is_dry")

    remaining_tokens = col("to_share") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    remainder = col("to_share") - F.sum(when(is_saturated, capacity).otherwise(0)).over(
        sibling_window
    )
    active_weight = when(is_saturated, 0.0).otherwise(weight)
    # Rounding the running total, rather than each share, makes the shares add up exactly.
    fraction = try_divide(
        F.sum(active_weight).over(running_window),
        F.sum(active_weight).over(sibling_window),
    )
    share = least(
        col("running") - lag("running", 1, 0).over(saturation_order), capacity
    )
    return (
        children.withColumn(
            "is_dry", capacity * remaining_weight <= remaining_tokens * weight
        )
        .withColumn("running", F.round(remainder * fraction).cast("bigint"))
        .select("node", when(is_saturated, capacity).otherwise(share).alias("budget"))
    )


def _find_sampling_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find the sample key (`last_ticket`) where each leaf's partial epoch reaches `wanted` tokens.

    Each pass sums tokens by sample key prefix and keeps only the bucket containing the cutoff.
    """
    preceding_window = (
        Window.partitionBy("leaf")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_tokens = col("wanted") - coalesce(
        F.sum("tokens").over(preceding_window), lit(0)
    )
    for bits in _SAMPLE_KEY_PREFIX_BITS:
        key_prefix = shiftright("ticket", 64 - bits)
        cutoffs = (
            candidates.groupBy(
                "leaf", "whole_epochs", "wanted", key_prefix.alias("slice")
            )
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("wanted", remaining_tokens)
            .filter(col("wanted") <= col("tokens"))
            .groupBy("leaf", "whole_epochs")
            .agg(
                min_by("wanted", "slice").alias("wanted"),
                F.min("slice").alias("last_ticket"),
            )
        )
        if bits < 64:
            joined = lookup(
                candidates.select("leaf", "ticket", "tokens"), cutoffs, ["leaf"]
            )
            candidates = joined.filter(key_prefix == col("last_ticket"))
    return cutoffs
