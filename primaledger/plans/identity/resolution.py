"""Entity resolution: map each client's spellings to one canonical name.

Spellings with the same words after normalising encoding errors, case, accents and punctuation
share one *name* key. Two names at edit distance 1 may be a typo and its original, or two people:
MORENO and MORENA are both surnames. The lower-scoring name is treated as a typo only if:

- the two names share a policy, or
- its differing word appears in almost no other name, or
- that word is far less frequent across all names than the higher-scoring name's word.

The frequency rules do not apply if the names differ in a digit (TORRE 12 and TORRE 13), or if the
lower-scoring name recurs under one policy, since typos are assumed not to repeat.

Each name is corrected to at most one other, so a typo that matches two distinct clients does not
merge them. People with identical names resolve to one client, as no field distinguishes them.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    upper,
    when,
)

from primaledger.functions.money import money_sum, round_money
from primaledger.functions.names import name_key, tidy_name
from primaledger.functions.numbers import zero_to_null
from primaledger.operators.cleaning import has_policy
from primaledger.operators.components import connected_components
from primaledger.operators.joins import lookup
from primaledger.operators.similarity import find_one_edit_pairs
from primaledger.operators.summaries import count_by, row_count, total_amount
from primaledger.sources.tables import read_ledger
from primaledger.workspace import materialize

# A word is rare if at most this many names contain it.
MAX_NAMES_PER_RARE_WORD = 2
# A word is a misspelling if a word one edit away appears in at least this many times more names.
MISSPELLING_RATIO = 20
# A name with at least this many records under one policy is considered intentional.
MIN_CONFIRMING_RECORDS = 2


def resolve_clients(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row count `n`, `resolved_client` and `correction` for each raw `client` value.

    The correction is "none", "form" (encoding, case, accents or punctuation), "typo", or
    "no_name" for a spelling without any letter or digit, which resolves to null. `extra_aggs` are
    additional aggregates over each spelling's records.
    """
    spellings = materialize(
        ledger.dropna(subset="client")
        .groupBy("client")
        .agg(row_count(), *extra_aggs)
        .withColumn("tidied", tidy_name(col("client")))
        .withColumn("name", name_key(col("tidied")))
    )
    scored_names = materialize(_score_names(spellings.filter(col("name") != "")))
    candidates = materialize(_find_typo_candidates(scored_names))
    typo_edges = _build_typo_edges(
        candidates, materialize(_get_candidate_policies(ledger, spellings, candidates))
    )

    resolved = col("leader.best_form")
    correction = (
        when(resolved.isNull(), "no_name")
        .when(col("leader.name") != col("name"), "typo")
        .when(resolved != col("client"), "form")
        .otherwise("none")
    )
    return lookup(
        spellings, _select_canonical_names(scored_names, typo_edges), ["name"]
    ).select(
        *spellings.drop("tidied", "name").columns,
        resolved.alias("resolved_client"),
        correction.alias("correction"),
    )


def _policy_key() -> Column:
    """Build a policy key from the normalised insurer and the number without leading zeros."""
    insurer = upper(regexp_replace("insurer", "[^A-Za-z0-9]", ""))
    policy_no = ltrim("policy_no", lit("0"))
    return concat_ws("/", insurer, policy_no).alias("policy")


def _score_names(spellings: DataFrame) -> DataFrame:
    """Select the `best_form` of each `name` and score how likely it is to be spelt correctly.

    `commonness` sums the log of each word's frequency across names. `strength` is `commonness`
    plus the log of the name's row count.
    """
    # Accents get dropped but are not added by mistake, so prefer the form with the most.
    accent_count = octet_length("tidied") - length("tidied")
    names = materialize(
        spellings.groupBy("name")
        .agg(
            F.sum("n").alias("n"),
            F.max(struct(accent_count, "n", "tidied")).alias("best"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    words = names.select("id", explode(split("name", " ")).alias("word"))
    rare_word = when(col("n") <= MAX_NAMES_PER_RARE_WORD, col("word"))
    word_scores = (
        lookup(words, count_by(words, ["word"]), ["word"])
        .groupBy("id")
        .agg(
            F.round(F.sum(log("n")), 6).alias("commonness"),
            collect_list(rare_word).alias("rare_words"),
        )
    )
    return names.join(word_scores, "id").select(
        "name",
        col("best.tidied").alias("best_form"),
        "commonness",
        "rare_words",
        (col("commonness") + log("n")).alias("strength"),
    )


def _find_typo_candidates(scored_names: DataFrame) -> DataFrame:
    """Pair each name `a` with higher-scoring names `b` at edit distance 1.

    `misspelt` flags the pairs where word frequency suggests that `a` is a typo.
    """
    ranked = scored_names.select("strength", "name", "commonness", "rare_words")
    pairs = find_one_edit_pairs(ranked, "name").select(
        least("a", "b").alias("weak"), greatest("a", "b").alias("strong")
    )
    has_rare_word = size(array_except("weak.rare_words", "strong.rare_words")) > 0
    is_rarer = col("strong.commonness") - col("weak.commonness") >= math.log(
        MISSPELLING_RATIO
    )
    digits_a, digits_b = (
        regexp_replace(f"{side}.name", r"\D", "") for side in ("weak", "strong")
    )
    is_misspelt = (has_rare_word | is_rarer) & (digits_a == digits_b)
    return pairs.select(
        col("weak.name").alias("a"),
        col("strong.name").alias("b"),
        "strong.strength",
        is_misspelt.alias("misspelt"),
    )


def _get_candidate_policies(
    ledger: DataFrame, spellings: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count records per `name` and `policy` for the names that appear in a candidate pair."""
    candidate_names = candidates.select(
        explode(array("a", "b")).alias("name")
    ).distinct()
    candidate_spellings = spellings.join(candidate_names, "name").select(
        "client", "name"
    )
    records = lookup(ledger.filter(has_policy()), candidate_spellings, ["client"])
    return count_by(records.dropna(subset="name"), ["name", _policy_key()])


def _build_typo_edges(candidates: DataFrame, client_policies: DataFrame) -> DataFrame:
    """Build an edge from each name `a` classified as a typo to its most likely correction `b`.

    Policies can be heavily skewed towards one client, so they are joined by name only through
    `lookup`. Each name has few candidate corrections, as the alphabet bounds its one-edit variants.
    """
    corrections = candidates.groupBy(col("a").alias("name")).agg(
        collect_list(struct("strength", "b")).alias("originals")
    )
    policy_matches = (
        lookup(client_policies, corrections, ["name"])
        .select(col("name").alias("a"), "policy", inline("originals"))
        .join(
            client_policies.selectExpr("name AS b", "policy"), ["b", "policy"], "semi"
        )
    )
    confirmed = (
        client_policies.filter(col("n") >= MIN_CONFIRMING_RECORDS)
        .selectExpr("name AS a")
        .distinct()
    )
    misspellings = candidates.filter("misspelt").join(confirmed, "a", "anti")
    matches = policy_matches.select(
        "a", lit(True).alias("same_policy"), "strength", "b"
    ).union(misspellings.select("a", lit(False), "strength", "b"))
    best_match = F.max(struct("same_policy", "strength", "b"))["b"]
    return matches.groupBy("a").agg(best_match.alias("b"))


def _select_canonical_names(
    scored_names: DataFrame, typo_edges: DataFrame
) -> DataFrame:
    """Map each name to its canonical name (`leader`), the highest-scoring in its component.

    A name without typo edges maps to itself.
    """
    name_struct = struct("strength", "name", "best_form")
    linked = materialize(
        scored_names.join(
            connected_components(typo_edges).toDF("name", "identity"), "name"
        )
    )
    canonical_by_component = linked.groupBy("identity").agg(
        F.max(name_struct).alias("leader")
    )
    canonical_by_name = lookup(linked, canonical_by_component, ["identity"]).select(
        "name", "leader"
    )
    canonical = coalesce("leader", name_struct).alias("leader")
    return scored_names.join(canonical_by_name, "name", "left").select(
        "name", canonical
    )


def resolve_client_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every client spelling in the ledger to its canonical client name."""
    return resolve_clients(read_ledger(spark, data_dir))


def amount_by_resolved_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and total amount per resolved client, across all its spellings."""
    ledger = read_ledger(spark, data_dir)
    cleaned = ledger.withColumn("amount", zero_to_null(round_money(col("amount"))))
    return (
        resolve_clients(cleaned, total_amount())
        .dropna(subset="resolved_client")
        .groupBy("resolved_client")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n").alias("n"),
            money_sum("total").alias("total"),
        )
    )
