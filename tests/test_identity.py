"""Resolving client spellings. All names, and the damage done to them, are made up for the tests."""

import random
from itertools import product
from statistics import fmean

import pytest

from primaledger.plans.identity.resolution import (
    amount_by_resolved_client,
    resolve_clients,
)
from primaledger.plans.identity.spellings import (
    standard_spellings,
    standardise_spellings,
)
from primaledger.schema import LEDGER_SCHEMA
from tests import plain
from tests.comparison import assert_same_rows


def resolve(spark, client_policies: list[tuple[str | None, str]]):
    rows = [
        {"client": name, "insurer": "ANDINA", "policy_no": policy}
        for name, policy in client_policies
    ]
    return resolve_clients(spark.createDataFrame(rows, LEDGER_SCHEMA))


def test_each_spelling_resolves_to_canonical_name(spark):
    canonical_name = "INÉS MUÑOZ"
    corrections = {
        canonical_name: "none",
        "Inés Muñoz ": "form",
        f"INÉS MU{plain.MOJIBAKE_SEQUENCES[1]}OZ": "form",
        f"{canonical_name}\nSEDE PRINCIPAL": "form",
        "INÉS MUÑOOZ": "typo",
    }
    client_policies = [
        (name, "1") for name in [*corrections, *["INES MUNOZ"] * 3, "¿¿¿", None]
    ]
    expected = [
        (name, 1, canonical_name, correction)
        for name, correction in corrections.items()
    ]
    expected += [("INES MUNOZ", 3, canonical_name, "form"), ("¿¿¿", 1, None, "no_name")]
    assert_same_rows(resolve(spark, client_policies), expected)


def test_similar_names_are_not_merged_without_shared_policy(spark):
    name_parts = (["ANA", "LUIS", "PILAR"], ["MORENO", "MORENA"], ["RUIZ", "VEGA"])
    clients = [" ".join(name) for name in product(*name_parts)]
    client_policies = [
        (name, str(number)) for number, name in enumerate(clients, 1) for _ in range(3)
    ]
    ambiguous_name = "ANA MORENX RUIZ"
    misspelled_name = "ANA MORENA SOTO"
    client_policies += [
        (ambiguous_name, "S/N"),
        (misspelled_name, "0099"),
        *[("ANA MORENO SOTO", "99")] * 3,
    ]
    client_policies += [("LUIS RUIZ SOTO", "98")]

    resolved = dict(
        resolve(spark, client_policies).select("client", "resolved_client").collect()
    )
    assert [resolved[name] for name in clients] == clients
    assert resolved[ambiguous_name] in ("ANA MORENO RUIZ", "ANA MORENA RUIZ")
    assert resolved[misspelled_name] == "ANA MORENO SOTO"


def test_shared_rare_surname_does_not_merge_distinct_clients(spark):
    other_clients = [
        f"{given_name} {surname}"
        for given_name in ("LUIS", "LUISA")
        for surname in ("RUIZ", "VEGA")
    ]
    client_policies = [("MARIO ZUBIETA", "1")] * 4 + [("MARIA ZUBIETA", "2")] * 5
    client_policies += [
        (name, str(number)) for number, name in enumerate(other_clients, 10)
    ]
    client_policies += [
        ("LUIS OYARZO", "3"),
        ("LUISA OYARZO", "4"),
        ("LUISA OYARZO", "5"),
    ]
    assert {row.correction for row in resolve(spark, client_policies).collect()} == {
        "none"
    }


def test_typo_chains_resolve_on_large_table_path(spark, nothing_is_small):
    typo_chain = ["ANA SOTO", "ANA SOTOO", "ANA SOTOOO", "ANNA SOTOOO"]
    client_policies = [
        (name, "1")
        for rank, name in enumerate(typo_chain)
        for _ in range(27 // 3**rank)
    ]
    resolved_df = resolve(spark, [*client_policies, ("LUIS VEGA", "2")]).select(
        "client", "resolved_client"
    )
    assert dict(resolved_df.collect()) == dict.fromkeys(typo_chain, "ANA SOTO") | {
        "LUIS VEGA": "LUIS VEGA"
    }


def test_numbered_names_are_not_merged_without_shared_policy(spark):
    towers = [(f"EDIFICIO TORRE {number}", str(number)) for number in range(10, 40)]
    client_policies = [
        *towers,
        *towers,
        ("EDIFICIO TORRE 122", "12"),
        ("EDIFCIO TORRE 13", "S/N"),
    ]
    resolved = dict(
        resolve(spark, client_policies).select("client", "resolved_client").collect()
    )
    typo_corrections = {
        "EDIFICIO TORRE 122": "EDIFICIO TORRE 12",
        "EDIFCIO TORRE 13": "EDIFICIO TORRE 13",
    }
    assert resolved == {name: name for name, _ in towers} | typo_corrections


def corrupt_name(rng: random.Random, name: str) -> str:
    pos = rng.randrange(len(name))
    return rng.choice(
        [
            name.title(),
            name.encode().decode("latin-1"),
            name.replace("Ñ", rng.choice(plain.MOJIBAKE_SEQUENCES)),
            name[:pos] + name[pos + 1 :],
            name[:pos] + rng.choice("BSX") + name[pos + 1 :],
            name[: pos + 1] + name[pos:],
        ]
    )


def test_accuracy_against_ground_truth(spark):
    rng = random.Random(6)
    given_names = [
        "".join(parts)
        for parts in product(["DAV", "KEL", "MIR", "ZEN"], ["ORÍN", "ANDRA"])
    ]
    stems = ["BRAL", "CERM", "GORV", "TALD", "URZ"]
    suffixes = ["ADO", "ADA", "UÑEZ", "ETÓN", "INO"]
    surnames = ["".join(parts) for parts in product(stems, suffixes)]
    clients = rng.sample(
        [" ".join(name) for name in product(given_names, surnames, surnames)], 800
    )
    rows = [
        (corrupt_name(rng, name) if rng.random() < 0.15 else name, str(policy), name)
        for policy, name in enumerate(clients, 1)
        for _ in range(rng.randint(1, 5))
    ]
    resolved_df = resolve(spark, [row[:2] for row in rows]).select(
        "client", "resolved_client"
    )
    resolved = dict(resolved_df.collect())
    assert fmean(spelling == name for spelling, _, name in rows) < 0.9
    assert fmean(resolved[spelling] == name for spelling, _, name in rows) > 0.98
    assert all(
        resolved[spelling] == name for spelling, _, name in rows if spelling == name
    )


def test_resolved_totals_cover_all_named_records(spark, sample_dir):
    rows = plain.table(sample_dir, "policy_income")
    named_rows = [row for row in rows if any(map(str.isalnum, row["client"] or ""))]
    clients = amount_by_resolved_client(spark, str(sample_dir)).toPandas()
    assert clients.resolved_client.is_unique
    assert clients.n.sum() == len(named_rows)
    assert clients.n_spellings.sum() == len({row["client"] for row in named_rows})
    expected_total = sum(plain.cents(row["amount"]) or 0 for row in named_rows)
    assert clients.total.sum() == pytest.approx(expected_total, rel=1e-12)


def test_spelling_variants_standardise_to_most_frequent_form(spark):
    standard_by_spelling = {
        "PREVISIÓN": "PREVISIÓN",
        "previsión ": "PREVISIÓN",
        "PREVISIÃ\x93NÂ®": "PREVISIÓN",
        "PREVISION": "PREVISIÓN",
        "PROVISIÓN": "PROVISIÓN",
        "®": None,
    }
    rows = [
        {"insurer": name, "advisor": "Prevision"}
        for name in [*standard_by_spelling, "PREVISION", None]
    ]
    actual_df = standardise_spellings(spark.createDataFrame(rows, LEDGER_SCHEMA)).drop(
        "n"
    )
    expected = [("insurer", *pair) for pair in standard_by_spelling.items()]
    assert_same_rows(actual_df, [*expected, ("advisor", "Prevision", "PREVISION")])


def test_standard_spellings_recover_canonical_insurers(spark, sample_dir):
    spellings_df = standard_spellings(spark, str(sample_dir))
    insurers = spellings_df.where("column_name = 'insurer'").toPandas()
    raw_names = [row["insurer"] for row in plain.table(sample_dir, "policy_income")]
    assert insurers.n.sum() == len(raw_names) - raw_names.count(None)
    assert insurers.spelling.nunique() > 50
    assert insurers.standard.nunique() == 24
