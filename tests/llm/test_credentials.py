import hashlib
import random
import re

from primaledger.llm.credentials import (
    MAX_LINK_DISTANCE,
    find_credentials,
    redact_credentials,
)
from primaledger.llm.queries import credential_findings
from tests.llm.made_up import (
    documents,
    get_executed_plan,
    read_texts,
    table,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0FORTEST00"
FAKE_SECRET = "MadeUp4Tests/" * 3
HEX = "0123456789abcdef"

REFERENCE_RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["abc", "AKIA", FAKE_ACCESS_KEY, HEX, "token=", "x" * 12]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    texts += ["token=secret = abcdefghijklmnop", f"é {HEX}\n\n" * 5000]
    for row in find_credentials(documents(spark, enumerate(texts))).collect():
        strong_spans = [
            (span.kind, span.start, span.end)
            for span in row.credentials
            if not span.linked
        ]
        assert strong_spans == find_reference_spans(row.text)


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    gap = "." * (MAX_LINK_DISTANCE - 2)
    cases = {
        "user=maria": [],
        "pwd=hunter2": [],
        FAKE_SECRET: [],
        "user=maria at https://db.example.com": [],
        f"pwd=hunter2 {FAKE_SECRET}": [],
        "user=maria\npwd=hunter2": ["user=maria", "pwd=hunter2"],
        "user=maria\n\npwd=hunter2": [],
        "[one]\nuser=maria\n[two]\npwd=hunter2": [],
        f"user=maria {gap} pwd=hunter2": ["user=maria", "pwd=hunter2"],
        f"user=maria {gap}. pwd=hunter2": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [FAKE_SECRET],
        "host: db.example.com password=long-enough-alone": ["host: db.example.com"],
        "😀 https://db.example.com/x pwd=a!b#": [
            "https://db.example.com/x",
            "pwd=a!b#",
        ],
    }
    rows = find_credentials(documents(spark, enumerate(cases))).collect()
    linked = {
        r.text: [r.text[s.start : s.end] for s in r.credentials if s.linked]
        for r in rows
    }
    assert linked == cases


def test_redaction_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "nothing to hide", "nothing to hide"),
        (4, f'é token = "{HEX}" 😀 {FAKE_ACCESS_KEY}', 'é #" 😀 #'),
        (5, HEX, "#"),
        (5, HEX, "#"),
        (5, f"or {HEX}!", "or #!"),
        (None, f"token={HEX}-{HEX}-x y", "# y"),
        (None, "user=maria pwd=hunter2.", "# #"),
    ]
    input_df = table(spark, rows, "doc_id bigint, text string, wanted string")
    input_df = with_conflicting_columns(
        input_df, "credentials", "document", "spans", "start", "a.b"
    )
    redacted_df = redact_credentials(input_df, mask="#")
    assert [(r.text == r.wanted, r.spans) for r in redacted_df.collect()] == [
        (True, "spans")
    ] * 9
    assert redacted_df.columns == input_df.columns
    assert redact_credentials(input_df.limit(0)).isEmpty()


def test_sample_findings_match_reference_without_python_udfs(spark, sample_dir):
    texts = read_texts(sample_dir)
    findings = credential_findings(spark, str(sample_dir))
    rows = findings.collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(findings))
