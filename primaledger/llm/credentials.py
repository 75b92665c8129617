"""Detect and redact credentials in text using only built-in Spark functions.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns
are specific enough to be reported on their own. Weak patterns, such as a user name or a URL, are
common, so they are reported only when an interval join finds a complementary match nearby in the
same scope: the same paragraph, or the same section of a configuration file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from primaledger.llm.rows import select_with_passthrough, restore_with_results
from primaledger.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"


@dataclass(frozen=True)
class CredentialRule:
    """A regex rule that detects one kind of credential component.

    Matches are leftmost and non-overlapping, and `pattern` must never match the empty string.
    A match is dropped if its `value_group` has fewer than `shortest` characters. Matches of a
    `weak` rule are reported only near a complementary match.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    shortest: int = 1
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        shortest=12,
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    CredentialRule("hex", SECRET, "[0-9a-f]{16,}"),
)
_ACCOUNT_PATTERN = rf"(?i)(?:user(?:_?name)?|login|(?:account|app|client|key)_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{3,}}"
_PASSWORD_PATTERN = rf"""(?i)p(?:assword|asswd|wd|ass(?<![a-z]pass)){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}"""
# A run of 32 or more key characters containing a digit, a lowercase and an uppercase letter.
_KEY_CHAR_PATTERN = r"[\w+/-]"
_OPAQUE_TOKEN_PATTERN = rf"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{32}})(?={_KEY_CHAR_PATTERN}*\d)(?={_KEY_CHAR_PATTERN}*[a-z])(?={_KEY_CHAR_PATTERN}*[A-Z]){_KEY_CHAR_PATTERN}+=?=?"
_ENDPOINT_PATTERN = rf"""(?i)\b[a-z][a-z\d+]{{1,15}}://[^\s"'<>]+|(?:host|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]+"""
WEAK_RULES = (
    CredentialRule("account", IDENTIFIER, _ACCOUNT_PATTERN, weak=True),
    CredentialRule("password", SECRET, _PASSWORD_PATTERN, weak=True),
    CredentialRule("opaque", SECRET, _OPAQUE_TOKEN_PATTERN, weak=True),
    CredentialRule("endpoint", ENDPOINT, _ENDPOINT_PATTERN, weak=True),
)
RULES = STRONG_RULES + WEAK_RULES

# A blank line, or a section header such as `[production]`.
_SCOPE_BREAK = CredentialRule(
    "break", "break", r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)", weak=True
)
_SPANS_TYPE = "array<struct<start:bigint,end:bigint,kind:string,linked:boolean>>"


def find_credentials(
    documents: DataFrame,
    rules: Sequence[CredentialRule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a `credentials` column of the spans found in the full `text`, sorted by start and rule.

    A span has `start` and `end` (zero-based code point offsets, end exclusive), `kind`, and
    `linked`, which is true for a weak match with a complementary match at most `max_distance`
    characters away. A weak match is dropped if a strong match with the same role covers it.

    All rows are preserved. Null and empty texts get no spans, and rows with a null or duplicate
    `doc_id` get the spans of their own text. An existing `credentials` column is replaced, and all
    others pass through. All shuffles are keyed by document, so duplicate texts do not cause skew.
    """
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")
    matches = _parts(documents.select(join_key, "text"), rules)
    reported = matches.filter(~col("weak")).unionByName(
        _find_linked_matches(matches, max_distance)
    )
    sorted_spans = array_sort(
        collect_list(struct("start", "rule", "end", "kind", "weak"))
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("rule")).cast(
        _SPANS_TYPE
    )
    document_spans = reported.groupBy("document").agg(spans.alias("spans"))
    joined = select_with_passthrough(documents, join_key).join(
        document_spans, "document", "left"
    )
    return restore_with_results(
        joined, credentials=coalesce("spans", array().cast(_SPANS_TYPE))
    )


def redact_credentials(
    documents: DataFrame,
    rules: Sequence[CredentialRule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
    mask: str = MASK,
) -> DataFrame:
    """Run `find_credentials` and replace each group of overlapping spans in `text` with `mask`.

    Texts without spans, including nulls, are unchanged.
    """
    text, spans = col("text"), col("credentials")
    # With starts and ends sorted separately, unredacted text lies between an end and the next start.
    gap_starts = array_prepend(array_sort(spans["end"]), lit(0).cast("bigint"))
    gap_ends = array_append(spans["start"], length(text).cast("bigint"))
    unredacted_segments = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: when(start <= end, substring(text, start + 1, end - start)),
    )
    masked = when(size(spans) > 0, array_join(unredacted_segments, mask)).otherwise(
        text
    )
    return find_credentials(documents, rules, max_distance).withColumn("text", masked)


def _parts(texts: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return one row per match, with its offsets and scope index."""
    # Prefilter: a text with neither a strong match nor a secret has nothing to report.
    prefilter_rules = [rule for rule in rules if not rule.weak or rule.role == SECRET]
    is_candidate = array_contains(
        array(*(col("text").rlike(r.pattern) for r in prefilter_rules)), True
    )
    matches = [
        _extract_matches(rule, index)
        for index, rule in enumerate([*rules, _SCOPE_BREAK])
    ]
    rule_window = Window.partitionBy("document", "rule").orderBy("number")
    document_window = Window.partitionBy("document").orderBy("start")
    is_break = col("role") == _SCOPE_BREAK.role
    return materialize(
        texts.filter(is_candidate)
        .select("document", inline(concat(*matches)))
        .repartition("document")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_break).over(document_window))
        .filter(col("valid") & ~is_break)
        .select("document", "scope", "start", "end", "rule", "kind", "role", "weak")
    )


def _extract_matches(rule: CredentialRule, rule_index: int) -> Column:
    """Extract each match with the preceding gap's length, so a running sum can derive offsets."""
    text, pattern = col("text"), lit(rule.pattern)
    full_matches = regexp_extract_all(text, pattern, 0)
    matches = arrays_zip(
        full_matches.alias("whole"),
        regexp_extract_all(text, pattern, rule.value_group).alias("value"),
        split(text, pattern).alias("gap"),
    )
    return transform(
        F.filter(matches, lambda match: match["whole"].isNotNull()),
        lambda match, index: struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.weak).alias("weak"),
            index.alias("number"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["value"]) >= rule.shortest).alias("valid"),
        ),
    )


def _find_linked_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak matches that have a complementary match within `max_distance`.

    Matches covered by a strong match with the same role are excluded. The interval join uses bins
    of width `max_distance + 1`. Matches of one rule do not overlap, so the number of matches per
    bin is bounded regardless of how many the text has.
    """

    def explode_bins(margin: int) -> Column:
        start = col("start") - margin
        end = col("end") + margin
        width = max_distance + 1
        return explode(sequence(floor(start / width), floor(end / width))).alias("cell")

    other = col("other")
    weak_matches = matches.filter("weak").select("*", explode_bins(max_distance))
    candidates = matches.select(
        "document",
        "scope",
        explode_bins(0),
        struct("start", "end", "role", "weak").alias("other"),
    )
    is_near = (other["start"] <= col("end") + max_distance) & (
        other["end"] >= col("start") - max_distance
    )
    is_complementary = (col("role") == SECRET) != (other["role"] == SECRET)
    covers = (other["start"] <= col("start")) & (other["end"] >= col("end"))
    supersedes = covers & ~other["weak"] & (other["role"] == col("role"))
    return (
        weak_matches.join(candidates, ["document", "scope", "cell"])
        .filter(is_near)
        .groupBy(*matches.columns)
        .agg((bool_or(is_complementary) & ~bool_or(supersedes)).alias("is_linked"))
        .filter("is_linked")
        .drop("is_linked")
    )
