"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop-word density.
The second resolves the remaining blocks from the labels of their nearest decided neighbours
(Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011). Both passes process
every visible block of every page. Pages are independent, so no shuffle is needed.

Markup is an additional signal, which is checked against the page's *prose*: the blocks that the
first pass finds long enough, with high stop-word density and low link density. A boilerplate marker
is ignored if it would remove more prose than it leaves. Article markup preserves the article's short
blocks, and isolated paragraphs outside it are dropped if the article has more prose than they do.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from primaledger.llm.arrays import iter_text_chunks
from primaledger.llm.html_blocks import (
    Block,
    BoilerplateMarker,
    Page,
    Region,
    parse_page,
)
from primaledger.llm.stop_words import STOP_WORDS


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.18
    least_article_share: float = 0.25
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    CONTENT = auto()
    BOILERPLATE = auto()
    LIKELY = auto()
    UNDECIDED = auto()


_PROSE_LABELS = (Label.CONTENT, Label.LIKELY)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a `text` column with the content blocks of the full `html`, joined by single spaces.

    All rows are preserved, including duplicates. Null, empty and boilerplate-only pages get an
    empty string; malformed markup is parsed on a best-effort basis. An existing `text` column is
    replaced, and all others pass through.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            texts = [extract_page_text(html or "", rules) for html in chunk.to_pylist()]
            yield pa.array(texts, pa.string())

    return pages.withColumn("text", extract(col("html").cast("string")))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    if false_positives := _find_false_positive_markers(page, rules):
        page = parse_page(html, false_positives)
    blocks = page.blocks
    article_indices = _find_article_blocks(page, rules)
    labels = [
        (
            Label.BOILERPLATE
            if block.is_furniture
            else classify_block(block, rules, i in article_indices)
        )
        for i, block in enumerate(blocks)
    ]
    for i in _find_isolated_blocks(blocks, labels, article_indices):
        labels[i] = Label.BOILERPLATE
    keep_mask = classify_by_context(blocks, labels, Label.BOILERPLATE)
    # Treat the article's boundaries as content to keep its leading and trailing short blocks.
    indices = sorted(article_indices)
    article_mask = classify_by_context(
        [blocks[j] for j in indices], [labels[j] for j in indices], Label.CONTENT
    )
    for i, keep in zip(indices, article_mask):
        keep_mask[i] |= keep
    return " ".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    length = len(block.text)
    if block.is_title and in_article:
        return Label.CONTENT
    if _is_link_heavy(block, rules):
        return Label.BOILERPLATE
    if length < rules.short_length or block.heading:
        return Label.UNDECIDED
    words = block.text.lower().split()
    density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if density >= rules.high_stop_density and length >= rules.long_length:
        return Label.CONTENT
    if density >= rules.low_stop_density:
        return Label.LIKELY
    # Within an article, text without stop words is a table, code or another language.
    return Label.UNDECIDED if in_article else Label.BOILERPLATE


def classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], boundary_label: Label
) -> list[bool]:
    """Return whether to keep each block, based on its neighbours' labels (second pass).

    Both ends of the sequence are padded with `boundary_label`. An unresolved block inherits its
    neighbours' label when they agree. Between content and boilerplate, likely blocks become
    content, headings take the following label, and other blocks take `boundary_label`.
    """
    body_labels = (label for block, label in zip(blocks, labels) if not block.heading)
    has_content = boundary_label is Label.CONTENT or Label.CONTENT in body_labels
    resolved = list(labels)
    for i, neighbours in enumerate(_decided_neighbours(labels, boundary_label)):
        if labels[i] is Label.LIKELY:
            is_content = Label.CONTENT in neighbours or not has_content
            resolved[i] = Label.CONTENT if is_content else boundary_label

    def resolve_label(
        block: Block, label: Label, neighbours: tuple[Label, Label]
    ) -> Label:
        if label is not Label.UNDECIDED:
            return label
        before, after = neighbours
        return after if block.heading or before is after else boundary_label

    final_labels = map(
        resolve_label, blocks, resolved, _decided_neighbours(resolved, boundary_label)
    )
    return [label is Label.CONTENT for label in final_labels]


def _decided_neighbours(
    labels: Sequence[Label], boundary_label: Label
) -> list[tuple[Label, Label]]:
    """Return the labels of the nearest decided blocks before and after each block."""

    def forward_fill(previous: Label, label: Label) -> Label:
        return label if label in (Label.CONTENT, Label.BOILERPLATE) else previous

    before = list(accumulate(labels, forward_fill, initial=boundary_label))[:-1]
    after = list(accumulate(reversed(labels), forward_fill, initial=boundary_label))[
        :-1
    ]
    return list(zip(before, reversed(after)))


def _is_link_heavy(block: Block, rules: BlockRules) -> bool:
    return block.link_chars > rules.max_link_density * len(block.text)


def _content_length(block: Block, rules: BlockRules) -> int:
    """Return the block's length, or 0 if it is marked as boilerplate or is link-heavy."""
    return 0 if block.is_furniture or _is_link_heavy(block, rules) else len(block.text)


def _content_weight(block: Block, rules: BlockRules) -> int:
    """Return the length of prose or of a marked article's tables, verse or code; otherwise 0."""
    if block.region >= Region.MAIN:
        return _content_length(block, rules)
    return len(block.text) if classify_block(block, rules) in _PROSE_LABELS else 0


def _find_false_positive_markers(
    page: Page, rules: BlockRules
) -> frozenset[BoilerplateMarker]:
    """Find the boilerplate markers that would remove more prose than they leave.

    Markers that remove the most prose are checked first, so text recovered from a wrapper counts
    as remaining prose for the markers nested in it. A comment section can be longer than the text
    it follows, so its marker is kept in that case.
    """
    blocks = page.blocks
    if (
        sum(_content_weight(block, rules) for block in blocks if block.is_furniture)
        < rules.long_length
    ):
        return frozenset()
    weights = np.array([_content_weight(block, rules) for block in blocks])
    is_boilerplate = np.array([block.is_furniture for block in blocks])
    is_title = np.array([block.is_title for block in blocks])
    marker_counts = np.zeros(len(blocks), int)
    removed = {}
    for marker, spans in page.marked.items():
        for span in spans:
            marker_counts[span] += is_boilerplate[span]
        # Deduplicate so that a repeated notice counts only once.
        distinct = {tuple(blocks[span]): span for span in spans}
        removed[marker] = sum(
            weights[span] @ is_boilerplate[span] for span in distinct.values()
        )

    false_positives = set()
    for marker in sorted(removed, key=removed.get, reverse=True):
        spans, remaining = page.marked[marker], weights * (marker_counts == 0)
        if removed[marker] < rules.long_length or removed[marker] <= remaining.sum():
            break
        follows_text = remaining[: spans[0].start].sum() >= rules.long_length
        if marker.names_comments and follows_text and not is_title[spans[0]].any():
            continue
        false_positives.add(marker)
        for span in spans:
            marker_counts[span] -= is_boilerplate[span]
    return frozenset(false_positives)


def _find_isolated_blocks(
    blocks: Sequence[Block], labels: Sequence[Label], article_indices: set[int]
) -> list[int]:
    """Return indices of isolated prose blocks outside the article, if the article has more prose."""

    def prose_length(indices: Iterable[int]) -> int:
        return sum(len(blocks[i].text) for i in indices if labels[i] in _PROSE_LABELS)

    def is_separator(i: int) -> bool:
        return i in article_indices or labels[i] is Label.BOILERPLATE

    indices = (i for i, block in enumerate(blocks) if not block.is_furniture)
    isolated = []
    for is_separator_run, run in groupby(indices, is_separator):
        prose_indices = [i for i in run if labels[i] in _PROSE_LABELS]
        if not is_separator_run and len(prose_indices) == 1:
            isolated += prose_indices
    return isolated if prose_length(isolated) < prose_length(article_indices) else []


def _find_article_blocks(page: Page, rules: BlockRules) -> set[int]:
    """Return the article's block indices, adding weaker heuristics until most text is covered."""
    lengths = [_content_length(block, rules) for block in page.blocks]
    article_indices = set()
    for heuristic in (
        _find_article_by_markup,
        _find_article_by_title,
        _find_article_by_text_share,
    ):
        article_indices.update(heuristic(page, rules))
        if 2 * sum(lengths[i] for i in article_indices) > sum(lengths):
            break
    return article_indices


def _find_article_by_markup(page: Page, rules: BlockRules) -> Sequence[int]:
    """Find the blocks marked up as the article, if they have enough text or all the page's titles."""
    blocks = page.blocks
    lengths = [_content_length(block, rules) for block in blocks]
    main_indices = [i for i, block in enumerate(blocks) if block.region >= Region.MAIN]
    title_indices = {
        i for i, block in enumerate(blocks) if block.is_title and lengths[i]
    }
    for region in (Region.ARTICLE, Region.MAIN):
        indices = [i for i in main_indices if blocks[i].region >= region]
        length = sum(lengths[i] for i in indices)
        has_titles = title_indices and title_indices.issubset(indices[:-1])
        if has_titles or length > rules.least_article_share * sum(lengths):
            return [
                j
                for j in main_indices
                if blocks[j].region >= region or blocks[j].is_title
            ]
    return []


def _find_article_by_title(page: Page, rules: BlockRules) -> Sequence[int]:
    """Find the blocks of the smallest element that starts with the title and has enough text."""
    for group in _groups_above_text_share(rules.least_article_share, page, rules):
        first_block = page.blocks[group.start]
        if first_block.is_title and _content_length(first_block, rules):
            return [
                i
                for i in range(group.start, group.stop)
                if not page.blocks[i].is_furniture
            ]
    return []


def _find_article_by_text_share(page: Page, rules: BlockRules) -> Sequence[int]:
    """Find the blocks of the smallest element with most of the text, if it has no boilerplate."""
    group = next(_groups_above_text_share(0.5, page, rules), slice(0, 0))
    is_all_content = all(_content_length(block, rules) for block in page.blocks[group])
    return range(group.start, group.stop) if is_all_content else []


def _groups_above_text_share(
    share: float, page: Page, rules: BlockRules
) -> Iterator[slice]:
    prefix_sums = list(
        accumulate((_content_length(block, rules) for block in page.blocks), initial=0)
    )
    return (
        g
        for g in page.groups
        if prefix_sums[g.stop] - prefix_sums[g.start] > share * prefix_sums[-1]
    )
