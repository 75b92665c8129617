import html
import re

import pytest

from primaledger.llm.main_text import extract_main_text, extract_page_text
from primaledger.llm.queries import page_texts
from tests.llm.made_up import get_executed_plan, table, with_conflicting_columns

# All pages and their text are synthetic test data.
LONG_PARAGRAPH = (
    "The river is the oldest road of the valley, and it was on its banks that the first of the "
    "villages were built. In the spring it is full of the water from the hills, and by the end of "
    "the summer it is not much more than a stream."
)
MEDIUM_PARAGRAPH = (
    "It is the bridge at the mill that was the first of them to be built in stone."
)
OTHER_PARAGRAPH = LONG_PARAGRAPH.replace("river", "notice")
KEYWORDS = (
    "cheap flights hotels cruises rentals tours tickets deals offers bargains discounts"
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
PARAGRAPHS = [
    LONG_PARAGRAPH.replace("river", name)
    for name in ("brook", "canal", "creek", "firth")
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
PROSE = " ".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><p>{OTHER_PARAGRAPH}</p></nav>",
        f"<aside>{OTHER_PARAGRAPH}</aside>",
        f"<footer>{OTHER_PARAGRAPH}</footer>",
        f"<form><label>{OTHER_PARAGRAPH}</label><textarea>Your words</textarea></form>",
        f"<div class='cookieNotice'>{OTHER_PARAGRAPH}</div>",
        f"<div class='ad-slot'><div>{OTHER_PARAGRAPH}</div></div>",
        f"<div role=complementary>{OTHER_PARAGRAPH}</div>",
        f"<section id=comments><article><p>{OTHER_PARAGRAPH}</p></article></section>",
        f"<p hidden>{OTHER_PARAGRAPH}</p><p style='display: none'>{OTHER_PARAGRAPH}</p>",
        f"<script>var p = '</p>{OTHER_PARAGRAPH}';</script><style>p {{}}</style><!-- <p>{OTHER_PARAGRAPH} -->",
        MENU,
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_at_any_position(furniture, wrapper):
    page = f"{furniture}<{wrapper}><p>{LONG_PARAGRAPH}</p>{furniture}<p>{LONG_PARAGRAPH}</p></{wrapper}>{furniture}"
    assert extract_page_text(page) == f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}"


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        (
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        ([MENU, "Short.", MENU, LONG_PARAGRAPH], [LONG_PARAGRAPH]),
        ([LONG_PARAGRAPH, "All rights reserved", MENU], [LONG_PARAGRAPH]),
        (
            [LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH, MENU],
            [LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH],
        ),
        ([MENU, MEDIUM_PARAGRAPH, MENU, LONG_PARAGRAPH], [LONG_PARAGRAPH]),
        ([MENU, MEDIUM_PARAGRAPH, MENU], [MEDIUM_PARAGRAPH]),
        ([LONG_PARAGRAPH, KEYWORDS, LONG_PARAGRAPH], [LONG_PARAGRAPH, LONG_PARAGRAPH]),
        ([MENU, "Short."], []),
    ],
)
def test_classifies_ambiguous_blocks_by_neighbours_without_semantic_markup(
    blocks, kept
):
    assert extract_page_text(
        "".join(f"<div>{block}</div>" for block in blocks)
    ) == " ".join(kept)


def test_keeps_heading_only_when_followed_by_content():
    page = f"{MENU}<h2>Rivers</h2><p>{LONG_PARAGRAPH}</p><h2>Read on</h2>{MENU}"
    assert (
        extract_page_text(page)
        == extract_page_text(f"<article>{page}</article>")
        == f"Rivers {LONG_PARAGRAPH}"
    )


def test_keeps_article_header_and_blocks_without_stop_words():
    article = f"<header><h1>Rivers</h1></header>{MENU}<p>{KEYWORDS}<p>Short."
    page = f"<body class=has-sidebar><header>Site</header><article>{article}</article><p>{OTHER_PARAGRAPH}"
    assert extract_page_text(page) == f"Rivers {KEYWORDS} Short. {OTHER_PARAGRAPH}"


@pytest.mark.parametrize(
    "opening", ["<div class=post-body>", "<div class=x7>", "<table><tr><td>"]
)
def test_detects_article_by_class_name_or_title(opening):
    article = f"{opening}<h1>Rivers</h1><p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>Short.</td></table></div>"
    assert (
        extract_page_text(f"{MENU}{article}<div>{OTHER_PARAGRAPH}</div>")
        == f"Rivers {LONG_PARAGRAPH} {KEYWORDS} Short."
    )


def test_keeps_title_just_outside_article():
    assert (
        extract_page_text(
            f"<main><h1>Rivers</h1><article>{LONG_PARAGRAPH}</article>Short."
        )
        == f"Rivers {LONG_PARAGRAPH}"
    )


def test_keeps_short_leading_and_trailing_blocks_in_main_container():
    page = (
        f"{MENU}<div><p>First.<p>{LONG_PARAGRAPH}<p>Last.</div><p>All rights reserved"
    )
    assert extract_page_text(page) == f"First. {LONG_PARAGRAPH} Last."


@pytest.mark.parametrize(
    "site", ["<header><h1>Site</h1></header>", "<h1><a href=/>Site</a></h1>"]
)
def test_site_name_is_not_treated_as_title(site):
    assert (
        extract_page_text(
            f"<div>{site}{MENU}<p>{LONG_PARAGRAPH}<p>All rights reserved</div>"
        )
        == LONG_PARAGRAPH
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_short_article_blocks_next_to_adverts(wrapper):
    advert = "<div class=ad>Buy</div>"
    page = f"<{wrapper}><h1>Rivers</h1><h2>Spring</h2>{advert}<p>Short.{advert}{LONG_PARAGRAPH}</{wrapper}>"
    assert extract_page_text(page) == f"Rivers Spring Short. {LONG_PARAGRAPH}"


def test_teaser_in_article_tag_does_not_replace_main_text():
    assert (
        extract_page_text(
            f"<p>{LONG_PARAGRAPH}</p>{MENU}<article>Next: lakes</article>"
        )
        == LONG_PARAGRAPH
    )


def test_keeps_main_element_inside_boilerplate_wrapper():
    assert (
        extract_page_text(
            f"<form><div class=sidebar-left><main><p>{LONG_PARAGRAPH}</main></div></form>"
        )
        == LONG_PARAGRAPH
    )


@pytest.mark.parametrize(
    ("opening", "kept"),
    [
        ("<div class=post-title><h1>Rivers</h1><p>By us</p></div>", "Rivers By us"),
        ("<article><h1>Rivers</h1><p>By us</p></article>", "Rivers By us"),
        (f"<main><h1>Rivers</h1>{MENU}</main>", "Rivers"),
        (
            f"<article><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</article>",
            f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
        (
            f"<div><h1>Rivers</h1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>",
            f"Rivers {LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
    ],
    ids=["named title", "titled article", "titled main", "marked lead", "titled lead"],
)
@pytest.mark.parametrize(
    "body",
    [BODY, f"<div>{BODY}</div>", "<br>".join(PARAGRAPHS)],
    ids=["bare", "div", "one block"],
)
def test_keeps_body_text_after_intro_marked_as_article(opening, kept, body):
    assert (
        extract_page_text(f"{MENU}{opening}{body}<footer>{OTHER_PARAGRAPH}</footer>")
        == f"{kept} {PROSE}"
    )


def test_keeps_medium_paragraphs_after_title_container():
    page = f"<div class=post-title><h1>Rivers</h1><p>By us</div>{MENU}<p>{MEDIUM_PARAGRAPH}<p>{MEDIUM_PARAGRAPH}"
    assert (
        extract_page_text(page) == f"Rivers By us {MEDIUM_PARAGRAPH} {MEDIUM_PARAGRAPH}"
    )


def test_teaser_with_own_title_does_not_replace_main_text():
    page = f"<h1>Rivers</h1>{BODY}{MENU}<article><h1>Lakes</h1><p>Next week</article>"
    assert extract_page_text(page) == f"Rivers {PROSE}"


def test_applies_heuristics_to_blocks_outside_large_article():
    trailing_html = f"<p>{LONG_PARAGRAPH}<p>Short.<p>{MEDIUM_PARAGRAPH}<p>{KEYWORDS}<p>All rights reserved"
    assert (
        extract_page_text(f"<article>{BODY}</article>{trailing_html}")
        == f"{PROSE} {LONG_PARAGRAPH} Short. {MEDIUM_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page>{}</form>",
        "<div class=content-sidebar-wrap>{}</div>",
        "<article class='post comments-open'>{}</article>",
        "<form><div class=side-by-side>{}</div></form>",
        "<span class=share-area>{}</span>",
        "<header>{}",
        "<nav>{}",
    ],
)
def test_boilerplate_element_containing_most_text_is_treated_as_layout(wrapper):
    page = wrapper.format(
        f"{MENU}<h1>Rivers</h1>{BODY}<div class=sidebar>{OTHER_PARAGRAPH}</div>"
    )
    assert extract_page_text(page) == f"Rivers {PROSE}"


def test_keeps_body_paragraphs_that_share_a_boilerplate_class():
    body = BODY.replace("<p>", "<p class=share-quote>")
    assert (
        extract_page_text(
            f"<p>{LONG_PARAGRAPH}</p>{body}<footer>{OTHER_PARAGRAPH}</footer>"
        )
        == f"{LONG_PARAGRAPH} {PROSE}"
    )


def test_removes_long_comment_section_only_when_it_follows_main_text():
    assert (
        extract_page_text(
            f"<p>{LONG_PARAGRAPH}</p><section id=comments>{BODY}</section>"
        )
        == LONG_PARAGRAPH
    )
    assert extract_page_text(f"{MENU}<section id=comments>{BODY}</section>") == PROSE


@pytest.mark.parametrize(
    ("end", "kept"), [("</span>.", "One."), ("</p>", "One"), ("", "One")]
)
def test_removes_inline_boilerplate_without_splitting_block(end, kept):
    assert extract_page_text(f"<article><p>One<span class=share>Share{end}") == kept


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &#233;&#x1F600;\n\t<b>bo</b>ld<br>x &lt;p&gt; <a href=/>link</a>."
    assert extract_page_text(page) == "a&b é😀 bold x <p> link."


@pytest.mark.parametrize(
    "damage", ["</div></p></b>", "<![odd[ x ]]>", "<![endif]>", "<?pi?>", "<b><i>"]
)
def test_continues_parsing_after_malformed_markup(damage):
    assert extract_page_text(f"<article><p>One.{damage}<p>Two.") == "One. Two."


@pytest.mark.parametrize(
    "end", ['<p class="cut', "<!-- <b>x</b>", "<a " * 50_000], ids=len
)
def test_drops_unterminated_markup(end):
    assert (
        extract_page_text(f"<article><p>One &#{'9' * 5000}; R&D{end}")
        == "One \ufffd R&D"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    huge_page = "<article>" + "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}" * 20_000
    page = f"<p>{LONG_PARAGRAPH}"
    rows = [(1, None), (2, ""), (3, page), (3, page), (None, huge_page)]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string"), "text", "url"
    )
    extracted_df = extract_main_text(pages_df)
    texts = [row.text for row in extracted_df.collect()]
    assert texts == [
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        " ".join([LONG_PARAGRAPH] * 20_000),
    ]
    assert extracted_df.columns == pages_df.columns
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = spark.read.parquet(str(sample_dir / "pages.parquet")).collect()
    actual = page_texts(spark, str(sample_dir)).collect()
    assert {r.page_id: r.text for r in actual} == {
        p.page_id: extract_article_text(p.html) for p in pages
    }
    assert all(row.n_chars == len(row.text) for row in actual)
