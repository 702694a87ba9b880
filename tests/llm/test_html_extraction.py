"""Test main text extraction on synthetic sites, with and without semantic markup."""

import random
from functools import cache

import pytest

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tidevault.llm.alignment import find_lcs_positions
from tidevault.llm.html_extraction import extract_main_text
from tidevault.llm.html_lines import Zone, visible_lines

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED_LINE = "Many articles end with this line."


def generate_paragraphs(seed: object) -> list[str]:
    return [*(prose((seed, i), 12).replace("\n", " ") for i in range(3)), SHARED_LINE]


def make_plain_page(section: str, lines: list[str]) -> str:
    """Build a page whose boilerplate can only be detected by diffing against another page."""
    body = "".join(f"<p>{line}</p>" for line in lines)
    header = f"<div>Welcome to the {section}</div><div><p>We keep {section} crumbs.</p></div>"
    return (
        f"<html><body>{header}<div>{body}</div><p>The {section} team</p></body></html>"
    )


def make_semantic_page(seed: int, lines: list[str]) -> str:
    """Build a page with unique boilerplate around the article and one shared line inside it."""
    body = "".join(f"<p><b>{line}<br>" for line in lines[1:])
    return (
        f"<title>{seed}</title><script>var end = '</p>{seed}';</script><header>Top {seed}</header>"
        f'<nav><li><a href="/">Menu {seed}</a></nav><div class="ad">Buy {seed}</div><p>Loose {seed}'
        f"<article><header><h1>{lines[0]}</h1></header><div>Tell a friend</div>{body}"
        f'<aside>More {seed}</aside><form>Vote {seed}</form><section id="comments">'
        f"<article><p>Reader {seed}</article></section></article><footer>End {seed}"
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_extracts_only_article_text(request, session):
    rows, expected = [], []
    for page_id in range(90):
        section = ["blog", "news", "shop"][page_id % 3]
        lines = generate_paragraphs(page_id)
        html = (
            make_semantic_page(page_id, lines)
            if section == "news"
            else make_plain_page(section, lines)
        )
        # Each page has an exact duplicate at the next URL; some also have a one-line revision.
        url = (
            f"https://{'hot' if page_id < 78 else 'small'}.example/{section}/{page_id}"
        )
        rows += [(page_id, url, html), (page_id, f"{url}?ref=feed", html)]
        expected += [(page_id, "\n".join(lines))] * 2
        if page_id % 10 == 0:
            rows.append((-page_id, f"{url}/v2", html.replace(lines[1], "Revised.")))
            expected.append((-page_id, "\n".join(lines).replace(lines[1], "Revised.")))
    extracted_df = extract_main_text(
        make_df(request.getfixturevalue(session), PAGE_SCHEMA, rows)
    )
    assert_same_rows(extracted_df.select("page_id", "text"), expected)


def test_diff_only_mode_removes_exactly_the_aligned_lines(spark):
    pages = {"/a/1": "x one y z", "/a/2": "x y two z", "/b": "two three"}
    rows = [
        (1, f"//site{path}", "<p>".join(words.split())) for path, words in pages.items()
    ]
    extracted_df = extract_main_text(
        make_df(spark, PAGE_SCHEMA, rows), trust_markup=False
    )
    actual = collect_sorted_rows(extracted_df.select("url", "text", "n_shared_lines"))
    assert actual == [
        ("//site/a/1", "one", 3),
        ("//site/a/2", "two", 3),
        ("//site/b", "three", 1),
    ]


def test_handles_edge_case_pages(spark):
    long_article = [f"line {i % 50}" for i in range(3_000)]
    cases = [
        ((None, None, None), ""),
        ((1, "http://a.example/", ""), ""),
        ((2, "no url", "just  text"), "just text"),
        ((2, "no url", "just  text"), "just text"),
        ((3, None, "<p>just text<p>and more"), "just text\nand more"),
        ((4, "http://alone.example/", '<a href="/">Home</a><p>Only page'), "Only page"),
        (
            (5, "http://b.example/1", "<article><p>" + "<p>".join(long_article)),
            "\n".join(long_article),
        ),
        (
            (6, "http://b.example/2", "<article><p>" + "<p>".join(long_article[::-1])),
            "\n".join(long_article[::-1]),
        ),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [row for row, _ in cases])
    )
    extracted_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert_same_rows(extracted_df, [(*row[:2], text) for row, text in cases])


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a&amp;lt;b &copy;&#233;\n\t <i>c</i>d </p>", ["a&lt;b ©é cd"]),
        ('<p title="a>b">x<!-- <p>y --><style>p{}</style>z', ["xz"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><table><td>e<td>f", list("abcdef")),
        (
            '<p class="notice">a<p>b<button>c</button><span hidden>d</span></i></div>',
            ["b"],
        ),
        ('<body class="sidebar"><div class="has-sidebar readme">a</div>', ["a"]),
        ("<form><nav>a</nav><article>b</article></form>", ["b"]),
        ("a < b <![odd]> c<p>d<a href='cut", ["a < b c", "d"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_visible_lines_handles_edge_case_markup(html, lines):
    assert [
        line.text for line in visible_lines(html) if line.zone != Zone.FURNITURE
    ] == lines


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(0)
    for _ in range(400):
        left, right = (
            tuple(rng.choices(range(6), k=rng.randrange(20))) for _ in range(2)
        )
        positions, right_iter = find_lcs_positions(left, right), iter(right)
        assert positions == sorted(set(positions))
        assert all(left[i] in right_iter for i in positions)
        assert len(positions) == lcs_length(left, right)
