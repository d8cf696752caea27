"""Main text of web pages, on small pages made up for the test."""

from __future__ import annotations

import pytest

from cartwright.llm.main_text import article, extract_main_text, misplaced, tokens

NOTICE = "Read more with a subscription today."


def texts(spark, rows: list[tuple]) -> dict:
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r.page_id: r.text for r in found}


def page(i: int, more: str = "") -> str:
    own = "".join(f"<p>Part {k} of story {i}.</p>" for k in range(i % 3 + 1))
    return f"<html><body><div>Daily paper</div><article><h1>Story {i}</h1>{own}{more}</article></body></html>"


def story(i: int) -> str:
    return "\n".join([f"Story {i}", *[f"Part {k} of story {i}." for k in range(i % 3 + 1)]])


def test_text_repeated_inside_articles_is_template(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f"<p>{NOTICE}</p>" if i != 4 else "")) for i in range(6)]
    rows += [(10, "http://b.example/", page(10, f"<p>{NOTICE}</p>"))]
    assert texts(spark, rows) == {i: story(i) for i in range(6)} | {10: f"{story(10)}\n{NOTICE}"}


def test_short_text_that_is_repeated_by_chance_stays(spark):
    rows = [(i, f"http://a.example/{i}", page(i, "<p>Yes.</p>" * (i % 4))) for i in range(8)]
    assert texts(spark, rows) == {i: "\n".join([story(i), *["Yes."] * (i % 4)]) for i in range(8)}


def test_classes_are_ordered_and_nested():
    outer, inner = (1, [10, 11, 12]), (2, [20, 21])
    assert misplaced([10, 20, 21, 20, 21, 11, 12], [outer, inner]) == set()
    assert misplaced([10, 12, 11], [outer, inner]) == {1}
    assert misplaced([10, 20, 11, 21, 12], [outer, inner]) == {2}


def test_copies_of_a_page_count_once(spark):
    plain = lambda i: page(i).replace("article>", "section>")
    rows = [(i, f"http://a.example/{i}", plain(1)) for i in range(3)] + [(3, "http://a.example/3", plain(2))]
    rows += [(i, None, plain(5)) for i in range(10, 14)]
    whole = lambda i: f"Daily paper\n{story(i)}"
    assert texts(spark, rows) == {i: whole(1) for i in range(3)} | {3: whole(2)} | {i: whole(5) for i in range(10, 14)}


def test_template_never_takes_the_only_text(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f"<p>{NOTICE}</p>")) for i in range(5)]
    rows += [(5, "http://a.example/5", f"<html><body><article><p>{NOTICE}</p></article></body></html>")]
    assert texts(spark, rows) == {i: story(i) for i in range(5)} | {5: NOTICE}


OWN = "<article><h1>Title</h1><p>Own text.</p></article>"


@pytest.mark.parametrize(
    "html",
    [
        f'<body class="no-sidebar">{OWN}</body>',
        f'<body class="sidebar">{OWN}</body>',
        f'<div class="content has-sidebar">{OWN}<div class="sidebar">Links</div></div>',
        f'<form action="/"><nav>Home</nav>{OWN}<div class="related"><article>Another</article></div></form><div>2020</div>',
        '<form><nav>Home</nav><div>Title</div><p>Own text.</p><select><option>One</select></form><div>2020</div>',
        f'<div class="widget">{OWN}</div>',
        f'<svg width="1" title="a>b"/>{OWN}<svg><path d="M0"/><text>Drawn</text></svg>',
        '<div>Title</div><p>Own text.</p><aside><article>Another</article></aside><form>Name</form>',
    ],
)
def test_elements_around_the_text_do_not_hide_it(html):
    assert [t.text for t in article(tokens(html))] == ["Title", "Own text."]
