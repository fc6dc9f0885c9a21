"""Main text of small pages that were made up for these tests."""

import re
from html import unescape
from time import perf_counter

import pytest

from newslens.llm.html_text import extract_text, main_text, page_texts
from newslens.sources.tables import read_table

PROSE = "The cat and the dog were in the house when it began to rain, and they had to stay there for the night."
FOREIGN = [
    "Wczoraj wieczorem nad miastem przeszła gwałtowna burza, która zerwała dachy kilkunastu domów i powaliła drzewa przy głównej ulicy. "
    "Strażacy pracowali przez całą noc, a mieszkańcy pomagali sobie nawzajem usuwać gałęzie.",
    "Вчера вечером над городом прошла сильная гроза, которая сорвала крыши с нескольких домов и повалила деревья на главной улице.",
    "昨天晚上一场强烈的雷暴袭击了这座城市，掀翻了十几栋房屋的屋顶，并刮倒了主要街道两旁的许多树木。消防员整夜都在工作，居民们互相帮助清理倒下的树枝，直到第二天早上道路才恢复通行。",
]


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; short", "plain & short"),
        (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{PROSE}<p>No.<br>Yes</article><footer>{PROSE}</footer>", f"Title\n{PROSE}\nNo. Yes"),
        (f"<div class='cookie-notice'>{PROSE}</div><div>{PROSE}</div><div id=comments><p>{PROSE}</p></div>", PROSE),
        (f"<p>{PROSE}</p><p><a>{PROSE}</a></p><p>{PROSE}<script>x='</p>'</script></p>", f"{PROSE}\n{PROSE}"),
        (f"<div>Short</div><div>{PROSE}</div><div>Also short</div>", f"Short\n{PROSE}\nAlso short"),
        (f"<ul><li><a>One</a></li><li><a>Two</a></li><li>x</li><li><a>Three</a></li></ul><div><p>{PROSE}</p><p>End</p></div>", f"{PROSE}\nEnd"),
        (f"<main><div class=ad>{PROSE}</div><b>Bold</b> and&nbsp;\n <i>more</i><!-- <p>no</p> --></main><!-- open {PROSE}", "Bold and more"),
        ("<p title='a > b'>1 &lt; 2</p>", "1 < 2"),
        (f"<div id=page class='has-sidebar'><article class='post category-social'><p>{PROSE}</p></article><div class=sidebar>{PROSE}</div></div>", PROSE),
        (f"<div id=page class='has-sidebar'><div><p>{PROSE}</p></div><div class=sidebar>Short</div></div>", PROSE),
        (f"<main><h1>Title</h1><div class=social-page><article>{PROSE}</article></div></main>", f"Title\n{PROSE}"),
        (f"<article>{PROSE}</article><div id=comments><article class=comment>{PROSE}</article></div>", PROSE),
        (f"<article><p class=ad>Buy<p>{PROSE}<ul><li class=ad>Buy<li>One</ul></article>", f"{PROSE}\nOne"),
        ("<div class=ad>Buy</div><nav>Home</nav>", ""),
        (f"<article><h1><a>Title</a></h1><figure><img><figcaption>A cat</figcaption></figure><p>{PROSE}<ul><li><a>Source</a><li>Book</ul></article>",
         f"Title\nA cat\n{PROSE}\nSource\nBook"),
        (f"<article><p>{PROSE}</p><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><ul class=menu><li><a>Home</a></ul><h2><a>More</a></h2></article>",
         f"{PROSE}\nOne\nTwo\nThree\nMore"),
        ("<article><p>x = 1 <span class='comment'># set x</span> y <a class='social-link'>find</a> it</p></article>", "x = 1 # set x y find it"),
        ("<article><p>So <math><mi>x</mi><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup><annotation>x=y^2</annotation></math> holds.</p></article>", "So x=y2 holds."),
        (f"<article><ul class=x><li class=ad>Buy<ul><li>or sell</ul><li>One</ul><p>{PROSE}</article>", f"One\n{PROSE}"),
        *[(f"<ul><li><a>{PROSE}</a></li></ul><div><h1>1</h1><p>{text}</p><p>{text}</p></div>", f"1\n{text}\n{text}") for text in FOREIGN],
    ],
)
def test_small_pages(html, text):
    assert main_text(html) == text


def test_articles_of_crawled_pages(spark, data_001):
    """Articles are marked in these pages, so cutting them out by their tags must give the same text."""
    got = {r.page_id: r.text for r in page_texts(spark, data_001).collect()}
    for row in read_table(spark, data_001, "pages").collect():
        article = row.html.split("<article>")[1].split("</article>")[0]
        parts = [" ".join(unescape(re.sub("<[^>]*>", " " if "br" in x else "", x)).split()) for x in re.split("</?(?:p|h1)>", article.replace("<br>", " "))]
        assert got[row.page_id] == "\n".join(filter(None, parts))


def test_other_columns_stay(table):
    got = extract_text(table([(None, "old", None), (1, "old", "<p>new</p>")], "page_id long, text string, html string")).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, "new")]
    assert extract_text(table([], "page_id long, html string")).count() == 0


@pytest.mark.parametrize("start", ["<div>", "<li class=ad><ul><div>", "<table><tr><td>"])
def test_deeply_nested_pages_take_no_longer_for_it(start):
    began = perf_counter()
    assert main_text(start + "<div>" * 50_000 + "<b>" * 25_000 + "<li>" * 25_000 + "End" + "</b>" * 25_000 + "</p>" * 25_000 + "</div>" * 50_000) in ("End", "")
    assert perf_counter() - began < 5
