"""Article texts of made-up pages in several templates, marked up by hand."""

from __future__ import annotations

import pytest

from starloom.llm import html_text

FIRST = "The river was high that morning, and the people of the town stood on the bridge to look at it."
SECOND = "By noon it had reached the mill, where two of the boats were tied to the old wall with a chain."
RUSSIAN = "Утром река поднялась, и жители города стояли на мосту и смотрели, как вода идёт мимо старой мельницы."
POLISH = "Rano rzeka wezbrała, mieszkańcy miasteczka stali przy moście, patrząc, jak woda płynie obok starego młyna."
MENU = '<ul class="menu"><li><a href="/">Home</a><li><a href="/news">News</a></ul>'

PAGES = {
    "share count inside a sentence": (
        f'<body><div><p>{FIRST} <span class="share">3</span> More.</p><p>{SECOND}</p></div></body>', f"{FIRST} More.\n{SECOND}"),
    "nested spans": (
        f'<div><p><span>{FIRST}</span> <span class="share"><span>3</span> shares</span> End.</p><p>{SECOND}</p></div>',
        f"{FIRST} End.\n{SECOND}"),
    "span that is never closed": (f'<div><p>{FIRST} <span class="ad">Buy</p><p>{SECOND}</p></div>', f"{FIRST}\n{SECOND}"),
    "anchor without a link": (f'<body><a id="s1"/><p>{FIRST}</p><a name="s2"><p>{SECOND}</p></body>', f"{FIRST}\n{SECOND}"),
    "link that is never closed": (f'<div><p><a href="/x">Top</p><p>{FIRST}</p><p>{SECOND}</p></div>', f"{FIRST}\n{SECOND}"),
    "layout in the class name": (
        f'<div class="content no-sidebar"><p>{FIRST}</p></div><div class="sidebar"><p>{SECOND}</p></div>', FIRST),
    "another script": (f"{MENU}<div><p>{RUSSIAN}</p><p>{RUSSIAN}</p></div>", f"{RUSSIAN}\n{RUSSIAN}"),
    "another language": (f"{MENU}<div><p>{POLISH}</p></div><footer>{FIRST}</footer>", POLISH),
    "article element": (
        f"<header><h1>The Town Paper</h1></header><article><h2>High water</h2><p>{FIRST}</p></article>"
        f'<section id="comments"><p>{SECOND}</p></section>', f"High water\n{FIRST}"),
    "table layout": (f'<table><tr><td>{MENU}<td><b>High water</b><br>{FIRST}</table>', f"High water {FIRST}"),
    "card inside a link": (f'<div><p>{FIRST}</p></div><a href="/next"><div>{SECOND}</div></a>', FIRST),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, text = PAGES[name]
    assert html_text.main_text(page) == text


def test_table(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    page, text = PAGES["article element"]
    rows = [(1, "u", page, 7, "x"), (1, "u", page, 7, "x"), (2, None, None, None, None), (None, "v", "", None, None),
            (3, "w", f"<p>{FIRST} </p>" * 3000, None, None)]
    got = html_text.extract(spark.createDataFrame(rows, schema)).collect()
    long = "\n".join([FIRST] * 3000)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0), (None, "v", "", 0), (3, "w", long, len(long))], key=str)
    assert html_text.extract(spark.createDataFrame([], schema)).count() == 0
