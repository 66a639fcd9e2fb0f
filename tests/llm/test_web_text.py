"""Main text of pages that are made up for the tests."""

import pytest

from hearthbook.llm.web_text import extract_text, main_text

LONG = "It was the first of the long days in the year and they were on the way to the sea with all of their things."
FINNISH = "Kevään ensimmäinen lämmin päivä sai koko kylän liikkeelle, ja rannalla istuttiin pitkälle iltaan saakka ilman kiirettä."
CHINESE = "春天的第一个暖和日子里全村的人都走到海边坐着聊天直到很晚才慢慢地回家" * 3
ODD = "Xq*** zzv&&& qqw$$$ " * 8


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain  words\n here", "plain words here"), ("a &lt; b &amp;&nbsp;c &eacute;", "a < b & c é"),
    (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p><b>{LONG}<br>end<p>Short.</p></article><footer>{LONG}</footer>",
     f"Title\n{LONG} end\nShort."),
    (f"<body class='has-sidebar'><div class=ad>{LONG}</div><p>{LONG}<div id=site-footer>{LONG}</div>", LONG),
    (f"<main><header><h1>Head</h1></header><p>{LONG}</p><section class='comments'><p>{LONG}</p></section><form>{LONG}</form></main>",
     f"Head\n{LONG}"),
    (f"<div><a href=x>{LONG}</a></div><p>{LONG}</p><p>after</p>", f"{LONG}\nafter"),
    (f"<article><h1>Odd</h1><p>{ODD}</p></article>", "Odd\n" + ODD.strip()),
    (f"<div>{ODD}</div><div>near</div><div>{LONG}</div><div>{LONG}</div>", f"near\n{LONG}\n{LONG}"),
    ("<article><p>one</p><script>if (a<b) x='</p>'</script><style>p{}</style><!-- no --><p>tw<i>o</i></p></artic", "one\ntwo"),
    (f"<article><h1>Title</h1><p><a href=x>Author</a></p><p>{LONG}</p></article>", f"Title\nAuthor\n{LONG}"),
    # Names and elements of an aside around the whole page, and languages without listed words.
    (f"<div class='page-with-sidebar'><p>{LONG}</p><div class=sidebar>{LONG[:60]}</div></div>", LONG),
    (f"<article class='post comments-open'><p>{LONG}</p></article>", LONG),
    (f"<form><nav>x</nav><div><p>{LONG}</p></div><div class=ads>buy</div></form>", LONG),
    (f"<div><a href=x>Etusivu</a></div><p>{FINNISH}</p><div class=comments>{FINNISH[:50]}</div>", FINNISH),
    (f"<ul><li><a href=x>首页</a></ul><p>{CHINESE}</p><footer>{CHINESE}</footer>", CHINESE),
    (f"<article><p>{LONG}</p></article><div id=comments>{f'<p>{LONG}</p>' * 9}</div>", LONG),
    (f"<article><p>{LONG}</p><section class=comments>{f'<p>{LONG}</p>' * 9}</section></article>", LONG),
    ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>", "a\nb\nc d"),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 20000 + "x" + "</b>" * 20000) == "x"
    assert main_text("<div class=ad>" * 20000 + "x") == "x"
    assert main_text("<article>" + f"<p>{LONG}</p>" * 5000 + "</article>").count("\n") == 4999


def test_table(spark):
    rows = [(1, "u", "<p>a", "old", "k"), (1, "u", "<p>a", "old", "k"), (None, None, None, None, None)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, Kept string"))
    assert got.columns == ["page_id", "url", "Kept", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "k", "a")] * 2 + [(None, None, None, "")]
    assert got.limit(0).count() == 0
