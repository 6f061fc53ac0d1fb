"""Main text of made-up pages: structure, tree matching and induced templates."""

from __future__ import annotations

import html
import random
import re
import tracemalloc
from functools import cache

from wordloom.llm.main_text import _measure, _Siblings, content, extract_main_text, match, outlined, page_texts, parse


def text_of(page):
    return content(parse(page))


def test_structure():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class="top ad">Buy</div>
    <article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree <i title="a>b">x</i><p>&eacute;&nbsp; &amp;lt; 1 < 2 &am</p><script>var t="</p>";</script>
    <div id='comments'><p>first!</p></div></article><form>Mail <input></form><footer>&copy; x</footer>"""
    assert text_of(page) == "A & B\n\none two three x\n\né &lt; 1 < 2 &am"
    assert [text_of(p) for p in (None, "", "plain", "<p>cut <b", "<p>a</p></div></p>b<!-- c")] == ["", "", "plain", "cut", "a\n\nb"]
    deep = outlined(parse("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>end"))
    assert content(deep) == "deep\n\nend" and len(match(deep, deep)) == 2


def test_names_of_the_whole_page_do_not_drop_it():
    article = "<article class='post comments-open'><p>a</p><div class=comments><article><p>no</article></div><article class=comment>no</article></article>"
    for page in (
        f"<html class='cookies'><body class='no-sidebar'>{article}<div class=sidebar><article>no</article></div>",
        f"<body><div class='with sidebar'><main id=share>{article}</main><div class=share>no</div></div>",
        f"<main><div class='nav-below'>{article}</div></main>",
        "<html class='cookies'><body class='no-sidebar'><p>a</p><div class=sidebar>no</div>",
    ):
        assert text_of(page) == "a"


def test_tree_matching_keeps_order():
    one, other = outlined(parse("<div><p>a<p>b</div><ul><li>c</ul>")), outlined(parse("<div><p>x</div><p>new</p><ul><li>y<li>z</ul>"))
    pairs = [(a.text, b.text) for a, b in match(one, other)]
    assert len(pairs) == 2 and {a for a, _ in pairs} & {"a", "b"} and (("c", "y") in pairs or ("c", "z") in pairs)


def test_tree_matching_finds_the_most_blocks(monkeypatch):
    """As many blocks as the plain recursive definition."""
    dice = random.Random(5)

    def made(depth):
        if not depth or dice.random() < 0.3:
            return f"<{(tag := dice.choice(['section', 'pre']))}>{dice.choice('abc')}</{tag}>"
        return f"<div>{''.join(made(depth - 1) for _ in range(dice.randint(1, 4)))}</div>"

    def blocks(a, b):
        if a.tag != b.tag:
            return 0

        @cache
        def best(i, j):
            if not i or not j:
                return 0
            return max(best(i - 1, j), best(i, j - 1), best(i - 1, j - 1) + blocks(a.children[i - 1], b.children[j - 1]))

        return 1 + best(len(a.children), len(b.children))

    for cells in (1_000_000, 2):  # tables in one go, and halved
        monkeypatch.setattr("wordloom.llm.main_text.TABLE_CELLS", cells)
        for _ in range(150):
            one, other = (outlined(parse("".join(made(3) for _ in range(dice.randint(1, 6))))) for _ in range(2))
            sizes = {}
            _measure([one], [other], sizes)
            _measure(one.children, other.children, sizes)
            assert sizes[one.shape, other.shape] == blocks(one, other)
            pairs = list(_Siblings(one.children, other.children, sizes).pairs())
            assert 1 + sum(blocks(one.children[i], other.children[j]) for i, j in pairs) == blocks(one, other)
            assert len({i for i, _ in pairs}) == len(pairs) and sorted(pairs) == sorted(pairs, key=lambda pair: pair[1])


def test_long_pages_take_little_memory():
    long = lambda word, step: outlined(parse("<div>Menu</div>" + "".join(f"<p>{word}{i}</p>" if i % step else f"<h2>{word}{i}</h2>" for i in range(20_000)) + "<p>End"))
    one, other = long("a", 7), long("b", 5)
    tracemalloc.start()
    pairs = match(one, other)
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    assert len(pairs) > 15_000 and {("Menu", "Menu"), ("End", "End")} <= {(a.text, b.text) for a, b in pairs}


def test_link_lists_are_menus_and_links_in_sentences_are_not():
    menu = "<div>" * 200 + "<a href=x>Home</a> | <a href=y>News</a>" + "</div>" * 200
    page = f"{menu}<ul><li><a>One</a><li><a>Two</a></ul><p>See <a>a very long linked title</a>.</p><p><a>Source</a></p>"
    assert text_of(page) == "See a very long linked title.\n\nSource"
    assert text_of("<nav>" + "<div>" * 200 + "Home" + "</div>" * 200 + "</nav><p>x") == "x"


def test_constant_blocks_are_template(spark):
    """Without an article element, what all pages of a host share is left out."""
    page = "<body><div><p>Welcome to our site</p></div><div><p>Story {0} begins</p><p>and story {0} ends</p></div><p>All rights {1}</p></body>"
    rows = [(i, f"http://Host.example/{i}", page.format(i, "reserved"), "x") for i in range(30)]
    rows += [(90, "http://other.example/", page.format(0, "reserved"), "x"), (91, None, None, "x"), (None, "none", "<p>y", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all(got[i] == f"Story {i} begins\n\nand story {i} ends" for i in range(30))
    assert got[90].startswith("Welcome") and got[91] == "" and got[None] == "y"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_small_and_large_hosts_without_articles(spark, monkeypatch):
    """Made-up pages with plain blocks: three pages are enough for a template, and a large host is cut into groups."""
    monkeypatch.setattr("wordloom.llm.main_text.GROUP_PAGES", 40)
    page = "<body><div>Our shop</div><div><div>Opening hours: 9 to 5</div>{0}</div><div>Imprint</div></body>"
    body = lambda i: [f"Report {i} on thing {i * 7}", *(f"Part {k} of {i}" for k in range(i % 4))]
    rows = [(i, f"http://{'small' if i < 3 else 'large'}.example/{i}", page.format("".join(f"<p>{p}</p>" for p in body(i)))) for i in range(303)]
    got = extract_main_text(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")).collect()
    assert len(got) == 304 and all(r.text == "\n\n".join(body(r.page_id)) for r in got)


def test_whole_pages(spark, sf_mid):
    """The article element of every page, block by block."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect()}
    for r in page_texts(spark, sf_mid).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
