"""Main texts of made-up pages, and the alignment of lines against a plain table."""

import random

import pytest

from candela.llm import page_text

MENU = "<div><ul><li>Home</li><li>Help</li></ul></div>"


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r.page_id: r for r in page_text.extract_text(df).collect()}


def test_lines_of_the_template_go(spark):
    # Nothing marks the article, so only the comparison tells menu and footer from it.
    page = lambda body: f"<html><body>{MENU}<div>{body}</div><div>All rights reserved</div></body></html>"
    found = texts(spark, [
        (1, "https://a.example/news/1", page("<p>First &amp; only</p><p>in  two\n lines</p>"), None),
        (2, "https://a.example/news/2?from=mail", page("<p>Second</p>"), None),
        (3, "https://a.example/news/2", page("<p>Second</p>"), None),
        (4, "https://b.example/", page("<p>Alone on its host</p>"), None)])
    assert found[1].text == "First & only\nin two lines" and found[1].n_chars == 25 and found[1].n_shared == 3
    assert found[2].text == found[3].text == "Second"  # one page by its path: it isn't its own neighbour
    assert found[4].text == "Home\nHelp\nAlone on its host\nAll rights reserved"


def test_markup_settles_the_rest(spark):
    html = ("<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body><nav>Menu</nav><!-- x --><div class='ad-slot'>Buy"
            "</div><article><header><h1>Title</h1></header><p>One<br>line <b>here<p>Next</p><form>Mail: <input></form>"
            "<section id='comments'><article><p>First!</p></article></section></article><footer>Imprint")
    found = texts(spark, [(i, f"http://c.example/{i}", html, "t") for i in range(3)])
    assert {r.text for r in found.values()} == {"Title\nOne line here\nNext"}  # copies on a host keep their text


def test_odd_pages(spark):
    long = "<p>" + "word " * 400_000 + "</p>"
    found = texts(spark, [(1, None, None, None), (2, "http://[bad", "<p>x", None), (3, "", "", None), (None, None, "a<", None),
                          (4, "http://d.example/", long, None), (5, None, "<script>1 < 2", None)])
    assert [found[i].text for i in (1, 2, 3, 5)] == ["", "x", "", ""]
    assert found[4].n_chars == 5 * 400_000 - 1 and found[None].text == "a<"
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_text(none).count() == 0


def test_neighbours_across_ranges_and_hot_hosts(spark):
    rows = [(f"https://hot.example/{i:04}", f"<p>menu {i // 2}</p><p>text {i}</p>") for i in range(300)]
    pages = spark.createDataFrame(rows, "url string, html string").repartition(7)
    near = {r.path: r.neighbour for r in page_text.nearest_pages(pages).collect()}
    assert len(near) == 300 and all(n and len(n) == 2 for n in near.values())
    alike = page_text.extract_text(pages.selectExpr("1 as page_id", "url", "html"))
    assert alike.filter("n_shared = 1").count() > 150


@pytest.mark.parametrize("cells", [4, 60, 1 << 27])
def test_alignment_is_longest(monkeypatch, cells):
    monkeypatch.setattr(page_text, "CELLS", cells)
    rng = random.Random(cells)
    for _ in range(300):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 14))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found, rest = page_text.common_lines(a, b), iter(b)
        assert found == sorted(set(found)) and len(found) == table[-1][-1]
        assert all(a[i] in rest for i in found)
