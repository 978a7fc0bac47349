import json
import time

from lakeshore.llm import extraction as ex


def page(title, body, extra=""):
    """A page made up for the tests, with all that surrounds an article."""
    return f"""<!DOCTYPE html><html><head><title>{title}</title><style>p > a {{}}</style>
<script>var t = "</p><p>no";</script></head><body>
<header class="site"><a href="/">Site {title[:1]}</a></header>
<nav><ul><li><a href="/a">One {title}</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies {title}</div><!-- <p>hidden</p> -->
{extra}{body}
<div id="sidebar"><p>Most read {title}</p></div>
<form action="/s"><label>Mail {title}</label><input name="q"></form>
<div class="ad">Buy {title}</div>
<footer>&copy; {title}</footer></body></html>"""


def article(title, *paragraphs):
    return (f"<article><header><h1>{title}</h1></header>"
            + "".join(f"<p>{p}" for p in paragraphs)
            + f'<section class="comments"><p>Nice, {title}!</section></article>')


def texts(spark, rows):
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host int")
    return {r.page_id: r for r in ex.extract_text(table).collect()}


def test_article_without_its_surroundings(spark):
    rows = [(i, f"https://x.example.org/{i}", page(f"T{i}", article(
        f"Title {i}", f"First  &amp;\n <b>bold {i}<br>line", "Same on all pages", f"Last&nbsp;{i}")),
        "old", i) for i in range(8)]
    found = texts(spark, rows)
    assert found[3].text == "Title 3\nFirst & bold 3 line\nSame on all pages\nLast 3"
    assert found[3].n_chars == len(found[3].text) and found[3].host == 3


def test_host_without_marked_articles(spark):
    rows = [(i, "https://y.example.org/", page(f"T{i}", "<div>" + "".join(
        f"<div class='text{i}'><h2>Head {i}.{j}</h2>Loose {i}<ul><li>x{i}<li>y</ul></div>"
        for j in range(1 + i % 2)) + "</div>", "<div class=claim>Since 1901</div>"), None, 0)
        for i in range(6)]
    found = texts(spark, rows)
    assert found[2].text == "Head 2.0\nLoose 2\nx2\ny"
    assert found[3].text == "Head 3.0\nLoose 3\nx3\ny\nHead 3.1\nLoose 3\nx3\ny"


def test_host_with_marked_and_unmarked_pages(spark):
    rows = [(i, "https://m.example.org/", page(f"T{i}", article(f"Title {i}", f"Text {i}") if i % 2
             else f"<div class=text><h2>Head {i}</h2><p>Loose {i}</div>"), None, 0) for i in range(8)]
    found = texts(spark, rows)
    assert found[3].text == "Title 3\nText 3"
    assert found[4].text == "Head 4\nLoose 4"


def test_constant_line_within_articles_is_template_if_it_is_links(spark):
    for n in (4, 40):
        rows = [(i, "https://z.example.org/", f"<article><h1>H{i}</h1><div><a href=/s>Share this</a></div>"
                 f"<h2>Ingredients</h2><p>B{i}</article>", None, 0) for i in range(n)]
        assert texts(spark, rows)[1].text == "H1\nIngredients\nB1"


def test_copies_of_a_page_do_not_make_it_template(spark):
    for tag in ("article", "div"):
        rows = [(i, "https://r.example.org/", f"<{tag}><h1>H{max(i, 30)}</h1><p>B{max(i, 30)}</p>"
                 + ("<table><tr><td>Only here</table>" if i <= 30 else "") + f"</{tag}>", None, 0)
                for i in range(35)]
        found = texts(spark, rows)
        assert found[1].text == found[30].text == "H30\nB30\nOnly here"
        assert found[33].text == "H33\nB33"


def test_names_do_not_drop_what_holds_the_main_text(spark):
    def loose(i):
        return f"<div class=text><h2>Head {i}</h2><p>{f'Loose text {i} ' * 9}</div>"

    def marked(i):
        return article(f"Title {i}", f"Text {i}")

    kinds = [
        lambda i: page(f"T{i}", f"<div class='layout has-sidebar'>{marked(i)}</div>"),
        lambda i: f"<form id=page>{page(f'T{i}', marked(i)).replace('form action', 'div class')}</form>",
        lambda i: page(f"T{i}", f"<div class='layout has-sidebar'>{loose(i)}</div>"),
        lambda i: f"<form id=page>{loose(i)}<div class=related><article>More {i}</article></div></form>",
        lambda i: page(f"T{i}", loose(i) + "<section class=comments>"
                       + f"<article>{f'I say {i} ' * 50}</article></section>")]
    rows = [(10 * k + i, f"https://n{k}.example.org/", kind(i), None, 0)
            for k, kind in enumerate(kinds) for i in range(5)]
    found = texts(spark, rows)
    for k in range(len(kinds)):
        assert found[10 * k + 3].text == (
            "Title 3\nText 3" if k < 2 else "Head 3\n" + " ".join(["Loose text 3"] * 9)), k


def test_odd_pages(spark):
    same = "<article><p>Copy</article>"
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    rows = [(1, None, "<article><p>No host", None, 0), (2, "https://o.example.org", None, None, 0),
            (3, "https://o.example.org", "", None, 0), (4, "nonsense", "<p>a < b &amp", None, 0),
            (5, "https://d.example.org", deep, None, 0), (None, None, None, None, None)]
    rows += [(i, "https://c.example.org", same, None, 0) for i in range(10, 40)]
    found = texts(spark, rows)
    assert {i: found[i].text for i in (1, 2, 3, 4, 5, 10, None)} == {
        1: "No host", 2: "", 3: "", 4: "a < b &", 5: "deep", 10: "Copy", None: ""}
    assert len(found) == 36
    assert texts(spark, []) == {}


def test_matching_pairs_as_many_nodes_as_order_allows():
    a = ["b", [["x", []], ["y", [["q", []]]], ["z", []]]]
    b = ["b", [["y", [["q", []]]], ["x", []], ["z", []]]]
    size, pairs = ex.match(a, b)
    assert size == 4 and [(i, j) for i, j, _ in pairs] == [(1, 0), (2, 2)]
    merged = ex.merge(*(ex._with_facts(t, iter([ex.NOTHING] * 5)) for t in (a, b)))
    assert [c[0] for c in merged[1]] == ["x", "y", "x", "z"]
    assert json.dumps(merged).count("q") == 1


def test_sections_of_an_article_are_not_told_by_a_word_in_their_names(spark):
    def body(i):
        return (f"<article><h1>T{i}</h1><section id='related-work'><h2>Related work</h2><p>Others found {i}</section>"
                f"<section class='socialLife'><p>Life {i}</section><div class='related-posts'><a href=/x>More {i}</a></div>"
                f"<div class='ad-box'>Buy {i}</div><div class=related>See {i}</div></article>")

    rows = [(i, "https://s.example.org/", page(f"T{i}", body(i)), None, 0) for i in range(4)]
    assert texts(spark, rows)[3].text == "T3\nRelated work\nOthers found 3\nLife 3"


def test_references_are_kept_at_any_number_of_pages(spark):
    def body(i):
        return (f"<div><h1>T{i}</h1><p>{f'Text {i} ' * 9}<h2>References</h2><ul>"
                + "".join(f"<li><a href=/{j}>Paper {i} {j}</a>" for j in range(9)) + "</ul></div>")

    for n in (2, 5, 50):
        rows = [(i, "https://q.example.org/", page(f"T{i}", body(i), "<div class=claim>Since 1901</div>"), None, 0)
                for i in range(n)]
        lines = texts(spark, rows)[1].text.split("\n")
        assert lines == ["T1", " ".join(["Text 1"] * 9), "References", *(f"Paper 1 {j}" for j in range(9))], n


def test_menus_far_down_are_menus(spark):
    deep = "<div>" * 80 + "<p>Deep text</p><nav><a href=/>Home</a></nav><div class=menu>Top</div>" + "</div>" * 80
    assert texts(spark, [(1, "https://d.example.org", deep, None, 0)])[1].text == "Deep text"


def test_pages_of_many_blocks_take_seconds(spark):
    kinds = ["<h2>Term {0}</h2><p>Meaning {0}</p>", "<dt>Term {0}<dd>Meaning {0}",
             "<div class=a>Term {0}</div><div class=b>Meaning {0}</div>",
             "<section id='term-{1}'>Term {0}</section><section id='x'>Meaning {0}</section>"]
    rows = [(10 * k + j, f"https://g{k}.example.org", "<main>" + "".join(
        kind.format(i + j, "".join(chr(97 + int(d)) for d in str(i))) for i in range(10_000)) + "</main>", None, 0)
        for k, kind in enumerate(kinds) for j in range(2)]
    start = time.monotonic()
    found = texts(spark, rows)
    assert time.monotonic() - start < 60
    for r in rows:
        assert found[r[0]].text == "\n".join(f"Term {n}\nMeaning {n}" for n in range(r[0] % 10, 10_000 + r[0] % 10))
