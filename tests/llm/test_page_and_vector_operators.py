"""Page and vector operators against brute force on small rows, odd ones included. All pages are made up."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import archive, extraction, vector_dedup, vector_search

PAGES = "page_id long, url string, html string, text string"


def test_archives_round_trip(spark, tmp_dir):
    html = ["<p>a\r\n\r\nb</p>", None, "", "<p>é</p>" * 500, "<p>a\r\n\r\nb</p>", "WARC/1.0\r\n\r\n"]
    rows = [(i, f"http://x.example/a b{i}" if i % 2 else None, h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, PAGES)
    for version in ("1", "2"):
        archive.write_warc(archive.read_arc(archive.export_arc(pages, version)), f"{tmp_dir}/{version}")
        first, wanted = {}, []
        for i, h in enumerate(html):
            data = (h or "").encode()
            response = first.setdefault(data, i)
            wanted.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                           "response" if response == i else "revisit", None if response == i else response))
        assert sorted(map(tuple, archive.read_warc(spark, f"{tmp_dir}/{version}").collect())) == wanted


def test_main_text(spark):
    def page(i):
        more = "".join(f"<p>Part {k} of <b>{i}</b> &amp; more\n text</p>" for k in range(i % 4))
        advert = '<div class="ad"><div>Buy</div> now</div>' if i % 2 else ""
        return (f"<html><head><title>T</title><script>a('<p>no</p>')</script></head><body><nav><a>Home</a></nav>{advert}<article><h1>Title {i}</h1>{more}"
                f"<section id='comments'><p>First!</p></section></article><footer>End</footer></body></html>")

    def text(i):
        return "\n".join([f"Title {i}", *[f"Part {k} of {i} & more text" for k in range(i % 4)]])

    rows = [(i, "http://a.example/" + str(i), page(i), "x") for i in range(30)]
    odd = [(100, None, None, "x"), (101, "no url", "", "x"), (102, "http://b.example", "plain &lt; text", "x"), (103, "http://a.example/z", "<article><p>Open", "x")]
    found = {r["page_id"]: r for r in extraction.extract_main_text(spark.createDataFrame(rows + odd, PAGES)).collect()}
    assert all(found[i]["text"] == text(i) for i in range(30))
    assert [found[i]["text"] for i in range(100, 104)] == ["", "", "plain < text", "Open"]
    assert sum(found[i]["matched"] for i in range(30)) >= 25


def test_main_text_where_templates_differ(spark):
    story = "<body><div>Side</div><article><p>Story</p></article></body>"
    plain = "<body><div>All there is</div></body>"
    rows = [(i, "http://a.example/", page, "x") for i, page in enumerate([story, plain])]
    assert sorted((r["text"], r["matched"]) for r in extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()) == [("All there is", True), ("Story", True)]


def test_text_that_a_host_repeats_in_every_article_is_template(spark):
    notice = "<div class='x1'>Read us on paper, too.</div>"

    def page(i):
        parts = "".join(f"<p>Part {k} of {i}, which no other page of this host has, however many it has.</p>" for k in range(1 + i % 3))
        return f"<body><article><h1>Title {i}</h1><h2>Summary</h2>{parts}{notice}<p>End of {i}.</p></article></body>"

    def text(i):
        return "\n".join([f"Title {i}", "Summary", *[f"Part {k} of {i}, which no other page of this host has, however many it has." for k in range(1 + i % 3)], f"End of {i}."])

    copy = "<article><h1>News</h1><p>The same story.</p><p>Changed in place {}.</p></article>"
    few = f"<article><p>A story.</p>{notice}</article>"
    rows = [(i, "http://a.example/x", page(i), "x") for i in range(20)] + [(100 + i, "http://copies.example/", copy.format(i), "x") for i in range(20)]
    rows += [(200, "http://few.example/", few, "x")]
    found = {r["page_id"]: r["text"] for r in extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[i] == text(i) for i in range(20))
    assert all(found[100 + i] == f"News\nThe same story.\nChanged in place {i}." for i in range(20))  # copies of an article stay whole
    assert found[200] == "A story.\nRead us on paper, too."


def test_main_text_in_odd_markup():
    cases = {
        '<article><p>A</p><img class="banner"><p>B</p></article>': "A\nB",
        "<form><nav>Menu</nav><article><p>A</p></article></form>": "A",
        "<article><header><h1>Title</h1><p>by Someone</p></header><p>A</p></article>": "Title\nA",
        "<main><p>A</p></main><aside><article>Read next</article></aside>": "A",
        '<article><p class="ad">Buy<p>A <span class="share">Send <i>it</i> on</span> B</article>': "A B",
        '<div class="ad">' * 5000 + "<p>Buy": "",
        "<p>" * 5000 + "A": "A",
    }
    assert {page: extraction.main_text(page, None)[0] for page in cases} == cases


def test_main_text_of_no_pages(spark):
    assert extraction.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string, id string")


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    data = (rng.integers(-9, 9, (600, 6)) * rng.choice([1, 1, 5, 40], (600, 1))).astype(float)
    odd = [(1000, None, "x", "y"), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", "y"), (1002, [float("nan")] * 6, "x", "y"), (1003, [], "x", "y")]
    table = vectors(spark, [(i, x.tolist(), "x", "y") for i, x in enumerate(data)] + odd)
    wanted = set()
    for i in range(0, 600, 50):
        scores = data @ data[i]
        order = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:5]
        wanted |= {(i, r + 1, int(j), int(scores[j])) for r, j in enumerate(order)}
    found = vector_search.top_products(table, F.col("vec_id") % 50 == 0, 5, vector="embedding")
    assert {tuple(r) for r in found.collect()} == wanted
    assert vector_search.top_products(table.limit(0), F.lit(True), 5, vector="embedding").count() == 0


def test_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((20, 16))
    data = np.concatenate([base, base[:1].repeat(40, 0), base[1:2] + 0.05 * rng.standard_normal((60, 16)), 3 * base[2:4]])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    label = np.arange(len(data))
    for _ in range(len(data)):
        label = np.array([min([label[i], *label[close[i]]]) for i in range(len(data))])
    wanted = [(i, int(close[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(len(data))] + [(500, 0, 500, True), (501, 0, 501, True)]
    rows = [(i, x.tolist(), "x", "y") for i, x in enumerate(data)] + [(500, None, "x", "y"), (501, [0.0] * 16, "x", "y")]
    assert sorted(map(tuple, vector_dedup.near_duplicates(vectors(spark, rows)).collect())) == wanted


def test_constant_text_on_pages_without_a_common_template(spark):
    """200 made-up pages of one host, no two built alike: the notice that all share is still no part of an article."""
    tags = "section div blockquote pre ul ol dl table figure details fieldset address center dir listing hgroup".split()

    def page(i):
        blocks = "".join(f"<{tag}>part {i} {k} of a long enough text</{tag}>" for k, tag in enumerate(tags[2 * k + (i >> k & 1)] for k in range(8)))
        return f"<html><body><article><p>Read our terms.</p>{blocks}</article></body></html>"

    rows = spark.createDataFrame([(i, f"https://made.example/{i}", page(i)) for i in range(200)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extraction.extract_main_text(rows).collect()}
    assert found == {i: "\n".join(f"part {i} {k} of a long enough text" for k in range(8)) for i in range(200)}
