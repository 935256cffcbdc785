from tillflow.llm import pages

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li>Home</li></ul></nav><div class="ad">Buy</div><article><h1>Head &amp; {k}</h1><p><b>First  part<br>goes
on {k}<p>Second&nbsp;part</p><div class="comments"><p>Nice!</p></div></article><aside>More</aside><footer>&copy; x</footer>"""

PLAIN = """<html><body><div id="menu">Home</div><div><p>Welcome to our site</p><p>Story {k} begins.</p></div>
<form>Search</form><p>All about stories</p></body></html>"""


def _texts(spark, rows):
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    return {r["page_id"]: r["text"] for r in found}


def test_article_slots_are_extracted(spark):
    rows = [(k, f"https://a.example/{k}", ARTICLE.replace("{k}", str(k))) for k in range(6)]
    found = _texts(spark, [*rows, (7, "https://single.example/", ARTICLE.replace("{k}", "7")), (8, "https://a.example/8", None)])
    assert found.pop(8) == ""
    assert found == {k: f"Head & {k}\nFirst part goes on {k}\nSecond part" for k in (*range(6), 7)}


def test_text_of_the_template_is_dropped_without_an_article(spark):
    rows = [(k, f"https://b.example/{k}", PLAIN.replace("{k}", str(k))) for k in range(6)]
    assert _texts(spark, rows) == {k: f"Story {k} begins." for k in range(6)}


def test_only_whole_names_mark_asides(spark):
    page = """<body class="no-sidebar"><div id="content-with-sidebar"><div class="main-menu">Home</div>
    <article class="post comments-open"><p>Story</p><div class="cookie-box">Accept</div></article></div></body>"""
    assert _texts(spark, [(1, "https://c.example/", page)]) == {1: "Story"}


def test_comments_and_adverts_within_an_article_are_left_out(spark):
    names = ("reader-comments", "user-comments", "comments-thread", "related-posts", "ad-300x250", "ad2")
    page = "<article><p>Story</p>" + "".join(f'<div class="{n}"><p>{n}</p></div>' for n in names) + '<div class="user-story"><p>End</p></div></article>'
    assert _texts(spark, [(1, "https://f.example/", page)]) == {1: "Story\nEnd"}


def test_each_page_of_a_mixed_host_is_read_by_its_own_type(spark):
    rows = [(k, f"https://d.example/{k}", (ARTICLE if k < 6 else PLAIN).replace("{k}", str(k))) for k in range(10)]
    assert _texts(spark, rows) == {k: f"Head & {k}\nFirst part goes on {k}\nSecond part" if k < 6 else f"Story {k} begins."
                                   for k in range(10)}


def test_what_encloses_the_only_article_is_no_aside(spark):
    page = '<body><div class="widget"><article><p>Story</p></article></div><p>Imprint</p></body>'
    assert _texts(spark, [(1, "https://e.example/", page)]) == {1: "Story"}


def test_boxes_that_always_come_with_the_same_words_are_no_article(spark):
    """Made-up pages with an advert and comments whose classes say nothing, and a section with a heading of its own."""
    def page(k):
        comments = "".join(f'<div class="q"><p>Visitor {k} {n} liked it</p><p>Reply</p></div>' for n in range(k % 3))
        return f"""<body><article><div class="body"><h1>Head {k}</h1><p>Story {k} is told here at some length, as stories are.</p><p>Share</p>
        <section class="s"><h2>Sources</h2><p>Source {k}</p></section></div>
        <div class="zz"><p>Advertisement</p><p>Buy {k} shoes</p></div>{comments}</article></body>"""

    rows = [(k, f"https://g.example/{k}", page(k)) for k in range(12)]
    assert _texts(spark, rows) == {
        k: f"Head {k}\nStory {k} is told here at some length, as stories are.\nShare\nSources\nSource {k}" for k in range(12)}


def test_copies_of_an_article_make_no_template(spark):
    page = '<article><p>A story that many pages of the site have</p><div class="s"><p>End</p></div></article>'
    assert set(_texts(spark, [(k, f"https://h.example/{k}", page) for k in range(12)]).values()) == {"A story that many pages of the site have\nEnd"}


def test_every_page_keeps_all_blocks_of_its_article(spark, data_root):
    import html
    import re

    table = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url", "html")
    found = {r["page_id"]: r["text"] for r in pages.extract(table).collect()}
    for row in table.collect():
        inner = row["html"].split("<article>", 1)[1].rsplit("</article>", 1)[0]
        parts = [" ".join(html.unescape(re.sub("</?b>|<br>", "", p)).split()) for p in re.split("</?(?:p|h1)>", inner)]
        assert found[row["page_id"]] == "\n".join(filter(None, parts))
