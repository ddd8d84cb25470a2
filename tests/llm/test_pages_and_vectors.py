"""Archives, page text and vector search, on small rows made up for the tests."""

import base64
import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import main_text, topk_search, warc


def test_archives_round_trip_in_any_ranges(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "\x1f\u008b\x08 looks like gzip " * 50, "ü" * 5000, None]
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    files = warc.write_archives(pages.coalesce(1), f"file://{tmp_path}/w")
    for size in (37, 1 << 20):
        got = {r["page_id"]: r for r in warc.read_archives(files, range_bytes=size).collect()}
        assert len(got) == len(html)
        for k, h in enumerate(html):
            raw = (h or "").encode()
            assert got[k]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
            assert got[k]["payload_bytes"] == len(raw)
            same = max(j for j, x in enumerate(html) if (x or "") == (h or ""))
            assert (got[k]["record_type"], got[k]["refers_to"]) == (("response", None) if same == k else ("revisit", same))
            assert got[k]["payload"] == (raw if same == k else None)


def test_main_text_leaves_out_the_rest(spark):
    noise = "<nav>menu {0}</nav><div class='cookie-notice'>ok {0}</div>"
    page = "<html><body>" + noise + "<article><h1>T&amp;{0}</h1><p><b>one  {0}<p>two {0}</article><div id='comments'>hey {0}</div><footer>f</footer>"
    plain = "<body><div class='top'>Our site</div><div class='text'><p>body {0}</p></div><script>x</script></body>"
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(6)] + [(k, "http://b.example/x", plain.format(k)) for k in range(10, 18)]
    rows += [(90, None, None), (91, "x", "<nav>only</nav>")]
    got = {r["page"]["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()}
    assert got[3] == "T&3\none 3\ntwo 3"
    assert got[12] == "body 12"  # a site's constant line is template
    assert (got[90], got[91]) == ("", "")


def test_usual_subheadings_stay_in_the_article(spark):
    # Recipes made up for the test.
    page = (
        "<body><div class='top'>Our site</div><article><div class='label'>Recipe</div><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</li></ul>"
        "<h3>Method</h3><p>Boil {0} minutes.</p><div class='tail'>Print this page</div></article></body>"
    )
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(8)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()
    assert {r["page"]["page_id"]: r["text"] for r in got} == {k: f"Dish {k}\nIngredients\n{k} eggs\nMethod\nBoil {k} minutes." for k in range(8)}


def test_wrappers_do_not_hide_the_text():
    # Pages made up for the test.
    article = "<main><article><h1>Title</h1><p>The text of the page.</p></article><div class='post-comments'>" + "Much said here. " * 20 + "</div></main>"
    plain = "<div class='text'><p>The text of the page, which is longer.</p></div><div class='sidebar'>Links</div><nav>Menu</nav>"
    for wrapper in ("<form id='aspnetForm'>{}</form>", "<div class='content-sidebar-wrap'>{}</div>", "<form><div class='sidebar-right'>{}</div></form>"):
        page = "<html><head><title>T</title></head><body><header>Site</header>" + wrapper + "<footer>f</footer></body></html>"
        assert main_text.main_text(page.format(article), set()) == "Title\nThe text of the page."
        assert main_text.main_text(page.format(plain), set()) == "The text of the page, which is longer."
    assert main_text.main_text("<div class='sidebar'><article>The text</article></div>", set()) == "The text"
    teaser = "<div class='text'>The text of the page.</div><div class='related'><article>Read on</article></div><template><article>Never shown at all, long</article></template>"
    assert main_text.main_text(teaser, set()) == "The text of the page."
    assert main_text.main_text("<nav>only</nav><script>var x = 1</script>", set()) == ""


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 16)) / 4
    vectors[50:120] = vectors[50]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 16), (902, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in topk_search.top_k(df, F.col("vec_id") % 20 == 0, k=20).collect()}
    whole = np.floor(vectors * 64).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(300), -score)) if k != q][:20]
        expected |= {(q, n + 1, int(k), int(score[k])) for n, k in enumerate(best)}
    assert got == expected


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(k, None, f"page {k} " * 50) for k in range(60)], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/w"), range_bytes=500)
    tasks = records.select("page_id", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 60 and len({r["task"] for r in tasks}) > 8


def test_names_within_an_article_need_to_be_whole():
    # A page made up for the test.
    page = (
        "<article><h1>T</h1><section id='related-work'><p>Earlier work.</p></section><div class='notice-period'>Two weeks.</div>"
        "<div class='notice'>Accept</div><div class='related-posts'>More</div></article>"
    )
    assert main_text.main_text(page, set()) == "T\nEarlier work.\nTwo weeks."


def test_broken_markup_never_stops_a_page():
    # Pages made up for the test.
    article = "<article><h1>Title</h1><p>The text.</p></article>"
    for odd in ("<![foo[x]]>", "<![if !IE]>", "<![endif]>", "<![CDATA[x>", "<!>", "<!foo>", "<?php x ?>", "</>", "<!-- >"):
        assert main_text.main_text(f"<body>{odd}</body>{article}" if odd != "<!-- >" else article + odd, set()).startswith("Title\nThe text."), odd
        main_text.main_text(article + odd[:-1], set())
    started = time.perf_counter()
    for tag in ("div", "b", "p", "li"):
        assert "deep" in main_text.main_text(f"<{tag}>" * 50_000 + "deep", set())
        assert len(main_text.page_features(f"<{tag} class='x'>" * 50_000 + "deep")) < 2000
    assert time.perf_counter() - started < 20
