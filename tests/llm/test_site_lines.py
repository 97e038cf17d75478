"""Lines repeated across a site, compared with counting by hand."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillflow.llm.site_lines import drop_site_lines, visible_lines


def test_against_counting_by_hand(spark):
    random.seed(3)
    rows = [(i % 190, random.choice(["http://a.b/x", "HTTPS://A.b:80/y?z", "http://c/", "no host", None]),
             "\n".join(random.choice(["menu", " menu ", "", "news", f"line {random.randrange(60)}"]) for _ in range(random.randrange(9))) if i % 17 else None)
            for i in range(200)]
    found = drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, text string").selectExpr("*", "1 host", "2 lines", "3 template")).collect()
    host = lambda u: {"http://a.b/x": "a.b", "HTTPS://A.b:80/y?z": "a.b", "http://c/": "c"}.get(u)
    lines = lambda t: [x.strip() for x in (t or "").split("\n") if x.strip()]
    pages, seen = Counter(host(u) for _, u, _ in rows), defaultdict(Counter)
    for _, u, t in rows:
        seen[host(u)].update(set(lines(t)))
    keep = lambda h, x: h is None or seen[h][x] < 3 or seen[h][x] <= 0.1 * pages[h]
    wanted = Counter((i, host(u), "\n".join(x for x in lines(t) if keep(host(u), x)), len(lines(t))) for i, u, t in rows)
    assert Counter((r["page_id"], r["host"], r["text"], r["n_lines"]) for r in found) == wanted
    assert any(r["n_dropped"] for r in found)


def test_lines_of_markup_and_no_rows(spark):
    page = "<html><head><title>x</title></head><body><script>var a='<p>'</script><nav><li>A &amp; B</li></nav><p>one <b>two</b>\nthree<br>four<!-- c --><p unfinished"
    text = spark.createDataFrame([(page,)], "html string").select(visible_lines(F.col("html"))).first()[0]
    assert [x.strip() for x in text.split("\n") if x.strip()] == ["A & B", "one two three", "four"]
    assert drop_site_lines(spark.createDataFrame([], "page_id long, url string, text string")).count() == 0
