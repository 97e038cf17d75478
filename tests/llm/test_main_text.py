"""Main text of pages: markup rules, template lines found by comparing neighbours, and odd pages."""

from hypothesis import given, strategies as st

from tillflow.llm.main_text import lines_of, main_text, shared_lines


def longest(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, best[j + 1] = best[j + 1], last + 1 if x == y else max(best[j + 1], best[j])
            # best[j + 1] now holds this row, last the value above it
    return best[-1]


@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    found = shared_lines(a, b)
    assert found == sorted(set(found)) and len(found) == longest(a, b)
    rest = iter(b)
    assert all(a[i] in rest for i in found)


def text(page):
    return [x.text for x in lines_of(page) if x.place == "body"]


def test_markup_rules():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style><script>"</p>"</script><body class="has-sidebar">
      <nav><ul><li>Home</ul></nav><div class="cookie notice">Cookies!</div><article><h1>A &amp; B</h1><p>One
      <b>two</b>&nbsp;three<br>four<p>1 < 2 &lt;b&gt;<!-- no --><form>Search<input></form><aside>See also</aside>
      <section id="comments"><article>First!</article></section><p>End</article><footer>(c)</footer><p clas"""
    assert text(page) == ["A & B", "One two three four", "1 < 2 <b>", "End"]


def site(name, own):
    return f"<div>Welcome to our shop</div><p>{own}</p><p>More about {own}</p><div>Call us today</div><div class='ad'>{name}</div>"


def test_lines_shared_with_the_neighbour_go(spark):
    # Made-up pages without markup for the article.
    rows = [(1, "http://h/a/1", site("x", "cats")), (2, "http://h/a/2", site("y", "dogs")), (3, "http://other/a/2", site("z", "cows")),
            (4, "http://h/a/3", None), (5, None, ""), (6, "http://h/b", "<article>Call us today</article>"), (1, "http://h/a/1", site("x", "cats")),
            (None, "http://h/c", "<main>" + "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' text", "1 deleted", "2 place")
    found = main_text(pages, block_pages=2).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[1] == "cats\n\nMore about cats"
    assert texts[2] == "dogs\n\nMore about dogs"
    assert texts[3] == "Welcome to our shop\n\ncows\n\nMore about cows\n\nCall us today"  # alone on its host
    assert texts[4] == texts[5] == "" and texts[6] == "Call us today" and len(texts[None]) == 499_999
    assert main_text(pages.limit(0)).count() == 0


def test_articles_inside_named_containers_and_inline_adverts():
    page = """<div class="site has-sidebar"><div class="sidebar-layout"><article class="nav-below"><p>One <span class="ad">buy <span>now</span></span>two
      <b style="display: none">three</b><p hidden>four</article></div></div>"""
    assert text(page) == ["One two"]
    assert text("<main><p>Text</main><div class=sidebar><article>Other</article></div>") == ["Text"]
    assert text("<div id=comments><article>First!</article></div>") == []


def blog(title, date, body):
    return (f"<div>My garden blog</div><div>All posts</div><article><h1>{title}</h1><p>{body}</article><div>{date}</div>"
            "<div>Written by Ann</div><div>All posts</div>")


def test_whole_sites(spark):
    # Made-up sites: one without markup for its article, one with, and two versions of one page.
    posts = [("Roses", "3 May", "Cut them in March."), ("Lilies", "4 May", "All posts"), ("Ferns", "5 May", "Keep them wet.")]
    plain = [f"<div>News of the town</div><p>{a}<p>{b}<p>Call the desk" for a, b in (("Fair", "It opens."), ("Flood", "It rises."), ("Fire", "It is out."))]
    rows = [(i, f"https://blog.example.com/post/{i}", blog(*p)) for i, p in enumerate(posts)]
    rows += [(10 + i, f"https://town.example.com/n/{i}", p) for i, p in enumerate(plain)]
    rows += [(20, "https://town.example.com/n/2?print", plain[2]), (21, "https://one.example.com/", blog(*posts[0]))]
    for block_pages in (1, 3, 2_000):
        found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), block_pages=block_pages).collect()}
        assert found == {**{i: f"{a}\n\n{c}\n\n{b}" for i, (a, b, c) in enumerate(posts)}, 10: "Fair\n\nIt opens.", 11: "Flood\n\nIt rises.",
                         12: "Fire\n\nIt is out.", 20: "Fire\n\nIt is out.", 21: "Roses\n\nCut them in March."}
