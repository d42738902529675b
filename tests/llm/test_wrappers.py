"""Wrapper inference and page texts, on small made-up pages."""

from orderpulse.llm.wrappers import align, blocks, extract_pages, main_text, outline


def wrapper(*pages):
    first, *rest = (outline(blocks(p)) for p in pages)
    for other in rest:
        align(first, other)
    return first


def test_mismatches_become_optional_and_repeated_groups():
    got = wrapper("<div><h2>One</h2><p>a</p></div>", "<div><h2>One</h2><ul><li>x<li>y</ul><p>b</p></div>", "<div><h2>One</h2><p>c</p><h2>One</h2><p>d</p></div>")
    assert got.pattern() == "<div>(<h2>#same(<ul>(<li>#text)+)?<p>#text)+"


def test_side_matter_is_left_out():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><ul><li>Menu</ul></nav>
    <article><header><h1>Title</h1></header><div class="ad-box">Buy</div><p>One <b>two</b>&amp;<i>three</i>&nbsp;four<br>five<script>var x="</p>";</script>
    <p>Six<aside>Side</aside><section id='comments'><p>Me too</p></section><form>Send</form> 1 < 2 </article><div class="cookie-notice">OK</div><footer>End</footer>"""
    assert main_text(page, None) == "Title One two&three four five Six 1 < 2"


def test_template_text_of_a_host_is_left_out(spark):
    page = "<body><div class=intro>Welcome to our site</div><div class=post><p>{0} first</p><p>{0} second</p></div><div class=end>All rights</div>"
    rows = [(i, "http://a.b/x", page.format(f"Story {i}")) for i in range(9)]
    odd = [(20, None, "<p>alone</p>"), (21, "http://a.b/", None), (22, "http://a.b/", ""), (23, "http://c.d/", "<div>" * 5000 + "deep"),
           (24, "http://c.d/", "<p " + "'\"" * 5000), (25, "http://e.f/", "<nav>only menu</nav>"), (26, "http://c.d", "word " * 200_000), (None, "x", "y")]
    df = spark.createDataFrame([(*r, "z") for r in rows + odd + odd[:1]], "page_id long, url string, html string, text string").repartition(3)
    got = [(r["id"], r["text"]) for r in extract_pages(df).collect()]
    assert len(got) == len(rows + odd) + 1
    found = dict(got)
    assert all(found[i] == f"Story {i} first Story {i} second" for i in range(9))
    assert (found[20], found[21], found[22], found[23], found[25], found[None]) == ("alone", "", "", "deep", "", "y")
    assert len(found[26]) == 200_000 * 5 - 1


def test_copies_of_one_page_keep_their_text(spark):
    df = spark.createDataFrame([(i, "http://a.b", "<p>same</p>") for i in range(20)], "page_id long, url string, html string")
    assert {r["text"] for r in extract_pages(df).collect()} == {"same"}
    assert extract_pages(df.limit(0)).count() == 0


def test_wrapper_decides_where_articles_are_teasers():
    teasers = "<body><div class=post><p>{0} is a long story, told from its beginning to its end</p></div><article>See {0}</article>"
    pages = [teasers.format(f"Tale {i}") for i in range(5)]
    assert main_text(pages[1], wrapper(*pages)) == "Tale 1 is a long story, told from its beginning to its end See Tale 1"


def test_text_that_all_articles_of_a_host_have_is_kept(spark):
    """Whole made-up sites with their known main text: headings and closing lines in the article stay, those around it go."""
    around = "<body><nav>Home</nav><div class=top><p>Welcome to {site}</p></div>{main}<div class=end><p>Write to us</p></div><footer>2020</footer>"
    recipe = "<h3>Serves four people</h3><p>Take {i} eggs and {i} spoons of flour, and stir them well</p><p>Enjoy your meal</p>"
    sites = {"a.b": "<article>{}</article>", "c.d": "<div class=text>{}</div>", "e.f": "<main><div class=text>{}</div></main>"}
    rows = [(n * 10 + i, f"http://{site}/{i}", around.format(site=site, main=frame.format(recipe.format(i=i))))
            for n, (site, frame) in enumerate(sites.items()) for i in range(6)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    assert {r["id"]: r["text"] for r in found} == {
        i: f"Serves four people Take {i % 10} eggs and {i % 10} spoons of flour, and stir them well Enjoy your meal" for i, _, _ in rows}


def test_names_of_elements_around_the_main_text_do_not_hide_it():
    story = "<p>A story of some length</p><div class=share>Share</div>"
    for page in (f"<html id=page-menu><body class='right-sidebar'><div>{story}</div>", f"<body><div class=has-navbar><div>{story}</div></div>",
                 f"<body><div class='sidebar-right'><main class=widget>{story}</main></div>", f"<body><div id=social><article>{story}</article></div><p>End</p>",
                 f"<main><h1></h1><div class=sidebar-layout><article>{story}</article></div></main>"):
        assert main_text(page, None).startswith("A story of some length") and "Share" not in main_text(page, None), page
    assert main_text("<div>The long text of this page</div><div class=related><article>Another</article></div>", None) == "The long text of this page"
