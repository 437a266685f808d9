"""Main text of made-up pages: broken markup, boilerplate by name, and templates found by counting."""

import pytest

from reelwise.llm.html_text import extract_text, main_text

PAGES = {
    "<nav>menu</nav><div class='ad'>buy</div><article><h1>A</h1><p>b<b>c</b> &amp; d<br>e<p>f</article><footer>x": "A bc & d e f",
    "<article><p><b>open <p>next</p><form>f</form><aside>s</aside><!-- c --><script>var a='</p>';</script>end": "open next end",
    "<body class='with-sidebar'><div id=sidebar>s</div><main>text<section class='comments'><article>reader</article></section></main>": "text",
    "<div class=content-with-menu><ul class='menu'><li>m</ul><article>kept</article></div>": "kept",
    "<p>1 &lt; 2 &eacute;&nbsp;&#x4f60;\n\t x</p>no article": "1 < 2 é 你 x no article",
    "<style>p{}</style><title>t</title><p title='a>b'>q</p><": "q <",
    "<article>cut off <a hre": "cut off",
    "": "", None: "", "plain": "plain", "<p>": "", "<div>" * 3000 + "deep": "deep",
}


@pytest.mark.parametrize(("page", "text"), PAGES.items())
def test_main_text(page, text):
    assert main_text(page) == text


def test_site_template_is_deleted_and_articles_stay(spark):
    bare = [(i, "http://a.example/x", f"<div><p>Welcome to our site</p></div><div>Story {i} is here</div>") for i in range(20)]
    other = [(100, "http://b.example/", "<div><p>Welcome to our site</p></div>"), (101, None, None), (102, "http://a.example/?", "")]
    copies = [(200 + i, "http://c.example/", "<article><p>Same article</p></article>") for i in range(20)]
    pages = spark.createDataFrame(bare + other + copies, "page_id long, url string, html string").selectExpr("*", "'old' AS text")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    want = {i: f"Story {i} is here" for i in range(20)} | {100: "Welcome to our site", 101: "", 102: ""}
    assert got == want | {200 + i: "Same article" for i in range(20)}
    assert extract_text(pages.limit(0)).collect() == []


def test_template_within_articles_is_deleted_and_edited_copies_stay(spark):
    box = "<div><p>Subscribe to our letter and never miss any story again</p></div>"
    own = [(i, "http://a.example/", f"<article><p>Story {i} tells of town {i} and its people</p>{box}</article>") for i in range(20)]
    story = " ".join(f"word{k}" for k in range(300))
    copies = [(100 + i, "http://b.example/", f"<article><p>The same first paragraph on every copy of it</p><p>{story} edit{i}</p></article>")
              for i in range(20)]
    pages = spark.createDataFrame(own + copies, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got == {i: f"Story {i} tells of town {i} and its people" for i in range(20)} | {
        100 + i: f"The same first paragraph on every copy of it {story} edit{i}" for i in range(20)}


def test_articles_that_are_only_teaser_cards_do_not_hide_the_text():
    cards = "<article><a>More</a></article><article><a>News</a></article>"
    assert main_text(f"<div><p>The long text of this page stands outside.</p></div>{cards}") == "The long text of this page stands outside. More News"


@pytest.mark.parametrize("attributes", [
    'style="overflow:hidden"', "title='a hidden role=menu class=ad'", 'data-class="menu"', "class='elementor-widget-text-editor'",
    'class="elementor-widget share-price notice"'])
def test_attributes_of_text_blocks_do_not_delete_them(attributes):
    assert main_text(f"<article><div {attributes}>kept</div><div class='x menu'>m</div><p hidden>h</p><ol class=comment-list>c</ol></article>") == "kept"


def test_template_of_a_small_part_of_a_large_site_is_deleted(spark):
    menu = "<div>Harbour news, tide tables, ferry times and fishing permits</div>"
    section = [(i, f"{menu}<p>Boat {i} came in</p><p>Yes.</p>", f"Boat {i} came in Yes.") for i in range(10)]
    others = [(i, f"<article><p>Story {i} tells of town {i}</p></article>", f"Story {i} tells of town {i}") for i in range(10, 100)]
    pages = spark.createDataFrame(section + others, "page_id long, html string, want string").selectExpr("*", "'http://a.example/' AS url")
    assert [r for r in extract_text(pages).collect() if r["text"] != r["want"]] == []


def test_sentences_that_articles_share_stay_and_notices_on_most_pages_go(spark):
    """Against a plain reading of the same pages: an article keeps every paragraph but the site's notice."""
    shared, notice = "The harbour was closed for the whole winter of that year.", "Send us your own story and win a trip to the coast."
    rows = []
    for i in range(60):
        own = [f"Story {i} begins in town {i} with its people.", *([shared] if i % 6 == 0 else []), f"It ends in year {i}."]
        body = "".join(f"<p>{p}</p>" for p in [own[0], notice, *own[1:]])
        rows.append((i, f"<nav>Menu</nav><main><article><h1>Title {i}</h1>{body}</article></main>", " ".join([f"Title {i}", *own])))
    pages = spark.createDataFrame(rows, "page_id long, html string, want string").selectExpr("*", "'http://a.example/' AS url")
    assert [r for r in extract_text(pages).collect() if r["text"] != r["want"]] == []
