"""Main text of example layouts the model has not seen, of written-out pages, and of odd ones."""

from __future__ import annotations

import time

import numpy as np

from permitflow.llm.layouts import example_page
from permitflow.llm.pages import Page, extract_text


def test_unseen_layouts(spark):
    seeds = range(50_000, 50_200)
    rows = [(s, None, example_page(s), "old") for s in seeds]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), "html").collect()}
    overlap = []
    for s in seeds:
        page = Page(example_page(s))
        want, have = (set(t.split("\n")) for t in (page.main_text(page.keep), got[s]))
        overlap.append(len(want & have) / len(want | have))
    assert np.mean(overlap) > 0.95


def test_written_pages(spark):
    body = "A long enough first paragraph of the story, with &eacute; and &#x41;&amp;B in it. " * 3
    html = (f"<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/x>Shop</a></li></ul></nav>"
            f"<div class='ad'>Buy now</div><article><h1>The  story</h1><p>{body}<p>Second <b>bold</b>\n part<!-- gone --> here and there again.</article>"
            f"<div class='comments'><p>Nice!</p><p>Agreed.</p></div><footer>&copy; 2020</footer>")
    rows = [(1, html), (2, None), (3, ""), (4, "<"), (5, "</p></div>"), (6, "<div " * 5000), (7, "<p>" * 3000 + "x"), (1, html)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string"), "html").collect()
    assert len(got) == len(rows)
    want = "\n".join(["The story", " ".join(body.replace("&eacute;", "é").replace("&#x41;&amp;", "A&").split()), "Second bold part here and there again."])
    assert [r.text for r in got if r.page_id == 1] == [want] * 2
    assert [r.text for r in got if r.page_id in (2, 3)] == ["", ""]
    assert extract_text(spark.createDataFrame([], "page_id long, html string"), "html").count() == 0


def test_missing_end_tags_hide_no_text():
    read = lambda html: (page := Page(html)).main_text([True] * len(page.tags))
    story = "<p>The story.</p><p>Its end.</p>"
    assert read(f"<html><head><title>T</title><script>var a = '<p>';</script><meta charset=utf-8><body>{story}") == "The story.\nIts end."
    for tag in ("head", "form", "button", "object", "select", "svg", "template", "noscript"):
        assert read(f"<{tag} class=x>{story}") == "The story.\nIts end.", tag
        assert read(f"<{tag}>hidden <b>too</b></{tag}>{story}") == "The story.\nIts end.", tag
    assert read(f"<button>{story}<button>Buy</button>") == "The story.\nIts end."


def test_a_form_around_the_page_is_no_form_to_fill_in():
    read = lambda html: (page := Page(html)).main_text([True] * len(page.tags))
    assert read("<form action=/><h1>Title</h1><p>Story.</p><select><option>Pick</select></form>") == "Title\nStory."
    assert read("<p>Story.</p><form><label>Name</label><p>Your mail</p></form>") == "Story."


def test_short_articles_are_kept_whole(spark):
    html = "<body><nav><a href=/>Home</a></nav><article><h1>A short note</h1><p>One line.</p></article><aside><p>Read this too.</p></aside><footer><p>Legal</p></footer>"
    got = extract_text(spark.createDataFrame([(1, html)], "page_id long, html string")).first()
    assert got.text == "A short note\nOne line."


def test_unclosed_elements_take_time_in_proportion():
    def seconds(count):
        html = "<svg></svg>" + "<svg><object><template><noscript>" * count + "<p>Story."
        start = time.process_time()
        Page(html)
        return time.process_time() - start
    assert seconds(40_000) < 12 * max(seconds(10_000), 0.02)
