import os
import re
import time

import pyarrow.parquet as pq
import pytest

from procurelake.llm.html_text import main_text

# Made-up prose.
SENTENCE = "The quiet harbour town had not seen so many visitors since the old lighthouse was repaired in spring."
STORY = [f"{i}. {SENTENCE} {SENTENCE}" for i in range(28)]
BODY = "".join(f"<p>{line}</p>" for line in STORY)
COMMENTS = f"<div class=comments><h3>Comments</h3>{'<p>I was there too and it rained all day long.</p>' * 40}</div>"
COOKIES = f"<div class='cookie-notice'><p>We use cookies. {SENTENCE * 3}</p></div>"
LOGIN = "<form><h2>Sign in</h2><div>User name <input></div><div>Password <input></div><p><a href=x>Forgotten?</a></p></form>"


@pytest.mark.parametrize("beside", [0, 300, 600, 5000, 20_000])
@pytest.mark.parametrize("wrapper", ["<form>{}</form>", "<div class=widget>{}</div>", "<div class=share-page><form>{}</form></div>"])
def test_a_story_in_a_form_survives_any_other_text(wrapper, beside):
    imprint = f"<p>{'Imprint. ' * (beside // 9)}</p>"
    found = main_text(f"<body>{wrapper.format(BODY)}{imprint}").split("\n\n")
    assert found[: len(STORY)] == STORY


@pytest.mark.parametrize("page", [LOGIN, COOKIES, COMMENTS, COOKIES + LOGIN + COMMENTS, f"<nav>{SENTENCE}</nav>", "<p></p>", ""])
def test_pages_without_an_article_are_empty(page):
    assert main_text(f"<html><body>{page}</body></html>") == ""


def test_sections_of_an_article_stay():
    inner = "<div class=alert>Mind the gap.</div><section id=related-work><h2>Related work</h2><p>Few know it.</p></section>"
    page = f"<article>{BODY}{inner.replace('alert', 'notice')}{{}}{COMMENTS}<div class=related><a href=x>More</a></div></article>"
    assert main_text(page.format("")).split("\n\n") == [*STORY, "Mind the gap.", "Related work", "Few know it."]


def test_lengths_decide_between_article_elements_and_text():
    teasers = "<article><h3>Other news</h3><p>Short.</p></article>" * 3
    assert main_text(f"<div>{BODY}</div><section class=related>{teasers}</section>").split("\n\n") == STORY


def test_the_article_tag_changes_nothing():
    html = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))["html"].to_pylist()
    for page in html:
        text = main_text(page)
        assert text and text == main_text(re.sub("</?article>", "", page))


def test_time_grows_with_the_page():
    start = time.process_time()
    main_text("<div class=widget>x" * 60_000)
    assert time.process_time() - start < 10
