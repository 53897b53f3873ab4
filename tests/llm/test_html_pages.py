"""Page text where scripts, unknown languages and broken markup used to hide it."""

import time

import pytest

from pvrelay.llm.html_tags import scan_tags
from pvrelay.llm.html_text import extract_main_text, main_text

# The texts and pages below are made up for the tests.
STORY = "The cat and the dog were in the house, and it was late in the evening when they came to the door. " * 3
STORIES = {
    "Finnish": "Vanha talo seisoi joen rannalla, ja sen ikkunoista näkyi koko kylä aina myllylle saakka. " * 4,
    "Russian": "Старый дом стоял на берегу реки, и из его окон была видна вся деревня до самой мельницы. " * 4,
    "Turkish": "Eski ev nehrin kıyısında duruyordu ve pencerelerinden değirmene kadar bütün köy görünüyordu. " * 4,
    "Chinese": "老房子立在河边,从窗户里可以看到整个村庄,一直看到磨坊。每天早上都有人经过那里去市场。" * 4,
}


@pytest.mark.parametrize("script", [
    "for(i=0;i<n;i++){x(i)}", "for(var i=0;i<n;i++)x(i)", "if(a<b)c()", "s='<!--'", "s='<p>no</p>'", "s=\"it's\"",
])
def test_scripts_do_not_swallow_the_article(script):
    page = f"<body><script>{script}</script><div><p>{STORY}</p></div><SCRIPT>{script}</SCRIPT ></body>"
    assert main_text(page) == STORY.strip()


@pytest.mark.parametrize("language", STORIES)
def test_languages_without_known_function_words(language):
    story = STORIES[language]
    page = f"<ul class='nav'><li><a href='/'>A</a></li></ul><div>{story}</div><div><a href='/b'>{story[:90]}</a></div>"
    assert main_text(page) == " ".join(story.split())


def test_a_lone_less_than_sign_is_text():
    text = STORY + "It is so if a <b then c, or if 1 < 2, as they say in the house."
    assert main_text(f"<article><p>{text}</p><p>{STORY}</p></article>") == f"{text} {STORY.strip()}"


def test_tags_end_where_their_quotes_allow():
    page = "<a title='1 > 0' b=\"</a>\">x</a><!-- <p> --><svg><p>no</p></svg><object><br>"
    assert [(t.name, t.closing) for t in scan_tags(page)] == [
        ("a", False), ("a", True), ("", False), ("", False), ("", False), ("br", False)]


@pytest.mark.parametrize("unit", ['<a "', "<a \">\"", "<div class='menu'>", "<script", "<script>", "<svg>", "<!--", "< ", "<a ", "<p>x</b>"])
def test_a_long_broken_page_takes_little_time(unit):
    page = unit * (1_000_000 // len(unit)) + STORY
    started = time.process_time()
    main_text(page)
    assert time.process_time() - started < 8


def test_rows_of_a_table(spark):
    rows = [(1, "u", f"<div>{STORY}</div>", 0), (1, "u", None, 0), (None, None, "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _text int")
    found = sorted((r.text for r in extract_main_text(pages).collect()))
    assert found == ["", "", STORY.strip()]
    assert extract_main_text(pages.limit(0)).count() == 0
