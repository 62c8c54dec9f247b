"""Main text of pages written by hand in the style of common sites. None comes from
the practice pages that the labeller learns from; all texts are made up."""

from __future__ import annotations

import time

import pytest

from epiframe.llm import html_blocks, html_extract

PARAGRAPHS = [
    "The city council voted on Tuesday to extend the tram line to the harbour, ending two years "
    "of debate.",
    "Construction will start in spring and cost about 40 million, the mayor said. Residents had "
    "asked for a quieter route.",
    "“We are pleased,” said one shop owner, who expects more visitors once the work is done."]
TITLE = "Tram line will reach the harbour"
STORY = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
TEXT = " ".join([TITLE, *PARAGRAPHS])

CONTAINERS = ["article", "main", 'div class="story__text"', 'div id="mw-content-text"',
              'div class="col-md-8"', "div", 'div class="c-article-body"', 'div class="markdown-body"',
              'div class="article__content"', 'div class="entry-content"', 'section class="post"']
TOP = ('<header><a href="/">The Daily News</a></header><nav><ul><li><a href="/">Home</a></li>'
       '<li><a href="/s">Sport</a></li><li><a href="/c">Culture</a></li></ul></nav>')
FOOTER = ('<p>© 2024 The Daily News. All rights reserved.</p><ul><li><a href="/p">Privacy</a></li>'
          '<li><a href="/k">Contact</a></li></ul>')
SURROUNDINGS = {
    "bare": ("", ""),
    "footer": (TOP, f"<footer>{FOOTER}</footer>"),
    "named footer": (TOP, f'<div class="site-footer">{FOOTER}</div>'),
    "loose lines": ('<div id="top"><a href="/">Home</a> <a href="/n">News</a></div>',
                    "<p>© 2024 The Daily News</p>"),
    "busy": (TOP + '<div class="cookie-banner">We use cookies. <button>Accept</button></div>',
             '<div class="related"><h3>Related</h3><ul><li><a href="/1">New bridge opens</a></li>'
             '<li><a href="/2">Ferry fares rise</a></li></ul></div><section id="comments">'
             "<h3>Comments</h3><p>Great news for all of us, finally a tram!</p></section>"
             f"<footer>{FOOTER}</footer>"),
}

PAGES = {
    "encyclopedia": (
        """<html><head><title>Heron</title></head><body class="skin-vector">
        <div id="mw-page-base"></div><div id="content" class="mw-body" role="main">
        <h1 id="firstHeading">Heron</h1><div id="mw-content-text"><div class="mw-parser-output">
        <p>Herons are long-legged freshwater and coastal birds, with 72 recognised species.</p>
        <h2><span class="mw-headline">Habitat</span></h2><p>They are found throughout the world,
        mostly near <a href="/w">water</a>, and feed on fish.</p></div></div></div>
        <div id="mw-navigation"><h2>Navigation menu</h2><ul><li><a href="/">Main page</a></li>
        <li><a href="/r">Random article</a></li></ul></div><footer id="footer"><ul>
        <li>This page was last edited on 1 May 2024.</li><li><a href="/p">Privacy policy</a></li>
        </ul></footer></body></html>""",
        "Heron Herons are long-legged freshwater and coastal birds, with 72 recognised species. "
        "Habitat They are found throughout the world, mostly near water, and feed on fish."),
    "manual": (
        """<body><div class="navbar"><a href="/">Docs</a><a href="/a">API</a></div>
        <div class="container-fluid"><div class="row"><div class="col-3 sidebar"><ul>
        <li><a href="/i">Install</a></li><li><a href="/u">Usage</a></li></ul></div>
        <div class="col-9"><h1>Install</h1><p>Download the archive and unpack it into a folder of
        your choice.</p><pre>tar xf tool.tar.gz</pre><p>Then add the folder to your path, and open
        a new terminal.</p></div></div></div></body>""",
        "Install Download the archive and unpack it into a folder of your choice. tar xf "
        "tool.tar.gz Then add the folder to your path, and open a new terminal."),
    "blog": (
        """<body class="single has-sidebar"><div id="page"><div id="masthead"><a href="/">Blog of
        Ann</a></div><div id="primary"><div class="hentry"><h2>On bread</h2><div class="entry">
        <p>Good bread needs time, flour, water and salt, and not much else.</p><p>Let the dough rest
        overnight in a cool place.</p></div></div><div id="comments" class="comments-area">
        <h3>2 replies</h3><ol><li><p>I tried this and it worked very well, thank you.</p></li>
        <li><p>What flour do you use? Mine is always too wet, sadly.</p></li></ol></div></div>
        <div id="secondary" class="widget-area"><h4>Archive</h4><ul><li><a href="/5">May</a></li>
        </ul></div></div></body>""",
        "On bread Good bread needs time, flour, water and salt, and not much else. Let the dough "
        "rest overnight in a cool place."),
}


@pytest.fixture(scope="module")
def weights():
    return html_extract.train()


@pytest.mark.parametrize("around", SURROUNDINGS)
@pytest.mark.parametrize("container", CONTAINERS)
def test_the_same_story_in_common_containers(weights, container, around):
    before, after = SURROUNDINGS[around]
    page = (f"<!DOCTYPE html><html><head><title>{TITLE} - Daily News</title></head><body>{before}"
            f"<{container}>{STORY}</{container.split()[0]}>{after}</body></html>")
    assert html_extract.main_texts([page], weights) == [TEXT]


@pytest.mark.parametrize("name", PAGES)
def test_whole_pages(weights, name):
    page, text = PAGES[name]
    assert html_extract.main_texts([page], weights) == [text]


@pytest.mark.parametrize("part", ["<svg ", "<div>", "<a \"'", "<a href='", "</b>", "<!-- ", "< ",
                                  "<b>x</i>", "<title>", "<svg/>"])
def test_time_grows_with_the_length_of_broken_pages(part):
    started = time.monotonic()
    html_blocks.split_blocks(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 5


def test_rows_stay_as_they_are(spark, weights):
    rows = [(1, None, None, "own"), (2, "u", "", "own"), (3, "u", f"<p>{STORY}", "own"),
            (3, "u", f"<p>{STORY}", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_extract.extract(pages, weights)
    assert sorted((row.page_id, row.text, row.n_chars) for row in got.collect()) == [
        (1, "", 0), (2, "", 0), (3, TEXT, len(TEXT)), (3, TEXT, len(TEXT))]
    assert html_extract.extract(pages.where("false"), weights).count() == 0
