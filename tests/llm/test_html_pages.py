"""Main text of single pages that are hard for the model: odd names, few words, broken tags. All pages are made up."""

import time

import pytest

from rivulet.llm import html

BODY = "<p>" + "A sentence of the article that goes on for a while. " * 4 + "</p>"
TEXT = ("A sentence of the article that goes on for a while. " * 4).strip()


@pytest.fixture(scope="module")
def model():
    page = f'<html><body><nav><a href="/">Home</a></nav><article><h1>Title</h1>{BODY * 3}</article><footer>(c)</footer></body></html>'
    return html.ContentModel((parsed, html.labels(parsed)) for parsed in [html.parse(page)] * 20)


@pytest.mark.parametrize(("page", "expected"), [
    (f'<article>{BODY}<ol class="comment-list"><li>Nice one, said a reader</li></ol></article>', TEXT),
    (f'<article>{BODY}<div class="ad-box">Buy now</div></article>', TEXT),
    (f'<body><div>{BODY * 3}</div><div id="sidebar">Links of the week</div></body>', " ".join([TEXT] * 3)),
    ("<div><h1>Head</h1><p>Short text.</p></div>", "Head Short text."),
    (f"<article><header><h1>Title</h1><p>Lead</p></header>{BODY}</article>", f"Title Lead {TEXT}"),
    (f'<article><div class="header"><h1>Title</h1></div>{BODY}</article>', f"Title {TEXT}"),
    (f"<header><h1>Site</h1></header><article>{BODY}</article>", TEXT),
    (f'<article>{BODY}<section id="related-work"><p id="search-methods">Methods</p></section></article>', f"{TEXT} Methods"),
    ("<nav>Home</nav><footer>(c)</footer>", ""),
    (f'<article title="a > b">{BODY}</article>', TEXT),
    (f"<article>{BODY}1 < 2</article>", f"{TEXT} 1 < 2"),
])
def test_main_text(model, page, expected):
    assert model.extract(page) == expected


@pytest.mark.parametrize("tag", ['<p a="', "<p a='x", "<a", "<!", "<p ", "<p a=\"'", "</", "<!--", '<p a=">'])
def test_broken_tags_take_time_in_proportion(model, tag):
    began = time.monotonic()
    model.extract(tag * 100_000)
    model.extract(tag * 100_000 + ">")
    assert time.monotonic() - began < 20
