"""Parts of made-up pages that are easily lost or wrongly kept."""

import time

import pytest

from tickvault.llm.main_text import main_text

SAID = "<p>Great read, thank you, I agree with all of it, and more.</p>" * 40
SHORT = "<p>The article is short, but it is one.</p>"


@pytest.mark.parametrize("page", [
    f"<article>{SHORT}</article><div id=comments>{SAID}</div>",
    f"<div>{SHORT}</div><div id=comments>{SAID}</div>",
    f"<main><article>{SHORT}</article><section class='comments-area'><ol class=comment-list><li><article class='comment-body'>{SAID}</article></ol></section></main>",
    f"<div class='post has-comments'>{SHORT}</div><div class='comments'>{SAID}</div>"])
def test_long_comments_go(page):
    assert main_text(page) == "The article is short, but it is one."


@pytest.mark.parametrize("tag", ["<p title=it's>", '<p title="abc>', "<p title='a > b'>", '<p data-x="<b>" id=y>', "<p don't>"])
def test_odd_quotes_neither_lose_text_nor_leak_markup(tag):
    page = f"<article><p>First part, with text.</p>{tag}Second part, with text.</p><p class=\"x\">It's the third, with text.</p></article>"
    assert main_text(page).split("\n") == ["First part, with text.", "Second part, with text.", "It's the third, with text."]


def test_formulas_and_linked_items_stay():
    long = "A paragraph with several words, and marks; it goes on for a while, as they do."
    items = "".join(f"<li><a href=/{i}>Linked item {i}</a></li>" for i in range(3))
    menu = "".join(f"<li><a href=/{i}>Menu {i}</a></li>" for i in range(3))
    page = (f"<body><ul>{menu}</ul><div><p>{long}</p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>"
            f"<ul>{items}</ul><p>{long}</p></div><div><ul>{menu}</ul></div></body>")
    assert main_text(page).split("\n") == [long, "So x=2 holds.", *(f"Linked item {i}" for i in range(3)), long]


def test_unclosed_quotes_take_no_longer():
    start = time.time()
    main_text("<article>" + "<p title=\"a b='c>text, and more. " * 20_000)
    assert time.time() - start < 20
