"""Broken and deep markup, and random pages whose visible words are known."""

import random
import time

import pytest

from salesmart.llm.pages import page_text


@pytest.mark.parametrize("html, text", [
    ('<p title="a hidden gem">x</p><p class="menu hidden wide">y</p><p hidden>z', "x\n\ny"),
    ('<p style="color: red; display : none">x</p><p data-style="display:none">y', "y"),
    ("<head><meta a=b><title>t</title><p>shown<p>too", "shown\n\ntoo"),
    ("<head><script>no</script>text", "text"),
    ("<div hidden><div>a</div>b</div>c", "c"),
    ("<ol><li>a<ol><li>x</ol><li>b</ol>", "1. a\n  1. x\n2. b"),
    ("<table><tr><td>a<table><tr><td>in</table><td>c<tr><td>d</table>e", "a   c\nin\nd\n\ne"),
    ("<p>q<table>loose<tr><td>a</td> more<b>bold</b><td>b</table>after", "q\n\nloose morebold\n\na  b\n\nafter"),
    ("<table><td>a<td>b<tr><td>c</table>", "a  b\nc"),
    ("<b><p>one</b> two</p>three", "one two\n\nthree"),
    ("<div/>a<svg/>b<svg><title/><path/></svg>c", "abc"),
    ("a</br>b</p></td></table>c", "a\nbc"),
])
def test_broken_markup(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("html", [
    "<b>" * 50_000 + "<p>x" * 50_000, "<li><table><tr><td>" + "<b>" * 50_000 + "</li>" * 50_000 + "x", "<table><tr><td>" * 20_000 + "x",
])
def test_time_grows_with_length_alone(html):
    start = time.process_time()
    assert "x" in page_text(html)
    assert time.process_time() - start < 10


def test_visible_words_of_random_pages():
    rng, count = random.Random(5), iter(range(10**6))

    def part(depth, shown):
        """Markup, often without the end tags that may be left out, and the words it shows."""
        kind = rng.choice(["text", "div", "p", "list", "table", "script"] if depth < 6 else ["text"])
        hidden = rng.random() < 0.15
        mark, inside = " hidden" * hidden, shown and not hidden
        many = lambda: [part(depth + 1, inside) for _ in range(rng.randint(1, 4))]
        end = lambda tag: rng.choice(["", f"</{tag}>"])
        joined = lambda parts: ("".join(h for h, _ in parts), [w for _, ws in parts for w in ws])
        if kind == "text":
            word = f"w{next(count)}"
            return f" {word} ", [word] * shown
        if kind == "script":
            return f"<script>if (a<b) w{next(count)}</script>", []
        if kind == "p":
            words = [f"w{next(count)}" for _ in range(3)]
            return f"<p{mark}>{' '.join(words)}</p>", words * inside
        if kind == "div":
            html, words = joined(many())
            return f"<div{mark} title='hidden'>{html}</div>", words
        if kind == "list":
            items = [joined(many()) for _ in range(3)]
            return f"<ul{mark}>" + "".join(f"<li>{h}{end('li')}" for h, _ in items) + "</ul>", [w for _, ws in items for w in ws]
        rows = [[joined(many()) for _ in range(2)] for _ in range(2)]
        html = "".join("<tr>" + "".join(f"<td>{h}{end('td')}" for h, _ in row) + end("tr") for row in rows)
        # Words of one row stand side by side, so tables are compared without order.
        return f"<table{mark}>{html}</table>", [w for row in rows for _, ws in row for w in ws]

    for _ in range(300):
        html, words = part(0, True)
        assert sorted(w for w in page_text(html).split() if w != "-") == sorted(words)
