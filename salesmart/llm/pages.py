"""Renders the visible text of web pages, keeping their layout.

A tree builder reads the tags, closes elements whose end tag HTML lets authors
leave out, and keeps going on broken markup. The renderer then walks the tree:
blocks stand on their own lines, paragraphs and headings are set off by an empty
line, list items carry a dash or their number and are indented by depth, and the
cells of a table are padded so that its columns line up. Text that a browser
would not show is left out: scripts, styles, the head, templates, and elements
hidden by attribute or inline style.

Defined cases: a null or empty page has an empty text; unclosed comments, tags
and elements end with the page; text between the cells of a table is moved before
the table; repeated rows are rendered alike; nesting may be of any depth, and time
grows with the length of the page alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import text_blocks

#: An attribute's name and value. A quote opens a value only right after the equals sign; one that never closes is an ordinary character.
_VALUED = r"""(=?+[^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))?+)?+"""
_UNNAMED = re.sub(r"(?<!\\)\((?!\?)", "(?:", _VALUED)  # the same without groups
_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|{_UNNAMED}|=)*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(_VALUED)
_UNSHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe noembed noframes".split())
#: Elements that are never shown.
UNSEEN = frozenset("head script style template noscript noembed noframes title datalist iframe object svg math".split())
#: Elements on lines of their own.
BLOCK = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table ul".split())
#: Blocks with an empty line before and after.
SPACED = frozenset("blockquote figure h1 h2 h3 h4 h5 h6 p pre table ol ul dl".split())
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: The parts of a table, each with the elements that it may stand in.
SECTIONS = frozenset("thead tbody tfoot".split())
PARTS = {
    "td": SECTIONS | {"tr", "table"}, "th": SECTIONS | {"tr", "table"}, "tr": SECTIONS | {"table"},
    **dict.fromkeys([*SECTIONS, "caption", "colgroup", "col"], frozenset({"table"})),
}
#: Elements of a table that hold other parts but no text.
FRAMES = SECTIONS | {"table", "tr"}
#: No tag inside one of these ends an element outside it.
WALLS = frozenset("table td th caption template".split())
#: For a start tag: open elements that it ends, and elements beyond which it ends nothing.
IMPLIED_END = {
    "li": ({"li"}, (BLOCK | WALLS) - {"li", "address", "div", "p"}),
    "dt": ({"dt", "dd"}, (BLOCK | WALLS) - {"dt", "dd", "address", "div", "p"}),
    "dd": ({"dt", "dd"}, (BLOCK | WALLS) - {"dt", "dd", "address", "div", "p"}),
    "option": ({"option"}, {"select"}),
}
_ENDS_P = BLOCK - {"body", "html", "caption"}


class Element:
    """A tag with its attributes as written and its children: elements and strings."""

    __slots__ = ("tag", "written", "children")

    def __init__(self, tag: str, written: str = "") -> None:
        self.tag, self.written, self.children = tag, written, []

    def attributes(self) -> dict[str, str]:
        """Values by lower-case name; the first of a name counts."""
        found: dict[str, str] = {}
        for name, *values in _ATTRIBUTE.findall(self.written):
            found.setdefault(name.lower(), unescape("".join(values)))
        return found

    def hidden(self) -> bool:
        if not self.written:
            return False
        attributes = self.attributes()
        return "hidden" in attributes or bool(_UNSHOWN.search(attributes.get("style", "")))


class _Open:
    """The open elements, outermost first. The places of every tag are kept, so no search walks through them."""

    def __init__(self, root: Element) -> None:
        self.stack, self.places = [root], defaultdict(list)

    def push(self, element: Element) -> None:
        self.places[element.tag].append(len(self.stack))
        self.stack.append(element)

    def nearest(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of ``tags``; 0, the root's, if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close(self, place: int) -> None:
        """Closes the element at ``place`` and all inside it."""
        while len(self.stack) > place:
            self.places[self.stack.pop().tag].pop()

    def end(self, tag: str) -> None:
        """An end tag closes the nearest open element of its name."""
        place = self.nearest([tag])
        if tag in PARTS:
            walls = {"table"}
        elif tag == "table":
            walls = set()
        elif tag in BLOCK or self.stack[place].hidden():
            walls = WALLS
        else:  # within a block, the end of text markup around that block is no end of the block
            walls = WALLS | BLOCK
        if place > self.nearest(walls):
            self.close(place)

    def add(self, node: Element | str) -> None:
        """Puts a node into the innermost element. What has no place between the cells of a table goes before the table."""
        parent = self.stack[-1]
        if parent.tag in FRAMES and not (isinstance(node, Element) and node.tag in PARTS):
            siblings = self.stack[self.places["table"][-1] - 1].children
            siblings.insert(len(siblings) - 1, node)
        else:
            parent.children.append(node)


def parse(html: str) -> Element:
    """The page's tree."""
    root = Element("html")
    tree, at, seen = _Open(root), 0, set()
    while True:
        m = _TAG.search(html, at)
        if text := html[at:m.start() if m else len(html)]:
            if tree.stack[-1].tag == "head" and text.strip():
                tree.close(len(tree.stack) - 1)
            if tree.stack[-1].tag not in FRAMES or text.strip():
                tree.add(unescape(text))
        if not m:
            return root
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1] and tag != "br":
            if tag not in ("html", "body"):
                tree.end(tag)
            continue
        if tree.stack[-1].tag == "head" and tag not in IN_HEAD:
            tree.close(len(tree.stack) - 1)
        if tag == "html" or tag in ("head", "body") and (tag in seen or "body" in seen):
            continue
        if tag in PARTS:
            if not tree.nearest(["table"]):
                continue
            tree.close(tree.nearest(PARTS[tag]) + 1)
            if tag in ("td", "th") and tree.stack[-1].tag != "tr":
                row = Element("tr")
                tree.add(row)
                tree.push(row)
        elif tag == "table" and tree.stack[-1].tag in FRAMES:
            tree.close(tree.nearest(["table"]))
        if tag in _ENDS_P and (p := tree.nearest(["p"])) > tree.nearest(WALLS):
            tree.close(p)
        if tag in IMPLIED_END:
            ends, walls = IMPLIED_END[tag]
            if (place := tree.nearest(ends)) > tree.nearest(walls):
                tree.close(place)
        seen.add(tag)
        element = Element(tag, m[3])
        tree.add(element)
        if m[3].endswith("/") and (tag in ("svg", "math") or tree.nearest(["svg", "math"])):
            continue  # only drawings and formulas have elements that end with a slash
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            content = html[at:end.start() if end else len(html)]
            element.children.append(unescape(content) if tag == "textarea" else content)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            tree.push(element)


class _Lines:
    """Text being laid out: collapses blanks and keeps the empty lines that blocks ask for."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.gap, self.prefix = "", 0, ""

    def text(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *more = text.split("\n")
            self.put(first)
            for line in more:
                self.end()
                self.put(line)
            return
        text = _BLANKS.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        self.put(text)

    def put(self, text: str) -> None:
        if text and not self.line:
            if self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            text = self.prefix + text
            self.prefix = " " * len(self.prefix)
        self.line += text

    def end(self, gap: int = 0) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip())
        self.line = ""
        self.gap = max(self.gap, gap)

    def result(self) -> str:
        self.end()
        return "\n".join(self.lines)


def render(root: Element) -> str:
    """The visible text of a tree; a stack of open tasks replaces recursion."""
    out = _Lines()
    sheets: list[tuple[_Lines, list[list[str]]]] = []  # of open tables: what is around them, and their rows
    counters: list[int | None] = []
    todo: list[tuple[str, object, bool]] = [("show", root, False)]
    while todo:
        task, node, as_is = todo.pop()
        if task == "end":
            out.end(node)
        elif task == "prefix":
            out.prefix = node
        elif task == "list":
            counters.pop()
        elif task == "cell":
            sheets[-1][1][-1].append(out.result())
            out = _Lines()
        elif task == "table":
            around, rows = sheets.pop()
            around.end(1)
            around.text(_aligned(rows), True)
            around.end(1)
            out = around
        elif isinstance(node, str):
            out.text(node, as_is)
        elif node.tag in UNSEEN or node.hidden():
            continue
        elif node.tag == "br":
            out.end()
        else:
            tag = node.tag
            inner = [("show", child, as_is or tag in ("pre", "textarea")) for child in reversed(node.children)]
            if tag == "table":
                out.end(1)
                sheets.append((out, []))
                out = _Lines()
                todo.append(("table", None, False))
            elif tag == "tr" and sheets:
                sheets[-1][1].append([])
            elif tag in ("td", "th", "caption") and sheets:
                if tag == "caption" or not sheets[-1][1]:
                    sheets[-1][1].append([])
                out = _Lines()
                todo.append(("cell", None, False))
            elif tag in BLOCK:
                gap = int(tag in SPACED and not (tag in ("ul", "ol") and counters))
                out.end(gap)
                todo.append(("end", gap, False))
                if tag in ("ul", "ol", "menu"):
                    first = re.match(r"\s*([+-]?[0-9]{1,9})", node.attributes().get("start", ""))
                    counters.append((int(first[1]) if first else 1) if tag == "ol" else None)
                    todo.append(("list", None, False))
                elif tag == "li":
                    todo.append(("prefix", " " * len(out.prefix), False))
                    depth = "  " * max(len(counters) - 1, 0)
                    if counters and counters[-1] is not None:
                        out.prefix = f"{depth}{counters[-1]}. "
                        counters[-1] += 1
                    else:
                        out.prefix = f"{depth}- "
            todo += inner
    return out.result()


def _aligned(rows: list[list[str]]) -> str:
    """A table's rows as lines, with every column as wide as its longest line."""
    widths: dict[int, int] = {}
    cells = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    for row in cells:
        for i, lines in enumerate(row if len(row) > 1 else []):
            widths[i] = max(widths.get(i, 0), *map(len, lines))
    out = []
    for row in cells:
        for n in range(max(map(len, row))):
            line = (cell[n] if n < len(cell) else "" for cell in row)
            out.append("  ".join(text.ljust(widths.get(i, 0)) for i, text in enumerate(line)).rstrip())
    return "\n".join(out)


def page_text(html: str) -> str:
    return render(parse(html)) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Every page's visible text, in one pass without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "html"):
            texts = [page_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
