"""Per-page HTML helpers that run inside Spark tasks.

A small tree builder over the standard library's ``html.parser``: script,
style and comment content is never markup, an end tag closes the latest
open element of its name and everything opened after it, stray end tags
close nothing, and void elements never stay open. Every tag and comment ends
the text before it. On that tree,
``ballot_blocks`` reads broker lists and ``main_text`` picks an article's
text. Spark distributes pages over tasks; these functions see one page.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections import Counter
from html.parser import HTMLParser

# Elements that never have content (HTML void elements, with legacy ones).
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image",
    "isindex", "keygen", "menuitem", "nextid", "spacer",
])

# Elements whose text is not page text.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template"])

DEFAULT_CHARSET = "utf-8"


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def elements(self):
        """Descendant elements in document order (pre-order)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def first(self, tag: str):
        for node in self.elements():
            if node.tag == tag:
                return node
        return None

    def strings(self):
        """Text fragments in document order, skipping script, style and template text."""
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                yield item
            elif item.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(item.children))

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()


class _Parser(HTMLParser):
    """The standard tokenizer; a ``<![`` declaration reads as a comment, whatever its keyword."""

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


class _TreeBuilder(_Parser):
    """Builds the tree in one pass whose work grows with the page alone, however broken its tags are."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self._open = [self.root]
        self._n_open = Counter()
        self._text: list[str] = []

    @staticmethod
    def _attrs(attrs) -> dict[str, str]:
        return {k: ("" if v is None else v) for k, v in attrs}

    def _end_text(self):
        # Text between two tags is one string, even when the tokenizer
        # delivers it in pieces (around a bare '<', for instance).
        if self._text:
            self._open[-1].children.append("".join(self._text))
            self._text = []

    def handle_starttag(self, tag, attrs):
        self._end_text()
        node = Node(tag, self._attrs(attrs))
        self._open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self._open.append(node)
            self._n_open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        self._open[-1].children.append(Node(tag, self._attrs(attrs)))

    def handle_comment(self, data):
        self._end_text()

    handle_decl = handle_pi = handle_comment

    def handle_endtag(self, tag):
        self._end_text()
        if self._n_open[tag]:
            while (closed := self._open.pop().tag) != tag:
                self._n_open[closed] -= 1
            self._n_open[tag] -= 1

    def handle_data(self, data):
        self._text.append(data)

    def close(self):
        super().close()
        self._end_text()


def parse(text: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    return builder.root


class _CharsetFound(Exception):
    pass


class _MetaCharset(_Parser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.charset: str | None = None

    def _meta(self, tag, attrs):
        if tag == "meta":
            for k, v in attrs:
                if k == "charset":
                    self.charset = (v or "").strip().lower()
                    raise _CharsetFound()

    handle_starttag = _meta
    handle_startendtag = _meta


def declared_charset(body: bytes) -> str:
    """Charset attribute of the first meta tag carrying one, else utf-8.

    The bytes are read as Latin-1 (every byte is one character) just to
    find markup, which is ASCII in every charset a page can declare here.
    Parsing stops at the first such tag, since nothing after it can change
    the answer; a page without one is read to its end.
    """
    finder = _MetaCharset()
    try:
        finder.feed(body.decode("latin-1"))
        finder.close()
    except _CharsetFound:
        pass
    return finder.charset if finder.charset is not None else DEFAULT_CHARSET


def decode_body(body: bytes, charset: str) -> tuple[str, bool]:
    """Text of the body in ``charset`` with U+FFFD for undecodable bytes, and
    whether any byte sequence was undecodable. A charset that is unknown, or
    that names a codec which cannot turn any bytes into text, reads as utf-8."""
    try:
        codec = codecs.lookup(charset).name
        b"?".decode(codec, errors="replace")
    except (LookupError, ValueError):
        codec = DEFAULT_CHARSET
    try:
        return body.decode(codec), False
    except UnicodeDecodeError:
        return body.decode(codec, errors="replace"), True


def page_text(body: bytes) -> str:
    return decode_body(body, declared_charset(body))[0]


def ballot_blocks(text: str, block_class: str = "bx-corretoras", name_attr: str = "data-name",
                  cell_index: int = 1, fallback_name: str = "Desconhecida"):
    """Every broker block of a page: ``(block, named, source, items)``.

    Blocks are the divs whose class list holds ``block_class``, in document
    order, nested ones too, numbered from 1. The name is the stripped name
    attribute, or ``fallback_name`` when it is absent. Items come from the
    block's first tbody: each tr under it with more than ``cell_index`` td
    descendants gives that cell's text fragments, each stripped, joined with
    nothing, and skipped when empty. Blocks with no items are returned too,
    so callers can see what extraction drops.
    """
    out = []
    root = parse(text)
    number = 0
    for div in root.elements():
        if div.tag != "div" or block_class not in div.classes():
            continue
        number += 1
        named = name_attr in div.attrs
        source = (div.attrs[name_attr] if named else fallback_name).strip()
        items = []
        body = div.first("tbody")
        if body is not None:
            for row in body.elements():
                if row.tag != "tr":
                    continue
                cell = next(itertools.islice((c for c in row.elements() if c.tag == "td"), cell_index, None), None)
                if cell is not None:
                    value = "".join(s.strip() for s in cell.strings())
                    if value:
                        items.append(value)
        out.append((number, named, source, items))
    return out


# Main text: boilerplate removal after Kohlschuetter et al., "Boilerplate
# Detection using Shallow Text Features" (WSDM 2010): drop structural
# boilerplate, prefer the article or main element, and otherwise keep body
# blocks whose text is mostly not link text.

BOILERPLATE_ELEMENTS = frozenset([
    "head", "script", "style", "noscript", "template", "nav", "aside", "footer", "form",
    "iframe", "svg", "button", "select", "textarea", "img", "picture", "video", "audio",
    "canvas", "object", "embed", "figure",
])

BLOCK_ELEMENTS = frozenset([
    "p", "div", "section", "article", "main", "header", "h1", "h2", "h3", "h4", "h5", "h6",
    "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table", "tr", "td", "th",
    "figcaption", "br", "hr", "address", "details", "summary",
])

# Classes and ids of ad and reader-comment containers. They count as whole names: a layout
# class such as "no-sidebar" or "has-comments" says something about a page, not what an element is.
BOILERPLATE_NAMES = frozenset([
    "ad", "ads", "advert", "advertising", "anuncio", "banner", "publicidade", "sponsor", "sponsored", "promo",
    "comment", "comments", "comentario", "comentarios", "disqus", "disqus_thread", "share", "social", "related",
    "newsletter", "cookie", "cookies", "popup", "sidebar", "menu", "breadcrumb", "paywall",
])

# A form with any of these is part of the page's layout (some sites wrap the whole page in one), not a box to fill in.
LAYOUT_ELEMENTS = frozenset(["article", "main", "section", "p", "h1", "h2", "h3"])

MAX_LINK_DENSITY = 0.5
_SPACES = re.compile(r"\s+")


def _is_boilerplate(node: Node) -> bool:
    if node.tag in BOILERPLATE_ELEMENTS:
        return True
    names = (node.attrs.get("class", "") + " " + node.attrs.get("id", "")).lower().split()
    return not BOILERPLATE_NAMES.isdisjoint(names)


def _open_layout_forms(root: Node) -> None:
    """Turn forms that hold page content into plain containers."""
    outer: dict[int, Node | None] = {}
    stack: list[tuple[Node, Node | None]] = [(root, None)]
    while stack:
        node, form = stack.pop()
        if node.tag in LAYOUT_ELEMENTS:
            while form is not None and form.tag == "form":
                form.tag, form = "div", outer[id(form)]
        elif node.tag == "form":
            outer[id(node)], form = form, node
        stack.extend((c, form) for c in node.children if isinstance(c, Node))


def _blocks(node: Node):
    """Linearise a subtree into ``(text, link_chars)`` blocks, skipping boilerplate."""
    blocks: list[list] = [[[], 0]]
    # Pages nest as deep as they have unclosed tags, so the walk keeps its own stack.
    # None marks the end of a block element.
    stack = [(child, node.tag == "a") for child in reversed(node.children)]
    while stack:
        item, in_link = stack.pop()
        if item is None:
            blocks.append([[], 0])
        elif isinstance(item, str):
            blocks[-1][0].append(item)
            if in_link:
                blocks[-1][1] += len(item.strip())
        elif not _is_boilerplate(item):
            if item.tag in BLOCK_ELEMENTS:
                blocks.append([[], 0])
                stack.append((None, False))
            stack.extend((child, in_link or item.tag == "a") for child in reversed(item.children))
    out = []
    for parts, link_chars in blocks:
        text = _SPACES.sub(" ", "".join(parts)).strip()
        if text:
            out.append((text, link_chars))
    return out


def _containers(root: Node, tag: str) -> list[Node]:
    """Outermost elements of a tag that no boilerplate element holds."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag == tag:
            found.append(node)
        else:
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not _is_boilerplate(c))
    return found


def main_text(html: str | None) -> str | None:
    """The main text of a page, one block per line, or None when nothing is left."""
    if html is None:
        return None
    root = parse(html)
    _open_layout_forms(root)
    for tag in ("article", "main"):
        lines = [t for node in _containers(root, tag) for t, _ in _blocks(node)]
        if lines:
            return "\n".join(lines)
    body = root.first("body") or root
    lines = [t for t, link in _blocks(body) if link <= MAX_LINK_DENSITY * len(t)]
    return "\n".join(lines) if lines else None


def text_pieces(html: str) -> list[str]:
    """A page's texts between neighbouring tags or comments, in page order, each on one line.

    The content of head, script and style does not count, nor do empty pieces. A body inside a head that
    never closes is still the page's body.
    """
    out, stack = [], [(parse(html), False)]
    while stack:
        item, in_head = stack.pop()
        if isinstance(item, str):
            text = "" if in_head else _SPACES.sub(" ", item).strip()
            if text:
                out.append(text)
        elif item.tag not in ("script", "style"):
            in_head = (in_head or item.tag == "head") and item.tag != "body"
            stack.extend((child, in_head) for child in reversed(item.children))
    return out
