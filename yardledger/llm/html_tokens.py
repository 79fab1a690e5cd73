"""Tokenize raw, possibly malformed HTML into a flat sequence of tag and text tokens.

Boilerplate is any element whose tag name, role, class or id indicates that it is not article
content, such as a menu or a comment section. It is collapsed into a single tag token, so an ad in
the middle of an article is removed without splitting the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

BOILERPLATE = "<furniture>"
LINK_TEXT = "text in a"

# Tag names, grouped by their effect on parsing and text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "script style title textarea noscript noframes iframe template".split()
)
_TOP_HEADINGS = ("h1", "h2")
_CLOSED_BY_SIBLING = frozenset("a dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "video".split()
)

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond responses search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_NON_RENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


class Token(NamedTuple):
    """A tag or a segment of decoded ``text``. Tokens of the same ``kind`` share a weight."""

    kind: str
    text: str | None = None
    ends_block: bool = False


class Page(NamedTuple):
    """A tokenized page and the token ranges derived from its structure.

    Attributes:
        marked: Token range of the article according to the semantic markup, if any.
        headed: Token range of the smallest element containing the main heading and a third of the
            page's non-link text. Defaults to the whole page.
    """

    tokens: list[Token]
    marked: range | None
    headed: range


@dataclass(slots=True)
class _Element:
    name: str
    text_kind: str
    start: int
    parent: _Element | None = None
    end: int | None = None
    is_furniture: bool = False
    # Per-character weight used to rank this element as an article candidate.
    claim: int = 0


def tokenize(markup: str) -> Page:
    """Tokenize a full HTML page in linear time."""
    parser = _PageParser()
    position = 0
    while match := _MARKUP.search(markup, position):
        parser.add_text(markup[position : match.start()])
        position = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            parser.close(name)
        elif name not in _NON_RENDERED_END_PATTERNS:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _NON_RENDERED_END_PATTERNS[name].search(markup, position).end()
    parser.add_text(markup[position:])
    return parser.page()


class _PageParser:
    """Stack-based parser that tracks open elements and implicitly closes unclosed ones."""

    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._stack = [_Element("", "text in body", 0)]
        self._open_names: Counter[str] = Counter()
        self._notable: list[_Element] = []
        self._met_article = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#0\1", text))
        if text:
            self._tokens.append(Token(self._stack[-1].text_kind, text))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS and self._open_names["p"]:
            self._pop_through("p")
        if name in _CLOSED_BY_SIBLING and self._stack[-1].name == name:
            self._pop_through(name)
        start = len(self._tokens)
        self._add_tag(name, "")
        if name in _VOID_TAGS or attributes.endswith("/") and name != "a":
            return
        text_kind = self._stack[-1].text_kind
        if name == "a" or name in _BLOCK_TAGS:
            text_kind = f"text in {name}"
        element = _Element(name, text_kind, start, self._stack[-1])
        self._classify(element, attributes)
        if element.is_furniture or element.claim or name in _TOP_HEADINGS:
            self._notable.append(element)
        if name == "main" or name == "h1" and self._open_names["article"]:
            self._pardon_wrappers()
        self._stack.append(element)
        self._open_names[name] += 1

    def close(self, name: str) -> None:
        self._add_tag(name, "/")
        if self._open_names[name]:
            self._pop_through(name)

    def page(self) -> Page:
        """Build the page, selecting the article candidate with the most weighted non-link text."""
        tokens = self._tokens
        content_elements = self._fold_furniture()
        lengths = (
            len(text.strip()) if text and kind != LINK_TEXT else 0
            for kind, text, _ in tokens
        )
        prefix_sums = [0, *accumulate(lengths)]

        def text_length(element: _Element) -> int:
            return prefix_sums[self._span(element).stop] - prefix_sums[element.start]

        candidates = [el for el in content_elements if el.claim and text_length(el)]
        article = max(
            candidates, key=lambda el: el.claim * text_length(el), default=None
        )
        root = self._stack[0]
        headings = [
            el
            for el in content_elements
            if el.name in _TOP_HEADINGS and text_length(el)
        ]
        container = heading = min(headings, key=lambda el: el.name, default=root)
        while (
            container.parent
            and 3 * (text_length(container) - text_length(heading)) < prefix_sums[-1]
        ):
            container = container.parent
        return Page(tokens, article and self._span(article), self._span(container))

    def _span(self, element: _Element) -> range:
        return range(element.start, element.end or len(self._tokens))

    def _fold_furniture(self) -> list[_Element]:
        """Collapse each boilerplate element to one tag and return the remaining tracked elements."""
        content_elements, collapsed_end = [], 0
        for element in self._notable:
            if element.start < collapsed_end:
                continue
            if element.is_furniture:
                collapsed_end = self._span(element).stop
                tag = Token(BOILERPLATE, ends_block=element.name in _BLOCK_TAGS)
                padding = [Token("", "")] * (collapsed_end - element.start - 1)
                self._tokens[element.start : collapsed_end] = [tag, *padding]
            else:
                content_elements.append(element)
        return content_elements

    def _add_tag(self, name: str, slash: str) -> None:
        if name in _BLOCK_TAGS:
            self._tokens.append(Token(f"<{slash}{name}>", ends_block=True))
        else:
            self._tokens.append(
                Token(f"<{name}>" if name in ("a", "br", "img") else "<inline>")
            )

    def _pop_through(self, name: str) -> None:
        while True:
            element = self._stack.pop()
            element.end = len(self._tokens)
            self._open_names[element.name] -= 1
            if element.name == name:
                return

    def _classify(self, element: _Element, attributes: str) -> None:
        name = element.name
        in_article = self._open_names["article"] > 0
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        signals = {name} & _BOILERPLATE_TAGS
        if values and name not in ("html", "body", "main", "h1"):
            signals |= _boilerplate_signals(values)
        if in_article or self._open_names["main"]:
            signals.discard("header")
        # Treat a nested <article> as a user comment.
        element.is_furniture = bool(signals) or name == "article" and in_article
        if name == "article" or values.get("role") == "article":
            element.claim = 4
        elif name == "main" or values.get("role") == "main":
            element.claim = 1

    def _pardon_wrappers(self) -> None:
        """Clear the boilerplate flag on the article's ancestors, even a form or "sidebar-left"."""
        if not self._met_article and not self._open_names["aside"]:
            self._met_article = True
            for ancestor in self._stack:
                ancestor.is_furniture = False


def _boilerplate_signals(attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate indicators found in an element's attributes."""
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    }
    signals = words & _BOILERPLATE_KEYWORDS
    if words & {"article", "entry", "post", "story"}:
        signals.discard("header")
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        signals.add("hidden")
    return signals
