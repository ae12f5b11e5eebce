"""Parse possibly malformed HTML into a tree of visible blocks in linear time.

Nodes are block elements, inline elements whose markup hints at a role, and text runs. Content a
browser would not render, such as scripts, styles and hidden elements, is omitted.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

Kind = IntEnum("Kind", "PAGE BOX TEXT PARAGRAPH TITLE HEADING LIST TABLE", start=0)
# The role suggested by an element's markup; FURNITURE means boilerplate. From CONTENT onwards,
# higher values are stronger evidence that the element is the article.
Hint = IntEnum("Hint", "NONE FURNITURE HEADER CONTENT MAIN ARTICLE", start=0)


def _build_name_lookup(groups: dict) -> dict:
    return {name: value for value, names in groups.items() for name in names.split()}


# HTML tag names, and keywords commonly used in class, id and role attributes.
_BLOCK_TAG_KINDS = _build_name_lookup(
    {
        Kind.BOX: "div section article main aside nav header footer form fieldset figure details "
        "dialog menu address center hgroup search",
        Kind.PARAGRAPH: "p blockquote pre figcaption summary legend",
        Kind.TITLE: "h1",
        Kind.HEADING: "h2 h3 h4 h5 h6",
        Kind.LIST: "ul ol li dl dt dd",
        Kind.TABLE: "table caption thead tbody tfoot tr td th",
    }
)
_TAG_HINTS = _build_name_lookup(
    {
        Hint.FURNITURE: "nav aside footer form dialog menu search",
        Hint.HEADER: "header",
        Hint.MAIN: "main",
        Hint.ARTICLE: "article",
    }
)
_WORD_HINTS = _build_name_lookup(
    {
        Hint.FURNITURE: "ad ads adv advert adverts advertisement advertising alert aside banner "
        "breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie "
        "cookies copyright dialog disclaimer discussion foot footer gdpr legal login menu modal "
        "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
        "replies reply search share sharing side sidebar signup social sponsor sponsored "
        "subscribe tags toolbar topbar widget",
        Hint.HEADER: "head header masthead",
        Hint.CONTENT: "article articlebody content entry main post story",
    }
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video select textarea "
    "button".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open blocks implicitly closed by each start tag. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("tr", "td", "th"),
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass
class TextRun:
    """A text node. Runs with the same ``block`` id are rendered as one block."""

    node: int
    block: int
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


@dataclass
class Tree:
    """DOM nodes in document order, stored as parallel lists. Node 0 is the page root."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    kinds: list[Kind] = field(default_factory=lambda: [Kind.PAGE])
    hints: list[Hint] = field(default_factory=lambda: [Hint.NONE])
    runs: list[TextRun] = field(default_factory=list)

    def add(self, parent: int, kind: Kind, hint: Hint = Hint.NONE) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.kinds.append(kind)
        self.hints.append(hint)
        return len(self.parents) - 1


def get_block_texts(runs: list[TextRun]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-empty block, keyed by block id."""
    texts = {
        block_id: " ".join(
            "".join(part for run in block_runs for part in run.parts).split()
        )
        for block_id, block_runs in groupby(runs, lambda run: run.block)
    }
    return {block_id: text for block_id, text in texts.items() if text}


def parse(html: str | None) -> Tree:
    """Parse a page into a tree, recovering from unclosed and unmatched tags much as browsers do."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("�", html or ""))
    builder.close()
    return builder.tree


class _OpenElement(NamedTuple):
    """An open element, its nearest tree node, and the stack index of its nearest block."""

    tag: str
    node: int
    block_place: int
    is_hidden: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tree = Tree()
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._places = defaultdict(list)
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAG_KINDS or tag == "hr":
            self._begin_block(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        parent = self._stack[-1]
        stack_index = len(self._stack)
        attributes = dict(attrs)
        is_hidden = parent.is_hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        node = parent.node
        hint = _infer_hint(tag, attributes)
        if not is_hidden and (
            tag in _BLOCK_TAG_KINDS
            or hint == Hint.FURNITURE
            and not self._places["pre"]
        ):
            node = self.tree.add(node, _BLOCK_TAG_KINDS.get(tag, Kind.BOX), hint)
        block_index = stack_index if tag in _BLOCK_TAG_KINDS else parent.block_place
        is_link = parent.is_link or tag == "a" and "href" in attributes
        self._places[tag].append(stack_index)
        self._stack.append(_OpenElement(tag, node, block_index, is_hidden, is_link))

    def handle_endtag(self, tag: str) -> None:
        if stack_indices := self._places[tag]:
            closes_blocks = (
                tag in _BLOCK_TAG_KINDS or self._stack[stack_indices[-1]].is_hidden
            )
            if closes_blocks or stack_indices[-1] > self._stack[-1].block_place:
                self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        parent, tree = self._stack[-1], self.tree
        run = (
            tree.runs[-1] if tree.runs and tree.runs[-1].block == self._block else None
        )
        if parent.is_hidden or run is None and data.isspace():
            return
        if run is None or tree.parents[run.node] != parent.node:
            run = TextRun(tree.add(parent.node, Kind.TEXT), self._block)
            tree.runs.append(run)
        run.parts.append(data)
        run.link_chars += len(data) * parent.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, since some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def _begin_block(self, tag: str) -> None:
        if (
            self._stack[-1].is_hidden
            and not self._stack[self._stack[-1].block_place].is_hidden
        ):
            return
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while (
            self._stack[stack_index := self._stack[-1].block_place].tag in tags_to_close
        ):
            self._close_from(stack_index)
        self._block += 1

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack.pop()
            self._places[element.tag].pop()
            self._block += element.tag in _BLOCK_TAG_KINDS and not element.is_hidden


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _infer_hint(tag: str, attributes: dict) -> Hint:
    tag_hint = _TAG_HINTS.get(tag, Hint.NONE)
    if not attributes:
        return tag_hint
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", attribute_text))
    hints = {tag_hint, *(_WORD_HINTS.get(word.lower(), Hint.NONE) for word in words)}
    return min(hints & {Hint.FURNITURE, Hint.HEADER}, default=max(hints))
