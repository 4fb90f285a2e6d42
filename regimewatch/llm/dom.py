"""Parse the block structure of a web page with the standard library's HTML parser."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser

from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class Role(IntEnum):
    """An element's structural role, derived from its tag or, for ``MAIN`` and later members, from page landmarks."""

    DIVISION = 0
    PARAGRAPH = 1
    HEADING = 2
    LIST = 3
    ITEM = 4
    PAGE = 5
    MAIN = 6
    SIDE = 7
    AROUND_MAIN = 8


# Roles of the HTML elements that start a new text block.
_TAG_ROLES = {
    tag: role
    for role, tags in {
        Role.DIVISION: "div section article main header footer nav aside form dialog menu fieldset details figure "
        "blockquote center hgroup",
        Role.PARAGRAPH: "p pre address figcaption caption summary legend",
        Role.HEADING: "h1 h2 h3 h4 h5 h6",
        Role.LIST: "ul ol dl table thead tbody tfoot tr",
        Role.ITEM: "li dt dd td th",
    }.items()
    for tag in tags.split()
}
# Elements that contain code, metadata or form controls rather than body text.
_SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe object select textarea button".split()
)
# Inline elements that are treated as separate blocks when marked as boilerplate.
_INLINE_INSERT_TAGS = frozenset({"span", "ins"})
# Open elements that each start tag implicitly closes, innermost first. Any block element closes a "p".
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords in tags, roles, classes and ids that indicate boilerplate, then main-content keywords with confidence scores.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner footer contentinfo aside sidebar
    complementary related share social widget cookie cookies consent notice dialog modal popup ad ads advert
    advertisement sponsored promo form search newsletter subscribe comment comments replies""".split()
)
_MAIN_KEYWORD_SCORES = {
    "content": 1,
    "post": 2,
    "entry": 2,
    "story": 2,
    "main": 2,
    "article": 3,
}
_MAIN_TAG_SCORES = {"main": 4, "article": 5}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)


class Page(HTMLParser):
    """A parsed page: a tree of block elements in document order, rooted at node 0, and its text blocks.

    ``blocks`` holds each block's node index, whitespace-collapsed text, and number of characters inside links.
    ``claims`` holds each node's main-content confidence score; -1 marks boilerplate.
    """

    def __init__(self, html: bytes):
        super().__init__()
        self.parents = [-1]
        self.depths = [0]
        self.roles = [Role.PAGE]
        self.claims = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self._open, self._n_open = [("", 0)], Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._unread = None
        self._n_open_unread = Counter()
        self.feed(html.decode("utf-8-sig", errors="replace"))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unread:
            self._n_open_unread[tag] += 1
        elif tag in _TAG_ROLES:
            self._end_block()
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                if self._open[-1][0] == implied_tag:
                    self._pop()
            self._push(tag, _TAG_ROLES[tag], self._claim(tag, attrs))
        elif (
            tag in _INLINE_INSERT_TAGS
            and not self._n_open["pre"]
            and (self._n_open[tag] or self._claim(tag, attrs) < 0)
        ):
            self._end_block()
            self._push(tag, Role.DIVISION, -1)
        elif tag in _SKIPPED_TAGS:
            self._unread, self._n_open_unread = tag, Counter([tag])
        elif tag == "a":
            self._in_link = True
        elif tag in ("br", "hr"):
            self._parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._unread and not self._ends_unread(tag):
            return
        self._unread = None
        if tag == "a":
            self._in_link = False
        elif tag in _TAG_ROLES or self._n_open[tag]:
            self._end_block()
            while self._n_open[tag] and self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            self._link_chars += len(data) if self._in_link else 0

    def add_node(self, parent: int, role: Role, claim: int) -> int:
        """Add a child node to ``parent`` and return its index."""
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.roles.append(role)
        self.claims.append(claim)
        return len(self.parents) - 1

    def _ends_unread(self, tag: str) -> bool:
        """Update the open-tag count and return whether this end tag closes the skipped element or an enclosing block."""
        if not self._n_open_unread[tag]:
            return self._n_open[tag] > 0
        self._n_open_unread[tag] -= 1
        return not self._n_open_unread[self._unread]

    def _push(self, tag: str, role: Role, claim: int) -> None:
        self._open.append((tag, self.add_node(self._open[-1][1], role, claim)))
        self._n_open[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _claim(self, tag: str, attrs: list) -> int:
        tokens = {tag}
        for name, value in attrs:
            if name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                return -1
            if value and name in ("class", "id", "role"):
                # A class such as "has-comments" describes an article and must not mark it as boilerplate.
                tokens.update(
                    map(
                        str.lower,
                        (
                            value.split()
                            if tag in _MAIN_TAG_SCORES
                            else _NAME_TOKEN_PATTERN.findall(value)
                        ),
                    )
                )
        # A header inside an article contains the article's title, so it is not boilerplate.
        if not _BOILERPLATE_KEYWORDS.isdisjoint(tokens) or (
            "header" in tokens and not self._n_open["article"]
        ):
            return -1
        if _TAG_ROLES.get(tag) != Role.DIVISION:
            return 0
        return _MAIN_TAG_SCORES.get(tag) or max(
            _MAIN_KEYWORD_SCORES.get(token, 0) for token in tokens
        )

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    (self._owner(), text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _owner(self) -> int:
        """Return the current block's node index. Text outside any block element gets a new paragraph node."""
        if len(self._open) > 1:
            return self._open[-1][1]
        self._push("p", Role.PARAGRAPH, 0)
        self._pop()
        return len(self.parents) - 1
