"""HTML parser that builds a tree of block elements and their text. It accepts any string and runs in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

TEXT_TAG = "#text"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that help locate the main content.
_LANDMARKS = {tag: frozenset({tag}) for tag in ("article", "h1", "main", "p")}
_NO_LANDMARKS = frozenset()
# Elements whose content is not markup and is never rendered as text.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Inline elements whose text belongs to a UI control or a graphic.
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Inline elements whose attributes are trusted. Those of ``body`` or an unknown element may describe the whole page.
_INLINE_TAGS = frozenset("a b em font i ins small span strong sup time".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# A start tag closes the innermost open element in the first set, unless one in the second set is open inside it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, and keywords in class, id and role attributes, that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])[0-9]{3,}")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")


class Node:
    """A block element, or a text block (tag ``TEXT_TAG``) with ``link_chars`` characters of link text.

    ``furniture`` flags boilerplate. ``chars`` and ``landmarks`` cover the node and its descendants, as of the last
    call to ``measure``. Tree depth is unlimited.
    """

    __slots__ = (
        "chars",
        "children",
        "furniture",
        "landmarks",
        "link_chars",
        "name",
        "tag",
        "text",
    )

    def __init__(
        self,
        tag: str,
        name: str = "",
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ) -> None:
        self.tag = tag
        self.name = name
        self.furniture = is_boilerplate
        self.text = text
        self.link_chars = link_chars
        self.children: list[Node] = []

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def measure(self) -> None:
        """Recompute ``chars`` and ``landmarks`` for this node and its descendants."""
        for node in reversed(list(self.walk())):
            node.chars, node.landmarks = len(node.text), _LANDMARKS.get(
                node.tag, _NO_LANDMARKS
            )
            for child in node.children:
                node.chars += child.chars
                if not child.landmarks <= node.landmarks:
                    node.landmarks |= child.landmarks


def parse(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace within each block."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position, (closing_slash, tag, attributes) = markup.end(), markup.groups()
        if not tag:
            continue
        if closing_slash:
            builder.close(tag.lower())
        elif end_pattern := _RAW_TEXT_END_PATTERNS.get(tag.lower()):
            position = (
                position
                if attributes.endswith("/")
                else end_pattern.search(html, position).end()
            )
        else:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    builder.path[0].measure()
    return builder.path[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.path = [Node("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muting_tag = ""
        self._muting_count = 0
        self._muting_depth = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._muting_count:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._link_chars += self._in_link and len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.path[-1].children.append(
                Node(TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, *_classify_element(tag, attributes))
        elif tag == "hr":
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if self._muting_count:
                self._muting_count += tag == self._muting_tag
            elif (
                tag in _CONTROL_TAGS
                or tag in _INLINE_TAGS
                and _classify_element(tag, attributes)[1]
                and self.path[-1].tag != "pre"
            ):
                self._muting_tag, self._muting_count, self._muting_depth = (
                    tag,
                    1,
                    len(self.path),
                )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close_open(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        else:
            self._in_link &= tag != "a"
            self._muting_count -= bool(self._muting_count) and tag == self._muting_tag

    def _open_block(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self.end_block()
        if self.path[-1].tag == "p" or self.path[-1].tag in HEADING_TAGS:
            self._close_from(len(self.path) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_open(*_IMPLIED_END_TAGS[tag])
        self.path[-1].children.append(
            node := Node(tag, name, is_boilerplate or tag in _BOILERPLATE_TAGS)
        )
        self._depths[tag].append(len(self.path))
        self.path.append(node)

    def _close_open(self, tags: set[str], scope_tags: set[str]) -> None:
        if (depth := self._innermost(tags)) > self._innermost(scope_tags):
            self._close_from(depth)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self.path) > depth:
            self._depths[self.path.pop().tag].pop()
        self._in_link = False
        if depth < self._muting_depth:
            self._muting_count = 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's class or id without serial numbers, and whether it is hidden or labelled as boilerplate."""
    if not attributes:
        return "", False
    attribute_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in HEADING_TAGS:
        # Ignore a heading's id, since it is an anchor generated from the heading text.
        attribute_values.pop("id", None)
    labels = " ".join(
        attribute_values.get(name, "") for name in ("class", "id", "role")
    )
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(labels)]
    hidden = "hidden" in attribute_values or _HIDDEN_STYLE_PATTERN.search(
        attribute_values.get("style", "").lower()
    )
    name = _SERIAL_NUMBER_PATTERN.sub(
        "", attribute_values.get("class") or attribute_values.get("id", "")
    )
    return name, bool(hidden) or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
