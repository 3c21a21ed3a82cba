"""Main content extraction by wrapper induction on a few pages from the same host.

Pages are aligned into templates. Text that is constant within its slot across pages is boilerplate, and slots that vary
hold content. The article is the container with the most varying prose, plus any continuation of it. Adverts, menus and
comments also vary, so links, repeated records and boilerplate labels in the markup count against a slot too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from zonesense.llm.dom import HEADING_TAGS, TEXT_TAG, Node, parse
from zonesense.llm.tree_matching import PROSE_TAGS, Slot, align_pages

# A plain paragraph within an article is boilerplate only if it appears on nearly all pages, and at least this many.
MIN_PROSE_PAGES = 5
# A container is treated as a menu if its link density exceeds this threshold.
MENU_LINK_SHARE = 0.7

_FLOW_TAGS = PROSE_TAGS | {"dl", "figure", "ol", "ul"}


def extract_cohort(pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page in a small group from the same host."""
    unique_trees, content_keys = {}, []
    for tree in map(parse, pages):
        _strip_boilerplate(tree)
        content_keys.append(tuple((node.tag, node.text) for node in tree.walk()))
        unique_trees.setdefault(content_keys[-1], tree)
    texts = {}
    for template in align_pages(list(unique_trees.values())):
        wrapper = _Wrapper(template)
        texts |= {tree: wrapper.apply(tree) for tree in template.nodes}
    return [texts[unique_trees[key]] for key in content_keys]


class _Wrapper:
    """A content extractor built from per-node statistics of the pages aligned to one template."""

    def __init__(self, template: Slot) -> None:
        self._page_count = len(template.nodes)
        self._page = {
            node: page_idx
            for page_idx, tree in enumerate(template.nodes)
            for node in tree.walk()
        }
        self._slot: dict[Node, Slot] = {}
        self._varying_chars: dict[Node, float] = {}
        self._mean_prose: dict[Slot, float] = {}
        self._repeated: set[Slot] = set()
        self._template_text: set[Node] = set()
        slots = [(template, template)]
        for slot, container in slots:
            self._weigh(slot, container)
            slots += [
                (
                    child,
                    container if child.kind == "prose" and not child.name else child,
                )
                for child in slot.children
            ]
        subtree_scores = {}
        for slot, _ in reversed(slots):
            for node in slot.nodes:
                subtree_scores[node] = self._varying_chars.get(node, 0) + sum(
                    map(subtree_scores.get, node.children)
                )
            prose_scores = (
                subtree_scores[child]
                for node in slot.nodes
                for child in _paragraphs(node)
            )
            self._mean_prose[slot] = sum(prose_scores) / len(slot.nodes)

    def apply(self, page: Node) -> str:
        """Extract the page's article text. Body prose is kept even if it is all constant, as the pages are then mirrors."""
        region = _find_main_region(page)
        body = max(
            (node for node in region.walk() if node.tag not in PROSE_TAGS),
            key=self._promise,
        )
        parts = [region] if region.tag == "article" else self._continued(body, region)
        body_blocks = {
            node
            for child in _paragraphs(body)
            for node in child.walk()
            if node.tag == TEXT_TAG
        }
        exempt = (
            {block for block in body_blocks if not block.link_chars}
            if body_blocks <= self._template_text
            else set()
        )
        selected = {
            node for part in parts for node in part.walk()
        } - self._trailing_records(body)
        blocks = (
            node for node in region.walk() if node.tag == TEXT_TAG and node in selected
        )
        return "\n\n".join(
            block.text
            for block in blocks
            if block not in self._template_text or block in exempt
        )

    def _weigh(self, slot: Slot, container: Slot) -> None:
        """Score the slot's text and flag its boilerplate. ``container`` is the nearest enclosing non-plain-prose slot."""
        self._slot |= dict.fromkeys(slot.nodes, slot)
        if len(slot.nodes) > len({self._page[node] for node in slot.nodes}):
            self._repeated.add(slot)
        if blocks := [node for node in slot.nodes if node.tag == TEXT_TAG]:
            page_freq = Counter(
                text
                for text, _ in {(block.text, self._page[block]) for block in blocks}
            )
            for block in blocks:
                self._varying_chars[block] = (
                    len(block.text) - block.link_chars
                ) / page_freq[block.text] ** 2
            self._template_text.update(self._constant(blocks, page_freq, container))

    def _constant(
        self, blocks: list[Node], page_freq: Counter, container: Slot
    ) -> list[Node]:
        """Return the boilerplate blocks: all for a menu or a slot that rotates a few texts, else those on nearly every page."""
        total_chars = sum(len(block.text) for block in blocks)
        if container.kind not in ("article", "main", "td", "th"):
            is_rotating = len(blocks) >= 4 * len(page_freq) or min(
                page_freq.values()
            ) >= max(2, self._page_count / 4)
            if sum(
                block.link_chars for block in blocks
            ) > MENU_LINK_SHARE * total_chars and not _has_title(container.nodes[0]):
                return blocks
            if (
                is_rotating
                and len(blocks) <= 2 * len(container.nodes)
                and max(page_freq.values()) > 1
            ):
                return blocks
        common = [
            block
            for block in blocks
            if page_freq[block.text] >= max(MIN_PROSE_PAGES, 0.8 * self._page_count)
        ]
        # If most of the prose is shared, the pages are versions of the same article, so it is not boilerplate.
        return (
            common
            if common
            and 2 * sum(map(_text_size, common)) < sum(map(_text_size, container.nodes))
            else []
        )

    def _promise(self, container: Node) -> tuple[float, int]:
        has_title = any(child.tag == "h1" for child in container.children)
        return self._mean_prose[self._slot[container]] * (3 if has_title else 1), len(
            container.children
        )

    def _varies(self, node: Node) -> bool:
        return any(
            2 * self._varying_chars.get(descendant, 0) > len(descendant.text)
            for descendant in node.walk()
        )

    def _continued(self, body: Node, region: Node) -> list[Node]:
        """Return the body plus similar siblings and varying prose at each ancestor level, up to the title."""
        parents = {child: node for node in region.walk() for child in node.children}
        parts, node, has_title = [body], body, _has_title(body)
        while node is not region:
            siblings = [
                child
                for child in parents[node].children
                if child is not node and self._varies(child)
            ]
            parts += [
                other
                for other in siblings
                if self._alike(node, other) or other.tag in _FLOW_TAGS and not has_title
            ]
            if has_title:
                break
            titles = [
                elem
                for other in siblings
                for elem in other.walk()
                if elem.tag == "h1" and self._varies(elem)
            ]
            parts, node, has_title = parts + titles, parents[node], bool(titles)
        return parts

    def _alike(self, node: Node, other: Node) -> bool:
        same_label = (node.tag, node.name) == (other.tag, other.name) and (
            node.name or node.tag == "section"
        )
        return bool(same_label) or self._slot[node] is self._slot[other]

    def _trailing_records(self, body: Node) -> set[Node]:
        """Find repeated containers without headings after the body's last paragraph, such as comments and teasers."""
        paragraphs = set(_paragraphs(body))
        record_nodes = set()
        for child in reversed(body.children):
            if child in paragraphs and self._varies(child):
                return record_nodes
            slots = {
                self._slot[node]
                for node in child.walk()
                if node.tag in ("div", "article") and not _is_leaf(node)
            }
            if slots & self._repeated and not any(
                node.tag in HEADING_TAGS and self._varies(node) for node in child.walk()
            ):
                record_nodes.update(child.walk())
        return set()


def _find_main_region(page: Node) -> Node:
    """Return the ``main`` or ``article`` element if it has the title or enough of the text, else the whole page."""
    for tag in ("main", "article"):
        candidates = (node for node in page.walk() if node.tag == tag)
        best = max(
            candidates,
            key=lambda node: (_has_title(node), _text_size(node)),
            default=page,
        )
        page = (
            best
            if _has_title(best)
            or not _has_title(page)
            and 4 * _text_size(best) >= _text_size(page)
            else page
        )
    return page


def _paragraphs(container: Node) -> list[Node]:
    """Return a container's prose children. Three or more text-only children with the same tag and name also count."""
    counts = Counter(
        (child.tag, child.name) for child in container.children if _is_leaf(child)
    )
    return [
        node
        for node in container.children
        if node.tag in PROSE_TAGS or _is_leaf(node) and counts[node.tag, node.name] > 2
    ]


def _is_leaf(node: Node) -> bool:
    return all(child.tag == TEXT_TAG for child in node.children)


def _has_title(node: Node) -> bool:
    return "h1" in node.landmarks


def _text_size(node: Node) -> int:
    return node.chars


def _strip_boilerplate(page: Node) -> None:
    """Remove nodes that the markup labels as boilerplate, in place. Headers keep only an article's own headings."""
    stack = [(page, False)]
    while stack:
        node, in_article = stack.pop()
        retained, in_article = [], in_article or node.tag != "body" and any(
            child.tag == "p" for child in node.children
        )
        for child in node.children:
            if (
                child.tag == "header"
                or child.tag not in PROSE_TAGS
                and "header" in child.name.split()
            ):
                if not _wraps_article(child, page.chars):
                    retained += [
                        descendant
                        for descendant in child.walk()
                        if descendant.tag in HEADING_TAGS and in_article
                    ]
                    continue
            if not child.furniture or _wraps_article(child, page.chars):
                stack.append((child, in_article or child.tag in ("article", "main")))
                retained.append(child)
        node.children = retained
    page.measure()


def _wraps_article(node: Node, page_size: int) -> bool:
    """Check whether a node contains the article, even if it is labelled as boilerplate.

    Layout containers can have names like ``with-sidebar``, and some sites wrap the whole page in a form.
    """
    tags = node.landmarks
    return (
        "main" in tags
        or {"h1", "p"} <= tags
        and ("article" in tags or 2 * _text_size(node) > page_size)
    )
