"""Align pages into a shared template by simple tree matching (Yang 1991)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby, pairwise, product

import numpy as np

from zonesense.llm.dom import HEADING_TAGS, TEXT_TAG, Node

PROSE_TAGS = HEADING_TAGS | {TEXT_TAG, "p", "pre", "blockquote"}

_EMBEDDED_TAGS = frozenset({"dl", "figure", "ol", "table", "ul"})
_EMBEDDED_PART_TAGS = _EMBEDDED_TAGS | {
    TEXT_TAG,
    *"caption dd dt figcaption li tbody td tfoot th thead tr".split(),
}
_POSITIONAL_TAGS = frozenset({"div", "table", "td", "tr", "section", "center"})
_MAX_POSITIONS = 16
_SAME_NAME_SCORE = 4
_RARE_TEMPLATE_PAGES = 4


class Slot:
    """A position in a template tree, with the DOM nodes aligned to it so far."""

    __slots__ = ("children", "kind", "name", "nodes", "shape", "size")

    def __init__(
        self, kind: str, name: str, nodes: list[Node], children: list[Slot]
    ) -> None:
        self.kind = kind
        self.name = name
        self.nodes = nodes
        self.children = children
        self.measure()

    def measure(self) -> None:
        """Recompute ``size`` and the structural hash ``shape`` from the children. The hash omits this slot's name."""
        self.size = 1 + sum(child.size for child in self.children)
        self.shape = hash(
            (self.kind, *[(child.name, child.shape) for child in self.children])
        )


def outline(page: Node) -> Slot:
    """Build the template of a single page, using the same rules regardless of page size.

    Containers keep their names and positions. Consecutive elements with the same name collapse into one slot. Running
    text gets one slot per kind and name of its paragraphs, lists and tables, however often they alternate.
    """
    plain_blocks = _find_plain_text_blocks(page)
    slots = [Slot(*_node_label(page), [page], [])]
    for slot in slots:
        slot.children = [
            Slot(*_node_label(run[0]), run, [])
            for run in _group_children_by_slot(slot.nodes, plain_blocks)
        ]
        slots += slot.children
    for slot in reversed(slots):
        slot.measure()
    return slots[0]


def match_trees(left: Slot, right: Slot) -> tuple[int, list]:
    """Return the score and nested child pairs of the best matching that preserves order and depth.

    Only slots of the same kind can match. A pair scores 1, or more if the names are also equal. Results are memoised
    per pair of shapes.
    """
    memo, stack = {}, [(left, right, False)]
    while stack:
        left_slot, right_slot, children_done = stack.pop()
        if children_done:
            memo[left_slot.shape, right_slot.shape] = _match_children(
                left_slot.children, right_slot.children, memo
            )
        elif (
            left_slot.kind == right_slot.kind
            and (left_slot.shape, right_slot.shape) not in memo
        ):
            stack.append((left_slot, right_slot, True))
            stack += [
                (*pair, False)
                for pair in _candidate_pairs(left_slot.children, right_slot.children)
            ]
    return _match_slots(left, right, memo)


def merge(template: Slot, page: Slot, pairs: list) -> None:
    """Merge a matched page into a template in place, inserting unmatched slots before their next matched sibling."""
    matched = [(template, page, pairs)]
    for left, right, child_pairs in matched:
        left.nodes += right.nodes
        children, left_pos, right_pos = [], 0, 0
        for i, j, nested_pairs in child_pairs:
            matched.append((left.children[i], right.children[j], nested_pairs))
            children += [
                *left.children[left_pos:i],
                *right.children[right_pos:j],
                left.children[i],
            ]
            left_pos, right_pos = i + 1, j + 1
        left.children = children + left.children[left_pos:] + right.children[right_pos:]
    for left, _, _ in reversed(matched):
        left.measure()


def align_pages(pages: Sequence[Node]) -> list[Slot]:
    """Cluster pages into templates. Close matches merge first, then rare templates merge at a 50% match threshold."""
    initial = _merge_templates([], map(outline, pages), 0.85)
    common = [
        template for template in initial if len(template.nodes) > _RARE_TEMPLATE_PAGES
    ]
    return _merge_templates(
        common,
        [
            template
            for template in initial
            if len(template.nodes) <= _RARE_TEMPLATE_PAGES
        ],
        0.5,
    )


def _merge_templates(
    templates: list[Slot], candidates: Iterable[Slot], min_similarity: float
) -> list[Slot]:
    for candidate in candidates:
        best = max(
            ((*match_trees(target, candidate), target) for target in templates),
            key=lambda x: x[0],
            default=None,
        )
        if best and best[0] >= min_similarity * _SAME_NAME_SCORE * candidate.size:
            merge(best[2], candidate, best[1])
        else:
            templates.append(candidate)
    return templates


def _match_slots(left: Slot, right: Slot, memo: dict) -> tuple[int, list]:
    if left.kind != right.kind:
        return 0, []
    score, pairs = memo[left.shape, right.shape]
    return score + (_SAME_NAME_SCORE if left.name == right.name else 1), pairs


def _common_prefix_length(left: list[Slot], right: list[Slot]) -> int:
    """Count the leading slots that are equal in both lists. Pairing them is always optimal."""
    mismatches = (
        i
        for i, (a, b) in enumerate(zip(left, right))
        if a.shape != b.shape or a.name != b.name
    )
    return next(mismatches, min(len(left), len(right)))


def _candidate_pairs(left: list[Slot], right: list[Slot]) -> list[tuple[Slot, Slot]]:
    """Return the slot pairs that must be scored to match two lists of children."""
    start = _common_prefix_length(left, right)
    distinct_slots = [
        {slot.shape: slot for slot in side[start:]}.values() for side in (left, right)
    ]
    return [*zip(left[:start], right), *product(*distinct_slots)]


def _match_children(
    left: list[Slot], right: list[Slot], memo: dict
) -> tuple[int, list]:
    start = _common_prefix_length(left, right)
    index_pairs = [(i, i) for i in range(start)]
    if start < min(len(left), len(right)):
        index_pairs += [
            (start + i, start + j)
            for i, j in _best_match_positions(left[start:], right[start:], memo)
        ]
    matches = [_match_slots(left[i], right[j], memo) for i, j in index_pairs]
    return sum(score for score, _ in matches), [
        (*pair, nested) for pair, (_, nested) in zip(index_pairs, matches)
    ]


def _best_match_positions(
    left: list[Slot], right: list[Slot], memo: dict
) -> list[tuple[int, int]]:
    """Return the earliest optimal matching. The DP table is filled row by row, keeping two traceback bits per cell."""
    _, first_idx, shape_idx = np.unique(
        [slot.shape for slot in right], return_index=True, return_inverse=True
    )
    distinct_slots = [right[i] for i in first_idx]
    label_ids = {}
    labels = np.array(
        [label_ids.setdefault((slot.kind, slot.name), len(label_ids)) for slot in right]
    )
    row = np.zeros(len(right) + 1, int)
    traceback_bits = []
    for slot in left:
        shape_scores = [
            memo[slot.shape, other.shape][0] + 1 if slot.kind == other.kind else 0
            for other in distinct_slots
        ]
        scores = np.array(shape_scores)[shape_idx]
        scores[labels == label_ids.get((slot.kind, slot.name), -1)] += (
            _SAME_NAME_SCORE - 1
        )
        prev_row, row = row, np.zeros_like(row)
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + scores), out=row[1:]
        )
        traceback_bits.append(
            np.packbits(
                [row[1:] > prev_row[1:], row[1:] > row[:-1]], axis=1, bitorder="little"
            )
        )
    index_pairs, i, j = [], len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        needs_left, needs_right = traceback_bits[i][:, j // 8] >> j % 8 & 1
        if not needs_left:
            i -= 1
        elif not needs_right:
            j -= 1
        else:
            index_pairs.append((i, j))
            i, j = i - 1, j - 1
    return index_pairs[::-1]


def _group_children_by_slot(
    nodes: list[Node], plain_blocks: set[Node]
) -> list[list[Node]]:
    """Group the children of a slot's nodes by the child slot they belong to."""
    children = [child for node in nodes for child in node.children]
    if len(nodes) > 1 or len(children) < 2:
        return _group_by_label(children)
    running_text = {
        child
        for previous, child in pairwise([None, *children])
        if _is_running_text(child, previous, plain_blocks)
    }
    runs = []
    for label, run in groupby(
        children, lambda child: None if child in running_text else _node_label(child)
    ):
        run = list(run)
        # Unnamed layout containers are identified by position alone, unless there are enough to treat as a list.
        is_positional = (
            label
            and label[0] in _POSITIONAL_TAGS
            and not label[1]
            and len(run) <= _MAX_POSITIONS
        )
        runs += [[child] for child in run] if is_positional else _group_by_label(run)
    return runs


def _is_running_text(
    node: Node, previous: Node | None, plain_blocks: set[Node]
) -> bool:
    """Check whether a node is prose, or a plain-text list, figure or table that is not a menu.

    A table must follow a paragraph, since it may otherwise be a layout table.
    """
    if node.tag not in _EMBEDDED_TAGS:
        return node.tag in PROSE_TAGS
    return node in plain_blocks and (
        node.tag != "table" or previous is not None and previous.tag == "p"
    )


def _find_plain_text_blocks(page: Node) -> set[Node]:
    """Find the lists, figures, tables and their parts that contain no other block and have at most 50% link text."""
    net_plain_chars = {}
    for node in reversed(list(page.walk())):
        if node.tag in _EMBEDDED_PART_TAGS and all(
            child in net_plain_chars for child in node.children
        ):
            net_plain_chars[node] = (
                len(node.text)
                - 2 * node.link_chars
                + sum(map(net_plain_chars.get, node.children))
            )
    return {node for node, chars in net_plain_chars.items() if chars >= 0}


def _group_by_label(nodes: list[Node]) -> list[list[Node]]:
    groups = {}
    for node in nodes:
        groups.setdefault(_node_label(node), []).append(node)
    return list(groups.values())


def _node_label(node: Node) -> tuple[str, str]:
    return "prose" if node.tag in PROSE_TAGS else node.tag, node.name
