"""Align DOM trees by simple tree matching (Yang, 1991) and merge them into a per-host pattern."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from operator import itemgetter

from casetide.llm.dom import ROOT, Element, Label, Shape


@lru_cache(maxsize=4096)
def match(first: Shape, second: Shape) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Return the size and child pairs of a maximum matching that preserves label, depth and order."""
    if first.label != second.label:
        return 0, ()
    columns_by_label = defaultdict(list)
    for column, second_child in enumerate(second.children):
        columns_by_label[second_child.label].append(column)
    # For each prefix of second.children: the best matching size and a linked list of its pairs.
    best = [(0, ())] * (len(second.children) + 1)
    for row, first_child in enumerate(first.children):
        for column, (size, path) in [
            (column, best[column]) for column in columns_by_label[first_child.label]
        ]:
            size += match(first_child, second.children[column])[0]
            end = bisect_left(best, size, column + 1, key=itemgetter(0))
            best[column + 1 : end] = [(size, (path, (row, column)))] * (
                end - column - 1
            )
    (size, path), pairs = best[-1], []
    while path:
        path, pair = path
        pairs.append(pair)
    return size + 1, tuple(reversed(pairs))


def merge(pattern: Shape, page: Shape) -> Shape:
    """Return ``pattern`` with the unmatched nodes of ``page`` inserted at their aligned positions."""
    children = []
    pattern_start = page_start = 0
    for pattern_index, page_index in (
        *match(pattern, page)[1],
        (len(pattern.children), len(page.children)),
    ):
        children += pattern.children[pattern_start:pattern_index]
        children += page.children[page_start:page_index]
        if pattern_index < len(pattern.children):
            children.append(
                merge(pattern.children[pattern_index], page.children[page_index])
            )
        pattern_start = pattern_index + 1
        page_start = page_index + 1
    return Shape(pattern.label, tuple(children))


def merge_all_shapes(pages: Iterable[Shape]) -> Shape:
    """Merge ``pages`` into a single shape. The inputs may themselves be merged shapes."""
    return reduce(merge, pages, Shape(Label(ROOT)))


class Pattern:
    """A shape with nodes numbered in preorder; node n's subtree is ``range(n, ends[n])``."""

    def __init__(self, shape: Shape):
        self.shapes: list[Shape] = []
        self.parents: list[int | None] = []
        self.children: list[list[int]] = []
        self.ends: list[int] = []
        self._number(shape, None)

    def label(self, node: int) -> Label:
        return self.shapes[node].label

    def lineage(self, node: int | None) -> Iterator[int]:
        """Yield the node, then its ancestors up to the root."""
        while node is not None:
            yield node
            node = self.parents[node]

    def align(self, page: Element) -> list[tuple[Element, int, bool]]:
        """Return ``(element, node, is_matched)`` for the page's elements in document order.

        An unmatched element is assigned the node of its nearest matched ancestor. Unmatched
        boilerplate elements are skipped along with their descendants.
        """
        aligned, stack = [], [(page, 0, True)]
        while stack:
            aligned.append(entry := stack.pop())
            element, node, is_matched = entry
            matches = (
                self._partners(element.shape, node)
                if is_matched and element.children
                else {}
            )
            for child in reversed(element.children):
                matched_node = matches.get(child.shape)
                if matched_node is not None:
                    stack.append((child, matched_node, True))
                elif not child.label.is_furniture:
                    stack.append((child, node, False))
        return aligned

    def _partners(self, shape: Shape, node: int) -> dict[Shape, int]:
        child_nodes = self.children[node]
        _, pairs = match(self.shapes[node], shape)
        matches = {
            shape.children[page_index]: child_nodes[pattern_index]
            for pattern_index, page_index in pairs
        }
        if len(matches) < len(shape.children):
            # Map reordered or extra children to the most similar node with the same label.
            for child in shape.children:
                if child in matches:
                    continue
                if candidates := [
                    n for n in child_nodes if self.label(n) == child.label
                ]:
                    matches[child] = max(
                        candidates, key=lambda n: match(self.shapes[n], child)[0]
                    )
        return matches

    def _number(self, shape: Shape, parent: int | None) -> int:
        node = len(self.shapes)
        self.shapes.append(shape)
        self.parents.append(parent)
        self.children.append([])
        self.ends.append(node)
        self.children[node] = [self._number(child, node) for child in shape.children]
        self.ends[node] = len(self.shapes)
        return node
