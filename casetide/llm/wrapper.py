"""Separate a host's template from its main content by wrapper induction over aligned pages.

Text found at the same node on most pages is template text; other nodes with text are slots. Menus,
ads and comments also vary, so the main content is limited to the slots in the region around the
container with the most variable text, excluding anything the markup identifies as boilerplate.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import xxhash

from casetide.llm.dom import CONTAINER_TAGS, LINKS, PARAGRAPH_TAGS, Element, Shape
from casetide.llm.tree_matching import Pattern, merge_all_shapes

# Sentinel text hash for the aggregate over all texts at a node.
ANY_TEXT = 0

CONSTANT_TEXT_THRESHOLD = 0.8
_REPETITION_THRESHOLD = 1.5

# Downweight text in repeated records, such as comments, and upweight text marked up as content.
_RECORD_WEIGHT = 0.25
_ARTICLE_WEIGHT = 4.0

# With fewer pages than this, matching article text or mostly identical text may just be duplicates.
_MIN_RELIABLE_PAGES = 5


class NodeTextStats(NamedTuple):
    """Occurrence counts for one text at a node, or for all its texts (``ANY_TEXT``).

    ``least_page`` and ``greatest_page`` are the minimum and maximum page text hashes. They are
    equal if all the pages are duplicates.
    """

    node: int
    text_hash: int
    pages: int
    elements: int
    chars: int
    least_page: int
    greatest_page: int


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


@dataclass(frozen=True)
class Outline:
    """The merged DOM trees of a host's pages, and the nodes that are not menus or boilerplate."""

    pattern: Pattern
    slots: frozenset[int]

    @classmethod
    def of(cls, pages: Iterable[Element]) -> Self:
        return cls.of_shapes(page.shape for page in pages)

    @classmethod
    def of_shapes(cls, shapes: Iterable[Shape]) -> Self:
        pattern = Pattern(merge_all_shapes(shapes))
        nodes = range(len(pattern.shapes))
        return cls(
            pattern,
            frozenset(node for node in nodes if _can_hold_content(pattern, node)),
        )

    def tally(self, pages: Iterable[Element]) -> list[NodeTextStats]:
        page_hashes = defaultdict(list)
        element_counts = Counter()
        char_counts = Counter()
        for page in pages:
            keys, texts = set(), []
            for element, node, is_matched in self.pattern.align(page):
                keys.add(total_key := (node, ANY_TEXT))
                element_counts[total_key] += is_matched
                if element.text and node in self.slots:
                    keys.add(key := (node, _hash_text(element.text)))
                    char_counts[key] += len(element.text)
                    char_counts[total_key] += len(element.text)
                    texts.append(element.text)
            page_hash = _hash_text(" ".join(texts))
            for key in keys:
                page_hashes[key].append(page_hash)
        return [
            NodeTextStats(
                *key,
                len(hashes),
                element_counts[key],
                char_counts[key],
                min(hashes),
                max(hashes),
            )
            for key, hashes in page_hashes.items()
        ]


@dataclass(frozen=True)
class Wrapper:
    """Extraction rules for a host: its pattern, content nodes and constant texts per node.

    ``invariants`` are constants present on every page that has their node, and ``tentative`` ones
    are supported by few pages. Text at ``optional`` nodes may be the article in another layout.
    """

    pattern: Pattern
    content: frozenset[int] = frozenset()
    constants: frozenset[tuple[int, int]] = frozenset()
    invariants: frozenset[tuple[int, int]] = frozenset()
    tentative: frozenset[tuple[int, int]] = frozenset()
    optional: frozenset[int] = frozenset()
    usual_chars: float = 0.0

    @classmethod
    def induce(cls, pattern: Pattern, text_stats: list[NodeTextStats]) -> Self:
        """Induce a wrapper from ``text_stats``, which may omit non-constant texts."""
        node_stats = {
            stats.node: stats for stats in text_stats if stats.text_hash == ANY_TEXT
        }
        constants = {
            (stats.node, stats.text_hash): stats
            for stats in text_stats
            if stats.text_hash != ANY_TEXT
            and stats.least_page != stats.greatest_page
            and stats.pages >= CONSTANT_TEXT_THRESHOLD * node_stats[stats.node].pages
        }
        content, variable_chars, is_ambiguous = _find_content_region(
            pattern, node_stats, constants.values()
        )
        if not content:
            return cls(pattern)
        variable_length = sum(variable_chars[node] for node in content)
        num_articles = node_stats[
            max(sorted(content & node_stats.keys()), key=variable_chars.__getitem__)
        ].pages

        def may_be_duplicate_content(stats: NodeTextStats) -> bool:
            is_rare = stats.pages < CONSTANT_TEXT_THRESHOLD * num_articles
            has_low_support = node_stats[stats.node].pages < _MIN_RELIABLE_PAGES
            return stats.node in content and (
                not variable_length or (has_low_support and (is_ambiguous or is_rare))
            )

        template_counts = {
            key: stats.pages
            for key, stats in constants.items()
            if not may_be_duplicate_content(stats)
        }
        non_content = variable_chars.keys() - content
        return cls(
            pattern,
            content,
            frozenset(template_counts),
            frozenset(
                key
                for key, pages in template_counts.items()
                if pages == node_stats[key[0]].pages
            ),
            frozenset(
                key
                for key in template_counts
                if node_stats[key[0]].pages < _MIN_RELIABLE_PAGES
            ),
            frozenset(
                n
                for n in non_content
                if 2 * min(node_stats[n].pages, num_articles) <= node_stats[0].pages
            ),
            variable_length / num_articles,
        )

    def extract(self, page: Element) -> str:
        """Extract the page's main text, falling back to its own DOM tree if its layout differs."""
        segments = [
            (node, element.text)
            for element, node, _ in self.pattern.align(page)
            if element.text
        ]
        content_segments = [
            segment for segment in segments if segment[0] in self.content
        ]
        text = _strip_template_text(content_segments, self.constants)
        optional_text = _strip_template_text(
            [segment for segment in segments if segment[0] in self.optional],
            self.constants,
        )
        if content_segments and (
            len(text) >= len(optional_text) or 2 * len(text) >= self.usual_chars
        ):
            # A page with only constant text is a copy of a heavily duplicated article.
            return text or _strip_template_text(content_segments, self.invariants)
        return self._by_own_tree(page)

    def _by_own_tree(self, page: Element) -> str:
        outline = Outline.of([page])
        text_stats = outline.tally([page])
        reliable_hashes = _constant_text_hashes(self.constants - self.tentative)
        node_stats = {
            stats.node: stats for stats in text_stats if stats.text_hash == ANY_TEXT
        }
        constants = [
            stats for stats in text_stats if stats.text_hash in reliable_hashes
        ]
        content, _, _ = _find_content_region(outline.pattern, node_stats, constants)
        texts = [
            element.text
            for element, n, _ in outline.pattern.align(page)
            if element.text and n in content
        ]

        def strip_template(template_hashes: set[int]) -> str:
            return " ".join(
                text for text in texts if _hash_text(text) not in template_hashes
            )

        text = strip_template(_constant_text_hashes(self.constants))
        if _is_ambiguous_region(
            outline.pattern, content, len(text), sum(map(len, texts))
        ):
            text = strip_template(reliable_hashes)
        return text or strip_template(
            _constant_text_hashes(self.invariants - self.tentative)
        )


def _find_content_region(
    pattern: Pattern,
    node_stats: dict[int, NodeTextStats],
    constants: Iterable[NodeTextStats],
) -> tuple[frozenset[int], Counter, bool]:
    """Return content nodes, variable text length per node, and whether constants may be content."""
    repeated = {
        n
        for n, stats in node_stats.items()
        if stats.elements > _REPETITION_THRESHOLD * stats.pages
    }
    total_chars = Counter({node: stats.chars for node, stats in node_stats.items()})
    variable_chars = total_chars.copy()
    for stats in constants:
        variable_chars[stats.node] -= stats.chars
    content = _select_content_nodes(pattern, +variable_chars or +total_chars, repeated)
    variable_length, total_length = (
        sum(chars[node] for node in content) for chars in (variable_chars, total_chars)
    )
    return (
        content,
        +variable_chars,
        _is_ambiguous_region(pattern, content, variable_length, total_length),
    )


def _is_ambiguous_region(
    pattern: Pattern, content: frozenset[int], variable_length: int, total_length: int
) -> bool:
    return 2 * variable_length < total_length or any(
        pattern.label(node).tag == "article" for node in content
    )


def _constant_text_hashes(constants: frozenset[tuple[int, int]]) -> set[int]:
    return {text_hash for _, text_hash in constants}


def _strip_template_text(
    segments: list[tuple[int, str]], template: frozenset[tuple[int, int]]
) -> str:
    return " ".join(
        text for node, text in segments if (node, _hash_text(text)) not in template
    )


def _can_hold_content(pattern: Pattern, node: int) -> bool:
    labels = [pattern.label(ancestor) for ancestor in pattern.lineage(node)]
    is_menu = labels[0].tag == LINKS and labels[1].tag not in PARAGRAPH_TAGS
    return not is_menu and not any(label.is_furniture for label in labels)


def _select_content_nodes(
    pattern: Pattern, char_counts: Counter, repeated: set[int]
) -> frozenset[int]:
    """Select the article enclosing the best container, or else that container from its headline."""
    if not char_counts:
        return frozenset()
    container = _find_best_container(pattern, char_counts, repeated)
    articles = [
        node
        for node in pattern.lineage(container)
        if pattern.label(node).tag == "article"
    ]
    parent = pattern.parents[container]
    if articles or parent is None:
        roots = articles[:1] or [container]
    else:
        siblings = pattern.children[parent]
        roots = [
            node for node in siblings if pattern.label(node) == pattern.label(container)
        ]
        roots = (
            roots
            if pattern.label(container).name
            or pattern.label(container).tag == "section"
            else [container]
        )
        text_parents = (
            pattern.parents[node]
            for node in char_counts
            if 0 < node < pattern.ends[container]
        )
        if headline := max(
            (n for n in text_parents if pattern.label(n).tag == "h1"), default=None
        ):
            roots.append(headline)
            if headline > parent:
                roots += [node for node in siblings if headline < node < container]
    nodes = (node for root in roots for node in range(root, pattern.ends[root]))
    return frozenset(node for node in nodes if _can_hold_content(pattern, node))


def _find_best_container(
    pattern: Pattern, char_counts: Counter, repeated: set[int]
) -> int:
    scores = defaultdict(float)
    for node, chars in sorted(char_counts.items()):
        containers = [
            n for n in pattern.lineage(node) if pattern.label(n).tag in CONTAINER_TAGS
        ]
        candidate = next(
            container for container in containers if container not in repeated
        )
        enclosing_tags = {
            pattern.label(container).tag for container in pattern.lineage(candidate)
        }
        weight = _ARTICLE_WEIGHT ** len(enclosing_tags & {"article", "main"})
        scores[candidate] += (
            chars * weight * (1.0 if candidate == containers[0] else _RECORD_WEIGHT)
        )
    for candidate in scores:
        if candidate and any(
            pattern.label(child).tag == "h1" for child in pattern.children[candidate]
        ):
            scores[candidate] *= _ARTICLE_WEIGHT
    return max(scores, key=scores.get)
