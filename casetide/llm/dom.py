"""Parse possibly malformed HTML into a tree of the block elements that contain visible text."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT, LINKS, ROOT = "#text", "#links", "#root"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote dt dd caption figcaption summary".split()
)
CONTAINER_TAGS = frozenset(f"{ROOT} article main section div td center".split())

# Tags and class/id/role keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright disclaimer
    discussion footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo recommended related replies reply respond share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)

# Raw text elements (not parsed as markup), and elements whose content is not rendered as text.
_RAW_TAGS = frozenset("script style title textarea iframe noscript noframes".split())
_HIDDEN_TAGS = frozenset("template svg select button object canvas audio video".split())

_BREAK_TAGS = frozenset("br hr".split())
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _HIDDEN_TAGS
    | frozenset(
        "ul ol li dl table tr th figure details fieldset address hgroup".split()
    )
)

# Maps a start tag to (open tags it implicitly closes, ancestor tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# As in browsers, elements nested deeper than this become siblings; their text is kept.
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[^\W_]*\d[a-zA-Z][^\W_]*")

# Hashes and serial numbers in ids. A single digit is usually hand-written, as in "col1".
_GENERATED_ID = re.compile(r"[-_]?(?:[0-9a-f]{8,}(?:-[0-9a-f]{4,})*|\d{2,})")


class Label(NamedTuple):
    """The key used to align elements. ``name`` is the first CSS class, falling back to the id."""

    tag: str
    name: str = ""
    is_furniture: bool = False


class Shape(NamedTuple):
    """The structure of a tree, with text removed and identical siblings deduplicated."""

    label: Label
    children: tuple["Shape", ...] = ()


@dataclass(slots=True)
class Element:
    """A block element, or a text node labeled ``TEXT`` (``LINKS`` if it is mostly link text)."""

    label: Label
    text: str = ""
    children: list["Element"] = field(default_factory=list)
    shape: Shape | None = None
    chars: int = 0
    has_headline: bool = False


def parse(html: str) -> Element:
    """Parse a page into a tree, flattening inline markup and dropping elements without text."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        is_end_tag, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if tag in _BREAK_TAGS:
            builder.add_text(" ")
        elif tag == "a":
            builder.in_link = not is_end_tag and "href" in attributes.lower()
        elif is_end_tag:
            builder.end(tag)
        elif attributes.endswith("/") and (tag in _RAW_TAGS or tag in _HIDDEN_TAGS):
            continue
        elif tag in _RAW_TAGS:
            position = _RAW_END_PATTERNS[tag].search(html, position).end()
        elif tag in _BLOCK_TAGS:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


@lru_cache(maxsize=4096)
def _parse_element(tag: str, attributes: str) -> tuple[Label, bool]:
    """Return an element's label and whether it is visible."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    names = [_GENERATED_NAME.sub("", name) if len(name) < 100 else "" for name in names]
    # Check only an article's first class, since the others usually name its topics.
    relevant_names = names[:1] if tag in ("article", "main") else names
    words = (
        _NAME_WORD.findall(" ".join(relevant_names)) if tag not in HEADING_TAGS else []
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or any(
        w.lower() in _BOILERPLATE_KEYWORDS for w in words
    )
    # Ignore heading ids, which are anchors generated from the heading text.
    base_id = (
        _GENERATED_ID.sub("", attrs.get("id", "")) if tag not in HEADING_TAGS else ""
    )
    name = next(iter(attrs.get("class", "").split()), base_id)
    label = Label(tag, re.sub(r"[-_]\d+$", "", name), is_boilerplate)
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    return label, not (is_hidden or tag in _HIDDEN_TAGS)


class _TreeBuilder:
    def __init__(self):
        self.in_link = False
        self._open = [Element(Label(ROOT))]
        self._closed: list[Element] = []
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        self._pieces.append(unescape(raw_text))
        if self.in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        self._end_run()
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        open_tag = self._open[-1].label.tag
        ends_paragraph = (
            open_tag == "p" or open_tag in HEADING_TAGS
        ) and tag not in _HIDDEN_TAGS
        if ends_paragraph or len(self._open) > _MAX_DEPTH:
            self._close_from(len(self._open) - 1)
        label, is_visible = _parse_element(tag, attributes)
        element = Element(label)
        if is_visible:
            self._open[-1].children.append(element)
        self._open.append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ())
            self.in_link = False

    def finish(self) -> Element:
        self._end_run()
        self._close_from(0)
        root = self._closed[-1]
        for element in self._closed:
            # A form or "has-sidebar" block wrapping the whole page is layout, not boilerplate.
            if element.has_headline and 2 * element.chars > root.chars:
                if (
                    element.label.tag == "form"
                    or element.label.tag not in _BOILERPLATE_TAGS
                ):
                    element.label = element.label._replace(is_furniture=False)
            shapes = dict.fromkeys([child.shape for child in element.children])
            element.shape = Shape(element.label, tuple(shapes))
        return root

    def _end_run(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            shape = _LINKS_SHAPE if 2 * self._link_chars > len(text) else _TEXT_SHAPE
            self._open[-1].children.append(
                Element(shape.label, text, [], shape, len(text))
            )
        self._pieces, self._link_chars = [], 0

    def _close_nearest(self, tags, boundary_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].label.tag
            if tag in tags:
                self._close_from(depth)
            if tag in tags or tag in boundary_tags:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            tag = element.label.tag
            element.children = [child for child in element.children if child.chars]
            element.has_headline = tag in ("h1", "main")
            for child in element.children:
                element.chars += child.chars
                element.has_headline |= child.has_headline
            if tag == "header" and any(
                ancestor.label.tag == "article" for ancestor in self._open
            ):
                element.label = element.label._replace(
                    is_furniture=not element.has_headline
                )
            self._closed.append(element)


_TEXT_SHAPE = Shape(Label(TEXT))
_LINKS_SHAPE = Shape(Label(LINKS))
