"""Parse a web page into text blocks and their enclosing elements.

Only block-level elements are kept; inline markup is flattened to text. Each element and block has a
token, a hash of its DOM path that identifies its structural role on the page.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements that delimit text blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary table tbody td tfoot th thead tr ul""".split()
)
# HTML elements whose content is not rendered as page text.
NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)

# Class name keywords that identify an advert.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)

# Void elements and document-level elements.
_UNFILTERED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class name prefixes that describe an element's features or topic rather than its purpose.
_QUALIFIER_PATTERN = re.compile(r"(?:category|has|no|tag|with)[-_]")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ATTRIBUTE_HINT_PATTERN = re.compile("class|hidden|style", re.IGNORECASE)

# Characters that separate links in a menu.
_SEPARATORS = " \t\r\n\xa0|/,>-–—·•»›"
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_LAYOUT_TAGS = ("div", "table", "tr", "td")
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with its source offset in ``start`` and direct text in ``blocks``."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    start: int
    token: int = 0
    children: list["Element"] = field(default_factory=list)
    blocks: list["Block"] = field(default_factory=list)


@dataclass(eq=False, slots=True)
class Block:
    """A contiguous run of text. ``prose`` is the number of characters outside links."""

    text: str
    prose: int
    element: Element
    start: int
    token: int = 0


class Page(NamedTuple):
    """A parsed page's elements and blocks in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def read_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and inferring missing ones.

    Text in inline elements that are hidden or marked as adverts is dropped.
    """
    builder = _PageBuilder()
    tags = list(_iter_tags(html))
    end_offsets = _match_inline_end_tags(tags)
    for text, tag, is_end, attributes, offset in tags:
        builder.add_text(text)
        if tag in BLOCK_TAGS:
            (
                builder.end(tag, offset)
                if is_end
                else builder.start(tag, attributes, offset)
            )
        elif tag in ("br", "hr"):
            builder.add_text(" ")
        elif is_end:
            builder.end_inlines(lambda inline: inline.end == offset)
        elif attributes and tag not in _UNFILTERED_TAGS:
            builder.start_inline(tag, attributes, end_offsets.get(offset))
    builder.end_block(len(html))
    _assign_roles(builder.page)
    return builder.page


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its ``hidden`` attribute or inline style."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def split_class_names(names: str) -> list[set[str]]:
    """Split each class name or id into lowercase words, skipping qualifiers such as ``has-*``."""
    relevant_names = (
        name for name in names.split() if not _QUALIFIER_PATTERN.match(name)
    )
    return [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in relevant_names
    ]


def _iter_tags(html: str) -> Iterator[tuple[str, str, bool, str, int]]:
    """Yield ``(preceding_text, tag, is_end, attributes, offset)`` for each tag."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        is_end, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], tag, bool(
            is_end
        ), attributes, match.start()
        position = match.end()
        if tag in NON_RENDERED_TAGS and not is_end and not attributes.endswith("/"):
            end_match = re.compile(f"</{tag}(?![^\\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start() if end_match else len(html)
    yield html[position:], "", False, "", len(html)


def _match_inline_end_tags(tags: list[tuple]) -> dict[int, int]:
    """Map each start tag's offset to the offset of its end tag. Links cannot be nested."""
    end_offsets, open_offsets = {}, defaultdict(list)
    for _, tag, is_end, _, offset in tags:
        if not is_end:
            if tag == "a":
                open_offsets[tag].clear()
            open_offsets[tag].append(offset)
        elif open_offsets[tag]:
            end_offsets[open_offsets[tag].pop()] = offset
    return end_offsets


class _InlineElement(NamedTuple):
    """An open inline element.

    It closes at its end tag, or with its text block if it has none, and never outlives ``owner``.
    """

    owner: Element
    end: int | None


class _PageBuilder:
    def __init__(self):
        self.current = Element("html", {}, None, -2)
        self.page = Page([self.current], [])
        self.open_tags = Counter()
        self.inlines: dict[str, _InlineElement] = {}
        self.texts, self.prose = [], 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and "unshown" not in self.inlines:
            self.texts.append(text := _decode_entities(raw_text))
            if "link" not in self.inlines and text.strip(_SEPARATORS):
                self.prose += len(text.strip())

    def start_inline(self, tag: str, attributes: str, end_offset: int | None) -> None:
        if tag == "a" and "href" in attributes.lower():
            self.inlines["link"] = _InlineElement(self.current, end_offset)
        if _ATTRIBUTE_HINT_PATTERN.search(attributes) and not attributes.endswith("/"):
            parsed_attrs = _parse_attributes(attributes)
            is_advert = any(
                words & ADVERT_WORDS
                for words in split_class_names(parsed_attrs.get("class", ""))
            )
            if is_advert or is_hidden(parsed_attrs):
                self.inlines.setdefault(
                    "unshown", _InlineElement(self.current, end_offset)
                )

    def end_inlines(self, should_close) -> None:
        if self.inlines:
            self.inlines = {
                kind: inline
                for kind, inline in self.inlines.items()
                if not should_close(inline)
            }

    def end_block(self, offset: int) -> None:
        if text := " ".join("".join(self.texts).split()):
            block = Block(text, min(self.prose, len(text)), self.current, offset - 1)
            self.current.blocks.append(block)
            self.page.blocks.append(block)
        self.texts, self.prose = [], 0
        self.end_inlines(lambda inline: inline.end is None)

    def start(self, tag: str, attributes: str, offset: int) -> None:
        self.end_block(offset)
        while self.current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._leave()
        self.current = Element(tag, _parse_attributes(attributes), self.current, offset)
        self.current.parent.children.append(self.current)
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1

    def end(self, tag: str, offset: int) -> None:
        self.end_block(offset)
        matching_tags = _HEADINGS if tag in _HEADINGS else (tag,)
        if any(self.open_tags[name] for name in matching_tags):
            while self._leave() not in matching_tags:
                pass

    def _leave(self) -> str:
        self.end_inlines(lambda inline: inline.owner is self.current)
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _decode_entities(text: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and eight digits already
    # exceed the largest code point.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _assign_roles(page: Page) -> None:
    """Assign tokens, distinguishing equal tags by path and first class or id, else by position."""
    for parent in page.elements:
        unlabeled_count = 0
        for child in parent.children:
            names = (
                child.attributes.get("class") or child.attributes.get("id", "")
            ).split()
            label = re.sub(r"\d{3,}|(?<=[-_])\d+", "", names[0]) if names else ""
            if not label and child.children and child.tag in _LAYOUT_TAGS:
                unlabeled_count += 1
                label = str(unlabeled_count)
            child.token = _hash_token(parent, f"<{child.tag} {label}")
        for block in parent.blocks:
            block.token = _hash_token(parent, f" {block.text}")


def _hash_token(parent: Element, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent.token) >> 1
