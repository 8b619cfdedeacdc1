"""Match a page against its host's template and select the slots that contain its article."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from punchcard.llm.html_page import (
    ADVERT_WORDS,
    Block,
    Element,
    Page,
    is_hidden,
    split_class_names,
)

# Tags, ARIA roles and class name keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup related replies
    reply share sidebar social subscribe widget""".split()
)
# Words that accompany those keywords in boilerplate names and do not indicate a section's topic.
LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons container content form icons inline left
    links list main media page panel post posts reader right section signup site slot stories thread
    tools top unit user wrap wrapper""".split()
)

# Container elements, as opposed to paragraphs, lists and headings.
_WRAPPER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_PARAGRAPH_TAGS = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())


class Template(NamedTuple):
    """A host's page template.

    ``classes`` holds the ordered tokens of each equivalence class, enclosing classes first.
    ``usual_prose`` holds each slot's average prose (non-link text) length.
    """

    classes: list[list[int]]
    usual_prose: dict[int, float]

    @staticmethod
    def of(entries: Iterable[Mapping]) -> "Template":
        classes, avg_prose_lengths = defaultdict(list), {}
        for entry in entries:
            classes[entry["vector"]].append(entry["token"])
            avg_prose_lengths[entry["token"]] = entry["prose"]
        return Template(list(classes.values()), avg_prose_lengths)


def extract_main_text(page: Page, template: Template) -> str:
    """Return the article's text blocks, joined with single spaces."""
    matched_tokens = _match_template_tokens(page, template)
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    static_blocks = {block for block in blocks if block.token in matched_tokens}
    if static_blocks and _is_duplicated_article(
        page, boilerplate, blocks, static_blocks
    ):
        static_blocks = set()
    slots = [block for block in blocks if block not in static_blocks]

    containers = _find_article_containers(
        page,
        boilerplate,
        _compute_content_weights(page, slots, static_blocks, template, matched_tokens),
    )
    if containers[0].tag == "article":
        # Trust an explicit <article> tag, even if other pages contain the same text.
        article_blocks = _filter_blocks_in_containers(page, containers, blocks)
    else:
        article_blocks = list(
            filter(
                _is_content_block, _filter_blocks_in_containers(page, containers, slots)
            )
        )
    if not any(block.prose for block in article_blocks):
        return ""
    content_blocks = (
        _find_headline_and_lead(slots, article_blocks, containers[0]) + article_blocks
    )
    if content_blocks[0].element is containers[0].parent:
        containers = [content_blocks[0].element]
    # Keep static text that falls between the article's slots, such as a recurring subheading.
    inner_static_blocks = [
        block
        for block in static_blocks
        if content_blocks[0].start < block.start < content_blocks[-1].start
    ]
    selected_blocks = {
        *content_blocks,
        *filter(
            _is_content_block,
            _filter_blocks_in_containers(page, containers, inner_static_blocks),
        ),
    }
    return " ".join(block.text for block in blocks if block in selected_blocks)


def _is_content_block(block: Block) -> bool:
    return bool(block.prose) or block.element.tag in _PARAGRAPH_TAGS


def _filter_blocks_in_containers(
    page: Page, containers: list[Element], blocks: list[Block]
) -> list[Block]:
    subtree_elements = set(containers)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return [block for block in blocks if block.element in subtree_elements]


def _is_duplicated_article(
    page: Page,
    boilerplate: set[Element],
    blocks: list[Block],
    static_blocks: set[Block],
) -> bool:
    """Return whether the host's pages duplicate one article, making it look like template text."""
    page_weights = _totals(page, {block: block.prose for block in blocks})
    containers = _find_article_containers(page, boilerplate, page_weights)
    article_blocks = _filter_blocks_in_containers(page, containers, blocks)

    def static_ratio(subset: list[Block]) -> float:
        return sum(b.prose for b in subset if b in static_blocks) / max(
            sum(b.prose for b in subset), 1
        )

    headlines = [block for block in article_blocks if block.element.tag == "h1"]
    if headlines:
        return (
            static_blocks.issuperset(headlines) and static_ratio(article_blocks) > 0.5
        )
    if containers[0].tag == "article":
        return static_ratio(article_blocks) > 0.9
    return static_ratio(blocks) == 1


def _match_template_tokens(page: Page, template: Template) -> set[int]:
    """Return the tokens of equivalence classes that are complete, ordered and nested on the page."""
    nodes = [(e.token, e.start, e.parent) for e in page.elements]
    nodes += [(b.token, b.start, b.element) for b in page.blocks]
    first_offsets = {token: start for token, start, _ in reversed(nodes)}
    ordered_tokens = set()
    for tokens in template.classes:
        offsets = [first_offsets.get(token) for token in tokens]
        if None not in offsets and offsets == sorted(offsets):
            ordered_tokens.update(tokens)
    matched_tokens = set()
    for token, _, parent in nodes:
        if token in ordered_tokens and (
            parent is None or parent.token in matched_tokens
        ):
            matched_tokens.add(token)
    return matched_tokens


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate, along with their descendants.

    Markers are ignored on an element that wraps the headline and most of the prose, as in
    ``<div class="sidebar-left">``. A header inside an article is not boilerplate.
    """
    prose_lengths = _totals(page, {block: block.prose for block in page.blocks})
    headline_counts = _totals(
        page, {block: 1 for block in page.blocks if block.element.tag == "h1"}
    )
    boilerplate, article_elements = set(), set()
    for element in page.elements[1:]:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        markers = _get_boilerplate_markers(element, element in article_elements)
        wraps_page = (
            headline_counts[element]
            and 2 * prose_lengths[element] > prose_lengths[page.elements[0]]
        )
        if (
            element.parent in boilerplate
            or markers
            and not (wraps_page and element.tag in _WRAPPER_TAGS)
        ):
            boilerplate.add(element)
    return boilerplate


def _get_boilerplate_markers(element: Element, in_article: bool) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    if attributes := element.attributes:
        for attribute in () if re.fullmatch(r"h\d", element.tag) else ("class", "id"):
            # These names may describe a topic, such as "related-work" or "social-history".
            may_be_topic = element.tag == "section" or in_article and attribute == "id"
            for words in split_class_names(attributes.get(attribute, "")):
                if not may_be_topic or words - LAYOUT_WORDS <= BOILERPLATE_WORDS:
                    markers |= words & BOILERPLATE_WORDS
        markers |= {attributes.get("role")} & BOILERPLATE_ROLES
        if is_hidden(attributes):
            markers.add("hidden")
    return markers - {"header"} if in_article else markers


def _compute_content_weights(
    page: Page,
    slots: list[Block],
    static_blocks: set[Block],
    template: Template,
    matched_tokens: set[int],
) -> Counter:
    """Weight each element by the length of the variable prose in its subtree.

    Template slots use their average length across the host's pages, so that a short article still
    outweighs a long sidebar. Other slots use their length on this page.
    """
    variable_lengths = Counter()
    static_lengths = Counter()
    for block in slots:
        variable_lengths[block.element.token] += block.prose
    for block in static_blocks:
        static_lengths[block.element.token] += block.prose
    scale_factors = {
        token: max(template.usual_prose[token] - static_lengths[token], 1) / length
        for token, length in variable_lengths.items()
        if length and token in matched_tokens
    }
    return _totals(
        page, {b: b.prose * scale_factors.get(b.element.token, 1) for b in slots}
    )


def _totals(page: Page, block_values: Mapping[Block, float]) -> Counter:
    totals = Counter()
    for block, value in block_values.items():
        totals[block.element] += value
    for element in reversed(page.elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _find_article_containers(
    page: Page, boilerplate: set[Element], weights: Counter
) -> list[Element]:
    """Return the innermost elements that share a token and contain the article.

    The search starts at the page's only ``article`` or ``main``, if there is one. It groups child
    wrappers by token and descends into the group with the highest weight. It stops at an
    ``article``, or when that group holds only part of the text.
    """
    containers = page.elements[:1]
    for tag in ("main", "article"):
        candidates = [e for e in page.elements if e.tag == tag and e not in boilerplate]
        if len(candidates) == 1 and (
            tag == "main" or _is_main_article(candidates[0], page, weights)
        ):
            containers = candidates
    while containers[0].tag != "article":
        children_by_token = defaultdict(list)
        for child in (child for element in containers for child in element.children):
            if child.tag in _WRAPPER_TAGS and weights[child]:
                children_by_token[child.token].append(child)
        best_group = max(
            children_by_token.values(),
            key=lambda group: sum(map(weights.get, group)),
            default=None,
        )
        if not best_group or _is_partial_article(best_group, containers, weights):
            break
        containers = best_group
    return containers


def _is_main_article(candidate: Element, page: Page, weights: Counter) -> bool:
    """Return whether a page's only ``article`` element is its main content.

    One that follows a headline is treated as a teaser or comment.
    """
    headlines = (b for b in page.blocks if b.element.tag == "h1" and weights[b.element])
    return all(headline.start > candidate.start for headline in headlines)


def _is_partial_article(
    wrappers: list[Element], parents: list[Element], weights: Counter
) -> bool:
    """Return whether the article extends beyond the highest-weight ``wrappers`` in ``parents``."""
    children = [child for parent in parents for child in parent.children]
    wrapper_weight, total_weight = (
        sum(weights[element] for element in group) for group in (wrappers, parents)
    )
    unwrapped_weight = total_weight - sum(
        weights[child] for child in children if child.tag in _WRAPPER_TAGS
    )
    if wrappers[0].tag in ("article", "main"):
        return wrapper_weight <= unwrapped_weight
    if wrapper_weight <= 3 * unwrapped_weight:
        return True
    if parents[0].parent is None:
        return False
    has_sibling_headline = any(
        child.tag == "h1" and weights[child] for child in children
    )
    if wrappers[0].children:
        return has_sibling_headline and not wrappers[0].attributes
    # A text-only wrapper may be just one of several paragraphs.
    return has_sibling_headline or 2 * wrapper_weight <= total_weight


def _find_headline_and_lead(
    slots: list[Block], article_blocks: list[Block], container: Element
) -> list[Block]:
    """Return the headline preceding an article that has none, plus the lead if they share a parent."""
    preceding_blocks = slots[: slots.index(article_blocks[0])]
    headline_indices = [
        index
        for index, block in enumerate(preceding_blocks)
        if block.element.tag == "h1"
    ]
    if not headline_indices or any(
        block.element.tag == "h1" for block in article_blocks
    ):
        return []
    headline = preceding_blocks[headline_indices[-1]]
    return (
        preceding_blocks[headline_indices[-1] :]
        if headline.element.parent is container.parent
        else [headline]
    )
