"""Induce a wrapper from a site's pages and use it to extract article text.

Pages of any size are aligned by simple tree matching. Text that is identical at an aligned node on
most pages is the site's template. The remaining nodes are content slots, and the slot containing
most of the non-template text is the article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from claimcast.llm.dom import HEADING_TAGS, PROSE_TAGS, TEXT, Node, parse, walk
from claimcast.llm.tree_matching import WrapperNode, match_trees

TEMPLATE_TEXT_THRESHOLD = 0.6
# Minimum support for template text in the main slot. Its first or last block needs fewer pages.
ARTICLE_CONSTANT_SHARE = 0.9
ARTICLE_CONSTANT_PAGES = 5
EDGE_CONSTANT_PAGES = 3
# Pages with this much text overlap are near-duplicates, whose article would look like template text.
DUPLICATE_PAGE_THRESHOLD = 0.8
MENU_LINK_DENSITY = 0.7

# Captions that identify a container as boilerplate when its markup does not.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"""[\d\s]* (?: (?:reader\ )?comments? | replies | kommentare | commentaires | comentarios
        | advertisement | sponsored | anzeige | publicité | publicidad
        | related\ (?:articles|links|posts|stories) ) [\d\s():]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Generic labels with no semantic meaning.
_BARE_LABELS = "div", "td", "tr"


class WrapperProposal(NamedTuple):
    """A JSON ``wrapper`` and the number of distinct ``pages`` it was induced from.

    ``template`` is the wrapper without weights, so it is identical for pages with the same layout.
    """

    wrapper: str
    template: str
    pages: int


def outline_of(html: str) -> str:
    """Serialize a page's tree to JSON for alignment, replacing text with checksums."""
    return _to_compact_json(_to_outline(_parse_and_clean_page(html)))


def induce_wrapper(pages: Iterable[str]) -> str | None:
    """Return a JSON wrapper for one site's pages, or None if fewer than two are distinct."""
    proposal = propose_wrapper(map(outline_of, pages))
    return proposal and proposal.wrapper


def propose_wrapper(outlines: Iterable[str]) -> WrapperProposal | None:
    """Merge outlines into a wrapper, smallest first so no page is aligned to a much larger tree."""
    sorted_outlines = sorted(sorted(outlines), key=len)
    examples = _deduplicate_pages(
        _from_outline(*json.loads(outline)) for outline in sorted_outlines
    )
    if len(examples) < 2:
        return None
    root = WrapperNode("body")
    aligned = [
        (page, _merge_into_wrapper(page, root, match_trees(page, root)))
        for page in examples
    ]
    _prune_by_support(root, quorum=max(2, TEMPLATE_TEXT_THRESHOLD * len(examples)))
    for page, alignment in aligned:
        for node, chars in _count_non_template_chars(page, alignment).items():
            alignment[node].varying += chars / len(examples)
    _prune_coincidental_constants(
        [
            [alignment[node] for node in _get_main_text_blocks(page, alignment)]
            for page, alignment in aligned
        ]
    )
    serialized = _serialize_wrapper(root)
    return WrapperProposal(
        _to_compact_json(serialized),
        _to_compact_json(_strip_weights(serialized)),
        len(examples),
    )


def load_wrapper(wrapper: str | None) -> WrapperNode:
    """Deserialize a JSON wrapper. Without one, extraction relies only on the page's structure."""
    return (
        _deserialize_wrapper(*json.loads(wrapper)) if wrapper else WrapperNode("body")
    )


def extract_article(html: str, wrapper: WrapperNode) -> str:
    """Return the non-template text blocks of a page's main slot, joined by newlines."""
    page = _parse_and_clean_page(html)
    alignment = match_trees(page, wrapper)
    blocks = _get_main_text_blocks(page, alignment)
    return "\n".join(node.text for node in blocks if not _is_template(node, alignment))


def _parse_and_clean_page(html: str) -> Node:
    page = parse(html)
    _remove_boilerplate(page, page.chars)
    return page


def _remove_boilerplate(node: Node, page_chars: int) -> None:
    """Remove menus and elements marked as boilerplate, unless they wrap the article.

    Ads, comments and teasers vary from page to page, so alignment alone would keep them.
    """
    content_children = []
    for child in node.children:
        if child.tag != TEXT:
            if (
                child.furniture or _has_boilerplate_caption(child)
            ) and not _wraps_article(child, page_chars):
                continue
            _remove_boilerplate(child, page_chars)
        if child.chars and not _is_menu(child):
            content_children.append(child)
    node.children = content_children
    node.chars = sum(child.chars for child in content_children)
    node.link_chars = sum(child.link_chars for child in content_children)


def _has_boilerplate_caption(node: Node) -> bool:
    caption = (
        node.children[0] if len(node.children) > 1 and not node.landmarks else None
    )
    while caption and len(caption.children) == 1:
        caption = caption.children[0]
    return bool(caption and _BOILERPLATE_CAPTION_PATTERN.fullmatch(caption.text))


def _wraps_article(node: Node, page_chars: int) -> bool:
    has_main_content = (
        "article" in node.landmarks or node.chars - node.link_chars > page_chars / 2
    )
    return "main" in node.landmarks or ("h1" in node.landmarks and has_main_content)


def _is_menu(node: Node) -> bool:
    is_link_dense = node.links > 1 and node.link_chars >= MENU_LINK_DENSITY * node.chars
    return (
        is_link_dense
        and not node.landmarks
        and node.tag != "p"
        and node.tag not in HEADING_TAGS
    )


def _deduplicate_pages(pages: Iterable[Node]) -> list[Node]:
    unique_pages: list[tuple[Node, dict[int, int]]] = []
    for page in pages:
        block_sizes = {
            node.checksum: node.chars for node in walk(page) if node.tag == TEXT
        }
        overlaps = (
            sum(map(block_sizes.get, block_sizes.keys() & seen))
            for _, seen in unique_pages
        )
        if max(overlaps, default=0) < DUPLICATE_PAGE_THRESHOLD * sum(
            block_sizes.values()
        ):
            unique_pages.append((page, block_sizes))
    return [page for page, _ in unique_pages]


def _merge_into_wrapper(
    node: Node, wrapper_node: WrapperNode, alignment: dict[Node, WrapperNode]
) -> dict[Node, WrapperNode]:
    """Add a page to the wrapper's counts, inserting a wrapper node for each unmatched page node."""
    alignment[node] = wrapper_node
    wrapper_node.pages += 1
    if node.tag == TEXT:
        wrapper_node.texts[node.checksum] += 1
    position = 0
    for child in node.children:
        if child in alignment:
            position = wrapper_node.children.index(alignment[child], position)
        else:
            wrapper_node.children.insert(position, WrapperNode(child.label))
        _merge_into_wrapper(child, wrapper_node.children[position], alignment)
        position += 1
    return alignment


def _prune_by_support(wrapper_node: WrapperNode, quorum: float) -> None:
    wrapper_node.constants = frozenset(
        checksum for checksum, count in wrapper_node.texts.items() if count >= quorum
    )
    wrapper_node.children = [
        child for child in wrapper_node.children if child.pages >= quorum
    ]
    for child in wrapper_node.children:
        _prune_by_support(child, quorum)


def _prune_coincidental_constants(articles: list[list[WrapperNode]]) -> None:
    """Require higher support for constants in article blocks, which can share text by chance."""
    for wrapper_node in {
        wrapper_node for blocks in articles for wrapper_node in blocks
    }:
        at_edge = all(wrapper_node in blocks[:1] + blocks[-1:] for blocks in articles)
        min_pages = EDGE_CONSTANT_PAGES if at_edge else ARTICLE_CONSTANT_PAGES
        _prune_by_support(
            wrapper_node, max(min_pages, ARTICLE_CONSTANT_SHARE * len(articles))
        )


def _count_non_template_chars(
    page: Node, alignment: dict[Node, WrapperNode]
) -> dict[Node, int]:
    """Count non-template, non-link characters in each subtree. A link-only block counts as one."""
    char_counts = {}
    for node in reversed(list(walk(page))):
        if node.tag != TEXT:
            char_counts[node] = sum(char_counts[child] for child in node.children)
        elif _is_template(node, alignment):
            char_counts[node] = 0
        else:
            char_counts[node] = max(node.chars - node.link_chars, 1)
    return char_counts


def _is_template(block: Node, alignment: dict[Node, WrapperNode]) -> bool:
    return block in alignment and block.checksum in alignment[block].constants


def _get_main_text_blocks(page: Node, alignment: dict[Node, WrapperNode]) -> list[Node]:
    """Return the text blocks of the main slots.

    Weights include each slot's site-wide mean, so a short article can outrank a longer sibling.
    """
    char_counts = _count_non_template_chars(page, alignment)
    site_means = {
        node: wrapper_node.varying
        for node, wrapper_node in alignment.items()
        if char_counts[node]
    }
    weights = {
        node: chars + site_means.get(node, 0) for node, chars in char_counts.items()
    }
    return [
        node
        for slot in _find_main_slots(page, weights)
        for node in walk(slot)
        if node.tag == TEXT
    ]


def _find_main_slots(node: Node, weights: dict[Node, float]) -> list[Node]:
    """Descend while one container holds most of the weight, keeping its title and continuations."""
    children = [child for child in node.children if weights[child]]
    if node.tag == "article" or not children:
        return [node]
    total_weight = sum(weights[child] for child in children)
    with_markup = [
        child
        for child in children
        if _has_article_markup(child, weights[child] / total_weight)
    ]
    with_h1 = [child for child in children if "h1" in child.landmarks]
    # Treat a container with an h1 and enough text as the article, even beside a longer comment thread.
    with_h1_and_body = [
        child
        for child in with_h1
        if _has_body(child) and weights[child] >= total_weight / 4
    ]
    best = max(with_markup or with_h1_and_body or children, key=weights.get)
    preceding = children[: children.index(best)]
    title = (
        [c for c in preceding if c in with_h1]
        or [c for c in preceding if c.tag in HEADING_TAGS]
    )[-1:]
    if not with_markup and not with_h1_and_body:
        has_prose = any(
            child.tag in PROSE_TAGS and child not in title for child in children
        )
        if has_prose or not _has_body(best) or weights[best] < total_weight / 2:
            return [node]
    sections = [
        child for child in with_markup or children if _is_continuation(child, best)
    ]
    if len(sections) > 1 and not (
        with_h1 == [best] and (with_markup or best.label in _BARE_LABELS)
    ):
        slots = children[children.index(sections[0]) : children.index(sections[-1]) + 1]
    else:
        slots = _find_main_slots(best, weights)
    has_title = any("h1" in slot.landmarks or slot in title for slot in slots)
    return slots if has_title else title + slots


def _is_continuation(node: Node, best: Node) -> bool:
    """Check whether a sibling is part of the same text. Generic labels also need similar content."""

    def largest_child_label(parent: Node) -> str:
        return max(parent.children, key=lambda child: child.chars).label

    same_label = node.label == best.label
    return same_label and (
        node.label not in _BARE_LABELS
        or largest_child_label(node) == largest_child_label(best)
    )


def _has_article_markup(node: Node, weight_share: float) -> bool:
    """Check for main or article markup, excluding teasers (small articles without a title)."""
    is_article = "article" in node.landmarks and (
        "h1" in node.landmarks or weight_share >= 1 / 4
    )
    return is_article or "main" in node.landmarks


def _has_body(node: Node) -> bool:
    return sum(descendant.tag == TEXT for descendant in walk(node)) > 1


def _to_compact_json(tree: list) -> str:
    return json.dumps(tree, separators=(",", ":"))


def _to_outline(node: Node) -> list:
    if node.tag == TEXT:
        return [node.chars, node.link_chars, node.checksum]
    child_outlines = list(map(_to_outline, node.children))
    return [
        node.chars,
        node.link_chars,
        0,
        node.tag,
        node.label,
        sorted(node.landmarks),
        child_outlines,
    ]


def _from_outline(
    chars: int,
    link_chars: int,
    checksum: int,
    tag: str = TEXT,
    label: str = TEXT,
    landmarks: Iterable[str] = (),
    children: Iterable[list] = (),
) -> Node:
    child_nodes = [_from_outline(*child) for child in children]
    sizes = dict(chars=chars, link_chars=link_chars)
    return Node(
        tag,
        label,
        child_nodes,
        checksum=checksum,
        landmarks=frozenset(landmarks),
        **sizes,
    )


def _strip_weights(stored: list) -> list:
    label, _, constants, children = stored
    return [label, constants, list(map(_strip_weights, children))]


def _serialize_wrapper(wrapper_node: WrapperNode) -> list:
    """Serialize a wrapper, omitting template-free prose, which is most of the tree but has no effect."""
    children = [
        serialized
        for child in wrapper_node.children
        if (serialized := _serialize_wrapper(child))
    ]
    if (
        children
        or wrapper_node.constants
        or wrapper_node.label.partition(".")[0] not in {*PROSE_TAGS, "li", TEXT}
    ):
        return [
            wrapper_node.label,
            round(wrapper_node.varying),
            sorted(wrapper_node.constants),
            children,
        ]
    return []


def _deserialize_wrapper(
    label: str, varying: int, constants: list[int], children: list
) -> WrapperNode:
    child_nodes = [_deserialize_wrapper(*child) for child in children]
    return WrapperNode(
        label, child_nodes, Counter(constants), frozenset(constants), varying=varying
    )
