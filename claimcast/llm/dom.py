"""Lenient HTML parser that builds a tree of block-level elements with text blocks as leaves."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import batched
from typing import TypeVar

Tree = TypeVar("Tree")

TEXT = "#text"
# Elements nested deeper than this are flattened into siblings, as in browsers. No text is lost.
MAX_DEPTH = 120

# HTML tags, grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set("blockquote dl figure ol p pre ul".split())
_LANDMARK_TAGS = frozenset("article h1 main".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = (PROSE_TAGS | _BOILERPLATE_TAGS).union(
    """address article caption center dd details div dt fieldset figcaption hgroup hr legend li main
    section summary table tbody td tfoot th thead tr""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_PARAGRAPH = frozenset({"p"})
_PARAGRAPH_OR_HEADING = HEADING_TAGS | {"p"}
_FORMATTING_TAGS = frozenset("b em font i small span strong u".split())
# Maps a start tag to the open tags it implicitly closes and the ancestors that bound the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in classes, ids and ARIA roles that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" or "tag-social" describe an element's context, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (iframe|noframes|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
            .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)          # an unseen element whose content is no markup
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)  # a tag
        | !--(?:-?>|.*?(?:--!?>|\Z))                  # a comment
        | [!?/][^>]*+>?                               # a declaration, or what passes for a comment
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden")
_SELF_CLOSING = "/", " /", '"/', "'/"


@dataclass(eq=False, slots=True)
class Node:
    """An HTML element or, if the tag is ``TEXT``, a text block with its ``checksum``.

    ``label`` is the tag plus its first class or id, and ``furniture`` flags boilerplate.
    ``landmarks`` (main, article and h1) and the character counts cover the whole subtree.
    """

    tag: str
    label: str
    children: list = field(default_factory=list)
    text: str = ""
    checksum: int = 0
    furniture: bool = False
    landmarks: frozenset[str] = frozenset()
    chars: int = 0
    link_chars: int = 0
    links: int = 0


def walk(tree: Tree) -> Iterator[Tree]:
    """Yield a node and its descendants in document order, for any node type with ``children``."""
    stack = [tree]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def parse(html: str) -> Node:
    """Parse a page into a tree, dropping hidden, non-text and empty elements.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A ``<br>`` ends a block. Missing, stray and misnested tags are tolerated.
    """
    builder = _TreeBuilder()
    leading_text, *tokens = _MARKUP.split(_OVERLONG_CHAR_REF_PATTERN.sub("�", html))
    builder.add_text(leading_text)
    for _, slash, tag, attributes, text in batched(tokens, _MARKUP.groups + 1):
        if tag and not slash:
            builder.start(tag.lower(), attributes)
        if slash or (attributes and attributes[-2:] in _SELF_CLOSING):
            builder.end(tag.lower())
        if text:
            builder.add_text(text)
    return _build_text_blocks(builder.root, in_link=False)


class _TreeBuilder:
    """Builds the full element tree, storing text as raw strings."""

    def __init__(self):
        self.root = Node("body", "body")
        self._open = [self.root]
        self._flattened = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _NO_CONTENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._close(
                _PARAGRAPH_OR_HEADING if tag in PROSE_TAGS else _PARAGRAPH, _BLOCK_TAGS
            )
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in ("br", "hr"):
            self._open[-1].children.append(Node("hr", tag))
            return
        if len(self._open) > MAX_DEPTH:
            self._flattened[self._open.pop().tag] += 1
        if tag == "header" or (
            attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes.lower())
        ):
            matches = _ATTRIBUTE.findall(attributes)
            parsed_attributes = {
                name.lower(): unescape("".join(value)) for name, *value in matches
            }
            node = self._element(tag, parsed_attributes)
            hidden = _is_hidden(parsed_attributes)
        else:
            node, hidden = Node(tag, tag), False
            node.furniture, node.landmarks = _classify_tag(tag)
        if tag not in _NON_TEXT_TAGS and not hidden:
            self._open[-1].children.append(node)
        self._open.append(node)

    def end(self, tag: str) -> None:
        if self._open[-1].tag == tag and len(self._open) > 1:
            self._open.pop()
        elif self._flattened[tag]:
            self._flattened[tag] -= 1
        elif (
            not self._close({tag}, _BLOCK_TAGS if tag in _FORMATTING_TAGS else ())
            and tag == "p"
        ):
            self._open[-1].children.append(Node(tag, tag))

    def add_text(self, text: str) -> None:
        self._open[-1].children.append(unescape(text))

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return True
            if self._open[depth].tag in boundary_tags:
                break
        return False

    def _element(self, tag: str, attributes: dict[str, str]) -> Node:
        role = attributes.get("role", "")
        classes = attributes.get("class", "")
        # Heading ids just repeat the heading text, and classes in code blocks name token types.
        names = (
            classes
            if tag in HEADING_TAGS
            else f"{classes} {attributes.get('id', '')}".strip()
        )
        words = {tag} & _BOILERPLATE_TAGS
        if (names or role) and not self._inside("code", "pre"):
            relevant_names = _DESCRIPTIVE_CLASS.sub("", f"{names} {role}")
            words.update(map(str.lower, _NAME_WORD.findall(relevant_names)))
        if "header" in words and (
            words & _ARTICLE_WORDS or self._inside("article", "main")
        ):
            words.remove("header")
        label = (
            f"{tag}.{re.sub(r'[0-9]+', '', names.split()[0])}" if names.strip() else tag
        )
        is_boilerplate = bool(words & _BOILERPLATE_WORDS or words & _BOILERPLATE_TAGS)
        return Node(
            tag, label, furniture=is_boilerplate, landmarks=_LANDMARK_TAGS & {tag, role}
        )

    def _inside(self, *tags: str) -> bool:
        return any(
            node.tag in tags or node.landmarks.intersection(tags) for node in self._open
        )


@lru_cache
def _classify_tag(tag: str) -> tuple[bool, frozenset[str]]:
    return tag in _BOILERPLATE_TAGS, _LANDMARK_TAGS & {tag}


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    return bool(hidden_by_style) or "hidden" in attributes


def _build_text_blocks(element: Node, in_link: bool) -> Node:
    """Merge a block element's inline content into text blocks, in place."""
    content, element.children = element.children, []
    fragments, link_fragments = [], []
    _collect_inline_text(element, content, in_link, fragments, link_fragments)
    _flush_text_block(element, fragments, link_fragments)
    for child in element.children:
        if child.landmarks:
            element.landmarks |= child.landmarks
        element.chars += child.chars
        element.link_chars += child.link_chars
        element.links += child.links
    return element


def _collect_inline_text(
    element: Node,
    children: list,
    in_link: bool,
    fragments: list[str],
    link_fragments: list[str],
) -> None:
    """Buffer the current block's text in ``fragments`` and its link text in ``link_fragments``."""
    for child in children:
        if isinstance(child, str):
            fragments.append(child)
            if in_link:
                link_fragments.append(child)
        elif child.tag in _BLOCK_TAGS:
            _flush_text_block(element, fragments, link_fragments)
            if child.children and _build_text_blocks(child, in_link).chars:
                element.children.append(child)
        elif not child.furniture:
            element.links += child.tag == "a"
            _collect_inline_text(
                element,
                child.children,
                in_link or child.tag == "a",
                fragments,
                link_fragments,
            )


def _flush_text_block(
    element: Node, fragments: list[str], link_fragments: list[str]
) -> None:
    if not fragments:
        return
    if text := _normalize_whitespace("".join(fragments)):
        block = Node(TEXT, TEXT, [], text, zlib.crc32(text.encode()))
        block.chars, block.link_chars = len(text), len(
            link_fragments and _normalize_whitespace(" ".join(link_fragments))
        )
        element.children.append(block)
    del fragments[:], link_fragments[:]


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Most texts are already single-spaced and skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
