"""Align a page's DOM tree with a wrapper tree using simple tree matching (Yang, 1991).

Two nodes match if their labels are equal and their parents match. Children are paired in order to
maximize the number of matched nodes. The cost is the product of the two tree sizes, so large trees
are split into small chunks at *anchors*, high-confidence matches between the two sibling lists. No
nodes are truncated, and the cost is roughly linear in page size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from claimcast.llm.dom import TEXT, Node, walk

# Maximum product of the two node counts for a chunk to be matched without splitting at an anchor.
MAX_PAIRS_PER_CHUNK = 1 << 18


@dataclass(eq=False, slots=True)
class WrapperNode:
    """A node in a wrapper tree.

    ``pages`` counts the example pages containing the node, and ``texts`` counts their text
    checksums. ``constants`` holds the checksums classified as template text. ``varying`` is the
    mean number of non-template characters in the subtree.
    """

    label: str
    children: list[WrapperNode] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    constants: frozenset[int] = frozenset()
    pages: int = 0
    varying: float = 0.0


def match_trees(
    page: Node, wrapper: WrapperNode, max_pairs: int = MAX_PAIRS_PER_CHUNK
) -> dict[Node, WrapperNode]:
    """Map page nodes to their matching wrapper nodes, preserving ancestry and sibling order.

    The alignment is optimal within each chunk. Each matched node scores one point, plus one for
    equal text.
    """
    alignment = {page: wrapper}
    chunks = [(page.children, wrapper.children)]
    while chunks:
        nodes, wrapper_nodes = chunks.pop()
        if _count_nodes(nodes) * _count_nodes(wrapper_nodes) <= max_pairs:
            alignment.update(
                _iter_matched_pairs(_match_siblings(nodes, wrapper_nodes)[1])
            )
        elif anchor := _find_anchor(
            nodes, wrapper_nodes, _collect_text_checksums
        ) or _find_anchor(nodes, wrapper_nodes, _label):
            i, j = anchor
            alignment[nodes[i]] = wrapper_nodes[j]
            chunks += [
                (nodes[:i], wrapper_nodes[:j]),
                (nodes[i + 1 :], wrapper_nodes[j + 1 :]),
            ]
            chunks.append((nodes[i].children, wrapper_nodes[j].children))
    return alignment


def _match_node(node: Node, wrapper_node: WrapperNode) -> tuple[int, tuple | None]:
    """Return the score of two nodes with the same label and a linked list of their child matches."""
    if node.tag == TEXT:
        return 1 + (node.checksum in wrapper_node.texts), None
    if len(node.children) == len(wrapper_node.children) == 1:
        child = node.children[0]
        wrapper_child = wrapper_node.children[0]
        if child.label == wrapper_child.label == TEXT:
            return 2 + (child.checksum in wrapper_child.texts), (
                child,
                wrapper_child,
                None,
                None,
            )
    score, matches = _match_siblings(node.children, wrapper_node.children)
    return score + 1, matches


def _match_siblings(
    nodes: list[Node], wrapper_nodes: list[WrapperNode]
) -> tuple[int, tuple | None]:
    """Return the best alignment score of two sibling lists and a linked list of its matches.

    Each link is a tuple of (node, wrapper node, child matches, previous link).
    """
    # Entry j is the best alignment of the nodes processed so far with the first j wrapper nodes.
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(wrapper_nodes) + 1)
    for node in nodes if wrapper_nodes else ():
        row = [entry := best[0]]
        for wrapper_node, diagonal, above in zip(wrapper_nodes, best, best[1:]):
            if above[0] >= entry[0]:
                entry = above
            if node.label == wrapper_node.label:
                score, child_matches = _match_node(node, wrapper_node)
                if diagonal[0] + score > entry[0]:
                    entry = diagonal[0] + score, (
                        node,
                        wrapper_node,
                        child_matches,
                        diagonal[1],
                    )
            row.append(entry)
        best = row
    return best[-1]


def _iter_matched_pairs(matches: tuple | None) -> Iterator[tuple[Node, WrapperNode]]:
    stack = [matches]
    while stack:
        if link := stack.pop():
            yield link[:2]
            stack += link[2:]


def _count_nodes(trees: list) -> int:
    nodes = list(trees)
    for node in nodes:
        nodes += node.children
    return len(nodes)


def _find_anchor(
    nodes: list[Node],
    wrapper_nodes: list[WrapperNode],
    get_keys: Callable[[Node | WrapperNode], Iterable],
) -> tuple[int, int] | None:
    """Return the indices of the middle pair of page and wrapper nodes that share a match key.

    The n-th occurrence of a key is paired with its n-th occurrence on the other side. Only the
    longest increasing subsequence of pairs is considered, which filters out coincidental matches.
    """
    positions_by_key = defaultdict(lambda: ([], []))
    for side, siblings in enumerate((nodes, wrapper_nodes)):
        for position, sibling in enumerate(siblings):
            for key in get_keys(sibling):
                positions_by_key[key][side].append(position)
    anchors = _longest_increasing_subsequence(
        {pair for sides in positions_by_key.values() for pair in zip(*sides)}
    )
    return anchors[len(anchors) // 2] if anchors else None


def _collect_text_checksums(tree: Node | WrapperNode) -> set[tuple[str, int]]:
    blocks = (block for block in walk(tree) if block.label == TEXT)
    checksums = (
        block.texts if isinstance(block, WrapperNode) else [block.checksum]
        for block in blocks
    )
    return {
        (tree.label, checksum)
        for block_checksums in checksums
        for checksum in block_checksums
    }


def _label(tree: Node | WrapperNode) -> list[str]:
    return [tree.label]


def _longest_increasing_subsequence(
    pairs: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find a longest sequence of pairs strictly increasing in both elements, by patience sorting."""
    tails, predecessors = [], {}
    for pair in sorted(pairs, key=lambda pair: (pair[0], -pair[1])):
        length = bisect_left(tails, pair[1], key=lambda tail: tail[1])
        predecessors[pair] = tails[length - 1] if length else None
        tails[length : length + 1] = [pair]
    subsequence = tails[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
