"""Tests for DOM tree matching. All trees are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from claimcast.llm.dom import TEXT, Node, walk
from claimcast.llm.tree_matching import WrapperNode, match_trees


def make_element_node(label, *children):
    return Node(label, label, list(children))


def make_text_node(checksum):
    return Node(TEXT, TEXT, checksum=checksum)


def random_tree(rng, depth, label="body"):
    def make_child():
        if depth and rng.random() < 0.7:
            return random_tree(rng, depth - 1, rng.choice(["div", "p"]))
        return make_text_node(rng.randrange(6))

    return make_element_node(label, *(make_child() for _ in range(rng.randint(1, 4))))


def as_wrapper(node):
    text_counts = Counter([node.checksum] if node.tag == TEXT else [])
    return WrapperNode(node.label, list(map(as_wrapper, node.children)), text_counts)


def score_node(node, wrapper_node):
    return 1 + (node.tag == TEXT and node.checksum in wrapper_node.texts)


def brute_force_match_score(node, wrapper_node):
    """Return the best match score over all order-preserving pairings of the nodes' children."""
    if node.label != wrapper_node.label:
        return 0
    scores = {
        (a, b): brute_force_match_score(a, b)
        for a in node.children
        for b in wrapper_node.children
    }
    return score_node(node, wrapper_node) + max(
        sum(map(scores.get, zip(nodes, wrapper_nodes)))
        for count in range(min(len(node.children), len(wrapper_node.children)) + 1)
        for nodes in combinations(node.children, count)
        for wrapper_nodes in combinations(wrapper_node.children, count)
    )


def test_alignment_score_matches_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(100):
        page, wrapper = random_tree(rng, 3), as_wrapper(random_tree(rng, 3))
        score = sum(score_node(*pair) for pair in match_trees(page, wrapper).items())
        assert score == brute_force_match_score(page, wrapper)


@pytest.mark.parametrize("piece_pairs", [0, 20, 400])
def test_chunked_alignment_preserves_labels_ancestry_and_order(piece_pairs):
    rng = random.Random(piece_pairs)
    for _ in range(100):
        page = random_tree(rng, 4)
        wrapper = as_wrapper(random_tree(rng, 4))
        alignment = match_trees(page, wrapper, piece_pairs)
        reachable_count = 1
        for node, wrapper_node in alignment.items():
            positions = [
                wrapper_node.children.index(alignment[c])
                for c in node.children
                if c in alignment
            ]
            assert node.label == wrapper_node.label and positions == sorted(
                set(positions)
            )
            reachable_count += len(positions)
        assert reachable_count == len(alignment)
        page_wrapper = as_wrapper(page)
        assert match_trees(page, page_wrapper, piece_pairs) == dict(
            zip(walk(page), walk(page_wrapper))
        )


def test_aligns_shared_text_nodes_at_distant_positions_in_long_lists():
    def make_list_page(unique_checksums, positions):
        checksums = list(unique_checksums)
        for shared_checksum, position in enumerate(positions):
            checksums[position] = shared_checksum
        return make_element_node(
            "body",
            *(
                make_element_node("p", make_text_node(checksum))
                for checksum in checksums
            ),
        )

    page = make_list_page(range(100, 9100), [0, 10, 20, 4000, 8999])
    wrapper = as_wrapper(
        make_list_page(range(10_000, 16_000), [3000, 5000, 5001, 5900, 5999])
    )
    alignment = match_trees(page, wrapper)
    matched = [
        node.checksum
        for node, wrapper_node in alignment.items()
        if score_node(node, wrapper_node) == 2
    ]
    assert sorted(matched) == [0, 1, 2, 3, 4]
