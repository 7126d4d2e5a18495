"""Tests for the Jaccard join on dense near-duplicate clusters. All texts are synthetic."""

import random

from claimcast.llm import jaccard
from claimcast.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    brute_force_connected_components,
    replace_random_words,
    generate_text,
    create_dataframe,
    tokenize_words,
)


def shingles(text):
    words = tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_clusters_of_mixed_similarity_match_brute_force(spark, either_plan):
    rng, texts = random.Random(0), []
    for base in (generate_text(rng, 300), generate_text(rng, 120)):
        variant = replace_random_words(rng, base, 4)
        texts += [
            base,
            base,
            *(replace_random_words(rng, variant, 1) for _ in range(25)),
        ]
        texts += [
            replace_random_words(rng, base, rng.choice([1, 1, 2, 3, 5, 9]))
            for _ in range(90)
        ]
    texts += [*rng.sample(texts, 20), *(generate_text(rng, 50) for _ in range(20))]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    expected = brute_force_connected_components(
        range(len(texts)),
        lambda a, b: len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8,
    )
    actual = jaccard_join(
        create_dataframe(spark, enumerate(texts)), block_documents=16
    ).collect()
    assert {row.doc_id: (row.n_links, row.class_id) for row in actual} == expected


def test_large_clique_is_counted_without_expanding_into_cells(spark, monkeypatch):
    rng = random.Random(1)
    cell_row_counts = []
    original_deal_cells = jaccard._deal_cells

    def deal_cells_spy(leaves_df):
        cells_df = original_deal_cells(leaves_df)
        cell_row_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(jaccard, "_deal_cells", deal_cells_spy)
    base = generate_text(rng, 100)
    clique_rows = [(n, f"{base} printed on page {n}") for n in range(6000)]
    unique_rows = [(n, generate_text(rng, 20)) for n in range(6000, 6100)]
    docs_df = create_dataframe(
        spark, [*clique_rows, clique_rows[0], *unique_rows, (None, base)]
    )
    degree_counts = jaccard_join(docs_df).groupBy("n_links").count().collect()
    assert dict(degree_counts) == {6000: 6001, 0: 101}
    assert cell_row_counts[0] < len(clique_rows)
    retained_ids = [
        row.doc_id for row in drop_near_duplicates(docs_df).sort("doc_id").collect()
    ]
    assert retained_ids == [None, 0, *range(6000, 6100)]
