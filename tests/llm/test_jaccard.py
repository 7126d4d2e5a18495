import random
from collections import Counter

import numpy as np
import pytest

from claimcast.llm.forest import LSHForest, Leaves
from claimcast.llm.jaccard import drop_near_duplicates, jaccard_join
from claimcast.llm.jobs import document_duplicates
from tests.llm.support import (
    brute_force_connected_components,
    replace_random_words,
    generate_text,
    read_table_rows,
    create_dataframe,
    tokenize_words,
)


def brute_force_clusters(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            overlap
            and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap) >= 0.8
        )

    return brute_force_connected_components(texts, is_near_duplicate)


def collect_clusters(result_df):
    return {row.doc_id: (row.n_links, row.class_id) for row in result_df.collect()}


def test_clusters_match_brute_force_when_groups_span_blocks(spark, either_plan):
    rng = random.Random(0)
    base = generate_text(rng, 200)
    chain = [generate_text(rng, 120)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(90)] + [
        base
    ] * 40
    texts += chain + [f"{base} {generate_text(rng, n)}" for n in range(44, 56)]
    texts += [generate_text(rng, n) for n in range(1, 60)]
    rng.shuffle(texts)
    result_df = jaccard_join(
        create_dataframe(spark, list(enumerate(texts))), block_documents=16
    )
    assert collect_clusters(result_df) == brute_force_clusters(dict(enumerate(texts)))


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert collect_clusters(
        document_duplicates(spark, sample_dir)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.99])
def test_lsh_forest_recall_is_close_to_target(recall):
    forest, num_pairs = LSHForest(recall=recall), 1500
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, 100), dtype=np.uint64
    )
    flattened_sets = np.stack([elements[:, :90], elements[:, 10:]], axis=1).ravel()
    signatures = forest.signatures(
        flattened_sets, np.arange(2 * num_pairs) * 90
    ).astype(np.uint16)
    zeros = np.zeros(2 * num_pairs, np.int64)
    candidate_counts = Counter()
    for tree in range(forest.trees):
        leaves = Leaves(
            np.arange(2 * num_pairs) // 2, zeros + tree, zeros, zeros + 90, signatures
        )
        for left, _ in forest.first_meetings(leaves, forest.steps_by_size()):
            candidate_counts.update((left // 2).tolist())
    assert set(candidate_counts.values()) == {1}
    assert len(candidate_counts) / num_pairs == pytest.approx(
        recall, abs=0.12 * (1 - recall) + 0.02
    )


def test_lsh_forest_stops_early_for_small_sets_and_rejects_unreachable_recall():
    steps = LSHForest().steps_by_size()
    assert steps[1] == 1 < steps[6] < steps[-1]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=2)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(random.Random(1), 150_000)
    texts = [
        None,
        None,
        "",
        "",
        "***",
        "***",
        "Hi, you!",
        "hi you",
        long_text,
        f"{long_text} more",
    ]
    rows = [*enumerate(texts), (20, "twice"), (20, "twice"), (None, "twice")]
    docs_df = create_dataframe(spark, rows).selectExpr(
        "*", "'own' AS doc", "'own' AS kept_rows", "1 AS class_id"
    )
    expected = [(n, n, 0, True) for n in (*range(6), None)] + [(20, 20, 1, True)] * 2
    expected += [(6, 6, 1, True), (7, 6, 1, False), (8, 8, 1, True), (9, 8, 1, False)]
    assert Counter(map(tuple, jaccard_join(docs_df).collect())) == Counter(expected)
    deduplicated_rows = drop_near_duplicates(docs_df).drop("text").collect()
    assert Counter(deduplicated_rows) == Counter(
        (n, "own", "own", 1) for n in (*range(7), 8, 20, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_dataframe(spark, [])).collect() == []
