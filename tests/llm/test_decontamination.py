import random
from collections import Counter

import numpy as np
import pytest

from claimcast.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contaminated,
)
from claimcast.llm.jobs import benchmark_contamination
from claimcast.llm.simhash import HammingIndex
from claimcast.llm.words import Words
from tests.llm.support import (
    replace_random_words,
    generate_text,
    read_table_rows,
    create_dataframe,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def weighted_shingles(text):
    words = tokenize_words(text)
    hashes = Words.of([text]).shingles(3)[0].tolist()
    return [
        (hashes[i], sum(min(len(w), 12) for w in words[i : i + 3]))
        for i in range(len(words) - 2)
    ]


def count_weighted_shingles(shingles):
    return Counter(shingle for shingle, weight in shingles for _ in range(weight))


def simhash(shingle_weights):
    return [
        sum(w if shingle >> bit & 1 else -w for shingle, w in shingle_weights.items())
        > 0
        for bit in range(64)
    ]


def max_window_similarity(doc_shingles, item_shingles, config):
    """Scan all windows for the highest weighted Jaccard similarity within the Hamming radius."""
    item_weights = count_weighted_shingles(item_shingles)
    max_similarity = 0
    for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
        window_weights = count_weighted_shingles(
            doc_shingles[start : start + len(item_shingles)]
        )
        similarity = (window_weights & item_weights).total() / (
            window_weights | item_weights
        ).total()
        if similarity >= config.min_similarity:
            distance = sum(
                a != b for a, b in zip(simhash(window_weights), simhash(item_weights))
            )
            max_similarity = max(
                max_similarity, similarity * (distance <= config.radius)
            )
    return max_similarity


@pytest.mark.parametrize(
    "matching, block_chars", [(MatchConfig(), 10**6), (MatchConfig(3, 9, 0.5), 600)]
)
def test_mark_contaminated_matches_brute_force_window_scan(
    spark, matching, block_chars
):
    rng = random.Random(0)
    items = [generate_text(rng, n) for n in (8, 20, 20, 35, 60)] + ["ab cd " * 6]
    items.append(replace_random_words(rng, items[3], 1))
    texts = [item.split(" ", 1)[1] for item in items] + [
        generate_text(rng, 50),
        items[1] + " " + items[2],
    ]
    for item in items * 5:
        prefix, suffix = (generate_text(rng, rng.choice([0, 1, 15])) for _ in range(2))
        texts.append(
            f"{prefix} {replace_random_words(rng, item, rng.randint(0, 4))} {suffix}"
        )
    expected = {
        (doc_id, item_id): max_window_similarity(doc_shingles, item_shingles, matching)
        for doc_id, doc_shingles in enumerate(map(weighted_shingles, texts))
        for item_id, item_shingles in enumerate(map(weighted_shingles, items))
    }
    docs_df = create_dataframe(spark, enumerate(texts))
    benchmark_df = create_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    marked_rows = mark_contaminated(
        docs_df, benchmark_df, matching=matching, block_chars=block_chars
    ).collect()
    actual = {
        (row.doc_id, m.item_id): m.similarity
        for row in marked_rows
        for m in row.matches
    }
    assert actual == {
        pair: similarity for pair, similarity in expected.items() if similarity
    }
    assert min(actual.values()) < 0.85


@pytest.mark.parametrize("radius", [0, 3, 7, 15])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    groups = np.arange(300) % 3
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 2])
        for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        groups[:, None] == groups
    )
    actual = HammingIndex(fingerprints, groups, radius).search(queries, groups)
    assert sorted(actual) == list(zip(*np.nonzero(is_match)))


def test_handles_edge_case_rows_and_column_name_collisions(spark, either_plan):
    item = "What is the made-up answer here?"
    filler = generate_text(random.Random(1), 150_000)
    reformatted_item = "WHAT is\nthe made up answer, here"
    rows = [
        (1, f"{filler} {reformatted_item}!"),
        (2, None),
        (3, ""),
        (4, "too short"),
        (5, item),
        (5, item),
    ]
    docs_df = create_dataframe(spark, [*rows, (None, item)]).selectExpr(
        "*", "7 AS matches", "8 AS doc"
    )
    benchmark_df = create_dataframe(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (None, "too short")],
        ITEMS_SCHEMA,
    )
    actual = [
        (r.doc_id, r.contaminated, *r.matches)
        for r in mark_contaminated(docs_df, benchmark_df).collect()
    ]
    expected = [
        (1, True, (1, len(filler) + 1, len(reformatted_item), 1)),
        (2, False),
        (3, False),
        (4, False),
    ]
    expected += [(n, True, (1, 0, len(item) - 1, 1)) for n in (5, 5, None)]
    assert Counter(actual) == Counter(expected)
    assert sorted(drop_contaminated(docs_df, benchmark_df).collect()) == [
        (*row, 7, 8) for row in rows[1:4]
    ]


def test_handles_empty_benchmark_or_documents(spark):
    rows = [(1, "one two three")]
    assert (
        drop_contaminated(
            create_dataframe(spark, rows), create_dataframe(spark, [], ITEMS_SCHEMA)
        ).collect()
        == rows
    )
    assert (
        mark_contaminated(
            create_dataframe(spark, []), create_dataframe(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_and_pad(row):
        return f" {' '.join(tokenize_words(row['text']))} "

    items = list(map(normalize_and_pad, read_table_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_and_pad(row)
        for row in read_table_rows(sample_dir, "documents")
    }
    actual = dict(
        benchmark_contamination(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())
