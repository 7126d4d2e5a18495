import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, xxhash64

from claimcast.llm.batches import iter_groups, iter_text_slices
from claimcast.llm.components import connected_components
from claimcast.llm.sampling import sample_groups
from claimcast.llm.words import Words
from tests.llm.support import (
    brute_force_connected_components,
    create_dataframe,
    tokenize_words,
)


def test_iter_text_slices_does_not_split_or_drop_texts():
    raw_texts = pa.array([b"aa", None, b"b" * 50, b"", b"\xff", b"cc"])
    assert list(iter_text_slices(raw_texts, 8)) == [
        ["aa", ""],
        ["b" * 50],
        ["", "\ufffd", "cc"],
    ]


def test_iter_groups_merges_groups_across_batch_boundaries():
    rows = pa.record_batch({"a": [1, 1, 1, 1, 2, 2, 3], "b": [0, 0, 0, 1, 1, 1, 1]})
    for batch_size in (1, 2, 3, 7):
        batches = [rows.slice(start, batch_size) for start in range(0, 9, batch_size)]
        assert [len(group) for group in iter_groups(batches, ["a", "b"])] == [
            3,
            1,
            2,
            1,
        ]


def test_word_hashes_map_one_to_one_to_normalized_words():
    slices = [["", "Größe, größe—ab ba", "***", "ab\xa0x2 “日本”"], ["日本 BA"], [""]]
    words = [
        word for texts in slices for text in texts for word in tokenize_words(text)
    ]
    hashes = np.concatenate([Words.of(texts).hashes for texts in slices]).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    assert Words.of(slices[0]).shingles(3)[1].tolist() == [0, 0, 2, 2, 3]


def test_connected_components_handles_chain_star_and_degenerate_edges(
    spark, either_plan
):
    chain = random.Random(1).sample(range(12), 12)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 90)), (99, 50)]
    edges_df = create_dataframe(
        spark, [*edges, (200, 200), (None, 3), (None, None)], "a int, b int"
    )
    actual = dict(connected_components(edges_df, col("a"), col("b")).collect())
    ids = {vertex for edge in edges for vertex in edge}
    expected = brute_force_connected_components(
        ids, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == {
        vertex: root for vertex, (_, root) in expected.items() if vertex != root
    }


def test_sample_is_capped_per_group_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 2, 'rare', string(id % 2)) AS key")
    sample_dfs = [
        sample_groups(df.repartition(n), "key", xxhash64("id"), 5) for n in (1, 7)
    ]
    first, second = (sorted(sample_df.collect()) for sample_df in sample_dfs)
    assert first == second
    assert Counter(row.key for row in first) == {"0": 5, "1": 5, "rare": 2}
