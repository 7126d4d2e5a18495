import random
from collections import Counter

import pytest

from claimcast.llm.jobs import deduplicated_lines
from claimcast.llm.jobs_sql import TEXTS_WITHOUT_REPEATED_RUNS
from claimcast.llm.lines import drop_repeated_lines
from tests.llm.support import generate_text, create_dataframe
from tests.support import assert_matches_sql


def brute_force_deduplicate_lines(texts, min_lines, min_words):
    """Remove later occurrences of any line sequence that reaches `min_lines` or `min_words`."""
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, len(non_blank_lines) + 1):
                indices, sequence = zip(*non_blank_lines[start:stop])
                if sequence in seen and (
                    len(sequence) >= min_lines
                    or len(" ".join(sequence).split()) >= min_words
                ):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen.add(sequence)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((len(results), deduplicated_text, len(removed_indices)))
    return results


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 50), (5, 7)])
def test_removes_duplicate_sequences_of_high_frequency_lines(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c", "d e", "f g h i", "j k l m n o p", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(150)]
    result_df = drop_repeated_lines(
        create_dataframe(spark, enumerate(texts)),
        min_lines=min_lines,
        min_words=min_words,
    )
    assert sorted(result_df.collect()) == brute_force_deduplicate_lines(
        texts, min_lines, min_words
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, either_plan):
    passage = generate_text(random.Random(0), 51)
    long_text = "\n".join(map(str, range(30_000)))
    cases = [
        (None, "x\ny\nz", "x\ny\nz", 0),
        *[(1, "w\nx\n\ny\nz", "w", 4)] * 2,
        (1, "x\ny", "x\ny", 0),
        *[(2, passage, passage, 0)] * 2,
        *((n, f"own {n}\n{passage}", f"own {n}", 1) for n in range(10, 60)),
        (3, None, None, 0),
        (4, "", "", 0),
        (5, long_text, long_text, 0),
        (6, long_text, "", 30_000),
    ]
    docs_df = create_dataframe(spark, [case[:2] for case in cases])
    docs_df = docs_df.selectExpr(
        "*", "'old' AS removed_lines", "1 AS lines", "2 AS deleted", "3 AS doc"
    )
    expected = Counter(
        (doc_id, expected_text, num_removed, 1, 2, 3)
        for doc_id, _, expected_text, num_removed in cases
    )
    assert Counter(drop_repeated_lines(docs_df).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_dataframe(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        deduplicated_lines(spark, sample_dir), TEXTS_WITHOUT_REPEATED_RUNS, sample_dir
    )
