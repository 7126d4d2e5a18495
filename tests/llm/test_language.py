"""Tests for language identification. The languages defined here are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pytest

from claimcast.llm.crf import forward_backward
from claimcast.llm.jobs import document_languages
from claimcast.llm.language import fit_language_model, keep_identified
from tests.llm.support import generate_text, read_table_rows, create_dataframe

LABELLED_SCHEMA = "text string, lang string"
LANGUAGE_SYLLABLES = {
    "a": "ka ki to na mi".split(),
    "b": "sch ung ei ör na".split(),
    "c": "до ны ка ть".split(),
}
UNKNOWN_LANGUAGE_SYLLABLES = "κα λο μη νυ".split()


def generate_language_text(rng, lang, num_words):
    return generate_text(rng, num_words, LANGUAGE_SYLLABLES[lang])


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    rows = [
        (f"{generate_language_text(rng, lang, 40)} ok", lang)
        for lang in LANGUAGE_SYLLABLES
        for _ in range(30)
    ]
    return [
        *rows,
        rows[0],
        (None, "a"),
        ("", "b"),
        ("123", "c"),
        ("unlabelled", None),
        (None, "d"),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(create_dataframe(spark, examples, LABELLED_SCHEMA))


def apply(spark, column, texts):
    return [
        row[1]
        for row in sorted(
            create_dataframe(spark, enumerate(texts)).select("doc_id", column).collect()
        )
    ]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = [0, 2, 2, 7, 8]
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in itertools.pairwise(sorted(set(bounds))):
        positions = np.arange(start, stop)
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        path_weights = np.exp(
            scores[positions, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, np.array(bounds))
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_segments_detects_language_switches_and_labels_shared_words_by_context(
    spark, model
):
    rng = random.Random(1)
    expected = [
        (
            lang,
            f"{generate_language_text(rng, lang, 5)} ok {generate_language_text(rng, lang, 5)}",
        )
        for lang in "acba"
    ]
    text = ". ".join(segment_text for _, segment_text in expected)
    segments, null_text_segments = apply(spark, model.segments("text"), [text, None])
    assert [
        (lang, text[start:end]) for lang, start, end in segments
    ] == expected and null_text_segments == []
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_predict_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    rng = random.Random(2)
    long_text = f"{generate_language_text(rng, 'a', 30_000)} {generate_language_text(rng, 'b', 45_000)}"
    long_text_pred, unseen_script_pred, *non_alphabetic_preds = apply(
        spark, model.predict("text"), [long_text, "日", None, "", "12 €\u0301"]
    )
    assert (
        long_text_pred == ("b", pytest.approx(0.6, abs=0.005))
        and unseen_script_pred.lang in LANGUAGE_SYLLABLES
    )
    assert non_alphabetic_preds == [("und", 0)] * 3


def test_keep_identified_returns_matching_rows_unchanged(spark, model):
    rng = random.Random(3)
    monolingual = generate_language_text(rng, "a", 20)
    multilingual = " ".join(
        generate_language_text(rng, lang, 20) for lang in LANGUAGE_SYLLABLES
    )
    rows = [
        (None, monolingual),
        (None, monolingual),
        (1, multilingual),
        (2, None),
        (3, generate_language_text(rng, "c", 20)),
    ]
    docs_df = create_dataframe(spark, rows).selectExpr("*", "1 AS found", "2 AS row")
    assert (
        keep_identified(docs_df, model, languages=["a", "b"]).collect()
        == [(None, monolingual, 1, 2)] * 2
    )
    assert keep_identified(create_dataframe(spark, []), model).collect() == []


def test_mixed_option_combines_scores_of_selected_languages(spark, model):
    rng = random.Random(4)
    texts = [
        " ".join(generate_language_text(rng, lang, 20) for lang in langs)
        for langs in ("abc", "acc", "c")
    ]
    docs_df = create_dataframe(
        spark,
        enumerate(
            [
                *texts,
                None,
                "",
                "42",
                generate_text(rng, 200, UNKNOWN_LANGUAGE_SYLLABLES),
            ]
        ),
    )

    def get_retained_ids(**options):
        return sorted(
            row.doc_id for row in keep_identified(docs_df, model, **options).collect()
        )

    assert get_retained_ids() == [1, 2]
    assert get_retained_ids(mixed=True) == [0, 1, 2]
    assert get_retained_ids(mixed=True, languages=["a", "b"]) == [0]


def test_unseen_script_does_not_contribute_to_language_scores(spark, model):
    rng = random.Random(5)
    known_text = generate_language_text(rng, "b", 10)
    unknown_text = generate_text(rng, 30, UNKNOWN_LANGUAGE_SYLLABLES)
    text = f"{known_text} {unknown_text}"
    unknown_pred, mixed_pred = apply(spark, model.predict("text"), [unknown_text, text])
    assert unknown_pred == ("a", 0) and mixed_pred == (
        "b",
        pytest.approx(0.25, abs=0.01),
    )
    (segments,) = apply(spark, model.segments("text"), [text])
    assert [(lang, text[start:end]) for lang, start, end in segments] == [
        ("b", known_text),
        ("und", unknown_text),
    ]


def test_model_is_independent_of_row_order(spark, examples, model):
    refitted_model = fit_language_model(
        create_dataframe(spark, examples[::-1], LABELLED_SCHEMA).coalesce(1)
    )
    assert refitted_model.languages == model.languages == ("a", "b", "c")
    assert np.array_equal(refitted_model.weights, model.weights)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(create_dataframe(spark, [], LABELLED_SCHEMA))
    assert apply(spark, model.predict("text"), ["some words"]) == [("und", 0)]


def test_job_meets_accuracy_threshold_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
