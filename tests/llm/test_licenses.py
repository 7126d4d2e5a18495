import random
import re

from claimcast.llm.jobs import document_licenses
from claimcast.llm.license_templates import BASE_PHRASES, NOTICES
from claimcast.llm.licenses import scan_licenses
from tests.llm.support import generate_text, read_table_rows, create_dataframe


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def base_by_brute_force(text):
    words = reference_tokenize(text)
    phrases = {t.label: reference_tokenize(t.text) for t in BASE_PHRASES}
    matches = [
        (i, k)
        for i in range(len(words))
        for k, v in phrases.items()
        if words[i : i + len(v)] == v
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def collect_license_spans(spark, texts):
    rows = scan_licenses(create_dataframe(spark, list(enumerate(texts)))).collect()
    return [
        [(s.label, s.first_word, s.last_word, s.similarity) for s in r.spans]
        for r in sorted(rows)
    ]


def test_base_phrase_positions_match_brute_force(spark, sample_dir, tmp_path):
    edge_cases = [
        None,
        "",
        " .",
        "mit",
        "MIT\nLicense",
        "mit licenses",
        "mit licenseé",
        "MİT license",
    ]
    edge_cases += [
        "mit license " * 3000,
        "x " * 200_000 + "Apache_License general-public license",
    ]
    texts = [
        row["text"] for row in read_table_rows(sample_dir, "documents")
    ] + edge_cases
    create_dataframe(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(document_licenses(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in actual] == list(map(base_by_brute_force, texts))
    assert any("cc-by-nc" in row.labels for row in actual)
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.labels)


def test_edited_notice_matches_as_single_span_across_alignment_diagonals(spark):
    words = reference_tokenize(NOTICES[0].text)
    filler = generate_text(random.Random(0), 40)
    edited_words = [
        *words[:20],
        "two",
        "more",
        *words[20:40],
        *words[45:55],
        "other",
        *words[56:],
    ]
    text = f"{filler} {' '.join(edited_words)} {filler}"
    expected = ("mit", 40, 39 + len(edited_words), (len(words) - 6) / len(words))
    assert collect_license_spans(spark, [text]) == [[expected]]


def test_reordered_or_truncated_notice_yields_no_spans(spark):
    words = reference_tokenize(NOTICES[0].text)
    reordered_words = [
        word
        for i in range(0, len(words), 8)
        for word in words[i + 4 : i + 8] + words[i : i + 4]
    ]
    assert collect_license_spans(
        spark, [" ".join(reordered_words), " ".join(words[:30])]
    ) == [[], []]


def test_detects_both_occurrences_of_repeated_notice(spark):
    for notice, spans in zip(
        NOTICES, collect_license_spans(spark, [f"{n.text} {n.text}" for n in NOTICES])
    ):
        num_words = len(reference_tokenize(notice.text))
        assert {
            (notice.label, 0, num_words - 1, 1),
            (notice.label, num_words, 2 * num_words - 1, 1),
        } <= set(spans)
        assert {span[0] for span in spans} == {notice.label}


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a mit license", 0, 0)] * 2 + [(1, "b", 0, 0), (None, "CC BY-SA", 0, 0)]
    result_df = scan_licenses(
        create_dataframe(spark, rows, "doc_id bigint, text string, spans int, word int")
    )
    summary = [(row.doc_id, row.n_words, len(row.spans)) for row in result_df.collect()]
    assert sorted(summary, key=str) == [(1, 1, 0), (1, 3, 1), (1, 3, 1), (None, 3, 1)]
    assert scan_licenses(create_dataframe(spark, [])).collect() == []
