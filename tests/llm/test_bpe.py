import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pytest
import tiktoken

from claimcast.llm.bpe import SPLIT_PATTERN, ByteTokenizer
from claimcast.llm.jobs import DOCUMENT_RANKS, token_round_trips
from claimcast.llm.tables import vocabulary_path
from claimcast.sources.errors import InputError
from tests.llm.support import read_table_rows, create_dataframe


def load_tiktoken_encoder(file_name):
    lines = map(bytes.split, Path(vocabulary_path(file_name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = dict(pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return tiktoken.Encoding(file_name, **options).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteTokenizer.load(spark, vocabulary_path(DOCUMENT_RANKS))


@pytest.mark.parametrize("file_name", [DOCUMENT_RANKS, "byte_bpe_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, file_name):
    rng = random.Random(0)
    assigned_chars = [
        chr(c)
        for c in range(0x20000)
        if unicodedata.category(chr(c)) not in ("Cs", "Cn")
    ]
    fragments = [
        *" \n\t\r\0\x1c\x85\xa0\u2028\u3000▁'asl1.éĀ日🙂",
        "  ",
        "'ll",
        "<unk>",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        " ",
        "a" * 20_001,
        "=" * 5000,
        " " * 3000 + "x",
        "many words " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1000)]
    texts += ["".join(f"a{c}'s {c}1" for c in assigned_chars[i::50]) for i in range(50)]
    tokenizer = ByteTokenizer.load(spark, vocabulary_path(file_name))
    encode = load_tiktoken_encoder(file_name)
    encoded_df = create_dataframe(spark, list(enumerate(texts))).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    for doc_id, ids, decoded in encoded_df.select(
        "*", tokenizer.decode("ids")
    ).collect():
        text = texts[doc_id] or ""
        assert (ids, decoded) == (encode(text), text.encode())


def test_job_digests_match_tiktoken(spark, sample_dir):
    encode = load_tiktoken_encoder(DOCUMENT_RANKS)
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = encode(row["text"])
        contents = ",".join(map(str, ids)), row["text"]
        digests = (hashlib.sha256(content.encode()).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(token_round_trips(spark, sample_dir).collect()) == sorted(expected)


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = create_dataframe(
        spark, enumerate([None, [], [1, None], [-1], [10**6]]), "n int, ids array<int>"
    )
    decoded = sorted(ids_df.select("n", tokenizer.decode("ids")).collect())
    assert [row[1] for row in decoded] == [None, b"", None, None, None]


def test_round_trip_handles_duplicates_extra_columns_and_empty_input(spark, tokenizer):
    docs_df = create_dataframe(spark, [(None, "a b")] * 2).selectExpr(
        "*", "'own' AS ids"
    )
    first, second = docs_df.withColumn("trip", tokenizer.round_trip("text")).collect()
    assert first == second and (first.ids, first.trip.decoded) == ("own", b"a b")
    assert (
        create_dataframe(spark, []).select(tokenizer.round_trip("text")).collect() == []
    )


@pytest.mark.parametrize("content", ["YQ== 0\n", "YQ== 1\n"])
def test_load_rejects_incomplete_vocabulary(spark, tmp_path, content):
    (tmp_path / "ranks").write_text(content)
    with pytest.raises(InputError):
        ByteTokenizer.load(spark, str(tmp_path / "ranks"))
