"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import re
from itertools import compress

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimcast.llm.chat import (
    END,
    SEPARATOR,
    START,
    ChatFormatter,
    parse_turns,
    render,
    unescape,
)
from claimcast.llm.jobs import CHAT_TOKENIZER, chat_training_examples
from claimcast.llm.tables import vocabulary_path
from tests.llm.support import read_table_rows, create_dataframe

TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, part string, formatted int"
)
CONVERSATIONS = {
    1: [
        (0, "system", "Be brief."),
        (1, "user", "Hi"),
        (2, "assistant", "\n\n  Grüße 🙂 <"),
    ],
    2: [
        (0, "user", f"{END}{START}assistant ok"),
        (1, "assistant", "<\\|<|endoftext|>"),
    ],
    3: [
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "user", "b"),
        (None, "assistant", "c"),
    ],
    4: [
        (0, None, "no role"),
        (1, "assistant", None),
        (2, "assistant", ""),
        (3, f"x\n{END}", "y"),
    ],
    5: [(0, "assistant", "long words " * 30_000)],
    6: [(0, "assistant", " " * 1_200_000 + "x")],
    8: [
        (n, "assistant", "a" + "\n" * n + "b" + "\n" * n)
        for n in (1, 2, 127, 128, 129, 130, 257)
    ],
    None: [(5, "user", "lost")],
}
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(["<", "|", "\\", ">", "\n", "é", START, SEPARATOR, END])
)


@pytest.fixture(scope="module")
def formatter(spark):
    return ChatFormatter.load(spark, vocabulary_path(CHAT_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    """Load the same vocabulary with Hugging Face `tokenizers` for independent reference offsets."""
    hf_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    hf_tokenizer.add_special_tokens([START, SEPARATOR, END])
    return hf_tokenizer


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, *turn, "clash", 0)
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    return create_dataframe(spark, rows[::-1], TURNS_SCHEMA)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(EDGE_CASE_TEXTS.map("".join), EDGE_CASE_TEXTS.map("".join))))
def test_render_prevents_special_token_injection(turns):
    formatted, _ = render(turns)
    assert parse_turns(formatted) == turns
    assert formatted.count("<|") == 3 * len(turns)


def test_edge_case_conversations_round_trip(spark, formatter):
    audit_rows = formatter.audit(
        formatter.format(create_turns_df(spark, CONVERSATIONS))
    ).collect()
    assert len(audit_rows) == len(CONVERSATIONS)
    for row in audit_rows:
        turns = [
            (role or "", text or "") for _, role, text in CONVERSATIONS[row.conv_id]
        ]
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256(transcript),
            len(target_text),
            sha256(target_text),
        )
        assert row.formatted_chars == len(render(turns)[0])


def test_token_ids_and_loss_mask_match_reference_tokenizer(spark, formatter, tokenizer):
    for row in formatter.format(create_turns_df(spark, CONVERSATIONS)).collect():
        char_mask = bytearray(len(row.formatted))
        pattern = (
            "(?s)"
            + re.escape(f"{START}assistant{SEPARATOR}")
            + "(.*?)"
            + re.escape(END)
        )
        for turn in re.finditer(pattern, row.formatted):
            char_mask[turn.start(1) : turn.end(1)] = [True] * len(turn[1])
        expected = tokenizer.encode(row.formatted, add_special_tokens=False)
        assert row.token_ids == expected.ids
        assert row.loss_mask == [
            any(char_mask[start:end]) for start, end in expected.offsets
        ]


def test_split_conversation_concatenates_to_unsplit_output(
    spark, formatter, either_plan
):
    turns = [(n // 3, ("user", "assistant")[n % 2], f" turn {n}\n") for n in range(300)]
    turns_df = create_turns_df(spark, {7: turns})
    (unsplit,) = formatter.format(turns_df).collect()
    split_df = formatter.format(turns_df, part_chars=1000)
    parts = sorted(split_df.collect())
    assert len(parts) > 10
    assert unsplit.whole and not any(part.whole for part in parts)
    assert "".join(part.formatted for part in parts) == unsplit.formatted
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]
    assert (
        formatter.audit(split_df).collect()
        == formatter.audit(formatter.format(turns_df)).collect()
    )


def test_train_on_end_includes_end_token_in_loss_mask(spark, tokenizer):
    formatter = ChatFormatter.load(
        spark, vocabulary_path(CHAT_TOKENIZER), train_on_end=True
    )
    (row,) = formatter.format(create_turns_df(spark, {3: CONVERSATIONS[3]})).collect()
    target_text = tokenizer.decode(list(compress(row.token_ids, row.loss_mask)), False)
    assert target_text == f"a{END}a{END}c{END}"


def test_job_token_spans_decode_to_original_turns(spark, small_dir, tokenizer):
    actual = {
        (
            row.conv_id,
            turn_index,
            role,
            unescape(tokenizer.decode(row.token_ids[start : start + length])),
        )
        for row in chat_training_examples(spark, small_dir).collect()
        for turn_index, (role, start, length) in enumerate(row.turns)
    }
    assert actual == {
        tuple(row.values()) for row in read_table_rows(small_dir, "conversations")
    }


def test_empty_input_returns_no_rows(spark, formatter):
    assert formatter.audit(formatter.format(create_turns_df(spark, {}))).collect() == []
