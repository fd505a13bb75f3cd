"""Test chat formatting against string concatenation and by round trip. All turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.core.frames import create_local_df
from linkloom.llm.chat import assembly
from linkloom.llm.chat.audit import compute_conversation_digests
from linkloom.llm.chat.formatting import format_conversations
from linkloom.llm.chat.templates import CHAT_MARKUP, INSTRUCT, ChatTemplate
from tests.llm.support import random_text, read_table_rows, with_conflicting_columns
from tests.support import sort_rows, physical_plan, rows, settings

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *INSTRUCT.controls,
    *CHAT_MARKUP.controls,
    *"<[\\\n/é😀 ",
    "s>",
    "INST]",
    "|im_end|>",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system", "tool"]) | ADVERSARIAL_TEXT


def group_conversations(turns):
    """Map each conversation ID to its (role, text) pairs, sorted by turn (nulls last), role and text."""
    normalized = [
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    grouped = groupby(sort_rows(normalized), lambda turn: turn[0])
    return {
        conv_id: [turn[3:] for turn in conv_turns] for conv_id, conv_turns in grouped
    }


def render_reference(turns):
    role_formats = {
        "user": "[INST]{}[/INST]",
        "system": "[SYS]{}[/SYS]",
        "assistant": "{}</s>",
    }
    escape_pattern = r"<(?=\\*/?s>)|\[(?=\\*/?(?:SYS|INST|ROLE)\])"
    return "<s>" + "".join(
        role_formats.get(role, f"[ROLE]{role}\n{{}}[/ROLE]").format(
            re.sub(escape_pattern, r"\g<0>\\", text)
        )
        for role, text in turns
    )


def expected_digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, chat in group_conversations(turns).items():
        loss_text = "".join(text for role, text in chat if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        yield conv_id, len(chat), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), len(render_reference(chat))


def test_formats_example_conversation(spark):
    turns = [
        (1, 2, "assistant", "né </s>"),
        (1, 1, "user", r"[\INST] \n"),
        (1, 0, "system", "Hi"),
    ]
    df = create_local_df(spark, turns, TURN_SCHEMA)
    text = r"<s>[SYS]Hi[/SYS][INST][\\INST] \n[/INST]né <\/s></s>"
    (formatted,) = format_conversations(df).collect()
    assert formatted == (1, 0, 3, text, [(40, 48)], False)
    (formatted,) = format_conversations(
        df.filter("turn = 0"), CHAT_MARKUP, ["system"]
    ).collect()
    assert formatted[3:5] == ("<|im_start|>system\nHi<|im_end|>\n", [(19, 21)])


@pytest.mark.parametrize("template", [INSTRUCT, CHAT_MARKUP])
@given(
    st.lists(
        st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=4), min_size=1
    )
)
def test_escaping_prevents_turn_injection(template, chats):
    roles, texts = zip(*(turn for chat in chats for turn in chat))
    turns = pa.record_batch({"part": [0] * len(roles), "role": roles, "text": texts})
    starts = np.cumsum([0, *map(len, chats)])[:-1]
    formatted, masks = assembly.assemble(turns, starts, template, ["assistant"])
    for chat, text, mask in zip(
        chats, formatted.to_pylist(), masks.to_pylist(), strict=True
    ):
        assert list(template.turns(text)) == chat
        loss_texts = [text[span["start"] : span["end"]] for span in mask]
        assert not any(
            control in loss_text
            for loss_text in loss_texts
            for control in template.controls
        )
        assert list(map(template.unescaped, loss_texts)) == [
            t for r, t in chat if r == "assistant"
        ]


@pytest.mark.parametrize(
    "template, footer", [(INSTRUCT, "</s>"), (CHAT_MARKUP, "<|im_end|>\n")]
)
def test_loss_mask_can_include_turn_footers(spark, template, footer):
    answers = {(1, 1): "né", (1, 3): "", (2, 1): "😀" * 40, (2, 3): "last"}
    turns = [(*key, "assistant", text) for key, text in answers.items()]
    turns += [(conv_id, turn - 1, "user", "é?") for conv_id, turn in answers]
    df = create_local_df(spark, turns, TURN_SCHEMA)
    parts = rows(format_conversations(df, template, part_bytes=150, learn_footers=True))
    loss_texts = [
        text[span["start"] : span["end"]]
        for *_, text, mask, _ in parts
        for span in mask
    ]
    assert (
        loss_texts == [text + footer for text in answers.values()] and len(parts) == 3
    )


def test_rejects_invalid_options(spark):
    df = create_local_df(spark, [], TURN_SCHEMA)
    with pytest.raises(TypeError, match="collection"):
        format_conversations(df, learned_roles="assistant")
    with pytest.raises(ValueError, match="positive"):
        format_conversations(df, part_bytes=0)


def test_stored_conversations_match_reference(spark, medium_dir):
    turns = read_table_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    formatted = format_conversations(
        spark.read.parquet(f"{medium_dir}/conversations.parquet")
    )
    expected = {
        conv_id: render_reference(chat)
        for conv_id, chat in group_conversations(turns).items()
    }
    assert dict(rows(formatted.select("conv_id", "text"))) == expected
    digests = compute_conversation_digests(formatted)
    assert physical_plan(digests).count("Exchange") == 1
    assert rows(digests) == list(expected_digests(turns))


def test_handles_nulls_ties_duplicates_long_text_and_conflicting_columns(spark):
    turns = [
        (None, 0, "user", "no id"),
        (None, 1, "assistant", None),
        (1, None, "assistant", "no number"),
        (1, 5, None, "no role"),
        *[(1, 5, "assistant", "twice")] * 2,
        (1, 5, "assistant", ""),
        (2, 0, "assistant", "é</s>" * 700_000),
        (2, 1, "tool", "after the long one"),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, turns, TURN_SCHEMA),
        "part",
        "size",
        "conversation",
        "pos",
    )
    assert rows(compute_conversation_digests(format_conversations(df))) == list(
        expected_digests(turns)
    )
    assert rows(compute_conversation_digests(format_conversations(df.limit(0)))) == []


def test_accepts_string_ids_and_replaces_invalid_utf8(spark):
    df = spark.sql(
        "SELECT 'a' conv_id, 1 turn, 'assistant' role, string(X'61FF62') text"
    )
    (formatted,) = format_conversations(df).collect()
    assert formatted == ("a", 0, 1, "<s>a\ufffdb</s>", [(3, 6)], False)


def test_splits_skewed_conversation_into_bounded_parts(spark, as_if_large):
    rng = random.Random(1)
    turns = [(n % 50, n, "user", random_text(n, 3)) for n in range(200)]
    turns += [
        (7, rng.randrange(99), "assistant", random_text(n, 9)) for n in range(300)
    ]
    turns += [(7, 1, "user", "")] * 300
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        formatted = format_conversations(
            create_local_df(spark, turns, TURN_SCHEMA), part_bytes=1000
        )
        parts = rows(formatted.filter("is_long").select("conv_id", "part", "text"))
        assert rows(compute_conversation_digests(formatted)) == list(
            expected_digests(turns)
        )
    assert "".join(text for _, _, text in parts) == render_reference(
        group_conversations(turns)[7]
    )
    assert len(parts) > 20 and max(len(text) for _, _, text in parts) < 1100


@pytest.mark.parametrize(
    "controls, named_marks, own_marks",
    [
        (("<a>", "<a>b"), ("<a>", "<a>b"), {}),
        (("<<a>", "<b>"), ("<<a>", "<b>"), {}),
        (("<a>", "\n"), ("<a>", "\n"), {}),
        (("<a>", "<b>"), ("<a>", "end"), {}),
        (("<a>", "<b>"), ("<a>", "<b><"), {}),
        (("<a>", "<b>"), ("<a>", "<b>"), {"user": ("<a>user", "<b>")}),
        (("<a>", "<b>"), ("<a>", "<b>"), {"user": ("", "<b>"), "tool": ("", "<b>")}),
    ],
)
def test_rejects_ambiguous_template(controls, named_marks, own_marks):
    with pytest.raises(ValueError, match="read back"):
        ChatTemplate(controls, named_marks, own_marks)


@pytest.mark.parametrize("text", ["<s>[INST]cut off", "<s>[INST]wrong end</s>"])
def test_parsing_malformed_text_raises(text):
    with pytest.raises(ValueError, match="no whole turn"):
        list(INSTRUCT.turns(text))
