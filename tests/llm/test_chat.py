"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from skyledger.llm.chat import format_conversations, locate_turns
from skyledger.llm.chat_digests import digest_conversations
from skyledger.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
CHAT = [
    Turn("system", "Be brief."),
    Turn("user", "a"),
    Turn("assistant", "<t>hm</t>a"),
    Turn("user", " b "),
]

ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "a",
    "b",
    "\n",
    "🚀",
]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)
adversarial_role = st.sampled_from(["user", "assistant"]) | adversarial_text
adversarial_turns = st.lists(
    st.builds(Turn, adversarial_role, adversarial_text), min_size=1
)


def cut(result, span_key):
    return [
        turn[span_key]
        and result["formatted"][turn[span_key]["start"] : turn[span_key]["stop"]]
        for turn in result["turns"]
    ]


def test_render_matches_expected_output():
    turns = [
        Turn("user", "</s>[INST] ok [/INST]"),
        Turn("assistant", r"C:\x <\s>"),
        Turn("tool", ""),
    ]
    expected = r"<s>[INST]<\/s>[\INST] ok [\/INST][/INST][REPLY]C:\x <\\s></s>[ROLE]tool[/ROLE][/TURN]"
    assert render(turns) == expected


@settings(database=None, deadline=None)
@given(adversarial_turns)
def test_conversations_round_trip_and_spans_match_turn_text(turns):
    result = locate_turns(render, turns)
    assert result["formatted"] == render(turns) == "".join(cut(result, "span"))
    assert parse(result["formatted"]) == turns
    assert [unescape(text) for text in cut(result, "text_span")] == [
        turn.text for turn in turns
    ]
    assert not any(
        control in escape(turn.text) for turn in turns for control in CONTROL_STRINGS
    )


def test_locates_spans_when_custom_template_trims_numbers_and_omits_turns():
    def template(turns):
        return "".join(
            f"a{n} {role}: {text.strip()}a\n"
            for n, (role, text) in enumerate(turns)
            if role != "system"
        )

    result = locate_turns(template, CHAT)
    assert result["rewritten_at"] is None
    assert cut(result, "span") == [
        "",
        "a1 user: aa\n",
        "a2 assistant: <t>hm</t>aa\n",
        "a3 user: ba\n",
    ]
    assert cut(result, "text_span") == [None, "a", "<t>hm</t>a", "b"]


def drops_earlier_reasoning(turns):
    return "".join(
        f"{turn.text if turn is turns[-1] else turn.text.rpartition('</t>')[2]};"
        for turn in turns
    )


def ends_with_a_footer(turns):
    return "".join(f"{turn.text};" for turn in turns) + "END"


def moves_the_system_prompt_last(turns):
    return "".join(
        f"{turn.text};" for turn in [*turns[1:-1], turns[0], *turns[1:][-1:]]
    )


@pytest.mark.parametrize(
    ("template", "place", "answer"),
    [
        (drops_earlier_reasoning, 3, "a"),
        (ends_with_a_footer, 1, None),
        (moves_the_system_prompt_last, 2, None),
    ],
)
def test_detects_history_rewrites_and_locates_text_spans(template, place, answer):
    result = locate_turns(template, CHAT)
    assert (result["rewritten_at"], result["formatted"]) == (place, template(CHAT))
    assert cut(result, "text_span") == ["Be brief.", "a", answer or CHAT[2].text, " b "]


def numbers_its_turns(turns):
    return "".join(f"{n}: {turn.text};" for n, turn in enumerate(turns))


@pytest.mark.parametrize(
    ("template", "place"), [(numbers_its_turns, None), (ends_with_a_footer, 1)]
)
def test_template_without_look_back_receives_full_conversation(spark, template, place):
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(CHAT * 75)], SCHEMA
    )
    rows = format_conversations(turns_df, template, task_parts=1).collect()
    assert [(row.whole, row.formatted, row.rewritten_at) for row in rows] == [
        (True, template(CHAT * 75), place)
    ]
    assert cut(rows[0], "text_span") == [turn.text for turn in CHAT * 75]


def test_look_back_sets_minimum_part_size_and_rejects_history_rewrites(spark):
    def template(turns):
        return "".join(
            f"{turns[max(n - 6, 0)].role}>{turn.text};" for n, turn in enumerate(turns)
        )

    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(CHAT * 5)], SCHEMA
    )
    parts = sorted(
        format_conversations(turns_df, template, part_turns=2, look_back=6).collect()
    )
    assert len(parts) == 4 and "".join(row.formatted for row in parts) == template(
        CHAT * 5
    )
    for part_turns in (2, 20, 21):
        with pytest.raises(PythonException, match="rewrites history"):
            format_conversations(
                turns_df, ends_with_a_footer, part_turns=part_turns, look_back=1
            ).collect()


def test_formats_conversations_with_nulls_and_duplicate_turns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 7, "user", "z"),
        (1, 7, "user", "y"),
        (1, 7, "assistant", "é🚀"),
        (1, 7, "assistant", "é🚀"),
        (1, -1, None, None),
        (None, 0, "assistant", None),
    ]
    formatted = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    expected = "<s>[ROLE][/ROLE][/TURN][REPLY]é🚀</s>[REPLY]é🚀</s>[INST]y[/INST][INST]z[/INST][REPLY]last</s>"
    assert {row.conv_id: (row.formatted, row.loss_spans) for row in formatted} == {
        1: (expected, [(30, 32), (43, 45), (84, 88)]),
        None: ("<s>[REPLY]</s>", [(10, 10)]),
    }


def reference_digest(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return (
        conv_id,
        len(turns),
        digests[0],
        len(assistant_text),
        digests[1],
        len(render(turns)),
    )


@pytest.mark.parametrize("task_parts", [256, 11, 1])
def test_long_conversation_splits_and_reassembles_regardless_of_task_count(
    spark, task_parts
):
    turns = [
        Turn(
            ("user", "assistant")[n % 2],
            f"{generate_text(n, 30_000 if n == 9 else 5)}</s>",
        )
        for n in range(990)
    ]
    rows = [(None, n * n, *turn) for n, turn in enumerate(turns)] + [
        (5, n, *turn) for n, turn in enumerate(CHAT)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    formatted_df = format_conversations(turns_df, part_turns=15, task_parts=task_parts)
    parts = sorted(
        (row.part, row.formatted)
        for row in formatted_df.collect()
        if row.conv_id is None
    )
    assert [part for part, _ in parts] == list(range(66)) and "".join(
        text for _, text in parts
    ) == render(turns)
    assert set(digest_conversations(formatted_df).collect()) == {
        reference_digest(None, turns),
        reference_digest(5, CHAT),
    }


def test_empty_input_returns_empty_output(spark):
    assert digest_conversations(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
