"""All conversations in this module are synthetic test data."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, lit, regexp_count

from exportlake.llm import chat_format
from exportlake.llm.chat_format import Layout, MessageListSpec, TurnSpec
from exportlake.sizing import create_control_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

SINGLE_TURN_CHAT = [("user", "Q"), ("assistant", "A")]


def records(spark, rows):
    serialized_rows = [
        (conv_id, json.dumps(record) if isinstance(record, dict) else record)
        for conv_id, record in rows
    ]
    return with_conflicting_columns(
        create_control_df(spark, serialized_rows, "conv_id long, record string")
    )


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_detects_layouts_from_json_paths(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
    sharegpt_turns = [{"value": "Q", "from": "human"}, {"from": "gpt", "value": "A"}]
    turns_with_context = [("user", "Q\n\nC"), SINGLE_TURN_CHAT[1]]
    cases = [
        (messages(SINGLE_TURN_CHAT), "messages", SINGLE_TURN_CHAT),
        (
            messages(SINGLE_TURN_CHAT) | {"prompt": "Q", "meta": {"answer": 1}},
            "messages",
            SINGLE_TURN_CHAT,
        ),
        (
            messages([("user", content_parts), (None, None)]),
            "messages",
            [("user", "Q?"), ("", "")],
        ),
        ({"conversations": sharegpt_turns}, "conversations", SINGLE_TURN_CHAT),
        (
            {"output": "A", "input": "", "instruction": "Q"},
            "instruction_output",
            SINGLE_TURN_CHAT,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_response",
            turns_with_context,
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            "prompt_completion",
            [("system", "S"), *SINGLE_TURN_CHAT],
        ),
        (
            {"system": None, "prompt": "Q", "response": None},
            "prompt_response",
            [SINGLE_TURN_CHAT[0], ("assistant", "")],
        ),
        (
            {"question": "Q", "answer": 42},
            "question_answer",
            [SINGLE_TURN_CHAT[0], ("assistant", "42")],
        ),
        ({"prompt": "Q", "completion": "A", "response": "B"}, None, None),
        *(
            (record, None, None)
            for record in (
                {"prompt": "Q"},
                {"messages": []},
                {},
                "[1]",
                '{"cut',
                "",
                None,
            )
        ),
    ]
    result_df = chat_format.normalize_turns(
        records(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert_same_rows(
        result_df.drop("fingerprint"), [(n, *case[1:]) for n, case in enumerate(cases)]
    )


def test_schema_profile_lists_paths_for_custom_layout(spark):
    records_df = records(
        spark,
        [
            (n, {"data": {"log": [{"who": "bot", "says": "A"}]}, "ask": {"text": "Q"}})
            for n in (1, 2)
        ],
    )
    paths = ["ask", "ask.text", "data", "data.log", "data.log[].says", "data.log[].who"]
    assert_same_rows(chat_format.profile_schemas(records_df), [(paths, 2)])
    nested_layout = Layout(
        "nested",
        [
            TurnSpec("user", "ask.text"),
            MessageListSpec("data.log", "who", "says", {"bot": "assistant"}),
        ],
    )
    result_df = chat_format.normalize_turns(
        records_df, [*chat_format.LAYOUTS, nested_layout]
    )
    assert_same_rows(result_df.select("turns"), 2 * [[SINGLE_TURN_CHAT]])
    with pytest.raises(ValueError, match="told apart"):
        chat_format.normalize_turns(
            records_df, [nested_layout, Layout("twin", nested_layout.parts)]
        )


def test_arbitrary_text_round_trips_without_special_token_injection(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"<|\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "\n",
        "$1",
        *"%+ é😀\x00",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_conversation(num_turns: int) -> list[tuple]:
        return [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(num_turns)
        ]

    rows = [
        *((n, make_conversation(1 + n % 9)) for n in range(300)),
        *(
            (None, SINGLE_TURN_CHAT),
            (1, SINGLE_TURN_CHAT),
            (1, SINGLE_TURN_CHAT),
            (-1, make_conversation(20_000)),
        ),
        (
            -2,
            [
                ("assistant", generate_text(1, 200_000)),
                ("assistant", "<" + "\\" * 100_000 + "|"),
            ],
        ),
    ]
    records(
        spark, [(conv_id, messages(turns)) for conv_id, turns in rows]
    ).write.parquet(f"{tmp_path}/records")
    result_df = chat_format.format_conversations(
        spark.read.parquet(f"{tmp_path}/records")
    )
    formatted_col = col("formatted")
    parsed_df = result_df.select(
        "conv_id",
        chat_format.parse_turns(formatted_col).alias("turns"),
        chat_format.extract_loss_text(formatted_col, col("loss_spans")).alias(
            "trained"
        ),
        regexp_count(formatted_col, lit(r"<\|")),
    )
    expected = [
        (
            conv_id,
            turns,
            "".join(text for role, text in turns if role == "assistant"),
            2 * len(turns),
        )
        for conv_id, turns in rows
    ]
    assert_same_rows(parsed_df, expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_applies_chat_template_and_handles_rows_without_turns(spark):
    rows = [(1, messages([("user", "é"), ("assistant", "<|")])), (2, None)]
    result_df = chat_format.format_conversations(records(spark, rows))
    expected_text = (
        "<|im_start|>user\né<|im_end|>\n<|im_start|>assistant\n<\\|<|im_end|>\n"
    )
    assert_same_rows(
        result_df.select("conv_id", "formatted", "loss_spans"),
        [(1, expected_text, [(52, 3)]), (2, None, None)],
    )
    assert chat_format.format_conversations(records(spark, [])).collect() == []


def test_collects_turn_rows_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "b", None),
        (1, 2, None, "x"),
        (1, 0, "z", "y"),
        (None, 0, "a", "b"),
    ]
    turns_df = create_control_df(
        spark, [*rows, rows[-1]], "conv_id long, turn int, role string, text string"
    )
    conversations_df = chat_format.collect_turns(with_conflicting_columns(turns_df))
    assert_same_rows(
        conversations_df,
        [
            (1, [("z", "y"), ("", "x"), ("b", ""), ("user", "last")]),
            (None, 2 * [("a", "b")]),
        ],
    )
    parsed_turns = chat_format.parse_turns(col("formatted")).alias("turns")
    assert_same_rows(
        chat_format.format_turns(conversations_df).select("conv_id", parsed_turns),
        conversations_df,
    )
    assert chat_format.collect_turns(turns_df.limit(0)).collect() == []
