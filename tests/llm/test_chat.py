"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, parse_json, repeat, struct, to_json

from fitwright.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    normalize_turns,
    field_paths,
    aggregate_turns,
)
from fitwright.llm.chat_template import ChatTemplate, format_chats
from fitwright.llm.queries import chat_digests
from tests.support import get_physical_plan, collect_sorted_rows, evaluate_expression

TURN_ROWS_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "q"), ("assistant", "a")]

RECORDS = [
    ("completion", {"prompt": "q", "completion": "a"}, EXCHANGE),
    (
        "completion",
        {
            "id": 7,
            "completion": "a",
            "meta": {"input": "x"},
            "prompt": "q",
            "system": None,
        },
        EXCHANGE,
    ),
    ("instruction", {"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
    (
        "instruction",
        {"instruction": "q", "input": "x", "output": 4},
        [("user", "q\n\nx"), ("assistant", "4")],
    ),
    ("instruction_in_context", {"instruction": "q", "response": "a"}, EXCHANGE),
    (
        "question",
        {"system": "s", "question": "q", "answer": "a"},
        [("system", "s"), *EXCHANGE],
    ),
    (
        "response",
        {"history": [{"prompt": "q", "response": "a"}], "prompt": "q", "response": "a"},
        EXCHANGE * 2,
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        EXCHANGE,
    ),
    (
        "messages",
        {"messages": [{"role": "tool", "content": [{"text": "a"}, {"text": "b"}]}]},
        [("tool", "ab")],
    ),
    (
        "messages",
        {"messages": [{"role": "user"}, None, {"content": "[1]"}]},
        [("user", ""), ("", ""), ("", "[1]")],
    ),
    ("turns", {"turns": [{"text": "", "role": "user"}]}, [("user", "")]),
    (None, {"turns": []}, None),
    (None, {"prompt": "q"}, None),
    (None, {"prompt": "q", "completion": "a", "answer": "b"}, None),
    (None, {"messages": [{"speaker": "user", "utterance": "q"}]}, None),
    (None, {"messages": "q"}, None),
    (None, [1, 2], None),
]


def as_pairs(turns) -> list[tuple] | None:
    return None if turns is None else [tuple(turn) for turn in turns]


def test_field_paths_traverses_nested_objects_and_arrays(table):
    record = json.dumps(
        {
            "a": {"b": {"c": {"d": 1}}},
            "l": [{"x": 1}, {"x": 2, "y": None}, 3],
            "n": None,
        }
    )
    paths = evaluate_expression(
        table([(record,)], "record string"), field_paths(parse_json("record"), 3)
    )
    assert paths == [["a", "a.b", "a.b.c", "l", "l[].x"]]


def test_detects_record_layout_by_fingerprint(table):
    texts = [json.dumps(record) for _, record, _ in RECORDS] + ["{broken", "", None]
    records_df = table(
        [(text, "kept", "old") for text in texts],
        "record string, value string, Turns string",
    )
    normalized_df = normalize_turns(records_df)
    assert normalized_df.columns == [
        "record",
        "value",
        "fingerprint",
        "layout",
        "turns",
    ]
    rows = normalized_df.collect()
    expected = [(layout, turns) for layout, _, turns in RECORDS] + [(None, None)] * 3
    assert [(row.layout, as_pairs(row.turns)) for row in rows] == expected
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


def test_layout_fingerprints_are_unique():
    fingerprints = [
        fingerprint for layout in LAYOUTS for fingerprint in layout.fingerprints()
    ]
    assert len(fingerprints) == len(set(fingerprints))


def test_custom_layout_reads_nested_structs(table):
    layout = Layout(
        "ticket",
        ("ask", "ask.body", "fix"),
        (TurnSpec("user", ("ask.body",)), TurnSpec("assistant", ("fix",))),
    )
    records_df = table(
        [({"ask": {"body": "q"}, "fix": "a"},)],
        "record struct<ask: struct<body: string>, fix: string>",
    )
    assert (
        as_pairs(normalize_turns(records_df, layouts=[layout]).first().turns)
        == EXCHANGE
    )


def test_aggregate_turns_orders_nulls_and_duplicates_deterministically(
    table, both_sizes
):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
        (1, 2, "user", "a"),
    ]
    conversations_df = normalize_turns(
        aggregate_turns(
            table(
                [*rows, (None, 0, "tool", "x"), (2, None, None, None)], TURN_ROWS_SCHEMA
            )
        )
    )
    assert {row.conv_id: as_pairs(row.turns) for row in conversations_df.collect()} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")],
        2: [("", "")],
        None: [("tool", "x")],
    }


def test_aggregate_turns_splits_long_conversation_into_parts(table):
    parts_df = aggregate_turns(
        table([(1, turn, "user", str(turn)) for turn in range(10)], TURN_ROWS_SCHEMA),
        turns_per_part=4,
    )
    assert collect_sorted_rows(parts_df, "part", "record.turns.text") == [
        (0, [*"0123"]),
        (1, [*"4567"]),
        (2, [*"89"]),
    ]


def test_format_chats_returns_formatted_text_and_loss_spans(table):
    turns_df = table(
        [
            ([("user", "é[INST]"), ("assistant", "🙂</s>"), ("tool", None)],),
            ([],),
            (None,),
        ],
        TURNS_SCHEMA,
    )
    chats = format_chats(turns_df).collect()
    assert (
        chats[0].formatted
        == r"<s>[INST]é[\INST][/INST][ANSWER]🙂<\/s></s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [
        (chat.formatted and chat.formatted[:3], as_pairs(chat.loss_spans))
        for chat in chats
    ] == [
        ("<s>", [(32, 38)]),
        ("<s>", []),
        (None, None),
    ]
    assert as_pairs(format_chats(turns_df, train_on_end=True).first().loss_spans) == [
        (32, 42)
    ]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(
            "<|go|>",
            {"assistant": ("<|bot|>\n", "<|end|>")},
            ("<|as|>", "<|say|>", "<|end|>"),
        ),
    ],
)
def test_adversarial_turns_round_trip(table, template):
    rng = Random(0)
    fragments = [*template.controls, *"[<\\\\$\n🙂 ", "/s>", "INST]", "|end|>"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations += [
        conversations[0],
        [("assistant", "\\" * 100_000 + "[" * 100_000)],
        [("assistant", "a")] * 2000,
    ]
    chats_df = format_chats(
        table([(turns,) for turns in conversations], TURNS_SCHEMA), template
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed_df = chats_df.select(
        formatted, template.parse(formatted), template.masked_texts(formatted, spans)
    )
    for turns, (text, parsed, masked) in zip(
        conversations, parsed_df.collect(), strict=True
    ):
        assert as_pairs(parsed) == turns and masked == [
            content for role, content in turns if role == "assistant"
        ]
        assert text.count(template.begin) == 1 and text.count(
            template.markers["assistant"][0]
        ) == len(masked)


def test_handles_skew_from_single_large_conversation(spark):
    turns_df = spark.range(30_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 1, 'assistant', 'user') AS role"
    )
    [result] = chat_digests(
        aggregate_turns(
            turns_df.withColumn("text", expr("repeat('né 🙂', 100) || turn"))
        )
    ).collect()
    assistant_text = "".join("né 🙂" * 100 + str(turn) for turn in range(1, 30_000, 2))
    assert (result.n_turns, result.loss_sha256) == (
        30_000,
        sha256(assistant_text.encode()).hexdigest(),
    )


def test_json_record_preserves_25_million_character_text(spark):
    text = repeat(lit("aé[b "), (col("id") + 5_000_000).cast("int"))
    record = to_json(struct(lit("q").alias("prompt"), text.alias("completion")))
    [result] = chat_digests(
        spark.range(1).select(col("id").alias("conv_id"), record.alias("record"))
    ).collect()
    assert (result.n_turns, result.loss_sha256) == (
        2,
        sha256("aé[b ".encode() * 5_000_000).hexdigest(),
    )


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(begin="<<s>>")


def test_formatting_uses_no_python_udfs_and_handles_empty_input(table):
    plan = get_physical_plan(
        chat_digests(aggregate_turns(table([(1, 0, "user", "q")], TURN_ROWS_SCHEMA)))
    )
    assert (
        not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
        and plan.count("Exchange") == 1
    )
    assert chat_digests(aggregate_turns(table([], TURN_ROWS_SCHEMA))).collect() == []
