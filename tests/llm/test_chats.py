"""Tests for chat layout parsing and the chat template. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    length,
    lit,
    repeat,
    struct,
    to_json,
    transform,
)

from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, run_sql, table
from tidewright.llm import chat_layouts, jobs, statements
from tidewright.llm.chat_layouts import MessageListSpec, TurnSpec
from tidewright.llm.chat_template import ChatTemplate

SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ]
        },
        "messages",
        SAMPLE_TURNS,
    ),
    (
        {
            "id": 4,
            "meta": {"prompt": 1},
            "messages": [{"role": None, "content": "q", "name": "n"}, {"role": "tool"}],
        },
        "messages",
        [("", "q"), ("tool", "")],
    ),
    (
        {
            "system": "s",
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ],
        },
        "speakers",
        [("system", "s"), *SAMPLE_TURNS],
    ),
    (
        {"dialog": {"turns": [{"author": {"role": "user"}, "content": {"text": "q"}}]}},
        "dialog",
        SAMPLE_TURNS[:1],
    ),
    (
        {"instruction": "q", "input": "i", "output": "a"},
        "instruction",
        [("user", "q\n\ni"), ("assistant", "a")],
    ),
    (
        {"instruction": "q", "input": "", "output": "a", "system": None},
        "instruction",
        SAMPLE_TURNS,
    ),
    ({"instruction": "q", "response": "a"}, "instruction_context", SAMPLE_TURNS),
    (
        {"prompt": "q", "completion": None},
        "prompt_completion",
        [("user", "q"), ("assistant", "")],
    ),
    ({"prompt": "q", "response": "a"}, "prompt_response", SAMPLE_TURNS),
    ({"prompt": "q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, texts):
    df = table(spark, enumerate(texts), conv_id=pa.int64(), record=pa.string())
    return df.withColumns({name: lit(0) for name in ("layout", "fingerprint", "turns")})


def chats(spark, conversations):
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    return table(
        spark, enumerate(conversations), conv_id=pa.int64(), turns=turns_type
    ).withColumn("parts", lit(0))


def test_parses_each_record_with_layout_matching_its_fingerprint(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [None, "", '{"prompt": ']
    actual = sorted(
        chat_layouts.parse_chat_records(make_records_df(spark, texts)).collect()
    )
    assert [(row.layout, row.turns) for row in actual] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 3
    paths = ["messages[]", "messages[].role", "messages[].content"]
    assert (
        actual[0].fingerprint
        == actual[1].fingerprint
        == chat_layouts.fingerprint(paths)
    )


@pytest.mark.parametrize("padding", [0, 17 << 20])
def test_edge_case_records_parse_identically_regardless_of_size(spark, padding):
    edge_case_turns = [("user", text) for text in [*EDGE_CASE_TEXTS, '{"a": "\\n"}']]
    turns_by_record = {
        '"prompt": "q", "prompt": "again", "completion": "a"}': SAMPLE_TURNS,
        '"messages": "[{\\"role\\": \\"user\\", \\"content\\": \\"q\\"}]"}': SAMPLE_TURNS[
            :1
        ],
        '"prompt": 7, "completion": {"b":1,"a":2}}': [
            ("user", "7"),
            ("assistant", '{"b":1,"a":2}'),
        ],
        '"prompt": "q", "completion": "a", "id": "cut': None,
        json.dumps(
            {"messages": [{"role": r, "content": t} for r, t in edge_case_turns]}
        )[1:]: [(r, t or "") for r, t in edge_case_turns],
    }
    filler = repeat(col("conv_id").cast("string"), padding)
    padded = concat(lit('{"padding": "'), filler, lit('", '), "record")
    parsed_df = chat_layouts.parse_chat_records(
        make_records_df(spark, turns_by_record)
        .repartition(2)
        .withColumn("record", padded)
    )
    assert [row.turns for row in sorted(parsed_df.collect())] == list(
        turns_by_record.values()
    )


def test_parses_all_turns_of_130_mb_record(spark):
    message = struct(
        lit("user").alias("role"),
        repeat(col("id").cast("string"), 1 << 20).alias("content"),
    )
    record = to_json(struct(array_repeat(message, 130).alias("messages")))
    records_df = spark.range(1, numPartitions=1).select(
        col("id").alias("conv_id"), record.alias("record")
    )
    lengths_df = chat_layouts.parse_chat_records(records_df).select(
        transform("turns", lambda turn: length(turn["text"]))
    )
    assert lengths_df.first()[0] == [1 << 20] * 130


def test_parses_custom_layout(spark):
    layouts = {
        "tickets": [
            TurnSpec("user", ["ticket.subject", "ticket.body"]),
            MessageListSpec("replies", "by", "says"),
        ]
    }
    record = {
        "ticket": {"subject": "s", "body": "b"},
        "replies": [{"by": "assistant", "says": "a"}],
    }
    (row,) = chat_layouts.parse_chat_records(
        make_records_df(spark, [json.dumps(record)]), layouts
    ).collect()
    assert row.turns == [("user", "s\n\nb"), ("assistant", "a")]


def test_rejects_ambiguous_layouts(spark):
    with pytest.raises(ValueError, match="told apart"):
        chat_layouts.parse_chat_records(
            make_records_df(spark, []),
            {"a": [TurnSpec("user", ["x"])], "b": [TurnSpec("", ["x", "y"])]},
        )


def test_collect_turns_orders_edge_case_rows_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    input_df = table(
        spark, [*rows, (None, 0, "user", "q")], **column_types
    ).withColumns({"turns": lit(0), "content": lit(0)})
    assert chat_layouts.collect_turns(table(spark, [], **column_types)).collect() == []
    conversations_df = chat_layouts.collect_turns(input_df)
    assert dict(conversations_df.collect()) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "q")],
    }


def test_formats_text_and_loss_mask_for_short_conversation(spark):
    formatted_df = ChatTemplate().format_chats(
        chats(spark, [[("user", "a<b\\"), ("assistant", "🌊</turn>")], [], None])
    )
    assert [tuple(row[1:]) for row in sorted(formatted_df.collect())] == [
        (
            "<turn>user<says>a<b\\</turn>\n<turn>assistant<says>🌊<\\/turn></turn>\n",
            "^" + "0" * 27 + "^" + "0" * 20 + "1" * 9 + "0" * 8,
        ),
        ("", ""),
        (None, None),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|go|>", "<|.*|>", "<|stop|>")]
)
def test_template_round_trips_any_text_and_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        *"<<\\\\\n^10$🌊 ",
        "assistant",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    conversations += [
        [("assistant", text) for text in [*EDGE_CASE_TEXTS, "<" + "\\" * 300_000]],
        SAMPLE_TURNS * 10_000,
    ]
    formatted = col("formatted")
    mask = col("loss_mask")
    round_trip_df = template.format_chats(chats(spark, conversations)).select(
        "conv_id",
        template.parse(formatted),
        template.trained_text(formatted, mask),
        *map(length, (formatted, mask)),
    )
    for turns, (_, parsed, trained_text, n_chars, mask_length) in zip(
        conversations, sorted(round_trip_df.collect()), strict=True
    ):
        assert parsed == [(role, text or "") for role, text in turns]
        assert trained_text == "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        assert n_chars == mask_length


def test_job_reports_digests_for_every_record(spark):
    digests_df = jobs.format_chat_records(
        make_records_df(spark, [json.dumps(RECORDS[0][0]), None])
    )
    turns_sha, trained_sha = (
        hashlib.sha256(text).hexdigest() for text in (b"user\nq\nassistant\na\n", b"a")
    )
    assert sorted(map(tuple, digests_df.collect())) == [
        (0, 2, turns_sha, 1, trained_sha, 55),
        (1, *[None] * 5),
    ]
    assert jobs.format_chat_records(make_records_df(spark, [])).collect() == []


def test_conversations_job_matches_python_and_sql_references(spark, data_dir):
    extra_rows = [(-1, 1, "assistant", "<\\/turn> </turn> 🌊"), (-1, 0, "user", None)]
    extra_df = spark.createDataFrame(
        extra_rows, "conv_id long, turn int, role string, text string"
    )
    rows = (
        spark.read.parquet(f"{data_dir}/conversations.parquet")
        .select(extra_df.columns)
        .collect()
    )

    def compute_digests(conv_id: int, turns: list[tuple[str, str]]) -> tuple:
        trained_text = "".join(text for role, text in turns if role == "assistant")
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        escaped = [
            (role, re.sub(r"<(\\*(turn|says|/turn)>)", r"<\\\1", text))
            for role, text in turns
        ]
        formatted = "".join(
            f"<turn>{role}<says>{text}</turn>\n" for role, text in escaped
        )
        turns_sha, trained_sha = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_turns, trained_text)
        )
        return (
            conv_id,
            len(turns),
            turns_sha,
            len(trained_text),
            trained_sha,
            len(formatted),
        )

    rows_by_id = itertools.groupby(
        sorted([*extra_rows, *map(tuple, rows)]), key=lambda row: row[0]
    )
    expected = [
        compute_digests(conv_id, [(role, text or "") for _, _, role, text in group])
        for conv_id, group in rows_by_id
    ]
    assert (
        sorted(
            jobs.format_conversations(spark, data_dir, extra_rows=extra_df).collect()
        )
        == expected
    )
    assert run_sql(statements.FORMATTED_CONVERSATIONS_SQL, data_dir) == sort_rows(
        expected[1:]
    )
