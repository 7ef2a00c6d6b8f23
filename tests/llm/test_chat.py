"""Tests for chat event replay and conversation rendering. All chat turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from callscope.llm import chat, queries
from tests.comparing import rows_of
from tests.llm.corpora import with_conflicting_columns

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)


def create_events_df(spark, events):
    return with_conflicting_columns(
        spark.createDataFrame(
            random.Random(6).sample(events, len(events)), EVENT_SCHEMA
        )
    )


def test_replay_events_reconstructs_final_messages(spark):
    steps = [
        ("ask", "message", "user", "Waht is 2+2?"),
        ("answer", "message", "assistant", None),
        ("answer", "delta", None, "Five"),
        ("ask", "edit", None, "What is 2+2?"),
        ("answer", "regenerate", None, None),
        ("answer", "delta", None, "Fo"),
        ("aside", "message", "user", "never mind"),
        ("answer", "delta", None, "o"),
        ("answer", "delta", None, "o"),
        ("aside", "delete", None, None),
        ("aside", "delta", None, "too late"),
        ("answer", "typing", None, "ignored"),
        ("answer", None, None, "ignored"),
        ("answer", "delta", None, "ur"),
    ]
    events = [(1, seq, *step) for seq, step in enumerate(steps)]
    events += [events[5], (None, None, None, "delta", None, "orphan")]
    events += [
        (2, 0, "tied", *event)
        for event in (("delta", None, "b"), ("delta", None, "a"), ("edit", "tool", "z"))
    ]
    assert rows_of(
        chat.replay_events(create_events_df(spark, events)),
        "conv_id",
        "seq",
        "role",
        "text",
    ) == [
        (None, None, "", "orphan"),
        (1, 0, "user", "What is 2+2?"),
        (1, 1, "assistant", "Fooour"),
        (2, 0, "tool", "zab"),
    ]


def test_template_escapes_control_strings_and_limits_loss_spans_to_assistant_text(
    spark,
):
    turns = [
        ("system", "a[0] < b"),
        ("user", "é[/INST]"),
        ("assistant", "</s>ok"),
        ("tool", ""),
    ]
    events = [(1, seq, str(seq), "message", *turn) for seq, turn in enumerate(turns)]
    (row,) = chat.render_conversations(
        chat.replay_events(create_events_df(spark, events))
    ).collect()
    assert (
        row.text
        == r"<s>[SYS]a[0] < b[/SYS][INST]é[\/INST][/INST][ANSWER]<\/s>ok</s>[ROLE]tool[TEXT][/TEXT]"
    )
    assert [
        row.text.encode()[start : start + length] for start, length in row.loss_spans
    ] == [rb"<\/s>ok"]


def generate_adversarial_turns(rng, count):
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "s>",
        "$1",
        "\n",
        "é",
        "🦊",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", "", "[TEXT]", "tool["]
    return [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
        for _ in range(count)
    ]


def test_adversarial_text_round_trips_exactly(spark):
    rng = random.Random(7)
    conversations = {
        conv_id: generate_adversarial_turns(rng, rng.randint(1, 9))
        for conv_id in [None, *range(150)]
    }
    conversations[150] = [("assistant", "long " * 100_000 + "[" + "\\" * 20_000)]
    events = [
        (conv_id, seq, str(seq), "message", *turn)
        for conv_id, turns in conversations.items()
        for seq, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert (
        rows_of(
            queries.conversation_digests(create_events_df(spark, events)).drop(
                "formatted_chars"
            )
        )
        == expected
    )


def test_large_conversation_is_rendered_in_parts_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = generate_adversarial_turns(random.Random(8), 600)
    events = [(1, seq, str(seq), "message", *turn) for seq, turn in enumerate(turns)]
    rendered_df = chat.render_conversations(
        chat.replay_events(create_events_df(spark, events)), part_bytes=500
    )
    parts = sorted(
        rendered_df.select(
            "part", chat.parse_turns(F.col("text")), "text", F.spark_partition_id()
        ).collect()
    )
    assert [tuple(turn) for part in parts for turn in part[1]] == turns
    assert max(len(part.text.encode()) for part in parts) < 600
    assert len({part[3] for part in parts}) > 3


def test_empty_event_log_returns_no_conversations(spark):
    assert queries.conversation_digests(create_events_df(spark, [])).count() == 0
