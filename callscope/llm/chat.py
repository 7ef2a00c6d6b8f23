"""Rebuild conversations from event logs and render them for training, using only built-in Spark functions.

An event log has the columns `conv_id`, `seq`, `message_id`, `kind`, `role` and `text`. `seq` orders the events
within a conversation and can be any orderable type. The event kinds are:

- `message`: starts a message with the given text;
- `delta`: appends text, as in a streamed response;
- `edit`: replaces the message's entire text;
- `regenerate`: resets the message to the given text, usually empty, before new deltas arrive;
- `delete`: removes the message, unless a later non-delta event restores it.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.ordering import SortedSlices

PART_BYTES = 8 << 20
TRAINED_ROLE = "assistant"

# Chat template: the text starts with BEGIN, and each turn is wrapped in its role's opening and closing markers.
BEGIN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name goes between the first two markers, followed by the text.
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_STRINGS = [
    BEGIN,
    *(marker for markers in TURN_MARKERS.values() for marker in markers),
    *OTHER_ROLE_MARKERS,
]

_EVENT_KINDS = ["message", "delta", "edit", "regenerate", "delete"]


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log into final messages: `conv_id`, `message_id`, `seq` of the first event, `role` and `text`.

    Events are grouped by message, so a long conversation is spread over many tasks. Duplicate events are
    applied once. Ties on `seq` are broken by kind, in the order listed above but with deltas last, then by text;
    a null `seq` sorts first. Deltas without a start event still form a message. The last non-null role is used.
    Text and role default to empty strings, null ids are valid keys, and unknown kinds and extra columns are ignored.
    """
    rank = F.array_position(
        F.lit(sorted(_EVENT_KINDS, key="delta".__eq__)), F.col("kind")
    ).alias("rank")
    event = F.struct(
        "seq", rank, F.coalesce("text", F.lit("")).alias("text"), "role", "kind"
    )
    message_logs = events.filter(F.col("kind").isin(_EVENT_KINDS)).groupBy(
        "conv_id", "message_id"
    )
    message_logs = message_logs.agg(F.sort_array(F.collect_set(event)).alias("log"))
    last_reset_index = "coalesce(array_max(transform(log, (event, place) -> if(event.kind = 'delta', NULL, place))), 0)"
    return (
        message_logs.withColumn(
            "live", F.expr(f"slice(log, {last_reset_index} + 1, size(log))")
        )
        .filter("live[0].kind <> 'delete'")
        .selectExpr(
            "conv_id",
            "message_id",
            "log[0].seq AS seq",
            "coalesce(try_element_at(array_compact(log.role), -1), '') AS role",
            "array_join(live.text, '') AS text",
        )
    )


def render_conversations(
    messages: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Apply the chat template to the output of `replay_events`, returning `conv_id`, `part`, `text` and `loss_spans`.

    Spans (zero-based `start`, `length`) are in UTF-8 bytes and cover exactly the rendered assistant content.
    Each conversation produces one row unless it exceeds `part_bytes`, in which case it is split at turn boundaries
    into parts of about that size, numbered in ascending order, so that no task has to hold all of it.
    """
    role = F.col("role")
    content = escape_control_strings(F.col("text"))
    prefix = F.concat(
        F.lit(OTHER_ROLE_MARKERS[0]),
        escape_control_strings(role),
        F.lit(OTHER_ROLE_MARKERS[1]),
    )
    suffix = F.lit(OTHER_ROLE_MARKERS[2])
    for role_name, markers in TURN_MARKERS.items():
        prefix = F.when(role == role_name, markers[0]).otherwise(prefix)
        suffix = F.when(role == role_name, markers[1]).otherwise(suffix)
    turns = messages.select(
        "conv_id",
        "seq",
        "message_id",
        "role",
        F.concat(prefix, content, suffix).alias("turn"),
    )
    turns = turns.withColumn("conversation", F.struct("conv_id"))
    with_offsets = SortedSlices(
        turns, ["conversation"], ["seq", "message_id"]
    ).sum_before("before", "octet_length(turn)")
    parts = with_offsets.rows.groupBy(
        "conv_id", F.expr(f"before div {int(part_bytes)} AS part")
    )
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct("before", "role", "turn"))).alias("turns")
    )
    prefix_length, suffix_length = map(len, TURN_MARKERS[TRAINED_ROLE])
    spans = f"""transform(filter(turns, it -> it.role = '{TRAINED_ROLE}'), it -> named_struct(
        'start', it.before - turns[0].before + {len(BEGIN) + prefix_length},
        'length', bigint(octet_length(it.turn)) - {prefix_length + suffix_length}))"""
    text = F.concat(F.lit(BEGIN), F.array_join("turns.turn", ""))
    return parts.select(
        "conv_id", "part", text.alias("text"), F.expr(spans).alias("loss_spans")
    )


def escape_control_strings(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character. Other text is unchanged.

    An already escaped control string gets an additional backslash, which keeps the escaping reversible.
    """
    return F.regexp_replace(text, _control_string_pattern(""), r"\\")


def unescape(text: Column) -> Column:
    """Reverse `escape_control_strings`."""
    return F.regexp_replace(text, _control_string_pattern(r"\\"), "")


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of turns (`role`, `text`)."""
    suffixes = [suffix for _, suffix in TURN_MARKERS.values()] + [OTHER_ROLE_MARKERS[2]]
    segments = F.split(_strip_marker(text, BEGIN), "|".join(map(re.escape, suffixes)))

    def parse_turn(segment: Column) -> Column:
        role_and_text = F.split(
            _strip_marker(segment, OTHER_ROLE_MARKERS[0]),
            re.escape(OTHER_ROLE_MARKERS[1]),
        )
        for role, (prefix, _) in TURN_MARKERS.items():
            role_and_text = F.when(
                segment.startswith(prefix),
                F.array(F.lit(role), _strip_marker(segment, prefix)),
            ).otherwise(role_and_text)
        return role_and_text

    pairs = F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)
    return F.transform(
        pairs,
        lambda pair: F.struct(
            unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Extract the text covered by the loss spans, unescaped and concatenated without a separator."""

    def extract_spans(content: Column) -> Column:
        escaped = F.transform(
            loss_spans,
            lambda span: F.substr(content, span["start"] + 1, span["length"]),
        )
        return F.transform(escaped.cast("array<string>"), unescape)

    # Wrap in a single-element array so the text is cast to binary once rather than once per span.
    return F.array_join(F.transform(F.array(text.cast("binary")), extract_spans)[0], "")


def _strip_marker(text: Column, marker: str) -> Column:
    return F.substr(text, F.lit(len(marker) + 1))


def _control_string_pattern(subpattern: str) -> str:
    """Build a regex matching `subpattern` right after the first character of a possibly escaped control string."""
    alternatives = []
    for first_char in sorted({control[0] for control in CONTROL_STRINGS}):
        suffixes = "|".join(
            re.escape(control[1:])
            for control in CONTROL_STRINGS
            if control[0] == first_char
        )
        alternatives.append(
            rf"(?<={re.escape(first_char)}){subpattern}(?=\\*+(?:{suffixes}))"
        )
    return "|".join(alternatives)
