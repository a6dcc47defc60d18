"""Convert a chat service's event log into training text with a loss mask.

The log records events rather than final messages: a message is created, streamed in deltas, edited, regenerated or
deleted. Events are partitioned by conversation, sorted by sequence and folded into final messages, which are rendered
in the same task. The event log has these columns:

- `conv_id`, `message_id`: integer ids of the conversation and of the message within it. Null is a valid id.
- `sequence`: the order of a message's events. Nulls sort last, and ties are broken by the other columns.
- `kind`: `message` and `regenerate` reset the text, `delta` appends to it, `edit` replaces a range, and `delete`
  removes the message until the next reset. Other kinds are ignored.
- `turn`, `role`: the message's position and speaker. The last non-null value of each is used.
- `text`: the text written by the event. Null is treated as empty.
- `start`, `end` (optional): the zero-based, end-exclusive code point range that an edit replaces. Defaults to the
  whole text.
- `attempt` (optional): the generation attempt of the event. Late deltas from an abandoned attempt are ignored.
"""

from __future__ import annotations

import hashlib
from collections import namedtuple
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter, itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.llm.batches import map_partition_rows
from funnelwright.llm.chat_template import ChatTemplate
from funnelwright.llm.corpus import store
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import hot_keys, get_num_salt_buckets

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

EVENT_SCHEMA = (
    "conv_id long, message_id long, sequence long, kind string, turn long, role string, text string,"
    " start int, end int, attempt int"
)
_OPTIONAL_COLUMNS = ("start", "end", "attempt")

_Event = namedtuple(
    "_Event", "conv_id message_id sequence kind turn role text start end attempt"
)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert `turns (conv_id, turn, role, text)` to an event log with one message per row, including duplicates."""
    event_columns = alias_columns(
        message_id=F.monotonically_increasing_id(),
        sequence=F.lit(0),
        kind=F.lit(MESSAGE),
    )
    return turns.select("conv_id", *event_columns, "turn", "role", "text")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation's final messages with `template` as `(conv_id, part, text, loss_spans, is_whole)`.

    `loss_spans` lists the `(start, end)` code point ranges of `text` written by `trained_roles`. Messages are ordered
    by turn (nulls last), then by role and text. A null role is treated as empty. Events that are equal in every column
    are deduplicated.

    A conversation normally produces one row, with `is_whole` set. A very long one is split at turn boundaries into
    rows ordered by `part`: after `part_chars` code points, and at partition boundaries if it has too many events for a
    single task. A message is never split. Conversations without messages produce no rows, and neither does an empty
    log. Other columns are ignored.
    """
    missing_columns = {
        name: F.lit(None) for name in _OPTIONAL_COLUMNS if name not in events.columns
    }
    typed_columns = [
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(EVENT_SCHEMA)
    ]
    events = (
        events.withColumns(missing_columns)
        .select(typed_columns)
        .where(F.col("kind").isin(*KINDS))
    )
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role", "text"

    skewed_keys = hot_keys(events, "conv_id")
    regular_df, skewed_df = (
        skewed_keys.split(events, "conv_id") if skewed_keys else (events, None)
    )
    messages = _resolve_final_messages(regular_df.repartition("conv_id")).withColumn(
        "share", F.lit(None).cast("int")
    )
    if skewed_keys:
        num_partitions = get_num_salt_buckets(events)
        skewed_df = store(skewed_df, "long-chats").distinct()
        resolved_df = store(
            _resolve_final_messages(
                skewed_df.repartition(num_partitions, "conv_id", "message_id")
            ),
            "long-chats",
        )
        # Range boundaries are sampled, so materialize the result: a retried task must get the same shard.
        sharded_df = resolved_df.repartitionByRange(
            num_partitions, *sort_keys, "message_id"
        ).withColumn("share", F.spark_partition_id())
        messages = messages.union(
            store(sharded_df, "long-chats").repartition(
                num_partitions, "conv_id", "share"
            )
        )

    def render(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, shard), group in groupby(rows, itemgetter(0, 1)):
            texts = []
            spans = []
            size = 0
            part = (shard or 0) << 32
            for *_, role, text in group:
                if size >= part_chars:
                    yield conv_id, part, "".join(texts), spans, False
                    texts, spans, size, part = [], [], 0, part + 1
                prefix, content, suffix = template.turn(role, text)
                if role in trained_roles:
                    spans.append(
                        (size + len(prefix), size + len(prefix) + len(content))
                    )
                texts.append(prefix + content + suffix)
                size += len(texts[-1])
            yield conv_id, part, "".join(texts), spans, shard is None and part == 0

    sorted_df = messages.sortWithinPartitions(
        "conv_id", "share", *sort_keys[1:]
    ).select("conv_id", "share", "role", "text")
    spans_type = "array<struct<start: int, end: int>>"
    return map_partition_rows(
        sorted_df,
        render,
        f"conv_id long, part long, text string, loss_spans {spans_type}, is_whole boolean",
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute metrics per `conv_id` for reconciliation with the source.

    - `n_turns`, `turns_sha256`: the turn count, and the digest of each turn's role and text, each followed by a line
      feed.
    - `loss_chars`, `loss_sha256`: the code point count and digest of the unescaped text under the loss mask.
    - `formatted_chars`: the code point count of the formatted text.

    Unsplit conversations are hashed before the shuffle. Partial digests can't be merged, so the parts of a split
    conversation are streamed through a single task, one at a time.
    """
    metrics_schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def compute_metrics(parts: Iterable[tuple[str, list[dict]]]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for text, spans in parts:
            for role, content in template.read(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(text)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def audit_unsplit_chats(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, part, *content, is_whole in rows:
            yield (
                (conv_id, part, compute_metrics([content]), None, None)
                if is_whole
                else (conv_id, part, None, *content)
            )

    def finalize_metrics(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, metrics), group in groupby(rows, itemgetter(0, 2)):
            yield conv_id, *(
                metrics.values()
                if metrics
                else compute_metrics(row[3:] for row in group)
            )

    parts_df = formatted_df.select("conv_id", "part", "text", "loss_spans", "is_whole")
    content_schema = parts_df.select("text", "loss_spans").schema.toDDL()
    partial_df = map_partition_rows(
        parts_df,
        audit_unsplit_chats,
        f"conv_id long, part long, done struct<{metrics_schema}>, {content_schema}",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_partition_rows(
        sorted_df, finalize_metrics, f"conv_id long, {metrics_schema}"
    )


def _resolve_final_messages(events: DataFrame) -> DataFrame:
    """Fold events into final messages, holding one message in memory at a time.

    All events of a message must be in the same partition.
    """

    def fold_events(rows: Iterable[tuple]) -> Iterator[tuple]:
        unique_events = (_Event(*row) for row, _ in groupby(rows))
        for message_key, group in groupby(
            unique_events, attrgetter("conv_id", "message_id")
        ):
            if final_state := _replay_message_events(group):
                yield *message_key, *final_state

    sorted_df = events.sortWithinPartitions(
        *map(F.asc_nulls_last, _Event._fields)
    ).select(*_Event._fields)
    return map_partition_rows(
        sorted_df,
        fold_events,
        "conv_id long, message_id long, turn long, role string, text string",
    )


def _replay_message_events(
    events: Iterable[_Event],
) -> tuple[int | None, str, str] | None:
    """Replay one message's events and return its final turn, role and text, or None if it ends up deleted."""
    turn = None
    role = ""
    texts = []
    attempt = None
    exists = True
    for event in events:
        if (
            event.kind == DELTA
            and None not in (event.attempt, attempt)
            and event.attempt != attempt
        ):
            continue
        turn = turn if event.turn is None else event.turn
        role = role if event.role is None else event.role
        event_text = event.text or ""
        if event.kind == DELTA:
            texts.append(event_text)
        elif event.kind == EDIT:
            text = "".join(texts)
            start = max(event.start or 0, 0)
            texts = [
                text[:start],
                event_text,
                "" if event.end is None else text[max(event.end, start) :],
            ]
        elif event.kind == DELETE:
            exists = False
        else:
            texts = [event_text]
            attempt = event.attempt
            exists = True
    return (turn, role, "".join(texts)) if exists else None
