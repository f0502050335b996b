"""Chat transcripts rebuilt from logged events and rendered for training.

A log holds events in order: text streamed to a message in parts (delta), a message's text replaced (edit),
or a message begun anew, which also drops all later messages written before (regenerate). What remains is
rendered message by message, so that no step holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Texts without control strings: `<|` gets a backslash between its characters, and one more where there are some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of logged conversations: conv_id, turn, role, text.

    events: conv_id, turn (the message), seq (order in the log), kind (delta, edit or regenerate), role
    and text. Null texts and roles are empty, a null kind is a delta, and rows without conv_id form a
    conversation. Events of equal seq apply by kind, then text. A message has the role of its last event.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    message, before = Window.partitionBy("conv_id", "turn"), Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    rows = events.select("conv_id", "turn", "seq", kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("reset", F.max(F.when(F.col("kind") != "delta", F.struct("seq", "kind", "text"))).over(message))
    rows = rows.withColumn("dropped", F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(before))
    live = (F.col("reset").isNull() | (F.struct("seq", "kind", "text") >= F.col("reset")) | ((F.col("seq") == F.col("reset.seq")) & (F.col("kind") == "delta")))
    live = live & (F.col("dropped").isNull() | (F.col("seq") > F.col("dropped")))
    order = F.struct("seq", (F.col("kind") == "delta").alias("after"), "kind", "text", "role")
    parts = rows.where(live).groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(order)).alias("parts"))
    return parts.select("conv_id", "turn", F.element_at("parts", -1)["role"].alias("role"), F.array_join("parts.text", "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Adds each message's part of the training text: formatted, and loss_start and loss_end, the code points to learn.

    A message is its role and text between marks; only texts of the role assistant are learned. The
    parts of a conversation, joined in order of turn, are its training text.
    """
    role = F.replace(F.replace(escaped(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, text = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    learned = F.col("role") == "assistant"
    start = F.length(head)
    return messages.select(
        "conv_id", "turn", F.concat(head, text, F.lit(END + "\n")).alias("formatted"),
        F.when(learned, start).alias("loss_start"), F.when(learned, start + F.length(text)).alias("loss_end"),
    )


def digests(rendered: DataFrame) -> DataFrame:
    """Reads rendered conversations back and sums each up in a row.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each turn), loss_chars and
    loss_sha256 (of all learned texts), formatted_chars. Rows pass in order, a few at a time, however
    long a conversation is.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state, done = object(), None, []

        def close() -> None:
            if state:
                done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for conv, formatted, start, end in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                if state is None or conv != current:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, _, text = formatted.removeprefix(START).removesuffix(END + "\n").partition("\n")
                role = unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))
                state[0] += 1
                state[1].update(f"{role}\n{unescape(text)}\n".encode())
                if start is not None:
                    learned = unescape(formatted[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(formatted)
            if done:
                yield batch_of(done)
                done.clear()
        close()
        if done:
            yield batch_of(done)

    rows = rendered.select(F.col("conv_id").cast("long"), "turn", "formatted", "loss_start", "loss_end")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return rows.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats stored conversations (conv_id, turn, role, text) and sums up what the training texts hold.

    Every row is a message of its own, repeated rows too; equal turns follow by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = conversations.select("conv_id", place.alias("turn"), F.lit(0).alias("seq"), F.lit("delta").alias("kind"), "role", "text")
    return digests(render(fold_events(events)))
