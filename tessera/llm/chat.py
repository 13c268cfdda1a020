"""Training text from chat event logs.

A log holds what happened: messages opened, text streamed in pieces, edits,
regenerated answers.  Folding it in order of sequence gives the messages as they
stood at the end, which are rendered with a reversible template and a loss mask
over what the assistant said.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

LEARNED_ROLE = "assistant"
TURN_END = "</turn>\n"


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id``, ``position``, ``role``, ``text``.

    ``events`` holds ``conv_id``, ``message`` (an id), ``seq``, ``op``, ``role`` and
    ``text``.  In order of ``seq``, ``start`` opens a message and gives its role,
    ``delta`` adds text, ``edit`` puts its text in place of all before it, and
    ``regenerate`` drops all before it.  A message's position is its first ``seq``;
    missing text is empty.  An event acts on its own message only, so logs are dealt
    out by conversation and message and a very long conversation spreads over tasks.
    """
    renewed = F.col("op").isin("edit", "regenerate")
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("position"), F.min_by("role", F.when(F.col("op") == "start", F.col("seq"))).alias("role"),
        F.max(F.when(renewed, F.col("seq"))).alias("renewed_at"),
        F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("log"))
    last = F.filter("log", lambda e: F.col("renewed_at").isNull() | (e["seq"] >= F.col("renewed_at")))
    return folded.select("conv_id", "position", "role", F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def _escape(text: Column) -> Column:
    for mark in ("\\", "<", ">"):
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<>])", "$1")


def render(messages: DataFrame) -> DataFrame:
    """Add ``formatted`` and the loss mask ``loss_start``, ``loss_end`` within it to each message.

    A turn reads ``<turn role>text</turn>``; a conversation's training text is its
    turns in order.  Backslashes and angle brackets in roles and texts are escaped
    by a backslash, so no text can pass for a mark.  The mask covers the assistant's
    texts and is null elsewhere; positions count code points, the end exclusive.
    """
    head = F.concat(F.lit("<turn "), _escape(F.coalesce("role", F.lit(""))), F.lit(">"))
    body = _escape(F.coalesce("text", F.lit("")))
    learned = F.col("role") == LEARNED_ROLE
    return messages.drop("formatted", "loss_start", "loss_end").select("*", F.concat(head, body, F.lit(TURN_END)).alias("formatted"),
                           F.when(learned, F.length(head)).alias("loss_start"),
                           F.when(learned, F.length(head) + F.length(body)).alias("loss_end"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Roles, texts and learned texts, from ``formatted`` and the mask alone."""
    head = F.regexp_extract("formatted", r"^<turn (?:\\[\\<>]|[^\\>])*+>", 0)
    body = F.substring("formatted", F.length(head) + 1, F.length("formatted") - F.length(head) - len(TURN_END))
    return rendered.select(
        "conv_id", "position", _unescape(F.substring(head, F.lit(7), F.length(head) - 7)).alias("role"), _unescape(body).alias("text"),
        _unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation the number of turns, and digests of its turns and of what is learned.

    A digest needs its text in order.  Each task reads its conversations sorted by
    position as a stream and holds one batch and two running hashes, whatever the
    length of a conversation.
    """
    ship_package(turns.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done = None, []

        def close() -> None:
            if state:
                done.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))

        def take() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*done) if done else [[]] * len(types)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            done.clear()
            return batch

        for batch in batches:
            for conv, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv:
                    close()
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if learned is not None:
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += chars
            yield take()
        close()
        yield take()

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "role", "text")
            .select("conv_id", "role", "text", "learned", "formatted_chars")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
