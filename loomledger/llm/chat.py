"""Conversations as training windows within a token budget.

Running sums of turn tokens choose the windows. With ``room`` for new turns,
the turns that begin in the same half room share a window, and a turn longer
than half the room has its own; so new turns always fit, whatever the
conversation's length, and every window can be formed by itself. A long system
turn leaves less room for both new turns and history. Only a turn that alone
exceeds what the system turn leaves makes a longer window, as turns are never
cut.

Each window repeats the system turn and up to ``history`` tokens of the turns
before it. The loss mask covers assistant texts in the window where they are
new, so each is learned once.

A turn is written ``<turn:role>text</turn>``. Within roles and texts a
backslash goes before ``\\``, ``<`` and ``>``, so no text can look like a mark.
A null role or text is an empty one. Repeated rows are separate turns; turns
with equal numbers are ordered by role and text. Rows without ``conv_id`` form
one conversation. An empty table gives no windows.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loomledger.functions.staging import in_global_order, staged
from loomledger.llm.tokens import encoder, tokenizer_path

#: Tokens counted for the marks of a turn.
MARK_TOKENS = 8

_TURN = re.compile(r"<turn:((?:[^\\>]|\\.)*)>((?:[^\\<]+|\\.)*)</turn>\n", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<").replace(">", "\\>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn in a window's text."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _write_windows(batches):
    import pyarrow as pa
    names = ["conv_id", "window", "repeated", "text", "loss_spans"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), spans]
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            parts, loss, at = [], [], 0
            for turn in r["turns"]:
                head, text = f"<turn:{escape(turn['role'])}>", escape(turn["text"])
                if turn["role"] == "assistant" and not turn["again"]:
                    loss.append({"start": at + len(head), "length": len(text)})
                parts.append(f"{head}{text}</turn>\n")
                at += len(parts[-1])
            rows.append((r["conv_id"], r["window"], sum(t["again"] for t in r["turns"]), "".join(parts), loss))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names=names)


def training_windows(turns: DataFrame, budget: int = 1024, history: int = 128, tokenizer: str | None = None) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text).

    Returns ``(conv_id, window, repeated, text, loss_spans)``: windows sort in
    the order of the conversation, the first ``repeated`` turns of a window
    were in an earlier one, and ``loss_spans`` are the code points to learn.
    """
    path = tokenizer or tokenizer_path()

    @F.pandas_udf(LongType())
    def tokens(text: pd.Series) -> pd.Series:
        return text.map(encoder(path).count) + MARK_TOKENS

    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    counted = staged(filled.withColumn("tokens", tokens("text")), "turns")
    placed = in_global_order(counted, ["conv_id", "turn", "role", "text"], "tokens", "conversations")
    opening = placed.groupBy(F.col("conv_id").alias("conv")).agg(
        F.min("position").alias("first"), F.min("before").alias("origin"),
        F.min_by(F.struct("role", "text", "tokens"), "position").alias("opening"))
    system = F.when(F.col("opening.role") == "system", F.col("opening.tokens")).otherwise(0)
    free = F.greatest(F.lit(budget) - system, F.lit(0))
    kept = F.least(F.lit(history), F.floor(free / 4))
    rows = staged(placed.join(opening, F.col("conv_id").eqNullSafe(F.col("conv"))).select(
        "conv_id", "role", "text", "tokens", (F.col("position") - F.col("first")).alias("n"),
        (F.col("before") - F.col("origin")).alias("start"), F.greatest(F.floor((free - kept) / 2), F.lit(1)).alias("half"), kept.alias("kept"),
        (F.col("opening.role") == "system").alias("has_system")).withColumn(
        "window", F.floor(F.col("start") / F.col("half")) * 2 + (F.col("tokens") > F.col("half")).cast("bigint")), "spans")
    is_system = F.col("has_system") & (F.col("n") == 0)
    windows = rows.groupBy("conv_id", "window").agg(F.min("start").alias("begins"), F.min("n").alias("first_n"), F.min("kept").alias("reach"))
    turn = F.struct("n", "role", "text", F.lit(True).alias("again"))
    look = windows.select(F.col("conv_id").alias("conv"), F.col("window").alias("into"), "begins", "first_n", "reach",
                          F.explode(F.array(F.floor(F.col("begins") / history), F.floor(F.col("begins") / history) - 1)).alias("block"))
    earlier = rows.where(~is_system).join(
        look, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.floor(F.col("start") / history) == F.col("block"))).where(
        (F.col("n") < F.col("first_n")) & (F.col("start") >= F.col("begins") - F.col("reach"))).select(
        "conv_id", F.col("into").alias("window"), turn.alias("turn"))
    systems = rows.where(is_system).join(
        windows.select(F.col("conv_id").alias("conv"), F.col("window").alias("into"), "first_n"),
        F.col("conv_id").eqNullSafe(F.col("conv"))).where("first_n > 0").select(
        "conv_id", F.col("into").alias("window"), turn.alias("turn"))
    new = rows.select("conv_id", "window", F.struct("n", "role", "text", F.lit(False).alias("again")).alias("turn"))
    return (new.unionByName(earlier).unionByName(systems).groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .mapInArrow(_write_windows, "conv_id bigint, window bigint, repeated bigint, text string, "
                                        "loss_spans array<struct<start:bigint,length:bigint>>"))


def _digest(batches):
    import pyarrow as pa
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    now, turns, loss, counts, out = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], []
    for batch in batches:
        for r in batch.to_pylist():
            if now != (r["conv_id"],):
                if now:
                    out.append((*now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))
                now, turns, loss, counts = (r["conv_id"],), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for role, text in read_turns(r["text"])[r["repeated"]:]:
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            for span in r["loss_spans"]:
                text = unescape(r["text"][span["start"]:span["start"] + span["length"]])
                loss.update(text.encode())
                counts[1] += len(text)
            counts[2] += len(r["text"])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
            out = []
    if now:
        last = (*now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(last, types)], names=names)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows hold, read back from their texts: turns, learned text and size.

    The windows of a conversation are read as a stream in order, so its length
    is not bounded by memory.
    """
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        _digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                 "formatted_chars bigint")
