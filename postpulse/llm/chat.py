"""Conversations as training text: windows of whole turns within a token budget, with a loss mask."""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.packing import byte_encoder

#: Tokens of a window, and earlier turns that a window repeats for context.
BUDGET, HISTORY = 1024, 2
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` without any string that marks turns; ``unescaped`` gives it back.

    A backslash goes before each backslash, before a # that follows a #, and into ``</turn>``.
    """
    return re.sub(r"(?<=#)#", r"\\#", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked(role: str, text: str) -> tuple[str, str]:
    """What stands before a turn's text, and the text with its end."""
    return f"### {escaped(role).replace(':', chr(92) + ':')}: ", f"{escaped(text)}</turn>\n"


def frames(rows: Iterable[tuple], columns: list[str], size: int = 500) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=columns)


def windows_of(turns: Iterable[tuple[str, str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """(text, loss spans, repeated turns) of each window of one conversation.

    ``turns``: role, head, body, tokens, in order. The prefix sum of turn tokens
    tells how much a window holds: it ends before the turn that would exceed the
    budget. The next one repeats the opening system turn and the last ``history``
    turns as far as the coming turn leaves room for them. A turn is never cut:
    one longer than the budget stands in a window by itself, behind the system turn.
    Memory holds one window, however long the conversation.
    """
    system: list[tuple] = []
    recent: deque = deque(maxlen=history)
    window: list[tuple] = []
    repeated, prefix, start = 0, 0, 0

    def finished() -> tuple:
        text, spans = [], []
        at = 0
        for i, (role, head, body, _) in enumerate(window):
            if i >= repeated and role == "assistant":
                spans.append({"start": at + len(head), "end": at + len(head) + len(body) - len("</turn>\n")})
            text += [head, body]
            at += len(head) + len(body)
        return "".join(text), spans, repeated

    for number, turn in enumerate(turns):
        if window and prefix - start + turn[3] > budget:
            yield finished()
            room = budget - turn[3] - sum(t[3] for t in system)
            context: list[tuple] = []
            for earlier in reversed(recent):
                room -= earlier[3]
                if room < 0:
                    break
                context.insert(0, earlier)
            window = [*system, *context]
            repeated, start = len(window), prefix - sum(t[3] for t in window)
        window.append(turn)
        prefix += turn[3]
        if number == 0 and turn[0] == "system":
            system = [turn]
        else:
            recent.append(turn)
    if window:
        yield finished()


def chat_windows(conversations: DataFrame, tokenizer_file: str | None = None, budget: int = BUDGET,
                 history: int = HISTORY) -> DataFrame:
    """conv_id, window, text, loss (spans of characters), repeated (turns shown before).

    Rows need conv_id, turn, role and text; null text and role count as empty, and
    rows that share a turn number are ordered by role and text. Assistant texts
    are under the loss where they first appear, never where they are repeated.
    Windows of a conversation follow each other within a partition.
    The vocabulary defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def form(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(path)

        def turns() -> Iterator[tuple]:
            for batch in batches:
                for conversation, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                    head, body = marked(role, text)
                    yield conversation, (role, head, body, len(encoder.encode(head + body)) // 4)

        formed = ((conversation, number, *window) for conversation, rows in groupby(turns(), key=lambda t: t[0])
                  for number, window in enumerate(windows_of((t for _, t in rows), budget, history)))
        yield from frames(formed, ["conv_id", "window", "text", "loss", "repeated"])

    kind = conversations.schema["conv_id"].dataType
    return (conversations.select(F.col("conv_id").cast("string").alias("conv_id"), "turn",
                                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(form, "conv_id string, window int, text string, loss array<struct<start:int,end:int>>, repeated int")
            .withColumn("conv_id", F.col("conv_id").cast(kind)))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the conversations that ``chat_windows`` formatted, read from its text and loss spans alone.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (all text under the loss), formatted_chars.
    """
    def digests(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for conversation, own in groupby(rows, key=lambda r: r.conv_id):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = 0
            for row in own:
                for role, text in TURN.findall(row.text)[row.repeated:]:
                    turns.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                    n_turns += 1
                for span in row.loss:
                    learned = unescaped(row.text[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                formatted += len(row.text)
            yield conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from frames(digests(batches), ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = windows.schema["conv_id"].dataType
    return windows.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long").withColumn("conv_id", F.col("conv_id").cast(kind))
