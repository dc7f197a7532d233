"""Chat conversations as training text, with the spans that a model learns from.

The template that turns messages into text is a black box. Rendering the first
turn, the first two turns and so on, and comparing each output with the one
before, shows where every turn stands; a template that changes what it wrote
before is detected, as its spans would be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


class RewritesHistory(ValueError):
    """The template changed the text of earlier turns when a turn was added."""


def escape(text: str) -> str:
    """Text in which no control string can occur: ``<|`` gets a backslash, ``<\\|`` one more, and so on."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def marked_turns(messages: list[dict[str, str]]) -> str:
    """The default template: each turn between control strings, its role on the first line."""
    return "".join(f"{START}{escape_role(m['role'])}\n{escape(m['text'])}{END}\n" for m in messages)


def turn_spans(messages: list[dict[str, str]], template: Callable[[list[dict[str, str]]], str]) -> tuple[str, list[tuple[int, int]]]:
    """The whole rendering and where each turn stands in it, found by rendering one more turn at a time."""
    spans, before = [], template([])
    for k in range(1, len(messages) + 1):
        now = template(messages[:k])
        if not now.startswith(before):
            raise RewritesHistory(f"turn {k} changes the text of the turns before it")
        spans.append((len(before), len(now)))
        before = now
    return before, spans


#: Stands for a turn's text when looking for its place; a private character that templates leave alone.
PROBE = "\ue000"


def rendered(messages: list[dict[str, str]], template: Callable[[list[dict[str, str]]], str]) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]]]:
    """The whole rendering, where each turn stands in it, and where the text of each turn stands."""
    whole, turns = turn_spans(messages, template)
    texts = []
    for k, (start, end) in enumerate(turns):
        probe = template([*messages[:k], {**messages[k], "text": PROBE}])
        head = probe.index(PROBE, start)
        texts.append((head, end - (len(probe) - head - len(PROBE))))
    return whole, turns, texts


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts back from the default template's output."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


SPANS = "array<struct<start: int, end: int>>"


def format_conversations(conversations: DataFrame, template: Callable[[list[dict[str, str]]], str] = marked_turns,
                         learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One text per conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Columns: ``conv_id``; ``formatted``; ``turn_spans`` and ``loss_spans``, in
    characters of the text. Loss spans cover the texts of the roles to learn
    from, one span per turn, without anything the template adds. Turns stand in
    order of ``turn``, equal ones by role and text, and repeated rows are
    repeated turns. A null role or text is empty; rows without ``conv_id`` form
    one conversation. Raises RewritesHistory if the template changes earlier turns.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for rows in frame["turns"]:
                messages = [{"role": r["role"], "text": r["text"]} for r in rows]
                whole, spans, texts = rendered(messages, template)
                found.append((whole, [{"start": a, "end": b} for a, b in spans],
                              [{"start": a, "end": b} for (a, b), m in zip(texts, messages) if m["role"] in learn_from]))
            out = pd.DataFrame(found, columns=["formatted", "turn_spans", "loss_spans"])
            out.insert(0, "conv_id", frame["conv_id"].to_numpy())
            yield out

    return turns.mapInPandas(run, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, formatted string, turn_spans {SPANS}, loss_spans {SPANS}")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read the default template's output back: add ``turns`` (role and text) and ``loss_text``, all text under the loss mask."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(
                turns=[[{"role": r, "text": t} for r, t in read_turns(whole)] for whole in frame["formatted"]],
                loss_text=["".join(unescape(whole[s["start"]:s["end"]]) for s in spans)
                           for whole, spans in zip(frame["formatted"], frame["loss_spans"])])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in formatted.schema.fields)
    return formatted.mapInPandas(run, f"{fields}, turns array<struct<role: string, text: string>>, loss_text string")


def round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and digest what was read."""
    read = read_conversations(format_conversations(conversations))
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
