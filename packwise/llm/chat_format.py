"""Rendering of conversations for training, checked by reading them back.

Each turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  A text may itself hold such control strings.
So every rendered conversation is parsed again, and the turns found are
compared with the source: where they differ, the control strings of the turns
that differ are escaped, and the conversation is rendered again until both are
identical.  Escaping puts a backslash before the bar of a control string, and
one more where there are backslashes already, so it can be undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|(?=im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*)\|(?=im_(?:start|end)\|>)")
_TURN = re.compile(
    re.escape(START) + r"((?:(?!<\|im_(?:start|end)\|>)[^\n])*)\n((?:[^<]|<(?!\|im_(?:start|end)\|>))*+)" + re.escape(END) + "\n"
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str, int]] | None:
    """(role, text, where the escaped text begins) of each turn, or None if
    the text as a whole is not a sequence of turns."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found:
            return None
        turns.append((unescape_role(found[1]), unescape(found[2]), found.start(2)))
        at = found.end()
    return turns


def escape_role(role: str) -> str:
    """Roles stand on one line, so their line feeds are escaped too."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[tuple[str, str]]) -> str:
    """The conversation as one text that parses back to exactly ``turns``."""
    written = [(escape_role(role), text) for role, text in turns]

    def joined() -> str:
        return "".join(f"{START}{role}\n{text}{END}\n" for role, text in written)

    rendered = joined()
    if [t[:2] for t in parse(rendered) or []] == turns:
        return rendered
    # A turn that does not survive on its own is the one in conflict.
    for i, (turn, (role, text)) in enumerate(zip(turns, written, strict=True)):
        alone = parse(f"{START}{role}\n{text}{END}\n")
        if not alone or [t[:2] for t in alone] != [turn]:
            written[i] = (role, escape(text))
    rendered = joined()
    if [t[:2] for t in parse(rendered) or []] != turns:
        raise ValueError("a conversation does not survive its own template")
    return rendered


def format_conversations(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, rendered, loss_spans.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn
    (nulls first), ties by role and text; repeated rows are repeated turns.  A
    null role or text is empty.  loss_spans lists (start, end) of the texts of
    ``target_role`` within ``rendered``, in characters.
    """
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for held in batch.column("turns"):
                rendered = render([(t["role"], t["text"]) for t in held.as_py()])
                found = parse(rendered)
                ends = [rendered.index(END, at) for _, _, at in found]
                texts.append(rendered)
                spans.append(
                    [{"start": t[2], "end": e} for t, e in zip(found, ends, strict=True) if t[0] == target_role]
                )
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, kind)],
                ["conv_id", "rendered", "loss_spans"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(
        run, f"conv_id {kind}, rendered string, loss_spans array<struct<start: long, end: long>>"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What the rendered texts hold: conv_id, turns (role, text), loss_text
    (the unescaped text under the loss spans, nothing between) and rendered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, losses = [], []
            for rendered, spans in zip(
                batch.column("rendered").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True
            ):
                turns.append([{"role": r, "text": t} for r, t, _ in parse(rendered)])
                losses.append("".join(unescape(rendered[s["start"] : s["end"]]) for s in spans))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, kind), pa.array(losses, pa.string()), batch.column("rendered")],
                ["conv_id", "turns", "loss_text", "rendered"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run, f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, rendered string"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the loss text, to compare exports by."""
    return read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("rendered").cast("long").alias("formatted_chars"),
    )
