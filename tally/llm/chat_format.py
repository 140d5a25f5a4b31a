"""Conversations as marked-up text that reads back exactly.

A formatted turn is ``<|turn|>role<|text|>text<|end|>`` and a newline.  The
markers, and control strings that common chat models act on, must not occur
inside a role or text.  Each turn is rendered as it is and parsed again; when
the parser finds anything else than the source, the turn's control strings are
escaped, and so on until both are identical.

Escaping puts a backslash behind a control string's first character, and one
more when some are there already; the parser takes one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat models take for commands.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

_PLAIN = re.compile("|".join(map(re.escape, CONTROL)))
_ANY = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.S)


def escape(text: str) -> str:
    return _ANY.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _ANY.sub(lambda m: m[0][0] + (m[0][2:] if m[0][1] == "\\" else m[0][1:]), text)


class Malformed(ValueError):
    """The text isn't a sequence of formatted turns."""


def parse(formatted: str) -> list[tuple[str, str, int]]:
    """Turns of a formatted text: role, text, and the place where its escaped text begins."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or _PLAIN.search(found[1]) or _PLAIN.search(found[2]):
            raise Malformed(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2]), found.start(2)))
        at = found.end()
    return turns


def _reads_back(rendered: str, turns: list[tuple[str, str]]) -> bool:
    try:
        return [t[:2] for t in parse(rendered)] == turns
    except Malformed:
        return False


def render(turns: list[tuple[str, str]]) -> str:
    """Format turns (role, text) so that ``parse`` recovers them exactly."""
    parts = []
    for role, text in turns:
        part = f"{TURN}{role}{TEXT}{text}{END}\n"
        if not _reads_back(part, [(role, text)]):
            part = f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}\n"
        parts.append(part)
    formatted = "".join(parts)
    if not _reads_back(formatted, turns):
        raise Malformed("a formatted conversation doesn't read back")
    return formatted


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            texts, masks = [], []
            for turns in part.column("turns").to_pylist():
                formatted = render([(t["role"] or "", t["text"] or "") for t in turns])
                found = parse(formatted)
                texts.append(formatted)
                masks.append([{"start": s, "end": formatted.index(END, s)} for role, _, s in found if role == "assistant"])
            mask = pa.array(masks, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), pa.array(texts, pa.string()), mask], names=["conv_id", "formatted", "loss_mask"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation -> conv_id, formatted, loss_mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by ``turn``, null first, then role and text; repeated
    rows are repeated turns.  A null role or text is an empty one.  Rows without
    a conv_id form one conversation.  ``loss_mask`` lists where the assistant's
    texts lie in ``formatted``, in characters.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))))
    grouped = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(_format, f"conv_id {kind}, formatted string, loss_mask array<struct<start: bigint, end: bigint>>")


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for formatted, mask in zip(batch.column("formatted").to_pylist(), batch.column("loss_mask").to_pylist()):
            turns = parse(formatted)
            loss = "".join(unescape(formatted[m["start"] : m["end"]]) for m in mask)
            rows.append((len(turns), digest("".join(f"{role}\n{text}\n" for role, text, _ in turns)), len(loss), digest(loss), len(formatted)))
        columns = [pa.array([r[k] for r in rows], pa.string() if k in (1, 3) else pa.int64()) for k in range(5)]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=names)


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """What is read back from formatted conversations.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each with a
    newline, per turn), loss_chars and loss_sha256 (of the unescaped text under
    the loss mask) and formatted_chars.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(_summary, fields)
