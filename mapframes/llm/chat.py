"""Write conversations in a chat template for training, and read them back.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. A template mark inside a role or text gets a backslash before its
bar, one more than it has, so the original can always be restored. All turns of
a batch are written by column: their lengths give every piece's place in one
buffer, and all pieces are copied there at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import mapframes
from mapframes.llm.words import slices, text_bytes

_START, _MIDDLE, _END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)
FORMATTED = "conv_id long, turn long, formatted string, loss_start long, loss_end long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _escaped(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), F.lit(r"<(\\*)\|"), F.lit(r"<\\$1|"))


def _restored(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        n = batch.num_rows
        pieces = [_START, batch.column("role"), _MIDDLE, batch.column("text"), _END]
        sources = [(np.frombuffer(p, dtype=np.uint8), None) if isinstance(p, bytes) else text_bytes(p) for p in pieces]
        lengths = np.stack([np.full(n, len(data)) if at is None else np.diff(at) for data, at in sources], axis=1)
        ends = np.cumsum(lengths.ravel())
        starts = (ends - lengths.ravel()).reshape(n, -1)
        out = np.empty(ends[-1], dtype=np.uint8)
        for k, (data, at) in enumerate(sources):
            if at is None:
                out[starts[:, k, None] + np.arange(len(data))] = data
            else:
                out[np.arange(len(data)) + np.repeat(starts[:, k] - at[:-1], lengths[:, k])] = data
        offsets = np.append(starts[:, 0], ends[-1]).astype(np.int64)
        text = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(out))
        begin = batch.column("loss_start")
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), text.cast(pa.string()), begin, batch.column("loss_end")],
            names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted piece for every turn; a conversation is its pieces in order of ``turn``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles
    and texts are empty, other columns are ignored. ``loss_start`` and
    ``loss_end`` are the code points of the piece that training learns from: the
    text of turns of the ``trained_role``, else null. Repeated rows are repeated.
    An empty table gives an empty result.
    """
    mapframes.ship(conversations.sparkSession)
    # A role stands on one line, so its own line breaks are spelled out.
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    learnt = F.coalesce(F.col("role") == trained_role, F.lit(False))
    begin = F.lit(len(_START) + len(trained_role) + 1).cast("long")
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), _escaped(role).alias("role"), _escaped(F.col("text")).alias("text"),
        F.when(learnt, begin).alias("loss_start"), F.when(learnt, begin + F.length(_escaped(F.col("text")))).alias("loss_end"))
    return rows.mapInArrow(_assemble, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were."""
    role, text = _TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _restored(role))
    return role, _restored(text)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations that come in order; one that spans batches goes on."""
    open_id, state = None, None

    def closed() -> tuple:
        return (open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

    for batch in batches:
        done = []
        for conv_id, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if state is None or conv_id != open_id:
                if state is not None:
                    done.append(closed())
                open_id, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(formatted)
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[4] += len(formatted)
            if start is not None:
                learnt = _restored(formatted[start:end])
                state[2] += len(learnt)
                state[3].update(learnt.encode())
        yield batch_of(done)
    if state is not None:
        yield batch_of([closed()])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: number of turns and digests of all turns and of what training learns from.

    One row per ``conv_id``; turns go by ``turn``, null first, then by their text.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_digest, DIGESTS)
