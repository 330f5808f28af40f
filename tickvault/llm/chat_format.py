"""Conversations as training text, with the parts that the loss is taken on.

Each turn becomes a header, its text and a footer. Control strings inside texts are
escaped, so a text can never open or close a turn, and reading back gives exactly
what went in.

A batch of turns is assembled by columns: segment lengths give every segment's
offset, and headers, texts and footers are scattered from there into one buffer,
which is the data of the resulting text column.

Turns are dealt to tasks by ranges of (conversation, turn), so even a conversation
that holds a third of all turns is spread over many tasks. It then takes several
rows, whose texts in order are the whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Header and footer by role. Other roles are named in their header.
TEMPLATE = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
OTHER = ("[ROLE] ", " [SAYS] ", " [/ROLE]")
#: The control strings of these, and of similar templates, with any backslashes after the first character.
_CONTROL = r"([<\[])(\\*)(/?(?:s>|(?:INST|SYS|ROLE|SAYS)\]))"
_ESCAPED = re.compile(_CONTROL.replace(r"(\\*)", r"\\(\\*)"))
#: The role whose texts are learnt.
LEARNT = "assistant"
#: Bytes of a conversation that are kept together in one row, about.
PIECE = 1 << 24
#: Bytes scattered at a time.
_STEP = 1 << 20


def escaped(texts: pa.Array) -> pa.Array:
    """Texts with one more backslash inside each control string."""
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\\\2\3")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The data of a text column without nulls, and the offsets of its values."""
    _, offsets, data = column.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _scatter(target: np.ndarray, places: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy value i of a text column to ``places[i]`` of ``target``."""
    first = 0
    while first < len(places):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _STEP, "right")) - 1)
        lo, hi = offsets[first], offsets[last]
        if last == first + 1:  # perhaps longer than a step
            target[places[first]:places[first] + hi - lo] = data[lo:hi]
        else:
            moves = np.repeat(places[first:last] - offsets[first:last], np.diff(offsets[first:last + 1]))
            target[np.arange(lo, hi) + moves] = data[lo:hi]
        first = last


def assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Text columns of equal length, joined row by row into one buffer, and the
    offsets of all segments in it."""
    columns = [_bytes(s) for s in segments]
    sizes = np.stack([np.diff(offsets) for _, offsets in columns], 1)
    places = np.concatenate([[0], sizes.ravel().cumsum()])
    target = np.empty(places[-1], np.uint8)
    for i, (data, offsets) in enumerate(columns):
        _scatter(target, places[i:-1:len(columns)], data, offsets)
    return target, places


def _segments(turns: pa.Table) -> list[pa.Array]:
    """Headers, escaped texts and footers of turns (role, text)."""
    role, text = (pc.fill_null(turns.column(c).combine_chunks(), "") for c in ("role", "text"))
    role = role.dictionary_encode()
    opened, spoken, closed = OTHER
    ends = [TEMPLATE.get(name, (opened + safe + spoken, closed))
            for name, safe in zip(role.dictionary.to_pylist(), escaped(role.dictionary).to_pylist())]
    header, footer = (pa.array([e[i] for e in ends], pa.string()).take(role.indices) for i in (0, 1))
    return [header, escaped(text), footer]


def _runs(turns: pa.Table) -> np.ndarray:
    """Where runs of one conv_id start, and the number of turns."""
    ends = pc.run_end_encode(turns.column("conv_id").combine_chunks()).run_ends
    return np.concatenate([[0], ends.to_numpy()]).astype(np.int64)


def format_turns(turns: pa.Table) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Turns (conv_id, role, text) as one value for each run of one conv_id: the
    id, the text, and the spans of it that are learnt, counted in characters."""
    segments = _segments(turns)
    data, places = assemble(segments)
    sizes = np.stack([pc.utf8_length(s).to_numpy() for s in segments], 1)
    points = np.concatenate([[0], sizes.ravel().cumsum(dtype=np.int64)])
    runs = _runs(turns)
    text = pa.Array.from_buffers(pa.large_string(), len(runs) - 1,
                                 [None, pa.py_buffer(places[3 * runs].astype(np.int64)), pa.py_buffer(data)])
    learnt = np.flatnonzero(pc.fill_null(pc.equal(turns.column("role"), LEARNT), False).to_numpy())
    before = points[3 * runs[np.searchsorted(runs, learnt, "right") - 1]]
    spans = pa.StructArray.from_arrays([pa.array(points[3 * learnt + i] - before) for i in (1, 2)], ["start", "stop"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learnt, runs), pa.int32()), spans)
    return turns.column("conv_id").combine_chunks().take(pa.array(runs[:-1])), text.cast(pa.string()), loss


def _bounded(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The batches, cut wherever their texts pass a multiple of ``most`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(sizes.cumsum(dtype=np.int64) // most)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            if lo < hi:
                yield pa.Table.from_batches([batch]).slice(lo, hi - lo)


def format_conversations(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """``turns`` (conv_id, turn, role, text, ...) as conv_id, piece, text, loss and
    whole.

    A conversation takes one row (then whole is true), or several, whose texts in
    the order of ``piece`` are the conversation. ``loss`` lists the spans of the text,
    in characters, that are learnt: the texts of the assistant. Null texts and roles
    count as empty. Turns without a number come first, and those that share one
    follow each other in the order of a hash; repeated rows are all kept."""
    order = ["conv_id", "turn", "tie"]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", F.xxhash64("role", "text").alias("tie"), "role", "text")

    def join(batches):
        made, torn, rest = TaskContext.get().partitionId() << 32, True, None

        def rows(part, ends):
            """``torn``: the first run began earlier. ``ends``: the last one is complete."""
            nonlocal made, torn
            ids, text, loss = format_turns(part)
            whole = np.ones(len(ids), bool)
            whole[0] &= not torn
            whole[-1] &= ends
            places = np.arange(made, made + len(ids))
            torn, made = not ends, made + len(ids)
            return pa.RecordBatch.from_arrays([ids, pa.array(places), text, loss, pa.array(whole)],
                                              ["conv_id", "piece", "text", "loss", "whole"])

        for part in _bounded(batches, piece):
            part = pa.concat_tables([rest, part]) if rest else part
            last = int(_runs(part)[-2])  # this conversation may go on in the next batch
            if last:
                yield rows(part.slice(0, last), True)
            rest = part.slice(last)
            if rest.nbytes > piece:
                yield rows(rest, False)
                rest = None
        if rest:
            yield rows(rest, False)

    return (turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")
            .mapInArrow(join, "conv_id long, piece long, text string, loss array<struct<start: long, stop: long>>, whole boolean"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation or piece of one."""
    at = 0
    while at < len(text):
        for role, (header, footer) in TEMPLATE.items():
            if text.startswith(header, at):
                at += len(header)
                break
        else:
            opened, spoken, footer = OTHER
            end = text.index(spoken, at)
            role, at = unescaped(text[at + len(opened):end]), end + len(spoken)
        end = text.index(footer, at)
        yield role, unescaped(text[at:end])
        at = end + len(footer)


class _Digest:
    """Running totals of a conversation that is read back piece by piece."""

    def __init__(self):
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, loss: list[dict]) -> _Digest:
        for role, said in read_turns(text):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for span in loss:
            said = unescaped(text[span["start"]:span["stop"]])
            self.learnt.update(said.encode())
            self.loss_chars += len(said)
        self.chars += len(text)
        return self

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars


_DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation of ``format_conversations`` says, read back from its
    text: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    every turn), loss_chars and loss_sha256 (of the texts that are learnt), and
    formatted_chars.

    Only conversations in several rows travel with their text. The digest of one is
    a sequential computation, so one task reads its pieces, one after the other."""
    names = [f.split()[0] for f in _DIGEST.split(", ")]

    def batch_of(rows, texts):
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()),
             *(pa.array(c, pa.string() if "sha" in n else pa.int64()) for n, c in zip(names, columns[1:])), *texts],
            ["conv_id", *names, "piece", "text", "loss"][:1 + len(names) + len(texts)])

    def read(batches):
        for batch in batches:
            if batch.num_rows:
                ids, _, texts, losses, whole = (batch.column(i) for i in range(5))
                rows = [(i.as_py(), *(_Digest().add(t.as_py(), l.as_py()).row() if w.as_py() else [None] * len(names)))
                        for i, t, l, w in zip(ids, texts, losses, whole)]
                torn = [pc.if_else(whole, pa.scalar(None, batch.column(i).type), batch.column(i)) for i in (1, 2, 3)]
                yield batch_of(rows, torn)

    def finish(batches):
        held = last = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held and (row["text"] is None or row["conv_id"] != last):
                    done.append((last, *held.row()))
                    held = None
                if row["text"] is None:
                    done.append((row["conv_id"], *(row[n] for n in names)))
                else:
                    held, last = (held or _Digest()).add(row["text"], row["loss"]), row["conv_id"]
            if done:
                yield batch_of(done, [])
        if held:
            yield batch_of([(last, *held.row())], [])

    loss = "array<struct<start: long, stop: long>>"
    return (formatted.select("conv_id", "piece", "text", "loss", "whole")
            .mapInArrow(read, f"conv_id long, {_DIGEST}, piece long, text string, loss {loss}")
            .repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(finish, f"conv_id long, {_DIGEST}"))
