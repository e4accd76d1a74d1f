"""Token sequences of one length from documents of any length: best-fit decreasing packing."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces per packing group. A group leaves about one sequence part-filled.
GROUP = 16_384


@lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, with the added tokens of the JSON vocabulary beside it."""
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(f"{os.path.splitext(ranks_path)[0]}.json", encoding="utf-8") as f:
        added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = (length - 1) % capacity + 1
    starts = [0, *range(first, length, capacity)]
    return [(s, first if not s else capacity) for s in starts]


def _small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that only the tokens of a few documents are in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def token_pieces(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every document, cut to ``capacity``: ``id``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids. Each document ends with ``end_id``; a
    NULL or empty text consists of it alone. Only documents longer than ``capacity`` are cut.
    Added tokens of the vocabulary that a text spells out become their single ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks_path)
        for batch in _small(batches):
            doc, piece, start, length, ids = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                found = np.array([*tokens.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                for i, (s, n) in enumerate(cut(len(found), capacity)):
                    doc.append(k)
                    piece.append(i)
                    start.append(s)
                    length.append(n)
                    ids.append(found[s : s + n].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids binary")


class OpenBins:
    """Open bins by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether a bin is open below a node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, name: int) -> None:
        self.bins[room].append(name)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (room, bin) of the fullest bin that ``length`` fits in."""
        node = length + self.leaves
        if not self.filled[node]:
            while node & 1 or not self.filled[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        name = self.bins[room].pop()
        while node and not (self.bins[room] if node >= self.leaves else self.filled[2 * node] or self.filled[2 * node + 1]):
            self.filled[node] = 0
            node >>= 1
        return room, name


def best_fit(pieces: DataFrame, capacity: int = 1024, group: int = GROUP) -> DataFrame:
    """Packs ``pieces`` into as few sequences of ``capacity`` tokens as best-fit decreasing can.

    Returns the rows of ``pieces`` (any table with a ``length`` from 1 to ``capacity``) with
    ``sequence_id`` and ``offset``, the place in the sequence, gapless from 0.

    Every group of about ``group`` pieces is packed by one task, which gets them longest
    first, sorted by Spark, and keeps in memory only the open bins. ``pieces`` should be a
    written table: it is counted first, and a repeated task must see the same rows.
    """
    groups = max(1, round(pieces.count() / group))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, new = OpenBins(capacity), TaskContext.get().partitionId() << 36
        for batch in batches:
            names, offsets = [], []
            for length in batch.column(at).to_pylist():
                room, name = bins.take(length) or (capacity, new)
                new += name == new
                names.append(name)
                offsets.append(capacity - room)
                if room > length:
                    bins.add(room - length, name)
            columns = [*batch.columns, pa.array(names, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    at = pieces.columns.index("length")
    rest = [F.col(f"`{c}`") for c in pieces.columns if c not in ("length", "ids")]
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    ordered = pieces.coalesce(groups).sortWithinPartitions(F.desc("length"), *rest)
    return ordered.mapInArrow(place, f"{shape}, sequence_id long, offset long")
