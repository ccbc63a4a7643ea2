"""Packing documents of any length into training sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.tokens import encoder

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"
#: Pieces that one task packs together.  Only its last sequences can stay half empty.
PIECES_PER_GROUP = 50_000


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every token of every document to a place in a sequence of ``length`` tokens.

    A document's ids are those of its whole text and ``end_id`` behind them; a null text
    counts as empty.  Documents longer than a sequence are first cut into full sequences
    and a rest; rests and short documents are packed by best-fit decreasing.

    Returns one row per piece: the id, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers,
    ``doc_tokens`` (the document's length), ``sequence_id`` and ``offset``, its place in
    the sequence.  Sequences hold no gaps.  Repeated rows are packed as often as they
    occur, a null id is kept, and other columns are ignored.
    """
    pieces = stored(_pieces(docs, tokenizer, end_id, length, id_col, text_col))
    groups = pieces.count() // PIECES_PER_GROUP + 1
    placed = (pieces.withColumn("pack", F.pmod(F.xxhash64("piece_id", "start", "ids_crc32"), F.lit(groups)))
              .groupBy("pack").applyInArrow(lambda group: _pack_group(group, length),
                                            f"piece_id {pieces.schema['piece_id'].dataType.simpleString()}, "
                                            f"{PIECES}, sequence_id long, offset long"))
    return placed.withColumnRenamed("piece_id", id_col)


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str, text_col: str) -> DataFrame:
    """Full sequences and rests of each document, with checksums of their ids."""
    path, end = os.path.abspath(tokenizer), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            rows, source = [], []
            for i, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for lo in range(0, len(ids), 4 * length):
                    piece = ids[lo:lo + 4 * length]
                    rows.append((lo // 4, len(piece) // 4, crc32(piece), len(ids) // 4))
                    source.append(i)
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *columns],
                                             ["piece_id", "start", "length", "ids_crc32", "doc_tokens"])

    chosen = docs.select(F.col(id_col).alias("piece_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(cut, f"piece_id {chosen.schema['piece_id'].dataType.simpleString()}, {PIECES}")


def _pack_group(group: pa.Table, length: int) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("piece_id", "ascending"), ("start", "ascending"),
                           ("ids_crc32", "ascending")])
    sequences, offsets = best_fit_decreasing(group["length"].to_pylist(), length)
    # The group's number in the upper bits keeps ids apart between groups.
    first = group["pack"][0].as_py() << 32
    return (group.drop_columns("pack").append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first))
            .append_column("offset", pa.array(offsets, pa.int64())))


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; ``lengths`` descend and none is over ``capacity``.

    Each piece goes to the open sequence with the least room that still holds it.  A
    segment tree over the possible amounts of room (0 to ``capacity``) counts the open
    sequences of each, so that one is found in as many steps as the tree has levels.
    """
    size = 1 << capacity.bit_length()
    open_below = [0] * (2 * size)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, opened = [], [], 0

    def count(room: int, change: int) -> None:
        node = size + room
        while node:
            open_below[node] += change
            node >>= 1

    def tightest(length: int) -> int:
        """The least room of at least ``length`` that an open sequence has, or -1."""
        node = size + length
        while not open_below[node]:
            while node & 1:  # a right child: all below its parent is too small or empty
                node >>= 1
                if node <= 1:
                    return -1
            node += 1
        while node < size:
            node = 2 * node if open_below[2 * node] else 2 * node + 1
        return node - size

    for length in lengths:
        room = tightest(length) if length < capacity else -1
        if room < 0:
            room, sequence = capacity, opened
            opened += 1
        else:
            sequence = with_room[room].pop()
            count(room, -1)
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            with_room[room - length].append(sequence)
            count(room - length, 1)
    return sequences, offsets
