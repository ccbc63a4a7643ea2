"""Token ids in Arrow files of equal-length sequences, for random access without copying."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.tokens import encoder

#: Sequences in one record batch of a file.
BATCH_ROWS = 256
MANIFEST = "file string, first_id long, n_docs long, n_tokens long"


def file_schema(length: int, wide: bool = False) -> pa.Schema:
    """Columns of a file: one row per sequence.

    ``ids`` holds ``length`` token ids and ``mask`` is true where they are tokens, not
    padding.  ``ends`` lists the documents that end in the sequence, each with the
    position behind its last token.
    """
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)),
                      ("mask", pa.list_(pa.bool_(), length)),
                      ("ends", pa.list_(pa.struct([("doc_id", pa.int64()), ("position", pa.int32())])))])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's token ids to Arrow files below ``folder``, in ascending order of id.

    Each document is its whole text's ids and ``end_id``; a null text counts as empty.
    Documents follow each other without gaps, cut into sequences of ``length`` ids; only
    a file's last sequence is padded.  Null ids come first and repeated ids are ordered by
    text.  ``folder`` must be a new path that all executors share.

    Returns the manifest, one row per file in order of id: ``file``, ``first_id``,
    ``n_docs`` and ``n_tokens``.  A task that is run again writes a new file, and only
    files in the manifest belong to the result.  An empty table gives an empty manifest.
    """
    path = os.path.abspath(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, name = encoder(path), f"{folder}/{uuid.uuid4().hex}.arrow"
        wide = words.tokenizer.get_vocab_size() > 1 << 16
        end = np.array([end_id], "<u4").tobytes()
        writer, first, docs_written = None, None, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    writer, first = SequenceWriter(name, length, wide), doc_id
                writer.add(doc_id, np.frombuffer(words.encode(text.as_py()) + end, "<u4"))
                docs_written += 1
        if writer:
            tokens = writer.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_id": first, "n_docs": docs_written,
                                               "n_tokens": tokens}], pa.schema([
                ("file", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    # One small row per file; computed once, because computing it writes the files.
    files = sorted(ordered.mapInArrow(write, MANIFEST).collect(),
                   key=lambda row: (row.first_id is not None, row.first_id or 0))
    return docs.sparkSession.createDataFrame(files, MANIFEST)


class SequenceWriter:
    """Appends documents to one file, holding no more than a record batch in memory."""

    def __init__(self, name: str, length: int, wide: bool):
        self.length, self.schema = length, file_schema(length, wide)
        self.type = np.uint32 if wide else np.uint16
        store, path = fs.FileSystem.from_uri(name) if "://" in name or name.startswith("file:") else (
            fs.LocalFileSystem(), name)
        store.create_dir(os.path.dirname(path), recursive=True)
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.n_waiting, self.ends, self.total = [], 0, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.type))
        self.n_waiting += len(ids)
        self.total += len(ids)
        self.ends.append((doc_id, self.n_waiting))
        if self.n_waiting >= BATCH_ROWS * self.length:
            self._flush(self.n_waiting // self.length)

    def close(self) -> int:
        """Write what is left, padded to whole sequences, and return the number of ids."""
        if self.n_waiting:
            self._flush(-(-self.n_waiting // self.length))
        self.file.close()
        self.sink.close()
        return self.total

    def _flush(self, rows: int) -> None:
        ids, size = np.concatenate(self.waiting), rows * self.length
        used = ids[:size]
        mask = np.arange(size) < len(used)
        # A document that ends at the edge of two sequences ends in the first.
        ends = [(doc, at) for doc, at in self.ends if at <= size]
        row_of = np.array([(at - 1) // self.length for _, at in ends], np.int64)
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row_of, np.arange(rows + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array([doc for doc, _ in ends], pa.int64()),
                                        pa.array([(at - 1) % self.length + 1 for _, at in ends], pa.int32())],
                                       ["doc_id", "position"]))
        batch = pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(np.pad(used, (0, size - len(used)))), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length), listed], schema=self.schema)
        for lo in range(0, rows, BATCH_ROWS):
            self.file.write_batch(batch.slice(lo, BATCH_ROWS))
        self.waiting, self.n_waiting = [ids[size:]], max(0, len(ids) - size)
        self.ends = [(doc, at - size) for doc, at in self.ends if at > size]


class SequenceFile:
    """A token file opened for random access; local files are mapped, not read."""

    def __init__(self, name: str):
        store, path = fs.FileSystem.from_uri(name) if "://" in name or name.startswith("file:") else (
            fs.LocalFileSystem(), name)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))

    def batches(self) -> Iterator[pa.RecordBatch]:
        return (self.file.get_batch(i) for i in range(self.file.num_record_batches))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence; the ids are a view of the file.

        All batches but the last of each flush are full, so the batch is looked up by size.
        """
        for batch in self.batches():
            if number < batch.num_rows:
                length = batch.schema.field("ids").type.list_size
                ids = batch.column(0).flatten().to_numpy(zero_copy_only=True)
                mask = batch.column(1)[number].values.to_numpy(zero_copy_only=False)
                return ids[number * length:(number + 1) * length], mask
            number -= batch.num_rows
        raise IndexError("no such sequence")


def read_documents(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back, one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    start, rows = 0, []
    for row in manifest.collect():  # one row per file
        rows.append((row.file, start))
        start += row.n_tokens
    files = spark.createDataFrame(rows, "file string, start long").repartition(max(1, len(rows)))
    return files.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for given in batches:
        for name, start in zip(*(column.to_pylist() for column in given.columns)):
            size = check = 0
            for batch in SequenceFile(name).batches():
                found, length = [], batch.schema.field("ids").type.list_size
                ids, at = batch.column(0).flatten().to_numpy(), 0
                used = batch.column(1).flatten().true_count
                for row, ends in enumerate(batch.column(2).to_pylist()):
                    for end in ends:
                        to = row * length + end["position"]
                        check = crc32(ids[at:to].astype("<u4"), check)
                        size += to - at
                        found.append((end["doc_id"], start, size, check))
                        start, size, check, at = start + size, 0, 0, to
                check, size = crc32(ids[at:used].astype("<u4"), check), size + used - at
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)
