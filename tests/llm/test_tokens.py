"""Token ids, files and packing against encoding whole texts."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import packing, token_files
from ledgerlake.llm.tokens import WordEncoder
from tests.llm.data import DOCS, ODD, documents, prose


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request):
    return WordEncoder(path(request.param), max_words=500), Tokenizer.from_file(path(request.param))


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet="ab Zé'’ \n\t.,19µ²İß×|<>endoftext漢́ ", max_size=30))
def test_words_encode_like_whole_texts(pair, text):
    words, whole = pair
    assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def expected(name, rows, end):
    whole = Tokenizer.from_file(path(name))
    return [(doc_id, np.array(whole.encode(text or "", add_special_tokens=False).ids + [end], "<u4")) for doc_id, text in rows]


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    rows = [*ODD, *((i, prose(i, 50)) for i in range(40, 20, -1))]
    manifest = token_files.write_token_files(documents(spark, rows), f"{tmp_path}/tokens", path("byte_bpe_50k.json"), 0, length=64)
    got = sorted((tuple(row) for row in token_files.read_documents(spark, manifest).collect()), key=lambda row: row[1])
    start, wanted = 0, []
    for doc_id, ids in expected("byte_bpe_50k.json", sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), 0):
        wanted.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert got == wanted
    first = token_files.SequenceFile(manifest.first().file)
    ids, mask = first.sequence(0)
    assert len(ids) == len(mask) == 64 and not ids.flags.owndata
    empty = token_files.write_token_files(spark.createDataFrame([], DOCS), f"{tmp_path}/none", path("byte_bpe_50k.json"), 0)
    assert token_files.read_documents(spark, empty).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = [*ODD, *((i, prose(i, 7 * i)) for i in range(10, 60))]
    pieces = packing.pack_documents(documents(spark, rows), path("word_bpe_49k.json"), 1, length=256).collect()
    wanted = sorted((str(doc_id), lo, crc32(ids[lo:lo + 256].tobytes()), len(ids))
                    for doc_id, ids in expected("word_bpe_49k.json", rows, 1) for lo in range(0, len(ids), 256))
    assert sorted((str(p.doc_id), p.start, p.ids_crc32, p.doc_tokens) for p in pieces) == wanted
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(places)] and ends[-1] <= 256
    assert sum(p.length for p in pieces) > 0.97 * 256 * (len(sequences) - 1)
    assert packing.pack_documents(spark.createDataFrame([], DOCS), path("word_bpe_49k.json"), 1).count() == 0


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_takes_the_tightest_open_sequence(lengths):
    lengths = sorted(lengths, reverse=True)
    sequences, offsets = packing.best_fit_decreasing(lengths, 20)
    room = {}
    for length, sequence, offset in zip(lengths, sequences, offsets):
        fitting = [left for left in room.values() if left >= length]
        left = room.get(sequence, 20)
        assert offset == 20 - left and left == (min(fitting) if fitting else 20)
        room[sequence] = left - length
