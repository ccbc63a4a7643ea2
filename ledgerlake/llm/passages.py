"""Passages that repeat within or across documents, exactly or nearly."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import stored, stored_table

# A paragraph ends with its line, and a long one at its sentences, so that a passage is cut
# alike wherever it was pasted.
PARAGRAPH = re.compile(r"[^\n]*?(?:[.!?](?=\s)|\n|\Z)")
SHINGLE = 5
SIMILARITY = 0.8
#: Paragraphs that share both minima of any of these bands are compared.  At the least
#: similarity a pair is found with 1 - (1 - 0.8 ** 2) ** 4 = 0.983.
BANDS, ROWS = 4, 2
#: One bit of each of 128 minima is a sketch of a paragraph, held in two integers.  Of two
#: paragraphs at the least similarity, 12.8 bits differ on average, and over 23 with a chance
#: of 0.002; at a similarity of 0.5, under 24 differ with a chance of 0.04.
SKETCH_BITS, MAX_DIFFERENT = 128, 23
#: Paragraph digests (8 bytes each) that may be sent to every executor.
MAX_BROADCAST = 4_000_000

_RANDOM = np.random.default_rng(5)
MULTIPLIERS = _RANDOM.integers(1, 1 << 62, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# White space as str.split() sees it, and small letters, by code point.
BLANK = np.array([chr(point).isspace() for point in range(0x3002)])
SMALL = np.array([ord(small) if len(small := chr(point).lower()) == 1 else point for point in range(0x10000)], np.uint64)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 10) -> DataFrame:
    """Every place of every paragraph or piece that occurs more than once.

    Paragraphs are lines of ``min_words`` words or more, cut at the ends of sentences.  Two are
    the same passage if their sets of five-word runs have a Jaccard similarity of 0.8 or more,
    ignoring case and white space; passages are also the same through others in between.

    Pieces find what paragraphs miss: passages of short sentences or lines, and those inside a
    longer sentence.  They divide the whole text, whatever its sentences, into ``min_words``
    words or more.  Where they begin depends only on the words nearby, so that a copied passage
    is cut alike but for its edges.  Equal pieces are listed if removing paragraphs leaves more
    than one of them, and may overlap paragraphs; the one that stays is then whole.

    Returns ``row_key`` (a hash of the row's id and text), the id, ``start`` and ``end`` (code
    points in the text), ``passage_id``, ``places`` (how often the passage occurs), ``first_id``
    (the id of the document that keeps it) and ``removed``: false only at the first place, by
    id and position.  Repeated rows share their places and are all first or all removed.
    Null and empty texts have no paragraphs; null ids come first; other columns are ignored.
    """
    chosen = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(id_col).alias("id"),
                         F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    units = stored_table(chosen.mapInArrow(
        lambda batches: _paragraphs(batches, min_words),
        f"row_key long, id {kind}, start int, end int, digest long, bands array<long>, sketch long, sketch_2 long"), "paragraphs")
    # Few paragraphs are compared, so their runs of words are made again rather than all stored.
    runs = chosen.select("text").mapInArrow(lambda batches: _shingles(batches, min_words), "digest long, shingles array<int>")
    groups = connected_components(_similar(runs, units))
    distinct = units.groupBy("digest").agg(F.count("*").alias("places"), F.min(F.struct("id", "start", "row_key")).alias("first"))
    # Most paragraphs occur once and are like no other, so they are left out before any more shuffles.
    classes = stored(distinct.join(groups, distinct["digest"] == groups["node"], "left")
                     .where("places > 1 or component is not null")
                     .select("digest", "places", "first", F.coalesce("component", "digest").alias("passage_id")))
    repeated = (classes.groupBy("passage_id").agg(F.sum("places").alias("places"), F.min("first").alias("first"))
                .where("places > 1"))
    repeated = classes.select("digest", "passage_id").join(repeated, "passage_id")
    first = (F.col("row_key") == F.col("first.row_key")) & (F.col("start") == F.col("first.start"))
    places = stored_table(units.select("row_key", "id", "start", "end", "digest").join(repeated, "digest")
                          .select("row_key", "id", "start", "end", "passage_id", "places",
                                  F.col("first.id").alias("first_id"), (~first).alias("removed")), "paragraph_places")
    pieces = stored_table(chosen.mapInArrow(lambda batches: _pieces(batches, min_words),
                                            f"row_key long, id {kind}, start int, end int, digest long"), "pieces")
    return places.union(_repeated_pieces(pieces, places)).withColumnRenamed("id", id_col)


def _removed_places(places: DataFrame) -> DataFrame:
    """Each row's removed places in order."""
    return (places.where("removed").select("row_key", F.struct("start", "end").alias("cut")).distinct()
            .groupBy("row_key").agg(F.sort_array(F.collect_list("cut")).alias("cuts")))


def _repeated_pieces(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """Places of equal pieces of which more than one is left once the removed ``places`` are cut."""

    @F.pandas_udf("array<int>")
    def lost(pieces: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_lost(own, gone) for own, gone in zip(pieces, cuts)], dtype=object)

    several = pieces.groupBy("digest").count().where("count > 1").select("digest")
    rows = (pieces.join(several, "digest").distinct().groupBy("row_key", "id")
            .agg(F.collect_list(F.struct("start", "end", "digest")).alias("pieces"))
            .join(_removed_places(places), "row_key", "left"))
    spans = F.transform("pieces", lambda piece: F.array(piece["start"], piece["end"]))
    ends = F.transform("cuts", lambda cut: F.array(cut["start"], cut["end"]))
    found = stored(rows.withColumn("lost", lost(spans, ends))
                   .select("row_key", "id", F.explode(F.arrays_zip("pieces", "lost")).alias("piece"))
                   .select("row_key", "id", "piece.pieces.*", "piece.lost"))
    # What stays must be whole, or parts of a passage could be removed everywhere.
    groups = (found.groupBy("digest").agg(
        F.count("*").alias("places"), F.count_if(F.col("lost") < F.lit(2)).alias("left"),
        F.min(F.when(F.col("lost") == 0, F.struct("id", "start", "row_key"))).alias("first"))
        .where("left > 1 and first is not null"))
    first = (F.col("row_key") == F.col("first.row_key")) & (F.col("start") == F.col("first.start"))
    return found.join(groups, "digest").select("row_key", "id", "start", "end", F.col("digest").alias("passage_id"), "places",
                                               F.col("first.id").alias("first_id"), (~first).alias("removed"))


def _lost(pieces, cuts) -> list[int]:
    """For each piece 0 if no cut touches it, 2 if cuts cover it, else 1; cuts are in order and do not overlap."""
    if cuts is None or not len(cuts):
        return [0] * len(pieces)
    starts, ends = np.array([list(cut) for cut in cuts], np.int64).T
    before = np.r_[0, np.cumsum(ends - starts)]
    spans = np.array([list(piece) for piece in pieces], np.int64)
    at = np.searchsorted(starts, spans, "right") - 1
    covered = np.where(at < 0, 0, before[at] + np.minimum(spans - starts[at], (ends - starts)[at]))
    shared = covered[:, 1] - covered[:, 0]
    return np.where(shared == 0, 0, np.where(shared == spans[:, 1] - spans[:, 0], 2, 1)).tolist()


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the removed places of ``repeated_passages``; all rows and columns are kept."""
    cuts = _removed_places(passages)
    row, cut = "__row_key", "__cuts"

    @F.pandas_udf("string")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_cut(text, places) for text, places in zip(texts, cuts)], dtype=object)

    joined = (docs.withColumn(row, F.xxhash64(F.col(id_col), F.col(text_col)))
              .join(cuts.select(F.col("row_key").alias(row), F.col("cuts").alias(cut)), row, "left"))
    return joined.withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col))
                             .otherwise(without(F.col(text_col), F.col(cut)))).select(*[F.col(f"`{c}`") for c in docs.columns])


def _cut(text: str | None, cuts) -> str | None:
    if text is None or cuts is None:
        return text
    kept, at = [], 0
    for cut in cuts:
        between = text[at:cut["start"]]
        if not at or not between.isspace():  # white space between two cuts goes with them
            kept.append(between)
        at = max(at, cut["end"])
    return "".join([*kept, text[at:]])


def _similar(runs: DataFrame, units: DataFrame) -> DataFrame:
    """Links between different paragraphs whose exact similarity, by their ``runs`` of words, is high enough.

    They connect the same paragraphs as all such pairs would.  Paragraphs that share a band are first compared
    with one of them only.  What that connects needs no other link, so each is then compared
    with those of its bands that are not connected to it yet.
    """
    met = stored(_in_shared_bands(units))
    needed = stored(met.select("digest").distinct())
    if needed.count() <= MAX_BROADCAST:
        needed = F.broadcast(needed)
    sketches = units.select("digest", "sketch", "sketch_2").join(needed, "digest").dropDuplicates(["digest"])
    sets = stored(runs.join(needed, "digest").groupBy("digest").agg(F.array_distinct(F.first("shingles")).alias("shingles"))
                  .join(sketches, "digest"))

    pairs = met.where("digest != first").select(F.col("first").alias("a"), F.col("digest").alias("b")).distinct()
    to_first = stored(pairs.join(sets.alias("l"), F.col("a") == F.col("l.digest"))
                      .join(sets.alias("r"), (F.col("b") == F.col("r.digest")) & _alike("l.", "r.")
                            & _same_passage("l.shingles", "r.shingles")).select("a", "b"))
    groups = connected_components(to_first)
    grouped = stored(met.drop("first").join(groups, met["digest"] == groups["node"], "left")
                     .withColumn("part", F.coalesce("component", "digest")).drop("node", "component"))
    return to_first.union(_links_between_parts(grouped, sets))


def _in_shared_bands(units: DataFrame) -> DataFrame:
    """``digest`` and ``band`` of paragraphs that share a band with a different one, and the ``first`` digest there.

    Few do, but all bands must be shuffled to find them.  So that is done once, with
    nothing but the digests, for both the count and the join.
    """
    keys = (units.select("digest", "bands").distinct().select("digest", F.explode("bands").alias("band"))
            .repartition("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n"), F.min("digest").alias("first")).where("n > 1")
    return keys.join(shared.drop("n"), "band")


def _links_between_parts(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between paragraphs that share a band but are not in the same ``part``.

    Many variants of a text can be nearly similar enough, each to each.  So the join itself
    compares their words, and no pair leaves it that is not a link.
    """
    divided = grouped.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    rows = grouped.join(divided.select("band"), "band").join(sets, "digest")
    left, right = rows.alias("l"), rows.alias("r")
    links = left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.digest") < F.col("r.digest"))
                      & (F.col("l.part") != F.col("r.part")) & _alike("l.", "r.") & _same_passage("l.shingles", "r.shingles"))
    return links.select(F.col("l.digest").alias("a"), F.col("r.digest").alias("b"))


def _alike(a: str, b: str) -> Column:
    """Whether two sketches, in columns that begin with ``a`` and ``b``, differ in few bits."""
    differing = [F.bit_count(F.col(f"{a}{name}").bitwiseXOR(F.col(f"{b}{name}"))) for name in ("sketch", "sketch_2")]
    return differing[0] + differing[1] <= MAX_DIFFERENT


def _same_passage(left: str, right: str) -> Column:
    """Whether two sets of word runs are similar enough; sets of very different sizes are not compared."""
    shared, sizes = F.size(F.array_intersect(left, right)), (F.size(left), F.size(right))
    return ((F.least(*sizes) >= SIMILARITY * F.greatest(*sizes))
            & (shared >= SIMILARITY * (sizes[0] + sizes[1] - shared)))


def _units(texts: list[str | None], min_words: int) -> tuple[list[tuple[int, int, int]], list[bytes], np.ndarray]:
    """Paragraphs of all texts: text number, start and end; their words; and digests of these."""
    places, units = [], []
    for row, text in enumerate(texts):
        for found in PARAGRAPH.finditer(text or ""):
            words = found[0].lower().split()
            if len(words) >= max(min_words, SHINGLE):
                places.append((row, *found.span()))
                units.append(" ".join(words).encode("utf-8", "surrogatepass"))
    return places, units, np.array([xxhash.xxh64_intdigest(unit) for unit in units], np.uint64).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for lo in range(0, whole.num_rows, 500):
            yield whole.slice(lo, 500)


def _paragraphs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        places, units, digests = _units(batch.column(2).to_pylist(), min_words)
        if units:
            rows, starts, ends = map(np.array, zip(*places))
            keys, sketches = minima(*shingle_hashes(units))
            taken = batch.select([0, 1]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(units) + 1) * BANDS, pa.int32()), pa.array(keys.ravel())),
                 *map(pa.array, sketches)],
                ["row_key", "id", "start", "end", "digest", "bands", "sketch", "sketch_2"])


def _shingles(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        _, units, digests = _units(batch.column(0).to_pylist(), min_words)
        if units:
            offsets, shingles = shingle_hashes(units)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests), pa.ListArray.from_arrays(
                    pa.array(np.r_[offsets, len(shingles)], pa.int32()),
                    pa.array((shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)))], ["digest", "shingles"])


def _pieces(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found = [cut_pieces(text or "", min_words) for text in batch.column(2).to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(starts) for starts, _, _ in found])
        starts, ends, digests = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays(
            [*batch.select([0, 1]).take(pa.array(rows)).columns, pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
             pa.array(digests.view(np.int64))], ["row_key", "id", "start", "end", "digest"])


def cut_pieces(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and digests of pieces that together hold all words of a text.

    A piece begins at a word whose hash, with the word before, is below those of the
    ``min_words`` - 1 words on either side.  A text of fewer words has no piece.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.r_[True, BLANK[np.minimum(points, len(BLANK) - 1)], True]
    starts, ends = np.nonzero(blank[:-1] & ~blank[1:])[0], np.nonzero(~blank[:-1] & blank[1:])[0]
    if len(starts) < max(min_words, 1):
        return starts[:0], ends[:0], np.zeros(0, np.uint64)
    letters = np.where(points < len(SMALL), SMALL[np.minimum(points, len(SMALL) - 1)], points).astype(np.uint64)
    letters[blank[1:-1]] = 0
    words = _sums(letters, starts)
    ranks = _mixed(words + np.r_[np.uint64(0), words[:-1]] * np.uint64(BASE))
    # No piece begins so near the edges that the first or last would be too short.
    begins = np.zeros(len(words), bool)
    reach = min_words - 1
    inner = slice(reach + 1, len(words) - reach)
    if inner.start < inner.stop:
        begins[inner] = True
        for step in range(1, reach + 1):
            begins[step:] &= ranks[step:] < ranks[:-step]
            begins[:-step] &= ranks[:-step] < ranks[step:]
    begins[0] = True
    first = np.nonzero(begins)[0]
    return starts[first], ends[np.r_[first[1:], len(words)] - 1], _sums(words, first)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each stretch of values from one start to the next."""
    lengths = np.diff(np.r_[starts, len(values)])
    powers = np.cumprod(np.full(lengths.max(), BASE, np.uint64), dtype=np.uint64)
    places = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return _mixed(np.add.reduceat(values[starts[0]:] * powers[places], starts - starts[0]))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def shingle_hashes(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs of all units, and where each unit's hashes begin.

    Units hold single blanks and at least five words.  Sums of bytes times powers of a base
    give the hash of any stretch as a difference of two sums.
    """
    octets = np.frombuffer(b"\n".join(units) + b"\n", np.uint8)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(octets) - 1, BASE, np.uint64)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(octets) - 1, BASE_INVERSE, np.uint64)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(octets * powers, dtype=np.uint64)]
    ends = np.nonzero((octets == 32) | (octets == 10))[0]
    starts = np.r_[0, ends[:-1] + 1]
    unit = np.cumsum(octets[ends] == 10) - (octets[ends] == 10)
    first = np.nonzero(unit[:-SHINGLE + 1] == unit[SHINGLE - 1:])[0]
    hashes = (sums[ends[first + SHINGLE - 1]] - sums[starts[first]]) * inverse[starts[first]]
    return np.searchsorted(unit[first], np.arange(len(units))), _mixed(hashes)


def minima(offsets: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each unit's key for every band and its sketch, from the least values of many hash functions."""
    keys, sketches = np.zeros((len(offsets), BANDS), np.uint64), np.zeros((2, len(offsets)), np.uint64)
    for i, multiplier in enumerate(MULTIPLIERS):
        least = np.minimum.reduceat(shingles * multiplier, offsets)
        if i < BANDS * ROWS:
            keys[:, i // ROWS] = (keys[:, i // ROWS] ^ least) * np.uint64(BASE) + np.uint64(i // ROWS)
        # The lower bits of the least value are as random as those of any other.
        sketches[i // 64] |= (least >> np.uint64(20) & np.uint64(1)) << np.uint64(i % 64)
    return keys.view(np.int64), sketches.view(np.int64)
