"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASH_SEED = 42
# For each byte value, its eight bits as the eight bytes of one integer, so that
# adding up to 255 of them counts the bits of as many hashes at once.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4, segments: int = 3,
                    together: int = 1) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id that links reach, the document's own included.
    Other columns are ignored.  A null text counts as empty; texts without words have
    fingerprint zero and are linked like any other.  Repeated rows come back as often
    as they went in.  A null id is never the smallest unless its whole group has none.

    Only distinct fingerprints are compared, so thousands of exact copies cost as much
    as one.  ``segments`` and ``together`` set how many bits candidates share (see
    ``linked_fingerprints``); they change the cost, never the result.
    """
    prints = stored(docs.select(F.col(id_col).alias(id_col),
                                fingerprint_udf(shingle_words)(F.col(text_col)).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct, "fingerprint", max_bits, segments, together))
    classes = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("class")))
    lowest = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(lowest, "class").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def linked_fingerprints(prints: DataFrame, column: str, max_bits: int = 4, segments: int = 3,
                        together: int = 1) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints at most ``max_bits`` bits apart, each pair once.

    The 64 bits are cut into ``segments`` runs.  If two fingerprints differ in at most
    ``max_bits`` bits, some ``together`` runs differ in one bit at most.  Every
    fingerprint is therefore stored under each choice of runs with each single bit
    deleted; fingerprints that share such a variant are compared in full.  3 runs of
    one need 64 variants of about 20 bits each, which suits tens of millions of distinct
    fingerprints; 5 runs taken 2 together need 256 variants of about 25 bits.
    """
    if max_bits * together // segments > 1:
        raise ValueError("these segments may all differ in more than one bit; use more segments")
    bounds = [64 * i // segments for i in range(segments + 1)]
    runs = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(bounds, bounds[1:])]
    choices = [sum(chosen) for chosen in combinations(runs, together)]
    variants = [(i, bit, mask & ~(1 << bit)) for i, mask in enumerate(choices) for bit in range(64) if mask >> bit & 1]
    keyed = prints.select(F.col(column).alias("fp"), F.explode(F.array(*[
        F.struct(F.lit(64 * i + bit).alias("variant"), F.col(column).bitwiseAND(_signed(mask)).alias("rest"))
        for i, bit, mask in variants])).alias("key")).select("fp", "key.variant", "key.rest")
    left = keyed.select("variant", "rest", F.col("fp").alias("a"))
    right = keyed.select("variant", "rest", F.col("fp").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = ((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
            & (left["variant"] == _first_variant(differing, choices)))
    return (left.join(right, (left["variant"] == right["variant"]) & (left["rest"] == right["rest"]) & near)
            .select("a", "b"))


def _first_variant(differing: Column, choices: list[int]) -> Column:
    """The first variant that two fingerprints share, so that a pair is reported only there."""
    first = F.lit(-1)
    for i, mask in reversed(list(enumerate(choices))):
        part = differing.bitwiseAND(_signed(mask))
        lowest = (mask & -mask).bit_length() - 1
        # For a single set bit x, the bits below it are x - 1.
        first = (F.when(part == 0, F.lit(64 * i + lowest))
                 .when(F.bit_count(part) == 1, F.lit(64 * i) + F.bit_count(part - F.lit(1).cast("long"))).otherwise(first))
    return first


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def fingerprint_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def fingerprint_udf(shingle_words: int):
    """Column function from text to its fingerprint."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Fingerprint whose bits are set where over half of the shingles' hashes have them set.

    Words are runs without ASCII white space, with A-Z lower-cased.  Every run of
    ``shingle_words`` words counts as often as it occurs; a shorter text is one shingle.
    The result is the fingerprint as a signed 64-bit integer.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, HASH_SEED)).view(np.int64))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = sizes.cumsum()
    starts = (ends - sizes)[:len(words) - shingle_words + 1].tolist()
    ends = (ends[shingle_words - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[lo:hi], HASH_SEED) for lo, hi in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for lo in range(0, len(octets), 255):
        counts += SPREAD[octets[lo:lo + 255]].sum(axis=0).view(np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])
