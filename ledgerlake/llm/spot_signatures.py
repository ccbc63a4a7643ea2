"""Document fingerprints from short chains of words that follow common ones."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.llm.quality import COMMON_WORDS
from ledgerlake.llm.storage import stored

#: How many words behind a common one a signature takes its content words from.
REACH = 3
#: What separates words: white space, control characters and signs of ASCII.
BETWEEN_WORDS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def with_fingerprint(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                     common_words: dict[str, list[str]] = COMMON_WORDS) -> DataFrame:
    """``docs`` with ``out_col``, the fingerprint of each text: its different signatures as sorted numbers.

    Words are in lower case, without ASCII signs.  A signature is a common word together with the content
    words among the three words behind it.  Menus, adverts and lists hold few common words, so they hardly
    count.  A text without common words has a signature at every word, and one without words (or null) an
    empty fingerprint.  Equal texts have equal fingerprints.
    """
    common = sorted({word for words in common_words.values() for word in words})
    between = "[" + re.sub(r"([^\w\s])", r"\\\1", BETWEEN_WORDS) + "]+"
    split = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), between)
    worded = docs.select("*", F.filter(split, lambda word: word != "").alias("__words"))
    # Common words stay as gaps among the content words, and hashes skip gaps.
    longest = max(len(word.encode()) for word in common)
    content = worded.select("*", F.transform(
        "__words", lambda word: F.when((F.octet_length(word) > longest) | ~word.isin(common), word)).alias("__content"))

    def signature(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get("__content", i + step) for step in range(1, REACH + 1)]).bitwiseAND(F.lit(0xFFFFFFFF))

    spotted = content.select("*", F.array_compact(F.transform(
        "__words", lambda word, i: F.when(F.get("__content", i).isNull(), signature(word, i)))).alias("__spots"))
    signatures = F.when(F.size("__spots") > 0, F.col("__spots")).otherwise(F.transform("__words", signature))
    kept = [name for name in docs.columns if name != out_col]
    return spotted.select(*kept, F.sort_array(F.array_distinct(signatures)).alias(out_col))


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(fingerprint, lambda number: F.lpad(F.lower(F.hex(number)), 8, "0")), "")


def likeness(one: str | Column, other: str | Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints: shared signatures by all different ones.

    If their lengths alone rule out ``at_least``, the sets are not compared and the result is 0.
    Two empty fingerprints are alike.
    """
    short, long = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return (F.when(long == 0, 1.0).when((short == 0) | (short < at_least * long), 0.0)
            .otherwise(shared / (F.size(one) + F.size(other) - shared)))


class Similar(NamedTuple):
    """``members`` names each document's class of equal fingerprints, and ``pairs`` the classes that are alike."""
    members: DataFrame
    pairs: DataFrame


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: float = 0.8) -> Similar:
    """All pairs of documents whose fingerprints have a likeness of ``at_least`` or more.

    ``members`` has ``id_col`` and ``class_id``, the smallest id with the same fingerprint; rows without an
    id are left out.  ``pairs`` has ``class_id``, ``other_id`` (the greater one) and ``likeness`` for
    classes of different fingerprints.  Texts without words form one class and are like no other.

    Sets are partitioned by length, so that those in partitions that are not next to each other can't be alike.
    Of each set only its rarest signatures are looked up: two sets that are alike share one of them.
    """
    prints = with_fingerprint(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                              "text", "signatures").select("id", "signatures")
    keyed = stored(prints.withColumn("key", F.sha2(as_text("signatures"), 256)))
    classes = stored(keyed.groupBy("key").agg(F.min("id").alias("class_id"), F.min("signatures").alias("signatures")))
    listed = classes.select("class_id", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    counted = listed.join(listed.groupBy("signature").agg(F.count("*").alias("uses")).where("uses > 1"), "signature", "left")
    rarest = Window.partitionBy("class_id").orderBy(F.coalesce("uses", F.lit(1)), "signature")
    looked_up = (counted.withColumn("rank", F.row_number().over(rarest))
                 .where((F.col("rank") <= F.col("n") - F.ceil(at_least * F.col("n")) + 1) & (F.col("uses") > 1)))
    part = F.floor(F.log("n") / -math.log(at_least)) if at_least < 1 else F.col("n")
    home = looked_up.select("class_id", "signature", part.alias("part"))
    lower = home.select(F.col("class_id").alias("other_id"), "signature", F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"),
                        (F.col("part")).alias("own_part"))
    met = (home.join(lower, ["signature", "part"]).where("class_id != other_id and (own_part < part or class_id < other_id)")
           .select(F.least("class_id", "other_id").alias("class_id"), F.greatest("class_id", "other_id").alias("other_id")).distinct())
    sets = classes.select("class_id", "signatures")
    compared = (met.join(sets, "class_id").join(sets.select(F.col("class_id").alias("other_id"), F.col("signatures").alias("others")), "other_id")
                .select("class_id", "other_id", likeness("signatures", "others", at_least).alias("likeness")))
    members = keyed.join(classes.select("key", "class_id"), "key").select(F.col("id").alias(id_col), "class_id")
    return Similar(members, compared.where(F.col("likeness") >= at_least))
