"""Quality rules: base counts, and how far a text's make-up is from its language's."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.storage import stored

#: Frequent short words by language, most frequent first.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "las"],
}
#: Character classes, as regular expression classes; letters, digits and all
#: other characters form one more.
CHARACTER_CLASSES = {
    "capital": "A-Z",
    "punctuation": ".,;:!?'\"()\\-",
    "symbol": "#*$%&|<>",
    "sign": "@^_`~+=/\\\\{}\\[\\]",
}
WHITE_SPACE = " \t\n\u000b\f\r"


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  min_words: int = 50, max_repeated_percent: int = 50,
                  max_class_distance: float = 0.15, class_min_chars: int = 200,
                  max_word_distance: float = 0.32, word_min_words: int = 100,
                  common_words: dict[str, list[str]] = COMMON_WORDS) -> DataFrame:
    """Counts, divergences and a verdict for every row of ``docs``.

    Base rules fail texts of under ``min_words`` words and texts in which over
    ``max_repeated_percent`` percent of the words lie in three-word runs that occur twice
    or more.  Of the rest, a text is kept unless its histogram of character classes, or of
    its language's common words, is too far from the language's reference.  Distance is the
    Jensen-Shannon distance (0 to 1).  Each test applies only from a minimum length on,
    since short texts vary by chance.  A reference holds the median share of each bin over all
    texts of the language that pass the base rules, so odd texts do not shape it.  Texts of other or unknown languages
    share one reference and have no common words.

    Words are runs without ASCII white space; a null text has none.  Returns the id,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``, one row per input row.
    """
    counted = stored(_histograms(docs, id_col, text_col, lang_col, common_words).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))))
    bins = {"classes": len(CHARACTER_CLASSES) + 1, "common": max(map(len, common_words.values())) + 1}
    shares = counted.select("*", *[_shares(name).alias(f"{name}_shares") for name in bins])
    # One row per language of ``common_words`` and one for all others.
    references = shares.where(~F.col("base_failed")).groupBy("language").agg(*[
        F.array(*[F.percentile_approx(F.get(f"{name}_shares", F.lit(i)), 0.5) for i in range(size)]).alias(f"typical_{name}")
        for name, size in bins.items()])
    judged = (shares.join(F.broadcast(references), "language", "left")
              .withColumn("class_distance", _distance("classes"))
              .withColumn("word_distance", _distance("common")))
    strange = (((F.col("word_chars") >= class_min_chars) & (F.col("class_distance") > max_class_distance))
               | ((F.col("n_words") >= word_min_words) & F.col("language").isin(*common_words)
                  & (F.col("word_distance") > max_word_distance)))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "class_distance", "word_distance",
                         (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"))


def _histograms(docs: DataFrame, id_col: str, text_col: str, lang_col: str, common_words: dict) -> DataFrame:
    """Counts of each text; the steps are apart so that none is computed twice."""
    trimmed = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(WHITE_SPACE))
    split = docs.select(
        F.col(id_col).alias("id"),
        F.when(F.col(lang_col).isin(*common_words), F.col(lang_col)).otherwise("other").alias("language"),
        F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"),
                 lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0).alias("lines"),
        F.filter(F.split(trimmed, r"[ \t-\r]+"), lambda word: word != "").alias("words"))
    windows = split.select(
        "id", "language", "words", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.array_join("words", "").alias("letters"),
        F.expr("if(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3), "
               "i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as at))))").alias("windows"),
        F.filter(F.transform("words", lambda word: F.lower(F.btrim(word, F.lit(".,;:!?")))),
                 lambda word: word.isin(*{w for listed in common_words.values() for w in listed})).alias("common"),
        reduce(lambda other, lang: F.when(F.col("language") == lang, F.array(*map(F.lit, common_words[lang])))
               .otherwise(other), common_words, F.array().cast("array<string>")).alias("listed"))
    repeated = windows.select(
        "*", F.expr("sort_array(transform(filter(windows, (w, k) -> coalesce(w.hash = get(windows, k - 1).hash, false) "
                    "or coalesce(w.hash = get(windows, k + 1).hash, false)), w -> w.at))").alias("repeated"),
        F.transform("listed", lambda word: F.size(F.filter("common", lambda other: other == word))).alias("counts"))
    sizes = [F.length(F.regexp_replace("letters", f"[^{chars}]+", "")).cast("long")
             for chars in CHARACTER_CLASSES.values()]
    rest = F.lit(0).cast("long")
    counted = repeated.select(
        "id", "language", F.size("words").cast("long").alias("n_words"), F.length("letters").cast("long").alias("word_chars"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"), F.array(*sizes).alias("sizes"),
        F.transform("counts", lambda count: count.cast("long")).alias("counts"),
        # Windows may overlap: each adds only the words behind the end of the one before.
        F.expr("aggregate(repeated, struct(0 as last, 0L as n), "
               "(a, i) -> struct(i + 3 as last, a.n + i + 3 - greatest(i, a.last) as n), a -> a.n)").alias("n_repeat_words"))
    return counted.select(
        "id", "language", "n_words", "word_chars", "n_dup_lines", "n_repeat_words",
        F.get("sizes", F.lit(list(CHARACTER_CLASSES).index("symbol"))).alias("n_symbols"),
        F.concat("sizes", F.array(F.col("word_chars") - F.aggregate("sizes", rest, add))).alias("classes"),
        F.concat("counts", F.array(F.col("n_words") - F.aggregate("counts", rest, add))).alias("common"))


def _shares(counts: str) -> Column:
    """Each count as a share of all; null for a histogram without counts."""
    total = F.nullif(F.aggregate(counts, F.lit(0).cast("long"), add), F.lit(0))
    return F.transform(counts, lambda count: count / total)


def _distance(name: str) -> Column:
    """Jensen-Shannon distance between a row's shares and its language's typical ones.

    It is 0 for a language without typical shares: none at all, or none that half of the texts have.
    """
    zero = F.lit(0.0)
    total = F.nullif(F.aggregate(f"typical_{name}", zero, add), zero)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(zero)

    parts = F.zip_with(f"{name}_shares", F.transform(f"typical_{name}", lambda share: share / total),
                       lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, zero, add) / 2, zero))
