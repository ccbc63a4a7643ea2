"""Toxicity of texts by a string-kernel support vector machine that sees through misspelling."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.storage import stored

#: Subsequences of three letters count if they lie within this many characters ...
SPAN = 7
#: ... and each character that they stretch over lowers their weight by this factor.
DECAY = 0.7
STEPS = [(a, b, DECAY ** (b + 1)) for b in range(2, SPAN) for a in range(1, b)]
# Letters are numbered 1 to 62.  Signs are 63 and the space between words is 0; neither is
# part of a subsequence, so both only widen gaps.  Digits stand for the letters they resemble.
SIGN, LETTERS = 63, 64
CODES = np.full(0x10000, SIGN, np.int32)
for _point in range(0xAA, 0x10000):
    if chr(_point).isalpha():
        CODES[_point] = 27 + _point % 36
CODES[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = np.arange(1, 27)
CODES[[ord(c) for c in "01345$@"]] = CODES[[ord(c) for c in "oieassa"]]
CODES[0] = 0
AROUND = re.compile(r"^[\W\d_]+|[\W\d_]+$")
#: How surely a word's toxic and clean counts must differ from those of all texts: twice the
#: logarithm of the likelihood ratio, which chance exceeds for one word in 3,000.
SURE = 13.0
SPELLED_OUT = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
#: Neighbouring words of at most this many characters each may be one that was cut in two.
PART = 4


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words, and what may be one word written apart.

    Letters that stand alone in a row form one more word, and so do two short neighbours, which
    keep a space between them.
    """
    text = (text or "").lower().replace("\0", " ")
    words = text.split()
    return {*words, *("".join(run.split()) for run in SPELLED_OUT.findall(text)),
            *(f"{a} {b}" for a, b in zip(words, words[1:]) if len(a) <= PART and len(b) <= PART)}


class Model(NamedTuple):
    """What tells toxic texts: words that resemble insults, and words typical of toxic texts.

    ``weights`` of three-letter subsequences score any word, however it is spelled.  ``typical``
    words add up.  Each line turns a text's score into odds.
    """

    weights: np.ndarray
    slope: float
    offset: float
    typical: dict[str, float]
    typical_slope: float
    typical_offset: float

    def score_words(self, words: list[str]) -> np.ndarray:
        return kernel_sums(words, self.weights)

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The highest score of any word of each text, and the sum for its typical words; 0 without words."""
        worst, sums = [], []
        for lo in range(0, len(texts), 300):  # bounds the memory for words
            held = [words_of(text) for text in texts[lo:lo + 300]]
            words = list(set().union(*held))
            scores = dict(zip(words, self.score_words(words).tolist()))
            typical = {word: bare for word in words if (bare := AROUND.sub("", word)) in self.typical}
            for own in held:
                worst.append(max(map(scores.__getitem__, own), default=0.0))
                sums.append(sum(self.typical[word] for word in {typical[word] for word in own if word in typical}))
        return np.array(worst, float), np.array(sums, float)

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        """The chance of being toxic, by the worst word or by all typical words, whichever is higher."""
        worst, sums = self.measure(texts)
        odds = np.maximum(self.slope * worst + self.offset, self.typical_slope * sums + self.typical_offset)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def word_weight(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """How much a word speaks for a toxic text, by the texts that hold it; 0 if that may be chance."""
    share = all_toxic / (all_toxic + all_clean)
    if toxic < 3 or toxic <= share * (toxic + clean):
        return 0.0
    found = toxic / (toxic + clean)
    surprise = toxic * math.log(found / share) + (clean and clean * math.log((1 - found) / (1 - share)))
    return math.log((toxic + 0.5) / (clean + 0.5) * all_clean / all_toxic) if 2 * surprise >= SURE else 0.0


def kernel_sums(words: list[str], weights: np.ndarray, block: int = 50_000) -> np.ndarray:
    """For each word, the weights of its subsequences, each by its decay, over the word's norm.

    The norm takes a word's subsequences as all different.  Signs between letters lower a word's
    sum and its norm alike, so that "i-d-i-o-t" is still close to "idiot".
    """
    result = [np.zeros(0)]
    for lo in range(0, len(words), block):
        part = words[lo:lo + block]
        sizes = np.fromiter(map(len, part), np.int64, len(part)) + SPAN
        points = np.frombuffer(("\0" * SPAN).join([*part, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = CODES[np.minimum(points, 0xFFFF)]
        used = len(codes) - SPAN
        high, low = codes[:used] * LETTERS * LETTERS, codes * LETTERS
        letter = (codes > 0) & (codes < SIGN)
        sums, squares = np.zeros((2, len(codes)), np.float32)
        for a, b, decay in STEPS:
            sums[:used] += np.float32(decay) * weights[high + low[a:a + used] + codes[b:b + used]]
            squares[:used] += np.float32(decay ** 2) * (letter[:used] & letter[a:a + used] & letter[b:b + used])
        starts = np.cumsum(sizes) - sizes
        result.append(np.add.reduceat(sums, starts) / _norm(np.add.reduceat(squares, starts)))
    return np.concatenate(result)


def _norm(squares: np.ndarray | float) -> np.ndarray | float:
    """At least that of three letters with a sign between each, so that scattered letters count little."""
    return np.sqrt(np.maximum(squares, DECAY ** 10))


def _subsequences(word: str) -> np.ndarray:
    """A word's own weights: what ``kernel_sums`` needs to compare others with it."""
    weights, squares = np.zeros(LETTERS ** 3, np.float32), 0.0
    codes = CODES[np.minimum(np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF)]
    for a, b, decay in STEPS:
        for i in range(len(codes) - b):
            triple = codes[i], codes[i + a], codes[i + b]
            if SIGN not in triple:
                weights[(triple[0] * LETTERS + triple[1]) * LETTERS + triple[2]] += decay
                squares += decay ** 2
    return weights / _norm(squares)


def fit(insults: list[str], others: list[str], landmarks: list[str], cost: float = 1000.0) -> np.ndarray:
    """Train the support vector machine on words and return its weight for each subsequence.

    Words are described by their kernel with the ``landmarks``, made orthonormal (Nyström's
    method).  The kernel is linear in a word's subsequences, so the machine's weights for
    landmarks turn into weights for subsequences, and scoring needs no landmark.
    """
    # A landmark's own weights take 2 MB, so they are made again when needed, one landmark at a time.
    owns = map(_subsequences, landmarks)
    among, rows = map(np.array, zip(*((kernel_sums(landmarks, own), kernel_sums(insults + others, own)) for own in owns)))
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-3
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    rows = rows.T @ whiten
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    label = np.r_[np.ones(len(insults)), -np.ones(len(others))]
    # Both classes weigh the same in total, however many words they have.
    weigh = np.r_[np.full(len(insults), 0.5 / len(insults)), np.full(len(others), 0.5 / max(1, len(others)))]
    line = np.zeros(rows.shape[1])
    for _ in range(30):  # Newton's method for the squared hinge loss
        inside = label * (rows @ line) < 1
        active, load = rows[inside], (cost * weigh[inside])[:, None]
        following = np.linalg.solve(np.eye(len(line)) * 0.01 + active.T @ (load * active), active.T @ (load[:, 0] * label[inside]))
        if np.allclose(following, line, atol=1e-6):
            break
        line = following
    return sum(share * _subsequences(word) for share, word in zip(whiten @ line[:-1], landmarks)).astype(np.float32)


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words without signs around them, its label, and a number that near copies share."""
    for batch in batches:
        toxic, families, words = [], [], []
        for label, text in zip(*(column.to_pylist() for column in batch.columns)):
            own = words_of(text)
            # The least checksum of a text's words is mostly the same for near copies.
            family = min((crc32(word.encode("utf-8", "surrogatepass")) for word in own), default=0)
            stripped = {word for word in (AROUND.sub("", word) for word in own) if len(word) >= 3}
            words += stripped
            toxic += [label] * len(stripped)
            families += [family] * len(stripped)
        yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.bool_()), pa.array(families, pa.int64()),
                                          pa.array(words, pa.string())], ["toxic", "family", "word"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = 5_000,
          max_landmarks: int = 120, max_others: int = 8_000) -> Model | None:
    """Learn from labelled texts (label 1: toxic) which words make a text toxic.

    ``labels`` holds ids and labels.  At most ``max_rows`` rows of each label are used, drawn
    by a hash of the id; null ids, labels and texts are left out.  Words are typical of toxic
    texts if their own counts in toxic and clean texts show it, so that rarer languages count
    as well; near copies of one text count once.  The machine learns those that alone make a
    text toxic, to know them misspelled.  It is trained twice, the second time also on the clean
    words that it took for insults.  Returns None if there are no typical words.

    ``max_landmarks`` bounds the insults that others are compared with, and ``max_others`` the
    clean words drawn as counterexamples; half as many of those most like insults come on top.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"), F.xxhash64(id_col).alias("draw"))
    # Only 2 * max_rows ids are sent out, so that no text but theirs is moved.
    drawn = stored(known.where("toxic").orderBy("draw").limit(max_rows)
                   .union(known.where("not toxic").orderBy("draw").limit(max_rows)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = stored(texts.join(F.broadcast(drawn), "id").select("toxic", "text", "draw").repartition(32, "draw"))
    counts = stored(sample.select("toxic", "text").mapInArrow(_labelled_words, "toxic boolean, family long, word string")
                    .distinct().groupBy("word")
                    .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")))
    totals = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not totals[0]:
        return None
    totals = totals[0], max(1, totals[1])

    @F.pandas_udf("double")
    def weigh(toxic: pd.Series, clean: pd.Series) -> pd.Series:
        return pd.Series([word_weight(a, b, *totals) for a, b in zip(toxic, clean)], dtype=float)

    # Also words that would be typical but for one clean text, to judge that text without itself.
    near = (counts.where("toxic >= 3 and word not like '% %'").withColumn("weight", weigh("toxic", F.greatest(F.col("clean") - 1, F.lit(0))))
            .where("weight > 0").select("word", "toxic", "clean").collect())
    seen = {row.word: (row.toxic, row.clean) for row in near}
    typical = {word: weight for word, pair in seen.items() if (weight := word_weight(*pair, *totals))}
    if not typical:
        return None

    @F.pandas_udf("double")
    def without_itself(toxic: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([sum(word_weight(seen[word][0] - label, seen[word][1] - (not label), *totals)
                              for word in {AROUND.sub("", word) for word in words_of(text)} & seen.keys())
                          for label, text in zip(toxic, texts)], dtype=float)

    summed = sample.select("toxic", without_itself("toxic", "text").alias("score")).toPandas()
    line = _fit_line(summed["score"].to_numpy(), summed["toxic"].to_numpy(float))
    ranked = sorted(typical, key=lambda word: (-typical[word], word))
    # In small samples no word may be enough alone; then the heaviest are learned.
    enough = min(-line["offset"] / max(line["slope"], 1e-9), 0.8 * typical[ranked[0]])
    insults = [word for word in ranked if typical[word] >= enough]
    clean = counts.where("clean > 0")
    others = [row.word for row in clean.orderBy(F.xxhash64("word")).limit(max_others).collect()]
    landmarks = insults[:max_landmarks] + others[:max_landmarks // 3]
    weights = fit(insults, others, landmarks)

    @F.pandas_udf("double")
    def mistaken(words: pd.Series) -> pd.Series:
        return pd.Series(kernel_sums(words.tolist(), weights).astype(float))

    hard = [row.word for row in clean.orderBy(F.desc(mistaken("word")), "word").limit(max_others // 2).collect()]
    model = Model(fit(insults, others + hard, landmarks + hard[:max_landmarks // 3]), 1.0, 0.0,
                  typical, line["slope"], line["offset"])

    @F.pandas_udf("double")
    def worst(texts: pd.Series) -> pd.Series:
        return pd.Series(model.measure(texts.tolist())[0])

    scored = sample.select("toxic", worst("text").alias("score")).toPandas()
    return model._replace(**_fit_line(scored["score"].to_numpy(), scored["toxic"].to_numpy(float)))


def _fit_line(scores: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """Slope and offset that turn scores into odds, by logistic regression."""
    rows, line = np.c_[scores, np.ones(len(scores))], np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        pull = rows.T @ (toxic - chance) - 0.01 * line
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(2), pull)
        line = line + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return {"slope": float(line[0]), "offset": float(line[1])}


def score_toxicity(docs: DataFrame, model: Model | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the chance (0 to 1) that a whole text is toxic.

    Null and empty texts get the score of a text without insults.  Without a model, every
    score is 0.  A column named ``score_col`` is replaced; all others and all rows are kept.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score_texts(texts.tolist()))

    return docs.withColumn(score_col, scores(F.col(text_col)))
