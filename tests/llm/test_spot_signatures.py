"""Fingerprints and the pairs that they find, against plain Python."""

import random
import re

from ledgerlake.llm import spot_signatures
from ledgerlake.llm.quality import COMMON_WORDS
from tests.llm.data import DOCS, ODD, documents, prose

COMMON = {word for words in COMMON_WORDS.values() for word in words}


def signatures(text):
    words = [word for word in re.split(r"[^0-9a-z\x80-\U0010ffff]+", (text or "").lower()) if word]
    spots = [i for i, word in enumerate(words) if word in COMMON] or range(len(words))
    return {(words[i], *[word for word in words[i + 1:i + 4] if word not in COMMON]) for i in spots}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def article(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "und", "la"]) + " " + word if i % 3 else word for i, word in enumerate(prose(seed, words).split()))


def variants():
    rng, rows = random.Random(2), [*ODD, (7, "the end"), (8, "The, END!")]
    for i in range(12):
        words = article(i, 120).split()
        rows.append((100 * i + 100, " ".join(words)))
        for k in range(1, 6):
            changed = list(words)
            for _ in range(3 * k):
                changed[rng.randrange(len(changed))] = "changed"
            rows.append((100 * i + 100 + k, " ".join(changed)))
    return rows


def test_fingerprints_equal_plain_python(spark):
    rows = variants()
    got = spot_signatures.with_fingerprint(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = {row.doc_id: row.fingerprint for row in got}
    for doc_id, text in rows:
        assert len(prints[doc_id]) == len(signatures(text)) and prints[doc_id] == sorted(prints[doc_id])
    assert prints[7] == prints[8] and prints[1] == prints[2] == prints[3] == []


def test_all_similar_pairs_are_found(spark):
    rows = variants()
    for at_least in (0.8, 0.5):
        found = spot_signatures.similar_documents(documents(spark, rows), at_least=at_least)
        members = {row.doc_id: row.class_id for row in found.members.collect()}
        sets = {doc_id: signatures(text) for doc_id, text in rows if doc_id is not None}
        assert members == {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}
        classes = sorted(set(members.values()))
        want = {(a, b): jaccard(sets[a], sets[b]) for a in classes for b in classes if a < b and jaccard(sets[a], sets[b]) >= at_least}
        pairs = found.pairs.collect()
        assert len(pairs) == len(want) and {(r.class_id, r.other_id): r.likeness for r in pairs} == want and want
    assert spot_signatures.similar_documents(spark.createDataFrame([], DOCS)).pairs.count() == 0
