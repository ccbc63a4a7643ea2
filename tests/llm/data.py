"""Small tables for the corpus tests; all texts are made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size long"


def documents(spark, rows):
    """Rows of (doc_id, text[, source]) with columns whose names operators also use."""
    full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "a", len(row[1] or ""), "own", 7) for row in rows]
    return spark.createDataFrame(full, DOCS)


def prose(seed, words):
    """Made-up text without repeats to speak of, in sentences of twelve words."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8))) for _ in range(words)]
    return " ".join(word + "." if i % 12 == 11 else word for i, word in enumerate(made))


# A null id, null and empty texts, white space only, repeated rows and a long text.
ODD = [(None, "no id here"), (1, None), (2, ""), (3, " \t\n "), (4, "one"), (4, "one"), (5, prose(5, 3000)), (6, "é ß 漢字   x")]
