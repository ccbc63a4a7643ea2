"""Amount parsing against a plain Python implementation, on generated text."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


from ledgerlake.functions import clean_level, parse_amount

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_amount(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not NUMBER.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 12 else None


def generated_texts(n, seed=7):
    # Made-up amount text: numbers in many spellings plus junk.
    rng = random.Random(seed)
    junk = ["", " ", "n/a", "12,5", "--", "NaN", "Infinity", "1e", ".", "+", "1.2.3", "0x10", "1_000"]
    out = [None]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.15:
            out.append(rng.choice(junk))
            continue
        digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 15)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))
        s = digits + ("." + frac if frac or rng.random() < 0.1 else "")
        if rng.random() < 0.2:
            s += rng.choice("eE") + rng.choice(["", "+", "-"]) + str(rng.randint(0, 20))
        if rng.random() < 0.3:
            s = rng.choice("+-") + s
        if rng.random() < 0.3:
            s = rng.choice([" ", "\t", "  "]) + s + rng.choice(["", " ", "\t"])
        out.append(s)
    return out


def test_parse_amount_matches_python_decimal(spark):
    texts = generated_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_amount("t").alias("v")).collect()}
    for t in texts:
        assert got[t] == expected_amount(t), repr(t)


def test_clean_level(spark):
    rows = [(" l1 ",), ("\tL2",), ("l0\t",), ("",), ("  ",), (None,), ("L1",)]
    got = [r.v for r in spark.createDataFrame(rows, "t string").select(clean_level("t").alias("v")).collect()]
    assert got == ["L1", "L2", "L0", None, None, None, "L1"]
