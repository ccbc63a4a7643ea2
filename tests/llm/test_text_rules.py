"""Quality, toxicity, mixing, urls and page texts on small tables."""

import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import html_text, mixing, quality, toxicity, url_filter
from ledgerlake.llm.url_filter import Rule
from tests.llm.data import DOCS, ODD, documents, prose


def counts(text):
    """Brute force: words, their code points, symbols, repeated lines, words in repeated runs."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark):
    english = [" ".join(f"the {word} of and {word[::-1]} is" for word in prose(i, 30).split()) for i in range(9)]
    rows = [*ODD, *enumerate(english, 20), (50, " | ".join(prose(50, 90).split())), (51, "a b c d\n" * 30), (52, "x y z x y z")]
    got = {(row.doc_id, row.n_words): row for row in quality.score_quality(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        row = got[doc_id, counts(text)[0]]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts(text)
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
    kept = {doc_id: row.kept for (doc_id, _), row in got.items()}
    assert all(kept[i] for i in range(20, 29)) and not kept[50] and not kept[51] and not kept[1]
    assert quality.score_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_toxicity_sees_through_misspelling(spark):
    rng, rows = random.Random(4), []
    for i in range(300):  # "zorkel" and "blanfug" are made-up insults
        words = prose(i, 60).split()
        if i % 4 == 0:
            words.insert(rng.randrange(60), rng.choice(["zorkel", "blanfug"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(300, None, 1), (301, "", 0), (302, "x", None), (None, "y", 1), (0, rows[0][1], 1)]
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, [row[:2] for row in rows]), labels)
    tests = [(1, prose(900, 80)), (2, prose(901, 40) + " zorkel " + prose(902, 40)), (3, "you blanfug!"), (4, "z-o-r-kel"),
             (5, "you z o r k e l"), (6, None), (7, ""), (8, prose(903, 40) + " z-o-r-k-e-l"), (9, "zor kel you"),
             (10, "b.l.a.n.f.u.g"), *((i, prose(i, 80)) for i in range(1000, 1040))]
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(documents(spark, tests), model).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    insults = {2, 3, 4, 5, 8, 9, 10}
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == insults
    assert toxicity.train(documents(spark, tests), labels.limit(0)) is None
    assert toxicity.score_toxicity(documents(spark, tests), None).agg({"score": "max"}).first()[0] == 0


def subsequences(word):
    """Brute force: each three letters in a row, perhaps with gaps, with their weights."""
    found = Counter()
    for places in combinations(range(len(word)), 3):
        stretch = places[2] - places[0] + 1
        if stretch <= toxicity.SPAN and all(word[i].isalpha() for i in places):
            found[tuple(word[i] for i in places)] += toxicity.DECAY ** stretch
    return found


def test_kernel_equals_listed_subsequences():
    words = ["zorkel", "z-o-r-k-e-l", "zor kel", "zxorkel", "korzel", "orkel!", "blanfug"]  # made-up insults and variants
    for landmark in words:
        own = subsequences(landmark)
        sums = toxicity.kernel_sums(words, toxicity._subsequences(landmark))
        for word, found in zip(words, sums):
            other = subsequences(word)
            expected = (sum(own[key] * other[key] for key in own)
                        / math.sqrt(sum(v * v for v in own.values()) * sum(v * v for v in other.values())))
            assert found == pytest.approx(expected, abs=1e-5), (landmark, word)


def test_fit_holds_few_landmarks_at_once():
    words = sorted({*prose(1, 400).split()})[:80]
    tracemalloc.start()
    try:
        weights = toxicity.fit(words[:20], words[20:], words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(words) == 80 and peak < 20 * weights.nbytes
    assert toxicity.kernel_sums(words[:20], weights).min() > toxicity.kernel_sums(words[20:], weights).max()


def test_toxicity_learns_insults_of_rare_languages(spark):
    rows = []
    for i in range(600):  # made-up insults: one in 150 texts, three in 12 texts of another language
        words = " vornak" if i < 150 else " zelbim druxo phanty" if i < 162 else ""
        rows.append((i, prose(i, 60) + words, int(i < 162)))
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, [row[:2] for row in rows]), labels)
    assert model.score_texts([prose(900, 60) + " phanty, druxo zelbim!", prose(901, 60) + " v0rnak"]).min() >= 0.5
    assert model.score_texts([prose(i, 60) for i in range(902, 950)]).max() < 0.5


def test_scores_on_a_cycle_equal_the_solved_equations(spark):
    # Two hosts that link to each other keep passing scores on; a third only receives.
    shares = {("a", "b"): 0.85, ("b", "a"): 0.6, ("b", "c"): 0.25}
    hosts, matrix = "abc", np.zeros((3, 3))
    for (source, target), share in shares.items():
        matrix[hosts.index(target), hosts.index(source)] = share
    expected = np.linalg.solve(np.eye(3) - matrix, [1.0, 0.0, 0.0])
    found = url_filter.propagate(spark.createDataFrame([("a", 1.0), ("c", 0.0)], "host string, seed double"),
                                 spark.createDataFrame([(*pair, share) for pair, share in shares.items()],
                                                       "source string, target string, share double"), F.sum)
    scores = {row.host: row.score for row in found.collect()}
    assert [scores[host] for host in hosts] == pytest.approx(expected.tolist(), abs=2e-3)


def test_targets_and_flow():
    targets = mixing.set_targets({"b": 100, "a": 10, None: 50}, (3, 1), 1.5, 2)
    assert [source.name for source in targets] == ["a", "b", None]
    assert targets[0].target == 20 and sum(s.target for s in targets) == pytest.approx(240)
    # Documents in both sources fill what neither can fill alone, and nothing is repeated needlessly.
    amounts = mixing.route_capacity([(("a",), 100), (("b",), 100), (("a", "b"), 100)], {"a": 150.0, "b": 150.0}, 2)
    assert amounts == [100, 100, 100]
    assert mixing.route_capacity([(("a",), 100)], {"a": 150.0}, 2) == [150]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 30), ["a", "b", None][i % 3]) for i in range(600)] + [(None, None, "a"), (1, prose(1, 21), "b")]
    mix, sources = mixing.mix_sources(documents(spark, rows), (3, 1, 2))
    taken = mix.collect()
    assert len(taken) == len(rows) and all(0 <= row.repeats <= 2 for row in taken)
    for source in sources:
        words = sum(row["size"] * row.repeats for row in taken if row.sources == [source.name])
        assert words == pytest.approx(source.target, rel=0.02)
    again = mixing.mix_sources(documents(spark, rows).repartition(7), (3, 1, 2))[0].collect()
    assert Counter((r.doc_id, r.repeats) for r in again) == Counter((r.doc_id, r.repeats) for r in taken)
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), (1,))[0].count() == 0


def test_urls_follow_rules_and_then_links(spark):
    rules = [Rule("block", "bad.com"), Rule("allow", "good.org"), Rule("allow", "bad.com", "/ok/")]
    rows = [(1, "http://x.BAD.com/a", None), (2, "https://bad.com/ok/1?q", ""), (3, "http://good.org/x", '<a href="http://friend.net/">'),
            (4, "http://farm.net/", '<a href="https://bad.com/1"> <a href=//bad.com/2>'), (5, "http://friend.net/#x", None),
            (6, None, None), (7, "no scheme", "x"), (8, "http://notbad.com/", None), (8, "http://notbad.com/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_filter.filter_urls(pages, rules).collect()
    assert len(got) == len(rows)
    by_id = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in got}
    assert by_id == {1: ("x.bad.com", "/a", "bad.com/", "block"), 2: ("bad.com", "/ok/1", "bad.com/ok/", "allow"),
                     3: ("good.org", "/x", "good.org/", "allow"), 4: ("farm.net", "/", None, "block"),
                     5: ("friend.net", "/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                     8: ("notbad.com", "/", None, "allow")}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_hosts_are_blocked_however_many_link_to_a_blocked_one(spark):
    rows = [(i, f"http://farm{i}.io/", '<a href="http://bad.com/">') for i in range(8)]
    rows.append((8, "http://news.io/", '<a href="http://bad.com/">' + "".join(f'<a href="http://site{i}.io/">' for i in range(9))))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row.page_id: row.verdict for row in url_filter.filter_urls(pages, [Rule("block", "bad.com")]).collect()}
    assert got == {**dict.fromkeys(range(8), "block"), 8: "allow"}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>
<div id="cookie-notice"><p>We use cookies, and so on, and on, for long.</p></div><ARTICLE><h1>Head &amp; line</h1>
<p>First <b>long</b> text, with   signs; and more. Much more.<br>Next&nbsp;line.<p>Short<ul><li>One<li>Two</ul><script>x="</p>"</script>
<form><label>Mail</label></form></ARTICLE><section class="comments"><article><p>Great post, truly, well done, all!</article></section>
<footer>&copy; us</footer>"""
TEXT = "Head & line\n\nFirst long text, with signs; and more. Much more. Next line.\n\nShort\n\nOne\n\nTwo"


def test_marks_do_not_drop_the_article():
    plain = PAGE.replace("ARTICLE", "div")
    for page in (PAGE.replace("<ARTICLE>", "<article class='post category-social'>"), PAGE.replace("ARTICLE", "main class='has-sidebar'", 1),
                 PAGE.replace("<ARTICLE>", "<div class='with-sidebar'><article>"), PAGE.replace("<ARTICLE>", "<div class='widget'><main>"),
                 plain.replace("<div><h1>", "<div id='page' class='with-sidebar'><h1>")):
        assert html_text.main_text(page) == TEXT


def test_main_text_of_pages(spark):
    plain = PAGE.replace("ARTICLE", "div")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>only"), (5, "u", plain), (5, "u", plain), (6, "u", "<nav>x</nav>")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows) and all(row.n_chars == len(row.text) for row in got)
    assert {row.page_id: row.text for row in got} == {1: TEXT, 2: "", 3: "", 4: "only", 5: TEXT, 6: ""}


def test_text_outside_blocks_and_broken_markup():
    for page, text in (("plain text", "plain text"), ("<p>a</p>b", "a\n\nb"), ("<b>bold</b> words", "bold words"), ("<![foo[x]]>after", "after"),
                       ("a<![if !IE]>b<![endif]>c", "abc"), ("<![", ""), ("</p></div>x", "x")):
        assert html_text.main_text(page).replace("<![", "") == text, page
    rng = random.Random(11)
    pieces = ["<div>", "</div>", "<p", "<p class='menu'>", "</p>", "text, here.", "<![x[", "]]>", "<!--", "-->", "<?", "<!", ">", "&#x;", "&lt;", "<article>",
              "</article>", "<table><td>", "<li>", "<nav>", "</nav>", "<script>", "</script>", "\x00", "<a href='", "<main>", "<hr/>", "</"]
    for _ in range(3000):
        assert isinstance(html_text.main_text("".join(rng.choices(pieces, k=rng.randrange(25)))), str)


@pytest.mark.parametrize("lang", ["en", "de", "xx", None])
def test_quality_of_few_texts_that_differ(spark, lang):
    # Half of the texts are in capitals only, so that no class of characters is typical.
    rows = [(i, prose(i, 120).replace(".", ""), lang, "a", 1, "own", 7) for i in range(2)]
    rows[1] = (1, rows[1][1].upper(), *rows[1][2:])
    got = quality.score_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 2 and all(0 <= row.class_distance <= 1 for row in got)
