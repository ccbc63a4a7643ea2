"""Components, SimHash groups, repeated passages and vector groups against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlake.llm import passages, simhash, vectors
from ledgerlake.llm.components import connected_components
from tests.llm.data import DOCS, ODD, documents, prose


def smallest_reachable(nodes, links):
    """Brute force: the smallest node that each node reaches."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        waiting = [node]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = node
                waiting += near[at]
    return found


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3), (3, None)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(100, 101)] * 3
    frame = spark.createDataFrame(links, "a long, b long").repartition(5)
    got = {row.node: row.component for row in connected_components(frame).collect()}
    real = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert got == smallest_reachable({x for link in real for x in link}, real)
    assert connected_components(frame.limit(0)).count() == 0


@pytest.mark.parametrize("segments,together", [(3, 1), (5, 2)])
def test_all_close_fingerprints_are_linked_once(spark, segments, together):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for value in list(prints):
        for bits in range(1, 7):
            prints.add(value ^ sum(1 << bit for bit in rng.sample(range(64), bits)))
    signed = [value - (1 << 64) if value >> 63 else value for value in prints]
    frame = spark.createDataFrame([(value,) for value in signed], "fp long")
    got = [tuple(row) for row in simhash.linked_fingerprints(frame, "fp", 4, segments, together).collect()]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4}
    assert len(got) == len(set(got)) and set(got) == expected


def test_too_few_segments_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.linked_fingerprints(spark.createDataFrame([(1,)], "fp long"), "fp", 4, 2, 1)


def test_near_copies_share_a_group_and_odd_rows_have_one(spark):
    text = prose(1, 400)
    rows = [(10, text), (11, text), (12, text.upper()), (13, text.replace(" ", "  ", 5)), (14, prose(2, 400))]
    got = {row.doc_id: row.component_id for row in simhash.near_duplicates(documents(spark, rows + ODD)).collect()}
    assert {got[i] for i in (10, 11, 12, 13)} == {10} and got[14] == 14
    assert got[1] == got[2] == got[3] == 1 and got[4] == 4 and None in got
    assert simhash.near_duplicates(documents(spark, rows + ODD)).count() == len(rows + ODD)
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprint_counts_bits_of_all_shingles():
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("A b") == simhash.simhash("a  B\n") != simhash.simhash("a c")


def test_shared_passages_are_found_and_cut(spark):
    shared, near = prose(3, 60), prose(4, 119) + " end."
    near = near.replace(".", ",")  # one long sentence
    rows = [(21, prose(11, 50) + " " + shared + " " + prose(12, 30)), (22, shared + "\n" + prose(13, 40)), (23, prose(14, 80)),
            (24, near + "."), (25, near + " other."), (26, shared)]
    docs = documents(spark, rows + ODD)
    found = passages.repeated_passages(docs)
    first = {row.doc_id: row.first_id for row in found.collect() if row.doc_id is not None and row.doc_id > 20}
    assert first == {21: 21, 22: 21, 24: 24, 25: 24, 26: 21}
    cut = passages.remove_passages(docs, found)
    assert cut.columns == docs.columns and cut.count() == len(rows + ODD)
    texts = {row.doc_id: row.text for row in cut.where("doc_id > 20").collect()}
    middle = " ".join(shared.split()[12:48])
    assert middle in texts[21] and middle not in texts[22] and prose(13, 40)[:60] in texts[22]
    assert texts[23] == rows[2][1] and texts[24] == rows[3][1] and not texts[25].strip() and not texts[26].strip()
    empty = spark.createDataFrame([], DOCS)
    assert passages.remove_passages(empty, passages.repeated_passages(empty)).count() == 0


def test_passages_of_short_or_inside_long_sentences_are_cut(spark):
    def plain(seed, words):
        return prose(seed, words).replace(".", "")

    short = " ".join(word + "!!" for word in plain(30, 150).split())
    lines = "\n".join(" ".join(plain(31, 160).split()[i:i + 4]) for i in range(0, 160, 4))
    inner = plain(32, 150)
    mixed = " ".join(f"{plain(40 + i, 14)}. {plain(60 + i, 2)}." for i in range(9))
    rows = []
    for i, shared in enumerate([short, lines, inner, mixed]):
        rows += [(100 + 2 * i + k, f"{plain(200 + 2 * i + k, 30)} {shared} {plain(300 + 2 * i + k, 30)}") for k in (0, 1)]
    docs = documents(spark, rows)
    cut = {row.doc_id: row.text for row in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    for i, shared in enumerate([short, lines, inner, mixed]):
        first, second = 100 + 2 * i, 101 + 2 * i
        assert cut[first] == dict(rows)[first]
        own = f"{plain(200 + 2 * i + 1, 30)} {plain(300 + 2 * i + 1, 30)}".split()
        left = cut[second].split()
        assert set(own) <= set(left) and not set(shared.split()[60:90]) & (set(left) - set(own))
        assert len(left) < len(own) + 100


def test_vector_links_match_brute_force(spark):
    random_state = np.random.default_rng(3)
    centres = random_state.normal(size=(12, 16))
    made = np.repeat(centres, 30, axis=0) + random_state.normal(size=(360, 16)) * 0.12
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(made)]
    rows += [(400, rows[0][1], 0), (401, [0.0] * 16, 0), (402, None, 0), (403, [1.0, None], 0), (404, [float("nan")] * 16, 1),
             (405, rows[0][1], None), (406, [1e300] * 16, 1), (407, [1e-300] * 16, 1), (5, rows[5][1], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    # Small shards make the search cross from one to the next.
    got = sorted(tuple(row) for row in vectors.near_duplicate_vectors(frame, shard_rows=60, overlap=3).collect())
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and any(v) and v[0] == v[0]]
    units = {i: np.array(rows[i][1]) / max(map(abs, rows[i][1])) for i in good}
    units = {i: v / np.linalg.norm(v) for i, v in units.items()}
    links = [(a, b) for a in good for b in good
             if a != b and rows[a][2] == rows[b][2] and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.98]
    found = sum(row[1] for row in got)
    assert 0.95 * len(links) <= found <= len(links)
    assert {row[0]: row[1:] for row in got if 401 <= row[0] <= 405} == {i: (0, i, True) for i in range(401, 406)}
    assert {row[2] for row in got if row[0] in (406, 407)} == {406}
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0

def joined_rows(node):
    """Rows that each join of an executed plan returned."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return joined_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return joined_rows(node.plan())
    found = [node.metrics().apply("numOutputRows").value()] if "Join" in node.nodeName() else []
    return found + [n for i in range(node.children().size()) for n in joined_rows(node.children().apply(i))]


def shuffled_rows(node):
    """Rows that all shuffles of an executed plan wrote; a reused shuffle counts once."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return shuffled_rows(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
    return own + sum(shuffled_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_bands_of_paragraphs_are_shuffled_once(spark):
    # Made up: 500 paragraphs with bands of their own, but for one band that three share; one occurs twice.
    rows = [(i, [4 * i, 4 * i + 1, 4 * i + 2, -1 if i in (7, 8, 300) else 4 * i + 3]) for i in range(500)]
    found = passages._in_shared_bands(spark.createDataFrame(rows + rows[:1], "digest long, bands array<long>"))
    assert sorted((row.digest, row.band, row.first) for row in found.collect()) == [(i, -1, 7) for i in (7, 8, 300)]
    assert 0 < shuffled_rows(found._jdf.queryExecution().executedPlan()) <= len(rows) + 1 + 4 * len(rows)


def test_variants_that_are_not_similar_enough_make_no_pairs(spark):
    common = list(range(70))
    # Made up: 60 sets in one band with equal sketches; only the last two are similar enough.
    rows = [(i, 0, 0, 1, i, common + [1000 * i + j for j in range(1, 16)]) for i in range(1, 60)]
    rows.append((60, 0, 0, 1, 60, rows[-1][-1][:-1] + [-1]))
    frame = spark.createDataFrame(rows, "digest long, sketch long, sketch_2 long, band long, part long, shingles array<int>")
    links = passages._links_between_parts(frame.drop("shingles"), frame.select("digest", "shingles"))
    assert [tuple(row) for row in links.collect()] == [(59, 60)]
    assert max(joined_rows(links._jdf.queryExecution().executedPlan())) <= len(rows)  # all pairs would be 1,770


def test_passages_equal_brute_force(spark):
    """Paragraphs that are alike, also through others in between, form one passage."""
    rng, rows = random.Random(9), []
    for i in range(8):
        words = prose(700 + i, 80).replace(".", "").split()
        for k in range(8):  # each variant changes a word of the one before, so the ends of a chain differ a lot
            words = list(words)
            words[rng.randrange(80)] = f"other{i}x{k}"
            rows.append((100 * i + k, " ".join(words)))

    def runs(text):
        words = text.split()
        return {tuple(words[at:at + 5]) for at in range(len(words) - 4)}

    links = [(a, b) for a, text in rows for b, other in rows
             if a < b and len(runs(text) & runs(other)) >= 0.8 * len(runs(text) | runs(other))]
    want = defaultdict(set)
    for doc_id, top in smallest_reachable({doc_id for doc_id, _ in rows}, links).items():
        want[top].add(doc_id)
    found = defaultdict(set)
    for row in passages.repeated_passages(documents(spark, rows)).where("start = 0").collect():
        found[row.passage_id].add(row.doc_id)
    groups = {frozenset(ids) for ids in want.values() if len(ids) > 1}
    assert {frozenset(ids) for ids in found.values()} == groups and len(groups) >= 8
