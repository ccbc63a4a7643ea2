"""The corpus pipeline on a small made-up corpus, stage by stage."""

import corpus_pipeline
from tests.llm.data import ODD, documents, prose


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    shared = prose(500, 60)
    rows = [(100 + i, prose(i, 80) + (" zorkel" if i % 5 == 0 else ""), "ab"[i % 2]) for i in range(80)]  # a made-up insult
    rows += [(300, rows[1][1], "a"), (301, rows[2][1] + "\n" + shared, "b"), (302, prose(400, 80) + "\n" + shared, "a")]
    rows += [(302, prose(401, 80), "a")]  # another text under a repeated id
    documents(spark, rows + ODD).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1, int("zorkel" in text)) for doc_id, text, _ in rows[:80]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, columns, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), None, {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns

    clean = {doc_id for doc_id, text, _ in rows if "zorkel" not in text}
    ids = {name: [row.doc_id for row in found if (row.doc_id or 0) >= 100] for name, found in kept.items()}
    assert set(ids["toxicity"]) == clean
    assert set(ids["near copies"]) == clean - {300} and ids["near copies"].count(302) == 2
    assert sorted(ids["repeated passages"]) == sorted(ids["near copies"])
    middle = " ".join(shared.split()[12:48])
    assert sum(middle in (row.text or "") for row in kept["repeated passages"]) == 1
    assert set(ids["source mix"]) <= clean and len(ids["source mix"]) > len(clean)
    packed = {row.doc_id for row in kept["packing"]}
    assert packed == {row.doc_id for row in kept["source mix"]}
