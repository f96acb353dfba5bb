"""Every stage on made-up documents with odd rows, and the whole run over a small table."""

import os
import random

import corpus_pipeline as pipeline


def made_up_documents(spark, root):
    words = {"en": "the of and to in is that for with house garden water street people".split(),
             "de": "der die und das ist nicht mit für haus garten wasser straße leute".split()}
    rng = random.Random(1)
    item = " ".join(f"item{i}" for i in range(30))
    rows = [(i, " ".join(rng.choices(words[lang], k=60)), lang) for i in range(40) for lang in [rng.choice(["en", "de"])]]
    rows += [(100, rows[3][1], "en"), (101, rows[4][1] + " und item0 " + item, "de"), (102, None, "en"), (103, "12 !", None),
             (104, "", "de"), (105, "the house of a.b@c.example and the garden", "en"), (None, "the water and the street", "en")]
    rows += [rows[5]]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, n_chars long, score string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return docs


def test_stages_in_turn(spark, tmp_path):
    root = f"file://{tmp_path}"
    docs = made_up_documents(spark, root)
    kept = pipeline.keep_known_languages(spark, docs, root)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {102, 103, 104}
    kept = pipeline.drop_near_duplicates(spark, kept, root)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [
        *((False, i) for i in [*range(40), 101, 105]), (True, 0)]
    kept = pipeline.drop_benchmark_copies(spark, kept, root)
    assert kept.columns == docs.columns and kept.where("doc_id = 101").count() == 0 and kept.count() == 42
    kept = pipeline.redact_personal_data(spark, kept, root)
    row = kept.where("doc_id = 105").first()
    assert row.text == "the house of [email] and the garden" and row.n_chars == len(row.text)
    tokens = pipeline.tokenize(spark, kept, root)
    assert {(r.doc_id, r.text) for r in tokens.collect()} == {(r.doc_id, r.text) for r in kept.collect()}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0


def test_run_over_a_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = pipeline.run(spark, root)
    assert 0 < got.count() <= spark.read.parquet(f"{root}/documents.parquet").count()
