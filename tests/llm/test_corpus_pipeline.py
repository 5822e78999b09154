import os

import corpus_pipeline
from tributary.llm import decontamination, similarity_join


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text]
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "tokens":
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert len(kept["language"]) > 990
    texts = [r.text for r in kept["near_copies"].values()]
    assert len(set(texts)) == len(texts) < len(kept["language"])
    assert similarity_join.similar_groups(spark.read.parquet(str(tmp_path / "near_copies"))).filter("doc_id != component_id").count() == 0
    leaked = {d for d, r in kept["near_copies"].items() if any(b in r.text for b in benchmark)}
    assert leaked and not leaked & kept["decontamination"].keys()
    assert len(kept["decontamination"]) >= len(kept["near_copies"]) - len(leaked) - 5
    assert kept["tokens"].keys() == kept["decontamination"].keys()


def test_columns_of_any_name_and_copies_with_one_id(spark):
    text = " ".join(f"word{n}" for n in range(60))  # made up, as are all rows
    rows = [(1, text, "a"), (1, text + " more", "b"), (2, text, "c"), (None, text, "d"), (3, "x", "e"), (3, "x", "e"), (4, None, "f"), (5, "", "g"), (6, "item text of five words here", "h")]
    names = ("leaked", "other_id", "row", "text_hash", "other")
    docs = spark.createDataFrame([(*r, *r[2:] * 4) for r in rows], f"doc_id long, text string, {' string, '.join(names)} string")
    kept = similarity_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) in ([*"aefgh"], [*"befgh"])
    items = spark.createDataFrame([(1, "item text of five words")], "item_id long, text string")
    clean = decontamination.without_leaks(docs, items)
    assert clean.columns == docs.columns and sorted(r.row for r in clean.collect()) == [*"abcdeefg"]


def test_odd_rows_pass(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0
