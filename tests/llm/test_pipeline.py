"""The stages from raw documents to packed sequences."""

import corpus_pipeline
from tests.llm.corpus import ODD_ROWS, SCHEMA, documents, words

COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def test_stages_take_effect(spark, tmp_dir):
    rows = [(100 + k, words(k, 80 + k), "en", "web" if k % 3 else "book", 0) for k in range(40)]
    rows += [(300 + k, rows[k][1] + " more.", "en", "web", 0) for k in range(10)]
    documents(spark, rows + ODD_ROWS).write.parquet(f"{tmp_dir}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_dir}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{k}")
        docs = spark.read.parquet(f"{tmp_dir}/{k}")
        if name != "packing":
            assert docs.columns == COLUMNS
        seen[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {100 + k for k in range(40)} | {300 + k for k in range(10)} <= seen["quality_rules"]
    assert not {1, 2, 3, 7} & seen["quality_rules"]
    assert {100 + k for k in range(40)} <= seen["near_duplicates"] and not {300 + k for k in range(10)} & seen["near_duplicates"]
    assert seen["repeated_spans"] == seen["near_duplicates"]
    assert seen["packing"] == seen["source_mix"] <= seen["repeated_spans"]
    assert corpus_pipeline.run(spark, tmp_dir).count() == docs.count()


def test_an_empty_table(spark, tmp_dir):
    documents(spark, []).write.parquet(f"{tmp_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0


def test_columns_named_like_those_of_an_operator_keep_their_values(spark, tmp_dir):
    clashes = ("quality", "kept", "n_bytes", "n_removed", "n_spans", "others", "row", "id", "component", "size", "copies")
    docs = documents(spark, [(k, words(k, 90), "en", "web", 0) for k in range(12)], clashes)
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{k}")
        docs = spark.read.parquet(f"{tmp_dir}/{k}")
        assert docs.columns == [*COLUMNS, *clashes], name
        assert docs.select(*clashes).distinct().collect() == [("own",) * len(clashes)], name
