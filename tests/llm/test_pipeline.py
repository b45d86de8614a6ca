"""The stages of the corpus pipeline on small made-up tables, and all of them on the smallest folder."""

import random

import corpus_pipeline

#: Extra columns bear names that the stages use themselves.
DOCS = "doc_id long, text string, id string, text_key string, leak_id string, doc string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", None, "b", "c") for i, t in rows], DOCS)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())


def test_one_document_of_each_group_stays(spark):
    text = prose(1)
    near = text[:-5] + "zzzzz"
    rows = [(4, text), (2, near), (3, text), (3, text), (7, prose(2)), (8, None), (9, ""), (10, "one"), (11, "one"),
            (None, prose(3)), (None, prose(3)), (0, prose(4))]
    table = docs(spark, rows)
    got = corpus_pipeline.one_of_each_group(spark, table, "")
    assert got.columns == table.columns
    kept = ids(got)
    assert kept.count((False, 2)) == 1 and not {(False, 3), (False, 4)} & set(kept)
    assert {(False, i) for i in (0, 7, 8, 9, 10)} <= set(kept) and kept.count((True, 0)) == 1
    assert corpus_pipeline.one_of_each_group(spark, table.limit(0), "").count() == 0


def test_texts_are_moved_once(spark):
    plan = corpus_pipeline.one_of_each_group(spark, docs(spark, [(1, prose(1))]), "")._jdf.queryExecution().executedPlan()
    moved = [line for line in plan.toString().splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 2, moved  # the documents and the keys of those that stay


def test_documents_with_passages_go(spark, tmp_path):
    item = prose(5, 30)
    bench = [(1, item), (2, "the"), (3, None), (4, "one two three four five six")]
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{prose(6)} {item} {prose(7)}"), (2, f"the {prose(8)}"), (3, None), (4, ""), (None, item),
            (5, "And one two three four five six."), (None, prose(9)), (0, item)]
    got = corpus_pipeline.without_benchmarks(spark, docs(spark, rows), str(tmp_path))
    assert ids(got) == [(False, 2), (False, 3), (False, 4), (True, 0)] and "leak_id" in got.columns


def test_the_whole_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = corpus_pipeline.run(spark, folder).collect()
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id for r in got} < known and len(got) > len(known) / 2
    assert all(r.pieces for r in got) and len({(r.doc_id, r.sample) for r in got}) == len(got)
