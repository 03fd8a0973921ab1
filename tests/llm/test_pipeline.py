from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a made-up benchmark of one item."""
    folder = tmp_path_factory.mktemp("tables")
    item = "which of these seven invented rivers flows past the old mill before it reaches the sea in autumn"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), item


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_stages_take_odd_rows_and_return_whole_documents(stage, spark, corpus, no_rows, tables):
    # Columns named like those that the stages work with.
    docs = corpus.selectExpr("*", "7 as _copies", "'x' as copies", "'y' as _document")
    given = Counter(tuple(r) for r in docs.collect())
    got = stage(spark, docs.union(docs), tables[0])
    rows = [tuple(r)[: len(docs.columns)] for r in got.collect()]
    assert got.columns[: len(docs.columns)] == docs.columns
    assert rows and set(rows) <= set(given)
    assert stage(spark, no_rows, tables[0]).collect() == []


def test_each_stage_decides(spark, tables):
    folder, item = tables
    # Made-up documents: 0 to 29 are clean, 30 copies 0, 31 holds the benchmark item and 32 is too short.
    texts = [" ".join(f"t{i}x{k}" for k in range(40)) for i in range(30)]
    texts += [texts[0], " ".join(f"u{k}" for k in range(20)) + " " + item, "too short"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    gone = {"keep_good_quality": {32}, "keep_one_of_similar": {30}, "drop_benchmark_leaks": {31}, "mix_to_weights": set(), "assign_to_shards": set()}
    for _, stage in corpus_pipeline.STAGES:
        ids = {r.doc_id for r in stage(spark, docs, folder).collect()}
        missing = set(range(33)) - ids - ({32} if stage is corpus_pipeline.keep_one_of_similar else set())
        assert missing == gone[stage.__name__], stage.__name__
