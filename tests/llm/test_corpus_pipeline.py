"""Every stage of the corpus pipeline on small tables with odd rows; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars int, items string, kept string, tile int"


def prose(rng, lines=4):
    return "\n".join(" ".join(rng.choice(["one", "two", "tree", "sea"]) + rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(12)) for _ in range(lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad texts with labels, a copy, a near copy, a shared passage, a leaked item, and rows without ids or text."""
    rng = random.Random(8)
    good = [prose(rng) for _ in range(40)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    item, shared = prose(rng, 1), prose(rng, 6)
    special = [good[0], good[1] + " end", prose(rng) + "\n" + item, prose(rng, 9) + "\n" + shared, prose(rng, 9) + "\n" + shared]
    rows = [(i, t, "xx", len(t), "own", "own", 1) for i, t in enumerate(good + bad + special)]
    rows += [rows[3], (None, good[5], None, None, None, None, None), (900, None, None, None, None, None, None), (901, "", "", 0, "", "", 0)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(None, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns[: len(docs.columns)] == docs.columns
        ids[name] = {r["doc_id"]: r["text"] for r in found.collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    good, special = set(range(40)), {80, 81, 82, 83, 84}
    assert good | special <= set(ids["drop low quality"]) and not set(range(40, 80)) & set(ids["drop low quality"])
    assert set(before) - set(ids["drop near duplicates"]) == {80, 81}
    assert set(ids["cut repeated text"]) == set(before)
    assert len(ids["cut repeated text"][83]) < len(before[83]) and ids["cut repeated text"][10] == before[10]
    assert set(before) - set(ids["drop benchmark leaks"]) == {82}
    assert ids["encode tokens"] == before


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_the_whole_pipeline(spark, folder):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {2, 10, 39, 83, 84} <= set(rows) and not {50, 80, 81, 82} & set(rows)
