"""Every stage of the corpus pipeline on made-up documents with nulls, repeats and extra columns."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "lang_pred string, score double, component_id string, line int")


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(3, 9))) for _ in range(n))


ITEM = prose(99, 30)
NOTICE = "This notice stands at the foot of every page of the site and repeats."
TEXTS = {
    1: prose(1) + "\n" + NOTICE,
    2: prose(2) + "\n" + NOTICE,
    3: prose(3),
    4: prose(3) + " added",
    5: prose(5, 20) + " " + ITEM + " " + prose(6, 20),
    6: None,
    7: "",
    8: "123 456",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(i, text, None if i == 2 else "en", None, None, "own", 7.0, "own", 7) for i, text in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, docs, folder):
    """Rows by doc_id; columns stay, and those named like a stage's own are not touched."""
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = {r["doc_id"]: r for r in result.collect()}
    assert {(r["lang_pred"], r["score"], r["component_id"], r["line"]) for r in rows.values()} == {("own", 7.0, "own", 7)}
    return rows


def test_documents_without_letters_go_and_the_rest_have_a_language(spark, docs, folder):
    rows = kept(pipeline.keep_known_languages, spark, docs, folder)
    assert set(rows) == {1, 2, 3, 4, 5} and {r["lang"] for r in rows.values()} == {"en"}
    assert all(r["text"] == TEXTS[i] for i, r in rows.items())


def test_only_later_repeats_of_lines_go(spark, docs, folder):
    rows = kept(pipeline.drop_repeated_lines, spark, docs, folder)
    assert {i: r["text"] for i, r in rows.items()} == TEXTS | {2: prose(2), 4: ""}
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows.values())


def test_one_document_of_each_group_stays(spark, docs, folder):
    """Documents 3 and 4 are near copies; 6 and 7 both have no words."""
    assert set(kept(pipeline.keep_one_of_near_duplicates, spark, docs, folder)) == {1, 2, 3, 5, 6, 8}


def test_documents_with_benchmark_items_go(spark, docs, folder):
    assert set(kept(pipeline.drop_benchmark_leaks, spark, docs, folder)) == set(TEXTS) - {5}


def test_all_documents_are_packed(spark, docs, folder):
    pieces = pipeline.pack_into_sequences(spark, docs, folder).collect()
    assert {r["doc_id"] for r in pieces} == set(TEXTS)


def test_stages_take_empty_tables(spark, docs, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_follow_each_other(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    assert {r["doc_id"] for r in pipeline.run(spark, folder).collect()} == {1, 2, 3, 4}
