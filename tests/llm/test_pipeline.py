"""Stages of the corpus pipeline on small made-up rows whose ids are missing or repeat."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(number, text, "en", len(text)) for number, text in rows], COLUMNS)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copy, other, third = "one two three four five six", "seven eight nine ten eleven twelve", "red green blue black white"
    rows = [(1, copy), (1, copy), (None, copy), (2, copy), (2, other), (None, third), (None, third)]
    found = corpus_pipeline.one_of_each_group(spark, _docs(spark, rows), "")
    assert found.columns == ["doc_id", "text", "lang", "n_chars"]
    assert sorted((r.text, r.doc_id) for r in found.collect()) == sorted([(copy, 1), (other, 2), (third, None)])


def test_only_the_row_with_a_benchmark_item_goes(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil purple tea"
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"a {item} b"), (1, "a text of its own"), (None, item)]
    found = corpus_pipeline.free_of_benchmarks(spark, _docs(spark, rows), str(tmp_path))
    assert [(r.doc_id, r.text) for r in found.collect()] == [(1, "a text of its own")]


def test_texts_in_no_known_language_go(spark):
    some, english = random.Random(2), "the old man and his dog went down to the river when it was still dark and cold".split()
    rows = [(i, " ".join(some.choices(english, k=400)), "en", 0) for i in range(60)]
    rows += [(100, "人人生而自由在尊严和权利上一律平等", None, 0), (101, "Всі люди народжуються вільними", None, 0),
             (102, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności", None, 0), (103, "12 34", None, 0),
             (104, "the dog and the river 人人生", None, 0), (104, "人人生而自由", None, 0)]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert sorted(r.doc_id for r in found) == [*range(60), 104]


def test_every_row_loses_its_own_personal_data(spark):
    # Made-up addresses.
    rows = [(None, "write to ann@example.org now"), (1, "bob@example.org wrote"), (1, "so did, later on, eve@example.org"),
            (2, None), (3, "nothing here")]
    docs = spark.createDataFrame([(number, text, "en", 0) for number, text in rows], COLUMNS)
    found = corpus_pipeline.without_personal_data(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {
        (None, "write to [email] now"), (1, "[email] wrote"), (1, "so did, later on, [email]"), (2, None), (3, "nothing here")}


def test_terms_that_disclose_an_address_go_from_rows_without_an_id(spark):
    # Made-up texts: one name stands beside one address only.
    rows = [(None, f"{a} {a}{a} Zebulon ann@example.org {b}") for a, b in (("red", "house"), ("green", "tree"), ("blue", "sea"))]
    rows += [(i, "red green blue house tree sea") for i in range(40)]
    found = corpus_pipeline.without_personal_data(spark, _docs(spark, rows), "").collect()
    assert len(found) == 43 and not any("Zebulon" in r.text or "@" in r.text for r in found)


@pytest.mark.parametrize("stage", [function for _, function in corpus_pipeline.STAGES])
def test_stages_take_empty_tables_and_columns_of_any_name(spark, tmp_path, stage):
    spark.createDataFrame([(9, "one two three four five six")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a text", "en", 6, 5, "x", 7), (2, None, None, None, None, None, None)],
                                 f"{COLUMNS}, row int, terms string, ROW_ int")
    found = stage(spark, docs, str(tmp_path))
    if stage is not corpus_pipeline.tokens:
        assert found.columns == docs.columns
    assert found.collect() and stage(spark, docs.limit(0), str(tmp_path)).collect() == []
