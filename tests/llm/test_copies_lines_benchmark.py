"""Exact copies, repeated lines and benchmark matches equal plain-Python versions."""

import plain
import pytest

from vigil.llm import jobs
from vigil.llm.contamination import drop_contaminated, find_matches, judge_documents
from vigil.llm.exact_copies import drop_exact_copies, mark_exact_copies
from vigil.llm.repeated_lines import drop_repeated_lines


def by_id(frame):
    rows = frame.collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def test_copies_of_the_given_documents(spark, tables, texts):
    rows = texts(jobs.read_table(spark, tables, "documents"))
    assert by_id(jobs.exact_copies_job(spark, tables)) == plain.exact_copies(rows)


def test_lines_of_the_given_documents(spark, tables, texts):
    rows = texts(jobs.read_table(spark, tables, "documents"))
    assert by_id(jobs.repeated_lines_job(spark, tables)) == plain.repeated_lines(rows)


def test_benchmark_in_the_given_documents(spark, tables, texts):
    rows = texts(jobs.read_table(spark, tables, "documents"))
    items = [tuple(r) for r in jobs.read_table(spark, tables, "benchmark").select("item_id", "text").collect()]
    assert by_id(jobs.contamination_job(spark, tables)) == plain.contamination(rows, items)


def test_odd_copies(odd_documents, texts):
    expected = plain.exact_copies(texts(odd_documents))
    assert by_id(mark_exact_copies(odd_documents)) == expected
    kept = drop_exact_copies(odd_documents.union(odd_documents))
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, v in expected.items() if v[2])
    assert mark_exact_copies(odd_documents.limit(0)).count() == drop_exact_copies(odd_documents.limit(0)).count() == 0


def test_rows_without_an_id_are_copies_too(spark):
    rows = spark.createDataFrame([(None, "a b"), (7, "ab "), (None, "c")], "doc_id long, text string")
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in mark_exact_copies(rows).collect()) == [
        (0, 1, True), (7, 2, False), (7, 2, True),
    ]


def test_a_group_of_copies_that_holds_most_rows(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, concat('text ', id), 'the  copy') as text")
    marked = mark_exact_copies(rows)
    assert marked.where("group_size = 3000 and keep_id = 1").count() == 3000
    assert drop_exact_copies(rows).count() == 1001


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_odd_lines(odd_documents, texts, batches):
    cleaned = drop_repeated_lines(odd_documents, batches)
    found = {r.doc_id: (r.n_lines, r.n_dropped, plain.sha(r.text)) for r in cleaned.collect()}
    assert found == plain.repeated_lines(texts(odd_documents))
    assert drop_repeated_lines(odd_documents.limit(0), batches).count() == 0


def test_rows_that_repeat_an_id_are_one_document(spark):
    line = "a line that is long enough"
    rows = spark.createDataFrame([(1, line), (1, line), (2, line), (None, "x")], "doc_id long, text string")
    assert drop_repeated_lines(rows).where("n_dropped > 0").count() == 0
    more = rows.union(spark.createDataFrame([(None, line)], rows.schema))
    assert drop_repeated_lines(more).where("n_dropped > 0").count() == 3


ITEMS = [(1, "a b c d e f g h i j k l m n o"), (2, "Word word"), (3, None), (4, ""), (5, "é"), (1, "a b c"), (6, "x" * 9)]


def test_odd_benchmark(spark, odd_documents, texts):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    judged = judge_documents(odd_documents, items).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
    expected = plain.contamination(texts(odd_documents), ITEMS)
    assert by_id(judged) == expected
    kept = drop_contaminated(odd_documents, items)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, v in expected.items() if not v[4])
    assert judge_documents(odd_documents, items.limit(0)).where("n_hit > 0").count() == 0
    assert judge_documents(odd_documents.limit(0), items).count() == 0


def test_longest_match_and_its_place(spark, monkeypatch):
    monkeypatch.setattr("vigil.llm.contamination.BLOCK_ITEMS", 1)
    item = " ".join(f"w{k}" for k in range(30))
    text = "before, " + " ".join(f"W{k}" for k in range(5, 25)) + ". after w1 w2"
    documents = spark.createDataFrame([(1, text), (2, "w1 w2")], "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", "after w1")], "item_id string, text string")
    found = {r.doc_id: sorted(map(tuple, r.matches)) for r in find_matches(documents, items).collect()}
    assert found == {1: [("a", 5, 1, 20), ("b", 0, 21, 2)], 2: []}
