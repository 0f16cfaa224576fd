"""Runs of repeated words equal those found by trying every period."""

import random

import plain

from vigil.llm.repetitions import collapse_repetitions, runs_of_texts


def test_random_words():
    rng = random.Random(8)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            kinds, words = rng.choice([1, 2, 3, 5]), []
            for _ in range(rng.randint(0, 8)):
                words += [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 2, 4, 5, 9])
            texts.append(words)
        assert runs_of_texts(texts) == [plain.word_runs(words) for words in texts]


def test_long_repetition_takes_no_square_time():
    assert runs_of_texts([[b"a", b"b"] * 100_000 + [b"c"]]) == [[(0, 200_000, 2)]]


def test_documents(spark, odd_documents, texts):
    more = spark.createDataFrame(
        [(100, "x y z " * 5 + "x y\tend"), (101, "la la la la la"), (102, "la la " * 6), (100, "repeated id " * 4), (None, None)],
        "doc_id long, text string",
    )
    documents = odd_documents.unionByName(more, allowMissingColumns=True)
    found = sorted((str(row.doc_id), [tuple(run) for run in row.runs], row.text) for row in collapse_repetitions(documents).collect())
    want = []
    for doc, text in texts(documents):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = plain.word_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        want.append((str(doc), runs, plain.collapsed(words, runs)))
    assert found == sorted(want)


def test_no_documents(spark):
    assert collapse_repetitions(spark.createDataFrame([], "doc_id long, text string")).count() == 0
