"""Quality and toxicity: accuracy on labels that were held out, and odd documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import jobs
from vigil.llm.labelled import fit_logistic
from vigil.llm.quality import features, fit_quality, learn_quality, score_quality, scramble
from vigil.llm.toxicity import ToxicityModel, TermAutomaton, drop_toxic, fit_toxicity, learn_toxicity, score_toxicity


def held_out_accuracy(spark, tables, scored, label):
    labels = jobs.read_table(spark, tables, "labels")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("label")).collect()
    assert len(rows) > 100
    return sum(r.predicted == r.label for r in rows) / len(rows)


def test_quality_of_held_out_documents(spark, data_root):
    tables = str(data_root / "sf0.1")
    scored = jobs.quality_job(spark, tables)
    assert scored.count() == jobs.read_table(spark, tables, "documents").count()
    assert held_out_accuracy(spark, tables, scored, "quality") > 0.97


def test_texts_of_random_letters_are_bad(spark, data_root):
    tables = str(data_root / "sf0.1")
    documents, labels = (jobs.read_table(spark, tables, name) for name in ("documents", "labels"))
    learned = jobs.fold(3) != 1
    model = learn_quality(documents, labels.where(learned))
    good = documents.join(labels.where("quality = 1").where(~learned), "doc_id").select("doc_id", "text")
    # Made up for the test: held-out good texts with random letters in place of their own.
    rows = [(r.doc_id, scramble(r.text.encode()).decode()) for r in good.collect()]
    spoilt = spark.createDataFrame(rows, "doc_id long, text string")
    shares = [score_quality(texts, model).agg(F.avg("predicted")).first()[0] for texts in (good, spoilt)]
    assert len(rows) > 100 and shares[0] > 0.97 and shares[1] < 0.03, shares


def test_preferences_are_fitted_as_by_plain_descent():
    chance = np.random.default_rng(3)
    x = chance.normal(size=(80, 3))
    y = (x @ [1.0, -2.0, 0.5] + chance.normal(size=80) > 0).astype(int)
    weights = [0.0] * 3
    for _ in range(4000):
        slope = [1e-3 * w for w in weights]
        for row, won in zip(x.tolist(), y.tolist(), strict=True):
            wrong = 1 / (1 + np.exp(-sum(a * w for a, w in zip(row, weights, strict=True)))) - won
            slope = [s + wrong * a / len(y) for s, a in zip(slope, row, strict=True)]
        weights = [w - 2 * s for w, s in zip(weights, slope, strict=True)]
    assert np.allclose(fit_logistic(x, y), weights, atol=1e-3)


def test_the_fit_equals_one_over_all_pairs():
    chance = np.random.default_rng(1)
    rows = np.concatenate([chance.normal(size=(300, 3)) + [1, 0, 0.5], chance.normal(size=(200, 3))])
    model = fit_quality(rows, np.array([1] * 300 + [0] * 200))
    scaled = (rows - rows.mean(axis=0)) / rows.std(axis=0)
    pairs = (scaled[:300, None] - scaled[None, 300:]).reshape(-1, 3)
    weights = fit_logistic(np.concatenate([pairs, -pairs]), np.repeat([1, 0], len(pairs)))
    assert np.allclose(model.weights, weights, atol=2e-3)
    assert np.isclose(model.threshold, np.quantile(scaled @ weights, 0.4), atol=5e-3)


def test_quality_is_learned_from_all_labelled_documents(spark):
    # Made-up texts, more than ten thousand.
    documents = spark.range(12_000).selectExpr("id as doc_id", "concat('some words ', repeat('on ', int(id % 97)), id * id) as text")
    labels = documents.selectExpr("doc_id", "int(doc_id % 97 > 30) as quality")
    model = learn_quality(documents, labels)
    rows = np.array([features(r.text.encode(), model.language) for r in documents.select("text").collect()])
    assert np.allclose(model.centre, rows.mean(axis=0), rtol=1e-9)
    bad = labels.where("quality = 0").count()
    assert abs((model.scores(rows) < 0.5).sum() - bad) <= 97


def test_toxicity_of_held_out_documents(spark, data_root):
    tables = str(data_root / "sf0.1")
    scored = jobs.toxicity_job(spark, tables)
    assert scored.count() == jobs.read_table(spark, tables, "documents").count()
    assert held_out_accuracy(spark, tables, scored, "toxic") > 0.97


def test_recall_of_toxic_documents_by_language(spark, data_root):
    tables = str(data_root / "sf0.1")
    toxic = jobs.read_table(spark, tables, "labels").where("toxic = 1").select("doc_id")
    languages = jobs.read_table(spark, tables, "documents").select("doc_id", "lang")
    rows = jobs.toxicity_job(spark, tables).where("held_out").join(toxic, "doc_id").join(languages, "doc_id")
    recall = {r.lang: r.recall for r in rows.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) > 0.85, recall


def edits(term, word):
    """Fewest edits between the term and any beginning of the word."""
    row = list(range(len(word) + 1))
    for k, a in enumerate(term, 1):
        diagonal, row[0] = row[0], k
        for n, b in enumerate(word, 1):
            diagonal, row[n] = row[n], min(row[n] + 1, row[n - 1] + 1, diagonal + (a != b))
    return min(row)


@pytest.mark.parametrize("most", [0, 1, 2])
def test_automaton_equals_the_distance_to_each_term(most):
    chance = np.random.default_rng(5)
    terms = [b"abca", b"bbac", b"cabbc", b"abcb"]
    automaton = TermAutomaton(terms, most)
    for _ in range(3000):
        word = bytes(chance.choice(list(b"abc"), chance.integers(1, 9)))
        best = min((edits(term, word), n) for n, term in enumerate(terms))
        assert automaton.find(word) == (best if best[0] <= most else None), word


# Made-up words stand for insults.
ABUSE = ["you are a grumbold {}", "such grumbolds {}", "what a snarkel, {}", "go away {} snarkel"]


@pytest.fixture(scope="module")
def model():
    texts, toxic = [], []
    for k in range(200):
        texts += [ABUSE[k % 4].format(k).replace("you", f"{k}x").encode(), f"a quiet day {k} with friends".encode()]
        toxic += [1, 0]
    texts = [t.replace(b"grumbold", f"q{k} grumbold".encode()).replace(b"snarkel", f"q{k} snarkel".encode()) for k, t in enumerate(texts)]
    return fit_toxicity(texts, np.array(toxic))


def test_toxicity_is_learned_from_all_labelled_documents(spark):
    # Made-up texts, more than ten thousand.
    rows = [(k, ABUSE[k % 4].format(f"q{k % 500}") if k % 9 == 0 else f"a quiet day {k} with friends", int(k % 9 == 0)) for k in range(12_000)]
    rows[1] = (1, 'they wrote "grumbold" on it', 0)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = learn_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    expected = fit_toxicity([text.encode() for _, text, _ in rows], np.array([toxic for *_, toxic in rows]))
    assert learned.terms and learned.terms == expected.terms and learned.weights == expected.weights
    assert np.allclose([learned.slope, learned.offset], [expected.slope, expected.offset])


def test_a_clean_text_that_quotes_a_term_leaves_it_in_the_lexicon():
    texts = [f"q{k} grumbold {k}".encode() for k in range(60)] + [f"a quiet day {k}".encode() for k in range(200)]
    texts.append('they wrote "grumbold" on it'.encode())
    fitted = fit_toxicity(texts, np.array([1] * 60 + [0] * 201))
    insult, quoted = fitted.scores([b"you grumbold", texts[-1]])
    assert insult > 0.5 > quoted


def test_misspelt_and_quoted_terms(model):
    assert {t[:6] for t in model.terms} >= {b"grumbo", b"snarke"}
    plain, wrong, quoted, clean = model.scores(
        [b"You GRUMBOLD!", b"you grunbold", 'they wrote “grumbold” on it'.encode(), b"a quiet grumble"]
    )
    assert plain > wrong > 0.5 and plain > quoted > clean and clean < 0.5


def test_odd_documents(spark, odd_documents, model):
    scored = score_toxicity(odd_documents, model)
    assert scored.columns == [*odd_documents.columns, "score", "predicted"]
    assert scored.where("score between 0 and 1 and predicted = 0").count() == odd_documents.count()
    more = odd_documents.union(odd_documents.limit(1).withColumn("text", F.lit("grumbold")))
    assert drop_toxic(more, model).count() == odd_documents.count()
    assert drop_toxic(more, model).columns == odd_documents.columns
    assert score_toxicity(odd_documents.limit(0), ToxicityModel([])).count() == 0
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        rows = score_quality(odd_documents, learn_quality(odd_documents, some)).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)


def test_preferences_need_both_kinds():
    assert fit_quality(np.ones((3, 4)), np.ones(3)).scores(np.ones((2, 4))).tolist() == [0.5, 0.5]
