"""Near-copy classes equal those of all pairs compared exactly."""

import random

import numpy as np
import plain
import pytest

from vigil.llm import jobs
from vigil.functions.components import connected_components
from vigil.llm.near_copies import dart_signatures, drop_near_copies, near_copy_classes
from vigil.llm.words import mix


def shingle_set(text):
    own = plain.words(text)
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4) if own else 0)}


def plain_classes(rows):
    """Join every pair of texts at 0.8 or more, found by a count of common shingles."""
    sets = {doc: shingle_set(text) for doc, text in rows}
    label = {doc: doc for doc in sets}
    holders = {}
    for doc in sorted(sets):
        common = {}
        for s in sets[doc]:
            for other in holders.setdefault(s, []):
                common[other] = common.get(other, 0) + 1
            holders[s].append(doc)
        for other, n in common.items():
            if n >= 0.8 * (len(sets[doc]) + len(sets[other]) - n) - 1e-9 and label[doc] != label[other]:
                old, new = max(label[doc], label[other]), min(label[doc], label[other])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_classes_of_the_given_documents(spark, data_root, texts):
    documents = jobs.read_table(spark, str(data_root / "sf0.01"), "documents")
    found = {r.doc_id: r.class_id for r in near_copy_classes(documents).collect()}
    assert found == plain_classes(texts(documents))


def test_odd_documents(spark, odd_documents, texts):
    found = near_copy_classes(odd_documents).collect()
    expected = plain_classes(texts(odd_documents))
    assert {r.doc_id: r.class_id for r in found} == expected
    kept = drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_copy_classes(odd_documents.limit(0)).count() == 0


def test_a_large_group_is_led_in_parts(spark, monkeypatch):
    monkeypatch.setattr("vigil.llm.near_copies.PART_ROWS", 20)
    chance = random.Random(3)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for doc in range(120):
        own = list(base)
        own[chance.randrange(300)] = f"x{doc}"
        rows.append((doc, " ".join(own)))
    rows += [(1000 + k, " ".join(f"u{k}v{n}" for n in range(50))) for k in range(10)]
    classes = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in classes if r.doc_id < 1000} == {0}
    assert all(r.class_size == 1 for r in classes if r.doc_id >= 1000)


def edited(words, places, mark):
    return " ".join(f"{mark}x{k}" if k in places else word for k, word in enumerate(words))


def test_copies_that_only_resemble_their_original(spark):
    """Made-up texts: each copy is 0.84 like the original, but 0.71 like other copies."""
    chance = random.Random(4)
    rows = []
    for group in range(3):
        base = [f"g{group}w{k}" for k in range(300)]
        rows.append((group * 1000 + 500, " ".join(base)))
        rows += [(group * 1000 + k, edited(base, set(chance.sample(range(5, 295, 6), 5)), k)) for k in range(80)]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == plain_classes(rows) == {doc: doc // 1000 * 1000 for doc, _ in rows}


def test_pairs_in_different_parts_of_a_bucket(spark, monkeypatch):
    """Made-up chains: neighbours are 0.84 alike, texts further apart less than 0.8."""
    monkeypatch.setattr("vigil.llm.near_copies.PART_ROWS", 3)
    rows = []
    for chain in range(12):
        words = [f"c{chain}w{k}" for k in range(300)]
        for link in range(10):
            rows.append((chain * 100 + link, " ".join(words)))
            for k in range(5):
                words[5 + 29 * link + 6 * k] = f"c{chain}y{link}z{k}"
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == plain_classes(rows) == {doc: doc // 100 * 100 for doc, _ in rows}


@pytest.mark.parametrize("heavy", [1.0, 0.3, 5.0])
def test_signatures_estimate_weighted_similarity(heavy):
    element = mix(np.arange(1, 301, dtype=np.uint64))
    a, b = np.ones(300), np.ones(300)
    a[:100], b[:60], b[200:] = heavy, heavy, 0.5
    text = np.repeat([0, 1], 300)
    got = dart_signatures(text, np.tile(element, 2), np.concatenate([a, b]), 3, 4000)
    assert abs((got[0] == got[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04
    assert len(set(got[2].tolist())) == 1


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200, 201: 200}
