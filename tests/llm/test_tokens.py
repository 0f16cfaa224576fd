"""Token ids equal those of the tokenizers library; files give back what was written."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vigil.llm import jobs
from vigil.llm.chunks import ChunkEncoder
from vigil.llm.token_files import _encoder, pack_ids, read_token_files, unpack_ids, write_token_files
from vigil.llm.trie_bpe import Vocabulary, digest_round_trip, encode_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.vocabulary_file())


@pytest.fixture(scope="module")
def spec():
    with open(jobs.vocabulary_file(), encoding="utf-8") as file:
        return file.read()


def library_ids(tokenizer, texts):
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def odd_strings():
    """Made-up mixtures of white space, scripts, contractions and special tokens."""
    pieces = [" ", "  ", "   ", "\n", "\t ", " ", " ", "\u0085", "\x1c", "a", "the", "'s", "'ll", "don't", "é",
              "<|endoftext|>", "<|end", "123", "٣", "漢字", "🙂", "́", "!!", "...", "aaaaaaaa", "ABC", "࢏", "\r\n"]
    chance = random.Random(7)
    return ["".join(chance.choices(pieces, k=chance.randint(1, 14))) for _ in range(6000)]


def test_trie_encodes_like_the_library(tokenizer, spec):
    texts = [*odd_strings(), "a" * 5000, "ab" * 300 + " " + "é" * 400]
    vocabulary = Vocabulary(spec)
    encoder = ChunkEncoder(vocabulary.encode_words, vocabulary.added, limit=2000)
    for start in range(0, len(texts), 500):
        part = texts[start : start + 500]
        found = [np.frombuffer(x, "<u4") for x in encoder.encode(part)]
        for text, ids, expected in zip(part, found, library_ids(tokenizer, part), strict=True):
            assert ids.tolist() == expected, text
            assert vocabulary.decode(ids) == tokenizer.decode(expected, skip_special_tokens=False)


def test_token_files_encode_like_the_library(tokenizer, spec):
    texts = [*odd_strings(), " " * 300_000 + "x"]
    found = [np.frombuffer(_encoder(spec).encode(text), "<u4").tolist() for text in texts]
    assert found == library_ids(tokenizer, texts)


def test_round_trip_of_the_given_documents(spark, data_root, tokenizer, texts):
    tables = str(data_root / "sf0.01")
    rows = texts(jobs.read_table(spark, tables, "documents"))
    expected = {}
    for (doc, text), ids in zip(rows, library_ids(tokenizer, [t for _, t in rows]), strict=True):
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected[doc] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest())
    found = jobs.token_round_trip_job(spark, tables).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == expected


def expected_files(rows, tokenizer):
    start, out = 0, {}
    rows = sorted(rows)
    for (doc, _), ids in zip(rows, library_ids(tokenizer, [t for _, t in rows]), strict=True):
        ids = np.array([*ids, jobs.END_ID], "<u4")
        out[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    return out


def test_files_of_the_given_documents(spark, data_root, tokenizer, texts):
    tables = str(data_root / "sf0.01")
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.token_files_job(spark, tables).collect()}
    assert found == expected_files(texts(jobs.read_table(spark, tables, "documents")), tokenizer)


def test_odd_documents(spark, odd_documents, tokenizer, texts, scratch, monkeypatch):
    monkeypatch.setattr("vigil.llm.token_files.BLOCK_IDS", 10)
    write_token_files(odd_documents.repartition(3), jobs.vocabulary_file(), jobs.END_ID, f"{scratch}/files")
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{scratch}/files").collect()}
    assert found == expected_files(texts(odd_documents), tokenizer)
    encoded = encode_documents(odd_documents, jobs.vocabulary_file())
    ids = library_ids(tokenizer, [t for _, t in texts(odd_documents)])
    assert [r.token_ids for r in encoded.orderBy("doc_id").collect()] == ids
    assert encoded.columns == [*(c for c in odd_documents.columns if c != "text"), "token_ids", "n_tokens"]
    assert digest_round_trip(odd_documents.limit(0), jobs.vocabulary_file()).count() == 0
    write_token_files(odd_documents.limit(0), jobs.vocabulary_file(), jobs.END_ID, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 70_001, dtype=np.uint64).astype(np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    for start, end in ((0, len(ids)), (3, 4), (65_530, 65_545), (70_001, 70_001)):
        assert (unpack_ids(packed, bits, start, end) == ids[start:end]).all()
