"""Token ids, files and totals against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import bpe, token_counts, token_files, token_ids
from cohortlens.llm.corpus import new_folder, tokenizer_file

# made up for the tests: odd white space, letters of many scripts, special tokens, long words
TEXTS = [
    None, "", " \n\t", "Plain words, twice: plain words.", "it's I'LL DON'T 'S", "ΑΣ ΟΔΟΣ İstanbul Ça é é",
    "a b　c ", "北京大学 の 中", "😀😀 👍🏽 ½ x²", "mix<|endoftext|>ed <|startoftext|> <|end", "\x01 \x01a", "z" * 5000,
    "12345 3.14e-10 a1b2", "́ lone mark", "</w> a</w>b", "aaaaaaa" * 9,
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_encoding_and_decoding_match_the_library(documents, by_id, path, library):
    docs = documents(list(enumerate(TEXTS))).withColumn("ids", F.lit("clash"))
    got = by_id(bpe.round_trip_digests(docs, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids), text
        assert got[i]["ids_sha256"] == hashlib.sha256(packed(ids)).hexdigest(), text
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest(), text


def test_documents_decode_to_their_tokens(documents, by_id, path, library):
    encoded = bpe.encode_documents(documents(list(enumerate(TEXTS))), path)
    for i, row in by_id(bpe.decode_documents(encoded, path)).items():
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert ids == library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_new_chunks_are_split_into_words_together(monkeypatch, path, library):
    with open(path, encoding="utf-8") as file:
        encoder = token_ids.FastEncoder(file.read())
    monkeypatch.setattr(token_ids, "REMEMBERED_CHUNKS", 6)
    texts = [t or "" for t in TEXTS]
    plain = [t for t in texts if "<|" not in t]
    for group in (texts, plain[:6], plain[3:9], texts):
        got = encoder.encode([t.encode() for t in group])
        assert got == [packed(library.encode(t, add_special_tokens=False).ids) for t in group]
    # only chunks with special tokens are split one by one
    monkeypatch.setattr(encoder.tokenizer, "words", None)
    assert len(encoder.encode([t.encode() for t in plain])) == len(plain)


def test_ascii_needs_no_unicode_normalisation(monkeypatch, path, library):
    with open(path, encoding="utf-8") as file:
        encoder = token_ids.FastEncoder(file.read())
    monkeypatch.setattr(encoder.tokenizer, "_normalize", None)
    letters = [chr(i) for i in range(128)]
    texts = [f"{a}{b} It{a}S{b}" for a in letters for b in letters]
    got = encoder.encode([t.encode() for t in texts])
    assert got == [packed(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_files_hold_ids_in_document_order(spark, documents, path, library):
    folder = new_folder(spark, "test-token-files")
    rows = [(100 - i, text) for i, text in enumerate(TEXTS)]
    token_files.write_token_files(documents(rows).repartition(5), folder, path, end_id=1)
    got = token_files.with_checksum(token_files.read_token_files(spark, folder)).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert row == (doc_id, start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)


def test_files_of_nothing(spark, documents, path):
    folder = new_folder(spark, "test-token-files")
    token_files.write_token_files(documents([]), folder, path, end_id=1)
    assert token_files.with_checksum(token_files.read_token_files(spark, folder)).count() == 0


def test_totals_follow_signed_changes_once(spark, path, library):
    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    def changes(*rows):
        return spark.createDataFrame(list(rows), "sign int, source string, lang string, text string")

    ledger = new_folder(spark, "test-ledger")

    def commit(batch, name):
        token_counts.commit_batch(batch, ledger, name, path, "v1")

    def totals():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, ledger).collect()}

    first = changes((1, "a", "en", "one two three"), (1, "a", "en", "four"), (1, None, "fr", None), (1, "b", "en", "gone"))
    commit(first, "1")
    commit(first, "1")  # a repeated batch changes nothing
    for _ in range(5):  # whatever it holds now
        commit(changes((1, "a", "en", "other content of many more words")), "1")
    assert totals() == {("a", "en"): (2, count("one two three four")), (None, "fr"): (1, 0), ("b", "en"): (1, count("gone"))}
    commit(changes((-1, "a", "en", "four"), (1, "a", "en", "four and more"), (-1, "b", "en", "gone")), "2")
    commit(first.limit(0), "3")
    assert totals() == {("a", "en"): (2, count("one two three four and more")), (None, "fr"): (1, 0)}


def test_a_stopped_attempt_does_not_count(spark, path):
    ledger = new_folder(spark, "test-ledger")
    batch = spark.createDataFrame([(1, "a", "en", "one")], "sign int, source string, lang string, text string")
    token_counts.commit_batch(batch, ledger, "1", path, "v1")
    # counts of an attempt that ended before it was committed
    rows = [r.asDict() | {"attempt": "0"} for r in spark.read.parquet(f"{ledger}/deltas").collect()]
    spark.createDataFrame([tuple(r.values()) for r in rows], token_counts.DELTA_SCHEMA).write.mode("append").parquet(f"{ledger}/deltas")
    assert [r.documents for r in token_counts.totals(spark, ledger).collect()] == [1]


def test_the_first_of_two_complete_attempts_counts(spark, path):
    ledger = new_folder(spark, "test-ledger")
    batch = spark.createDataFrame([(1, "a", "en", "one")], "sign int, source string, lang string, text string")
    token_counts.commit_batch(batch, ledger, "1", path, "v1")
    # a second attempt that began before the first was committed, and ended after it
    rows = [r.asDict() | {"attempt": "0", "documents": 9} for r in spark.read.parquet(f"{ledger}/deltas").collect()]
    spark.createDataFrame([tuple(r.values()) for r in rows], token_counts.DELTA_SCHEMA).write.mode("append").parquet(f"{ledger}/deltas")
    spark.createDataFrame([("1", "0", 1)], token_counts.COMMIT_SCHEMA).write.mode("append").parquet(f"{ledger}/commits")
    assert [r.documents for r in token_counts.totals(spark, ledger).collect()] == [1]


def test_changes_with_clashing_columns_and_a_long_text(spark, path, library):
    ledger, text = new_folder(spark, "test-ledger"), "many words " * 50_000
    batch = spark.createDataFrame([(1, "a", "en", text, "x", 5)], "sign int, source string, lang string, text string, attempt string, tokens int")
    token_counts.commit_batch(batch, ledger, "1", path, "v1")
    assert [r.tokens for r in token_counts.totals(spark, ledger).collect()] == [len(library.encode(text, add_special_tokens=False).ids)]
