"""Language model, quality classifier, decontamination and URL rules."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.corpus import id_remainder, stored, tokenizer_file
from cohortlens.llm.decontamination import find_leaks
from cohortlens.llm.language_model import score_documents
from cohortlens.llm.lattice import Lattice, vocabulary_pieces
from cohortlens.llm.quality import classify, statistics
from cohortlens.llm.url_filter import Rule, build_cascade, judge_urls

# all texts and urls are made up for the tests


def sentence(rng, n=12):
    return " ".join(rng.choice(["the", "of", "river", "stone", "light", "walks", "under", "bridge"]) for _ in range(n))


def test_lattice_sums_over_all_segmentations():
    weights = {b" a": 0.2, b"a": 0.3, b"b": 0.1, b"ab": 0.25, b" ": 0.15}
    lattice = Lattice.of(weights)
    # " ab" is [ a][b], [ ][a][b] or [ ][ab]
    expected = 0.2 * 0.1 + 0.15 * 0.3 * 0.1 + 0.15 * 0.25
    assert lattice.log_probability([b"ab", b"c"]) == pytest.approx([math.log(expected), -math.inf])
    uses = lattice.expected_uses([b"ab"], np.array([2.0]))
    assert sum(uses[1]) == pytest.approx(2 * (0.2 * 0.1 + 0.15 * 0.25) / expected)


def test_lattice_has_pieces_of_every_length():
    pieces = vocabulary_pieces(Path(tokenizer_file("piece_bpe_32k.model")).read_bytes())
    assert {b" information", b" different"} <= set(pieces)
    weights = {b" information": 0.2, b" informa": 0.1, b"tion": 0.3, b"ormation": 0.1, b" inf": 0.2, b"informatics": 0.1}
    lattice = Lattice.of(weights)
    expected = 0.2 + 0.1 * 0.3 + 0.2 * 0.1
    assert lattice.log_probability([b"information", b"informatiom"]) == pytest.approx([math.log(expected), -math.inf])
    uses = lattice.expected_uses([b"information"], np.array([2.0]))
    assert uses[len(b" information") - 1] == pytest.approx([2 * 0.2 / expected])


def test_scores_against_direct_counts(documents, by_id):
    rng = random.Random(4)
    rows = [(i, ". \n".join(sentence(rng) for _ in range(4))) for i in range(60)]
    rows += [(60, None), (61, "Unseen WORDS\x0bzzq"), (62, ""), (63, "x" * 3000)]
    learned = next(text for i, text in rows if zlib.crc32(str(i).encode()) % 7 != 2)
    unseen = next(i for i in range(90, 110) if zlib.crc32(str(i).encode()) % 7 == 2)
    rows += [(i, learned) for i in range(70, 90)] + [(unseen, learned.translate({101: "q", 116: "k"}))]
    held_out = id_remainder("doc_id", 7) == 2
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    got = by_id(score_documents(documents(rows).withColumn("line", F.lit(1)), held_out, vocabulary, stored))

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, text in rows if not out[i] for w in tokens(text))
    total = sum(counts.values())
    for i, text in rows:
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (out[i], len(tokens(text)), total)
        assert row["n_known"] == sum(w in counts for w in tokens(text))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text))
        assert row["base_score"] == pytest.approx(base)
        assert -math.inf < row["score"] < 0
    copy, fresh = (next(i for i in ids if out[i]) for ids in (range(70, 90), range(60)))
    assert got[copy]["score"] > got[copy]["base_score"]
    assert got[copy]["score"] > got[fresh]["score"] > got[unseen]["score"]


def test_scores_without_training_documents(documents):
    rows = score_documents(documents([(1, "a b")]), F.lit(True), tokenizer_file("piece_bpe_32k.model"), stored).collect()
    assert rows[0].train_tokens == 0 and rows[0].n_known == 0 and -math.inf < rows[0].score < 0
    assert score_documents(documents([]), F.lit(False), tokenizer_file("piece_bpe_32k.model"), stored).count() == 0


def test_quality_on_held_out_labels(spark, documents, by_id):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        good = i % 4 > 0
        text = sentence(rng, rng.randrange(5, 90))
        rows.append((i, text if good else " $$ ".join(text.upper().split())))
        labels.append((i, int(good)))
    rows += [(400, None), (401, ""), (None, "no id")]
    known = spark.createDataFrame([*labels, (3, 1), (9999, 0), (None, 1), (5, None)], "doc_id bigint, quality int")
    held_out = id_remainder("doc_id", 4) == 2
    got = by_id(classify(documents(rows), known, held_out, stored))
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    judged = [(got[i]["predicted"], q) for i, q in labels if got[i]["held_out"]]
    assert len(judged) > 50 and sum(a == b for a, b in judged) / len(judged) > 0.97


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_quality_with_missing_classes(spark, documents, labels):
    known = spark.createDataFrame(labels, "doc_id bigint, quality int")
    rows = classify(documents([(1, "a b c"), (2, "d"), (3, None)]), known, F.lit(False), stored).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)


def test_leaks_are_found_inside_long_documents(spark, documents):
    rng = random.Random(6)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

    def made(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(made(rng.randrange(12, 50))) + ". " + " ".join(made(5))) for i in range(40)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, ""), items[0]], "item_id bigint, text string")
    rows, expected = [], set()
    for i in range(60):
        words = made(rng.randrange(400))
        if i % 3 == 0:
            item = items[i % 40][1]
            at = rng.randrange(len(words) + 1)
            words[at:at] = [item.upper().replace(" ", "! ") if i % 2 else item]
            expected.add((i, i % 40))
        rows.append((i, " ".join(words)))
    half = items[7][1].split()
    rows += [(60, None), (61, ""), (62, " ".join(half[: len(half) // 2]))]
    leaks = find_leaks(documents(rows).withColumn("item_id", F.lit(3)), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == expected
    assert find_leaks(documents(rows), benchmark.limit(0)).count() == 0
    assert find_leaks(documents([]), benchmark).count() == 0


RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        path = slash + path
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_urls_against_plain_rules(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "com", "x.net", "net", "", "é.net", "a..com"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/es/", "/es/2#x", "?a=/en/", "#://b/", "/es/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/en/", "a://b://c.net/es/"]
    pages = spark.createDataFrame([(i, u, "h", "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, stored).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), RULES, stored).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(3000).select(F.concat(F.lit("key"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = build_cascade(keys.where("listed"), keys, stored)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).count() == 0


def test_quality_scores_match_direct_densities(documents, by_id):
    rng = random.Random(31)
    rows = [(i, sentence(rng, rng.randrange(1, 60)) + " 9#" * rng.randrange(1 + 5 * (i % 2))) for i in range(120)] + [(120, None)]
    docs = documents(rows)
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality"))
    got = by_id(classify(docs, labels, id_remainder("doc_id", 4) == 2, stored))
    features = {i: np.array(statistics((t or "").encode())) for i, t in rows}
    learned = [i for i in range(100) if zlib.crc32(str(i).encode()) % 4 != 2]
    everything = np.array([features[i] for i in learned])
    pooled = np.diag(everything.var(axis=0)) + 1e-4 * np.eye(everything.shape[1])

    def log_density(x, quality):
        own = np.array([features[i] for i in learned if (i % 2 == 0) == quality])
        covariance, centred = 0.9 * np.cov(own.T, bias=True) + 0.1 * pooled, x - own.mean(axis=0)
        prior = math.log((len(own) + 1) / (len(learned) + 2))
        return prior - np.linalg.slogdet(covariance)[1] / 2 - centred @ np.linalg.solve(covariance, centred) / 2

    for i, x in features.items():
        margin = log_density(x, True) - log_density(x, False)
        assert got[i]["score"] == pytest.approx(1 / (1 + math.exp(-max(-500, min(500, margin)))), rel=1e-6, abs=1e-12)
