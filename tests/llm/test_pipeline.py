"""Every stage of the corpus pipeline on odd rows, and the whole of it."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm.corpus import read_corpus, tokenizer_file

COLUMNS = ["doc_id", "lang", "n_chars", "source", "text"]


def prose(seed, n=80):
    """Made-up sentences, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A folder with a benchmark item, labels for good and bad texts, and documents to learn from."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = {i: prose(i, 20 + 5 * i) for i in range(60)} | {i: "$$$ BUY 100% !!! ### " * 20 + str(i) for i in range(60, 120)}
    documents = [(i, "en", len(t), "web", t) for i, t in texts.items()]
    # made up: odd rows, an exact copy, a near copy and a text with the benchmark item
    copy, item = prose("copy", 200), prose("item", 60)
    extra = [None, "", " \n", copy, copy.replace(" ", "  "), copy + " end", f"{prose('around')} {item} {prose('after')}"]
    documents += [(200 + i, None, None, None, t) for i, t in enumerate(extra)]
    schema = "doc_id bigint, lang string, n_chars bigint, source string, text string"
    spark.createDataFrame(documents, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_stages_decide_on_all_they_are_given(spark, data_dir):
    docs = read_corpus(spark, data_dir, "documents")
    every = set(ids(docs))
    good = corpus_pipeline.keep_good_quality(spark, docs, data_dir)
    assert good.columns == COLUMNS and set(range(60)) <= set(ids(good)) and not set(ids(good)) & set(range(60, 120))
    # missing, empty and blank texts are not copies of each other's content but of one empty text
    one = corpus_pipeline.keep_one_copy(spark, docs, data_dir)
    assert one.columns == COLUMNS and every - set(ids(one)) == {201, 204}
    similar = corpus_pipeline.keep_one_of_similar(spark, docs, data_dir)
    assert similar.columns == COLUMNS and {204, 205} <= every - set(ids(similar)) and {200, 201, 202, 203} <= set(ids(similar))
    clean = corpus_pipeline.keep_uncontaminated(spark, docs, data_dir)
    assert clean.columns == COLUMNS and every - set(ids(clean)) == {206}


def test_repeated_rows_and_missing_ids_keep_their_decision(spark, data_dir):
    docs = read_corpus(spark, data_dir, "documents").where("doc_id in (3, 60, 203, 204, 206)")
    lost = docs.where("doc_id = 3").selectExpr("cast(null as bigint) doc_id", *COLUMNS[1:])
    docs = docs.unionByName(docs).unionByName(lost)
    for stage, rejected in [
        (corpus_pipeline.keep_one_copy, {204}), (corpus_pipeline.keep_one_of_similar, {204}), (corpus_pipeline.keep_uncontaminated, {206}),
    ]:
        kept = ids(stage(spark, docs, data_dir))
        assert None in kept and not rejected & set(kept)
        assert all(kept.count(i) == 2 for i in {60, 203, 204, 206} - rejected)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_of_nothing(spark, data_dir, stage):
    assert stage(spark, read_corpus(spark, data_dir, "documents").limit(0), data_dir).count() == 0


def test_the_pipeline_encodes_what_every_stage_kept(spark, data_dir):
    library = Tokenizer.from_file(tokenizer_file(corpus_pipeline.TOKENIZER))
    texts = {r.doc_id: r.text or "" for r in read_corpus(spark, data_dir, "documents").collect()}
    encoded = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, data_dir).collect()}
    assert set(range(60)) <= set(encoded) and not set(encoded) & {*range(60, 120), 201, 204, 205, 206}
    for i, ids_of in encoded.items():
        assert np.frombuffer(ids_of, dtype="<u4").tolist() == library.encode(texts[i], add_special_tokens=False).ids
