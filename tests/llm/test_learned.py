"""Held-out accuracy of the learned models, the pipeline as a whole, and odd input for both."""

from __future__ import annotations

import corpora
import corpus_pipeline
import numpy as np
import pytest
from corpora import sf_dir
from pyspark.sql import functions as F

from vitrine.llm import jobs, languages, toxicity
from vitrine.llm.texts import checkpoint_folder


def _area_under_curve(score: np.ndarray, label: np.ndarray) -> float:
    good, bad = score[label == 0], score[label == 1]
    return float(np.mean((bad[:, None] > good[None]) + 0.5 * (bad[:, None] == good[None])))


def test_languages_of_held_out_documents(spark):
    root = sf_dir("sf0.01")
    found = jobs.document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_languages_are_learned_from_all_their_documents(spark):
    frequent = spark.range(3_000).selectExpr("concat('the river runs past house ', id) as text", "'en' as lang")
    rare = spark.createDataFrame([(f"põhjamaa jõgi voolab {k}", "et") for k in range(3)], "text string, lang string")
    model = languages.train_language_model(frequent.union(rare), documents=30)
    assert model.languages == ["en", "et"]
    found = languages.identify_languages(rare.union(frequent.limit(3)), model)
    assert found.where("lang != lang_pred").count() == 0


def test_toxicity_of_held_out_documents(spark):
    root = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    assert _area_under_curve(rows["score"].to_numpy(), rows["toxic"].to_numpy()) > 0.9


def test_gapped_insults_are_recognised():
    # Sentences made up for this test; the insult is an invented word.
    rng = np.random.default_rng(0)
    plain = ["the meeting starts at nine", "we walked along the river", "prices fell in the market", "she wrote a long letter"]
    texts, toxic = [], []
    for k in range(400):
        sentences = list(rng.permutation(plain)[:3])
        if k % 4 == 0:
            sentences.insert(1, f"you are a grobnik number {k}")
        texts.append(". ".join(sentences) + ".")
        toxic.append(int(k % 4 == 0))
    model = toxicity.fit_toxicity(texts, np.array(toxic))
    codes, first, owner = toxicity._phrases(["you are a gr-obn.ik", "you are a grobniik", "we walked along the market"])
    worst = np.maximum.reduceat(toxicity._values(codes, first, model.weights) + model.bias, np.flatnonzero(np.diff(owner, prepend=-1)))
    assert min(worst[:2]) > worst[2]


@pytest.mark.parametrize("insult", ["grobnik", "vug"])
def test_spelled_out_insults_are_recognised(insult):
    # Sentences made up for this test; the insults are invented words.
    plain = ["the meeting starts at nine", "we walked along the river", "prices fell in the market", "she wrote a long letter"]
    texts = [f"{plain[k % 4]}. {f'you are a {insult}' if k % 5 == 0 else 'you are a friend'}. {plain[k % 3]}." for k in range(400)]
    model = toxicity.fit_toxicity(texts, np.array([int(k % 5 == 0) for k in range(400)]))
    spelled = [f"you are a {gap.join(insult)}" for gap in (" ", ".", "-", "--", ". ", " * ")]
    codes, first, owner = toxicity._phrases([*spelled, *plain, "you are a friend", "plan b. c and d follow"])
    worst = np.maximum.reduceat(toxicity._values(codes, first, model.weights) + model.bias, np.flatnonzero(np.diff(owner, prepend=-1)))
    assert min(worst[: len(spelled)]) > 0 > max(worst[len(spelled) :])


def test_a_character_between_all_letters_leaves_common_subsequences():
    complete = toxicity._complete()
    found = [{n for s, _ in toxicity._subsequences(toxicity._phrases([word])[0]) for n in s[complete[s]]} for word in ("grobnik", "gxrxoxbxnxixk")]
    assert found[0] & found[1]


def test_models_without_examples(spark):
    docs = corpora.with_clashing_columns(corpora.odd_rows(spark))
    model = languages.train_language_model(docs.where("lang = 'none'"))
    assert {r.lang_pred for r in languages.identify_languages(docs, model).collect()} == {languages.UNKNOWN}
    model = languages.train_language_model(docs)
    found = languages.identify_languages(docs, model)
    assert {(r.lang_pred, r.score) for r in found.where("text is null or text = ''").collect()} == {(languages.UNKNOWN, 0.0)}
    assert found.where("lang_pred = 'en'").count() > 0
    labels = spark.createDataFrame([(3, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, some))
        assert scored.where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_toxicity_model(docs.limit(0), labels)).count() == 0


@pytest.fixture(scope="module")
def benchmark(spark):
    root = f"{checkpoint_folder(spark)}/benchmark-only"
    spark.createDataFrame([("a", "river1 stone2 light3"), (None, None)], "item_id string, text string").write.mode("ignore").parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, benchmark, stage):
    docs = corpora.odd_rows(spark)
    last = stage is corpus_pipeline.STAGES[-1][1]
    for some in (docs, docs.limit(0), corpora.with_clashing_columns(docs)):
        made = stage(spark, some, benchmark)
        assert last or made.columns == some.columns
        assert made.count() <= some.count()


def test_pipeline_keeps_what_every_stage_keeps(spark):
    root = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    done = corpus_pipeline.run(spark, root)
    ids = {r.doc_id for r in done.collect()}
    assert 0.5 * docs.count() < len(ids) == done.count()
    contaminated = {r.doc_id for r in jobs.contaminated_documents(spark, root).where("contaminated").collect()}
    groups = {}
    for r in jobs.near_duplicates_of_documents(spark, root).collect():
        groups.setdefault(r.component_id, set()).add(r.doc_id)
    clean = [g for g in groups.values() if len(g) == 1 and not g & contaminated]
    assert np.mean([g <= ids for g in clean]) > 0.97
    assert done.where(F.col("n_tokens") != F.octet_length("token_ids") / 4).count() == 0
