"""Toxicity: held-out accuracy, and decoding of disguised words."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillflow.llm.toxicity import character_model, fit_toxicity, restore, tokens_of


@pytest.fixture(scope="module")
def plain(spark):
    # Made-up text; "blorgh" and "vexnit" stand in for insults.
    text = "you are a blorgh and a vexnit said the house to the garden while little birds were singing here"
    return spark.createDataFrame([(i, text) for i in range(300)], "doc_id long, text string")


@pytest.mark.parametrize("token, word", [("bl0rgh", "blorgh"), ("b.l.o.r.g.h", "blorgh"), ("blooorgh!", "blorgh"), ("v3xn1t", "vexnit"), ("g@rd3n,", "garden"),
                                         ("little", "little"), ("singing.", "singing"), ("1234", ""), ("", ""), ("---", "")])
def test_disguised_words_are_restored(plain, token, word):
    assert restore(token, character_model(plain)) == word


@pytest.mark.parametrize("text, words", [("vexxnit", "vexnit"), ("blorrgh", "blorgh"), ("vexni+", "vexnit"), ("A b l o r g h", "a blorgh"), ("little garden!", "little garden"),
                                         ("b  l o\tr g h", "blorgh"), ("b l o o r g h", "blorgh"), ("house/vexnit", "house vexnit"), ("(said", "said")])
def test_plain_and_disguised_readings_compete(plain, text, words):
    model = character_model(plain)
    assert " ".join(restore(t, model) for t in tokens_of(pa.array([text]))[0].as_py()) == words


def test_held_out_labels(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    aside = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = fit_toxicity(docs, labels.where(~aside)).score(docs)
    n = {(r["toxic"], r["found"]): r["count"] for r in scores.join(labels.where(aside), "doc_id").groupBy("toxic", (F.col("score") >= 0.7).alias("found")).count().collect()}
    caught, missed, wrong = n.get((1, True), 0), n.get((1, False), 0), n.get((0, True), 0)
    assert caught / (caught + missed) > 0.7 and caught / (caught + wrong) > 0.95, n


def test_odd_rows_and_labels(spark, plain):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "x " * 200_000), (3, "퟿\x00")], "doc_id long, text string").selectExpr("*", "1 score", "2 toxic", "3 least")
    nothing = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    one_kind = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for labels in (nothing, one_kind, nothing.limit(0)):
        found = fit_toxicity(docs, labels).score(docs).collect()
        assert len(found) == 5 and all(0 <= r["score"] < 0.5 for r in found)
    both = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    assert fit_toxicity(docs, both).score(docs).count() == 5
    assert fit_toxicity(docs.limit(0), both).score(docs.limit(0)).count() == 0


def test_texts_that_share_common_words_all_teach(spark):
    # Made-up texts of the same forty words in any order; "blorgh" stands in for an insult.
    random.seed(2)
    common = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40)]
    rows = [(i, " ".join(random.sample(common, 40) + ["blorgh"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert "blorgh$" in fit_toxicity(table.drop("toxic"), table.drop("text")).lexicon
