"""Language of pages: accuracy on texts kept aside, and how surroundings settle what text leaves open."""

import os

from pyspark.sql import functions as F

from tillflow.llm.language import fit_languages, page_languages


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").where("text is not null and lang is not null")
    aside = F.pmod(F.xxhash64("text"), F.lit(3)) == 1
    model = fit_languages(docs.where(~aside))
    # Without URL and markup, so that only the text speaks.
    tested = docs.where(aside).dropDuplicates(["doc_id"])
    found = page_languages(tested.selectExpr("doc_id page_id", "cast(null as string) url", "replace(text, '<', ' ') html"), model)
    right, n = found.join(tested, F.col("page_id") == F.col("doc_id")).agg(F.count_if(F.col("text_lang") == tested["lang"]), F.count("*")).first()
    assert right / n > 0.95


def test_surroundings_settle_doubt(spark):
    # Made-up pages; "no" and "la" are words of several languages.
    texts = [("the house and the garden are with the people there", "en"), ("la maison et le jardin sont avec les gens que nous", "fr")] * 20
    model = fit_languages(spark.createDataFrame(texts + [(None, "en"), ("x", None)], "text string, lang string"))
    english, french = ("<p>" + t for t, _ in texts[:2])
    rows = [(i, f"http://{'en' if i % 2 else 'fr'}.example.com/{i}", english if i % 2 else french) for i in range(40)]
    rows += [(100, "http://fr.example.com/x", "<p>12"), (101, "http://en.example.com/x", None), (102, None, '<html lang="fr"><p>' + french * 9_000),
             (None, "http://new.example.com", ""), (100, "http://fr.example.com/x", "<p>12")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 lang", "2 host", "3 declared")
    found = page_languages(pages, model).collect()
    assert len(found) == len(rows)
    langs = {r["page_id"]: r["lang"] for r in found}
    assert all(langs[i] == ("en" if i % 2 else "fr") for i in range(40))
    assert (langs[100], langs[101], langs[102]) == ("fr", "en", "fr")
    assert all(0.5 <= r["confidence"] <= 1 for r in found)
    late = spark.createDataFrame([(1, None, f"<!--{'long ' * 1_000}--><html lang='fr'><p>12")], pages.select("page_id", "url", "html").schema)
    assert page_languages(late, model).first()["declared"] == "fr"
    assert page_languages(pages.limit(0), model).count() == 0
    unlearned = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {(r["lang"], r["confidence"]) for r in page_languages(late, unlearned).collect()} == {("und", 1.0)}


def test_stray_codes_are_no_languages(spark):
    rows = [("the house", "en")] * 300 + [("la maison", "fr")] * 300 + [("xx", "zz9")]
    assert fit_languages(spark.createDataFrame(rows, "text string, lang string")).languages == ["en", "fr"]
