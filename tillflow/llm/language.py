"""The language of web pages, from all evidence at once.

Text gives a likelihood under character models of each language. Short or mixed texts leave doubt, which the
page's surroundings settle: the language its markup declares, weighed by how often such declarations are
right, and the languages of other pages of the host, of its domain and of its address suffix. These form one
hierarchy: a host with few pages borrows from its domain, the domain from the suffix, the suffix from all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.main_text import lines_of
from tillflow.llm.site_lines import host_of
from tillflow.session import materialize

BINS = 1 << 16
DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})"
APART = re.compile(r"[\W\d_]+")


def gram_counts(text: str) -> np.ndarray:
    """Counts by bin of a text's runs of three characters, words set apart by one blank."""
    points = np.frombuffer(f" {APART.sub(' ', text.lower())} ".encode("utf-32-le", "replace"), "<u4")
    if len(points) < 3:
        return np.zeros(BINS, np.int64)
    runs = (points[:-2] * np.uint32(31) + points[1:-1]) * np.uint32(1_000_003) + points[2:]
    return np.bincount((runs ^ runs >> np.uint32(15)) & np.uint32(BINS - 1), minlength=BINS)


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BINS), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[languages.index(lang)] += gram_counts(text or "")
        lang, found = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(found), pa.array(counts[lang, found])], names=["lang", "bin", "n"])

    return run


@dataclass
class LanguageModel:
    """Log-probabilities of character runs by language."""

    languages: list[str]
    chances: np.ndarray

    def likelihoods(self, text: str) -> np.ndarray:
        """Log-likelihood of a text under each language, up to a constant. Runs overlap, so each counts a third."""
        return self.chances @ gram_counts(text) / 3


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000,
                  least_share: float = 0.005) -> LanguageModel:
    """Learn a character model of each language from about ``max_rows`` labelled texts, drawn by a hash of the text.

    Rows with a null text or language teach nothing. A language needs ``least_share`` of the labelled rows, so stray codes are
    no languages and the driver gets at most 65,536 sums for each of 200. Without any labelled text the only language is
    ``und``, undetermined.
    """
    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.lower(lang_col).alias("lang")).where("text is not null and lang is not null")
    rows = labelled.count()
    languages = sorted(r["lang"] for r in labelled.groupBy("lang").count().where(F.col("count") >= least_share * rows).collect())
    if not languages:
        return LanguageModel(["und"], np.full((1, BINS), -np.log(BINS)))
    share = min(1.0, max_rows / rows)
    drawn = labelled.where(F.col("lang").isin(languages)).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))
    table = drawn.mapInArrow(_count(languages), "lang long, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), BINS))
    counts[table["lang"].to_numpy(np.int64), table["bin"].to_numpy(np.int64)] = table["n"]
    everywhere = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * BINS)
    smooth = counts + 1_000 * everywhere
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            found = np.empty((batch.num_rows, len(model.languages)))
            for i, page in enumerate(batch.column(0).to_pylist()):
                lines = lines_of(page or "")
                body = [x.text for x in lines if x.place == "body"] or [x.text for x in lines if x.place == "open"]
                found[i] = model.likelihoods("\n".join(body))
            found -= found.max(axis=1, keepdims=True, initial=-np.inf)
            alone = np.exp(found) / np.exp(found).sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found.tolist(), pa.list_(pa.float64())), pa.array(alone.tolist(), pa.list_(pa.float64()))],
                                             names=["page_id", "host", "declared", "likely", "alone"])

    return run


def _sums(size: int) -> Column:
    return F.array(*(F.sum(F.col("alone")[i]) for i in range(size)))


def page_languages(pages: DataFrame, model: LanguageModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   borrowed: float = 5.0) -> DataFrame:
    """Name the language of every page: ``page_id``, ``lang``, ``confidence``, ``text_lang`` (by text alone) and ``declared``.

    ``borrowed`` is how many pages' worth of belief each level takes from the one above it. A page never counts
    as evidence for itself. A page without text, declaration or URL gets the commonest language.
    A null page has no text; repeated rows count as often as they occur.
    """
    n = len(model.languages)
    shared = pages.sparkSession.sparkContext.broadcast((model.languages, model.chances))  # 65,536 numbers per language
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col).cast("string"), F.lit("")), DECLARED, 1))
    known = F.when(declared == "", "none").when(declared.isin(model.languages), declared).otherwise("other")
    scored = materialize(pages.select(
        F.col(html_col).cast("string").alias("html"), F.col(id_col).cast("long").alias("page_id"),
        F.coalesce(host_of(F.col(url_col)), F.lit("")).alias("host"), known.alias("declared")).mapInArrow(
        _score(shared), "page_id long, host string, declared string, likely array<double>, alone array<double>"), "page-languages")

    hosts = scored.groupBy("host").agg(_sums(n).alias("alone"))
    labels = F.split("host", r"\.")
    # Countries with a level of their own for companies, schools and the like register names below it.
    depth = F.when(F.col("host").rlike(r"\.(ac|co|com|edu|go|gob|gov|gv|ne|net|nom|or|org)\.[a-z]{2}$"), 3).otherwise(2)
    hosts = materialize(hosts.select(F.col("host").alias("of"), F.col("alone").alias("on_host"), "alone",
                                     F.array_join(F.slice(labels, F.greatest(F.size(labels) - depth + 1, F.lit(1)), depth), ".").alias("domain"),
                                     F.element_at(labels, -1).alias("suffix")), "hosts")
    for level in ("domain", "suffix"):
        hosts = hosts.join(hosts.groupBy(F.col(level).alias(f"{level}_key")).agg(_sums(n).alias(f"on_{level}")), F.col(level) == F.col(f"{level}_key"))
    sides = {r["declared"]: r["n"] for r in scored.groupBy("declared").agg(_sums(n).alias("n")).collect()}  # at most languages + 2
    everywhere = [sum(s[i] for s in sides.values()) for i in range(n)]
    total = sum(everywhere)

    prior = [F.lit((everywhere[i] + 0.1) / (total + 0.1 * n)) for i in range(n)]
    for level in ("on_suffix", "on_domain", "on_host"):
        seen = F.aggregate(level, F.lit(0.0), lambda a, x: a + x) - 1
        prior = [(F.greatest(F.col(level)[i] - F.col("alone")[i], F.lit(0.0)) + borrowed * p) / (F.greatest(seen, F.lit(0.0)) + borrowed)
                 for i, p in enumerate(prior)]
    others = lambda total, i: F.greatest(F.lit(float(total)) - F.col("alone")[i], F.lit(0.0))
    says = [F.coalesce(*(F.when(F.col("declared") == d, F.log((others(s[i], i) + 0.5) / (others(everywhere[i], i) + 0.5 * (n + 2)))) for d, s in sides.items()),
                       F.lit(0.0)) if sides else F.lit(0.0) for i in range(n)]
    joined = scored.join(hosts.drop("alone"), F.col("host") == F.col("of"))
    beliefs = joined.select("page_id", "declared", "likely", F.array(*(F.struct(
        (F.col("likely")[i] + F.log(prior[i]) + says[i]).alias("belief"), F.lit(lang).alias("lang")) for i, lang in enumerate(model.languages))).alias("all"))
    best = F.array_max("all")
    rest = F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x["belief"] - best["belief"]))
    by_text = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("likely", F.lit(0.0)).cast("int"))
    return beliefs.select("page_id", best["lang"].alias("lang"), (1 / rest).alias("confidence"), by_text.alias("text_lang"), "declared")
