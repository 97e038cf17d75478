"""The corpus jobs over the tables of a data folder: each takes the session and the folder and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    decontamination, exact_dedup, filter_audit, language, main_text, manifest, mixing, simhash, site_lines, token_store, toxicity, warc,
)
from tillflow.session import materialize, work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept aside to test what is learned from labels: about one in three, by its id."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out()))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and whether that makes it contaminated."""
    index = decontamination.positional_index(read(spark, data_dir, "documents"))
    found = decontamination.find_benchmark_passages(index, read(spark, data_dir, "benchmark"), span=16)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.simhash_groups(read(spark, data_dir, "documents"))


def plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a training mix takes each document so that the sources reach their target weights."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, give each record its own gzip member, and list what reading the archives back finds."""
    folder = work_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), folder)
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return warc.read_archives(spark, f"{folder}/records", with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page without the site around it."""
    return main_text.main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def clean_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every page without the lines that its host repeats on many pages."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", site_lines.visible_lines(F.col("html")).alias("text"))
    return site_lines.drop_site_lines(pages)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, by its text, its markup and its site."""
    return language.page_languages(read(spark, data_dir, "pages"), language.fit_languages(read(spark, data_dir, "documents")))


def audit_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order, and how many good and toxic documents go with it."""
    measured = filter_audit.measure_texts(read(spark, data_dir, "documents"))
    labels = read(spark, data_dir, "labels")
    labelled = {
        name: materialize(measured.join(labels.where(chosen).select("doc_id"), "doc_id", "left_semi").select("row"), name)
        for name, chosen in {"good": "quality = 1", "toxic": "toxic = 1"}.items()}
    return filter_audit.audit_filters(measured, filter_audit.text_filters(measured), labelled)


def store_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Store all documents as token ids and list what reading the store back finds.

    ``tokenizer_file`` is by default the byte-level one in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = work_dir(spark, "tokens")
    token_store.write_tokens(read(spark, data_dir, "documents"), folder,
                             tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against a manifest of the table, after a third of them were tampered with.

    Tampering turns the capitals A-Z of a text into small letters, for one id in three.
    """
    docs = read(spark, data_dir, "documents")
    fields = lambda text: manifest.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    tampered = F.translate("text", exact_dedup.UPPER, exact_dedup.LOWER)
    leaf = docs.select("doc_id", F.col("lang").alias("grp"), fields(F.col("text")).alias("leaf"),
                       F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, fields(tampered)).alias("changed"))
    return manifest.verify_rows(materialize(leaf.select("doc_id", "grp", "leaf", F.coalesce("changed", "leaf").alias("claimed")), "row-digests"))
