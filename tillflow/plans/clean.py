"""Cleaning the till extract: one spelling per family and per label, unusable lines set aside.

Tills send the same name with stray white space or in another case. Spellings are counted over the whole extract and
each name takes its most common one. Only distinct spellings are compared, so the lines are read for one partial
aggregation per column and one join with a table the size of the catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted, rejection_reason
from tillflow.functions.text import normal_form, trimmed
from tillflow.session import materialize, work_dir
from tillflow.sources.receipts import read_receipt_lines, receipt_lines_path


@dataclass(frozen=True)
class CleanExtract:
    """Cleaned lines, the lines set aside as received with their reason, and the spelling chosen for each text."""

    lines: DataFrame
    rejected: DataFrame
    spellings: DataFrame


def spellings(lines: DataFrame, column: str) -> DataFrame:
    """(column_name, received, spelling, rows) for every text of ``column`` that is not blank.

    Texts that differ only in case or surrounding white space are one name. Its spelling is the one on most rows,
    surrounding white space aside; of equally common ones, the first in code-point order.
    """
    received = lines.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("received")).agg(F.count(F.lit(1)).alias("rows"))
    named = received.withColumn("text", trimmed("received")).where("text != ''").withColumn("name", normal_form("received"))
    best = named.groupBy("name", "text").agg(F.sum("rows").alias("n")).groupBy("name").agg(
        F.min(F.struct(-F.col("n"), "text"))["text"].alias("spelling"))
    return named.join(best, "name").select(F.lit(column).alias("column_name"), "received", "spelling", "rows")


def clean(lines: DataFrame) -> CleanExtract:
    """Give every family and label one spelling; set aside lines that then lack a sale value. Blank text counts as missing."""
    chosen = materialize(spellings(lines, S.FAMILLE).unionByName(spellings(lines, S.LIBELLE)), "spellings")
    cleaned = lines.select(S.SRC_POS, *S.SALE_COLUMNS).withColumnsRenamed({c: f"received_{c}" for c in S.TEXT_COLUMNS})
    for c in S.TEXT_COLUMNS:
        mine = chosen.where(F.col("column_name") == c).select(F.col("received").alias(f"received_{c}"), F.col("spelling").alias(c))
        cleaned = cleaned.join(mine, f"received_{c}", "left")
    rejected = cleaned.where(~accepted()).withColumn("reason", rejection_reason()).select(
        S.SRC_POS, *[F.col(f"received_{c}").alias(c) if c in S.TEXT_COLUMNS else F.col(c) for c in S.SALE_COLUMNS], "reason")
    return CleanExtract(cleaned.where(accepted()).select(S.SRC_POS, *S.SALE_COLUMNS), rejected, chosen)


def write_clean_extract(lines: DataFrame, folder: str) -> None:
    """Write the cleaned extract to ``folder`` under the name that every job reads, beside ``rejected`` and ``replaced``."""
    result = clean(lines)
    result.lines.write.parquet(receipt_lines_path(folder))
    result.rejected.write.parquet(f"{folder}/rejected.parquet")
    result.spellings.where("received != spelling").write.parquet(f"{folder}/replaced.parquet")


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract of a data folder into a new data folder and return the cleaned lines."""
    folder = work_dir(spark, "clean")
    write_clean_extract(read_receipt_lines(spark, data_dir), folder)
    return spark.read.parquet(receipt_lines_path(folder))


# ---------------------------------------------------------------- reference SQL

def _spelling_sql(column: str) -> str:
    """The received texts of a column with their spelling."""
    text = rf"regexp_replace({column}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"
    return f"""(WITH t AS (SELECT {column} AS received, {text} AS text FROM receipt_lines WHERE {column} IS NOT NULL),
    c AS (SELECT upper(text) AS name, text, count(*) AS n FROM t WHERE text <> '' GROUP BY text),
    b AS (SELECT name, text AS spelling FROM c QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, text) = 1)
    SELECT DISTINCT received, spelling FROM t JOIN b ON upper(t.text) = b.name)"""


CLEAN_EXTRACT_SQL = f"""
SELECT SRC_POS, CLI_ID, TICKET_ID, MOIS_VENTE, f.spelling AS FAMILLE, l.spelling AS LIBELLE, PRIX_NET
FROM receipt_lines JOIN {_spelling_sql("FAMILLE")} f ON f.received = FAMILLE JOIN {_spelling_sql("LIBELLE")} l ON l.received = LIBELLE
WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)
"""
