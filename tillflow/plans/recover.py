"""Recovering rejected lines whose missing month or family the rest of the extract makes clear.

Nothing is guessed: a month must be the only one on the receipt, and a family the one that most lines of the label carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted, present, rejection_reason
from tillflow.session import work_dir
from tillflow.sources.receipts import read_receipt_lines, receipt_lines_path
from tillflow.sources.warehouse import Warehouse

_RECEIPT = [S.CLI_ID, S.TICKET_ID]


def recover(lines: DataFrame) -> DataFrame:
    """Rejected lines that are usable once their null month or family is filled in, with ``filled``, the columns filled.

    A receipt's month is filled in where all months given for its card and number agree, a family where over half of all lines
    with the label carry it. Values that were present never change, and equal lines stay separate units.
    """
    # Other missing values cannot be filled, so those lines are left out before any join.
    hopeful = lines.where(~accepted() & present(*_RECEIPT, S.LIBELLE, S.PRIX_NET))
    unclear = hopeful.where(F.col(S.MOIS_VENTE).isNull()).select(*_RECEIPT).distinct()
    months = lines.where(F.col(S.MOIS_VENTE).isNotNull()).join(unclear, _RECEIPT, "left_semi").groupBy(*_RECEIPT).agg(
        F.min(S.MOIS_VENTE).alias("month"), F.max(S.MOIS_VENTE).alias("last")).where("month = last").drop("last")
    counts = lines.where(F.col(S.LIBELLE).isNotNull()).groupBy(S.LIBELLE, S.FAMILLE).agg(F.count(F.lit(1)).alias("n"))
    families = counts.groupBy(S.LIBELLE).agg(
        F.sum("n").alias("all"), F.max(F.when(F.col(S.FAMILLE).isNotNull(), F.struct("n", F.col(S.FAMILLE).alias("family")))).alias("most"))
    families = families.where("2 * most.n > all").select(S.LIBELLE, "most.family")
    filled = F.concat_ws(",", *(F.when(F.col(c).isNull(), F.lit(c)) for c in (S.MOIS_VENTE, S.FAMILLE)))
    return hopeful.join(months, _RECEIPT, "left").join(families, S.LIBELLE, "left").withColumn("filled", filled).withColumns({
        S.MOIS_VENTE: F.coalesce(S.MOIS_VENTE, "month"), S.FAMILLE: F.coalesce(S.FAMILLE, "family")}).where(accepted()).select(
        S.SRC_POS, *S.SALE_COLUMNS, "filled")


def _set_aside(lines: DataFrame) -> DataFrame:
    return lines.select(S.SRC_POS, *S.SALE_COLUMNS, rejection_reason().alias("reason"))


def write_recovered(lines: DataFrame, folder: str) -> DataFrame:
    """Write recovered lines to ``folder`` as an extract that every job reads, and the other rejected lines to its quarantine."""
    spark = lines.sparkSession
    recover(lines).write.parquet(receipt_lines_path(folder))
    recovered = spark.read.parquet(receipt_lines_path(folder))
    lost = lines.where(~accepted()).join(recovered.select(S.SRC_POS), S.SRC_POS, "left_anti")
    Warehouse(spark, folder, {S.QUARANTINE: S.REJECTED_SCHEMA}).append(S.QUARANTINE, lost, shape=_set_aside)
    return recovered


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales from rejected lines whose missing month or family the rest of the extract makes clear."""
    return write_recovered(read_receipt_lines(spark, data_dir), work_dir(spark, "recovered"))


# ---------------------------------------------------------------- reference SQL

RECOVER_REJECTED_LINES_SQL = """
WITH m AS (SELECT CLI_ID, TICKET_ID, min(MOIS_VENTE) AS month FROM receipt_lines GROUP BY ALL HAVING count(DISTINCT MOIS_VENTE) = 1),
n AS (SELECT LIBELLE, FAMILLE AS family, count(*) AS n FROM receipt_lines GROUP BY ALL),
f AS (SELECT LIBELLE, family FROM n WHERE family IS NOT NULL AND 2 * n > (SELECT sum(o.n) FROM n o WHERE o.LIBELLE = n.LIBELLE))
SELECT SRC_POS, r.CLI_ID, r.TICKET_ID, coalesce(MOIS_VENTE, month) AS MOIS_VENTE, coalesce(FAMILLE, family) AS FAMILLE, r.LIBELLE, PRIX_NET,
       concat_ws(',', CASE WHEN MOIS_VENTE IS NULL THEN 'MOIS_VENTE' END, CASE WHEN FAMILLE IS NULL THEN 'FAMILLE' END) AS filled
FROM receipt_lines r LEFT JOIN m ON m.CLI_ID = r.CLI_ID AND m.TICKET_ID = r.TICKET_ID LEFT JOIN f ON f.LIBELLE = r.LIBELLE
WHERE (MOIS_VENTE IS NULL OR FAMILLE IS NULL) AND r.CLI_ID + r.TICKET_ID + coalesce(MOIS_VENTE, month) IS NOT NULL
  AND coalesce(FAMILLE, family) IS NOT NULL AND r.LIBELLE IS NOT NULL AND NOT isnan(PRIX_NET)
"""
