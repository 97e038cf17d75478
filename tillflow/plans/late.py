"""Till exports that arrive late: adding lost days of sales without doubling days that had arrived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.rules import accepted
from tillflow.plans.chain import THIS_YEAR, monthly_sales_by_shop
from tillflow.session import work_dir
from tillflow.sources.receipts import SHOP_ID, SOLD_ON, later_lines_path, shop_lines, with_sale_day
from tillflow.sources.warehouse import Warehouse

RECEIVED, SET_ASIDE = "received_lines", "late_lines_set_aside"
MONTH = ["shop_id", "year", "month"]
FIGURES = ("receipts", "cards", "units", "revenue", "returned_units")


def restore_days(wh: Warehouse, late: DataFrame, year: int = THIS_YEAR) -> DataFrame:
    """Store late lines of days on which nothing of their shop had arrived, and set the others aside, in one commit.

    Returns the shops' months that this changes, with the figures before and after. A late line without a shop or a time is set
    aside. The same late export changes nothing a second time.
    """
    received, late = wh.read(RECEIVED), with_sale_day(late)
    arrived = with_sale_day(received).select(SHOP_ID, SOLD_ON).distinct()
    dated = F.col(SHOP_ID).isNotNull() & F.col(SOLD_ON).isNotNull()
    lost = late.where(dated).join(arrived, [SHOP_ID, SOLD_ON], "left_anti").drop(SOLD_ON)
    known = late.where(dated).join(arrived, [SHOP_ID, SOLD_ON], "left_semi").unionByName(late.where(~dated)).drop(SOLD_ON)
    written = [wh.write_folder(RECEIVED, lost), wh.write_folder(SET_ASIDE, known)]
    restored = wh.read_folders(RECEIVED, [written[0].folder])
    wh.commit(written)

    counted = lambda raw: shop_lines(raw).where(accepted() & F.col(SHOP_ID).isNotNull() & (F.col(SOLD_ON) >= date(year, 1, 1)))
    months = counted(restored).groupBy(F.col(SHOP_ID).alias("shop_id"), F.year(SOLD_ON).alias("year"), F.month(SOLD_ON).alias("month")).agg(
        F.count_distinct(SOLD_ON).alias("restored_days"))
    before, after = (monthly_sales_by_shop(counted(raw)).withColumnsRenamed({c: f"{c}_{when}" for c in FIGURES})
                     for raw, when in ((received, "before"), (received.unionByName(restored), "after")))
    report = months.join(before, MONTH, "left").join(after, MONTH)
    return report.fillna(0).select(*MONTH, "restored_days", *(f"{c}_{when}" for c in FIGURES for when in ("before", "after")))


def restore_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sales of till exports that arrived late and report what that changes in the monthly shop sales."""
    received, late = (spark.read.parquet(later_lines_path(data_dir, name)) for name in ("next_receipt_lines", "late_receipt_lines"))
    wh = Warehouse(spark, work_dir(spark, "shop-lines"), {RECEIVED: received.schema, SET_ASIDE: late.schema})
    wh.attach({RECEIVED: later_lines_path(data_dir)})
    return restore_days(wh, late)


# ---------------------------------------------------------------- reference SQL

_COUNTS = """SELECT SHOP_ID AS shop_id, CAST(year(SOLD_AT) AS INTEGER) AS year, CAST(month(SOLD_AT) AS INTEGER) AS month,
  count(DISTINCT CAST(SOLD_AT AS DATE)) AS days, count(DISTINCT (CLI_ID, MOIS_VENTE, TICKET_ID)) AS receipts, count(DISTINCT CLI_ID) AS cards,
  count(*) AS units, sum(PRIX_NET) AS revenue, count(*) FILTER (WHERE PRIX_NET < 0) AS returned
  FROM {} WHERE CLI_ID + TICKET_ID + MOIS_VENTE IS NOT NULL AND FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL AND NOT isnan(PRIX_NET)
  AND SHOP_ID IS NOT NULL AND year(SOLD_AT) >= 2027 GROUP BY ALL"""

RESTORE_MISSING_DAYS_SQL = f"""
WITH r AS (SELECT * FROM late_receipt_lines l WHERE SHOP_ID IS NOT NULL AND SOLD_AT IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM next_receipt_lines n WHERE n.SHOP_ID = l.SHOP_ID AND CAST(n.SOLD_AT AS DATE) = CAST(l.SOLD_AT AS DATE))),
u AS (SELECT * FROM next_receipt_lines UNION ALL SELECT * FROM r),
d AS ({_COUNTS.format("r")}), b AS ({_COUNTS.format("next_receipt_lines")}), a AS ({_COUNTS.format("u")})
SELECT shop_id, year, month, d.days AS restored_days, coalesce(b.receipts, 0) AS receipts_before, a.receipts AS receipts_after,
       coalesce(b.cards, 0) AS cards_before, a.cards AS cards_after, coalesce(b.units, 0) AS units_before, a.units AS units_after,
       coalesce(b.revenue, 0) AS revenue_before, a.revenue AS revenue_after, coalesce(b.returned, 0) AS returned_units_before,
       a.returned AS returned_units_after
FROM d JOIN a USING (shop_id, year, month) LEFT JOIN b USING (shop_id, year, month)
"""
