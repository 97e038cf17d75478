"""Reports over extracts that name the shop and the time of each sale.

Sales of two years can be compared because the time of sale gives ``MOIS_VENTE`` its year. A later extract also
sends some lines of the year before again; every report says how it leaves them out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted
from tillflow.sources.receipts import SHOP_ID, SOLD_ON, read_next_receipt_lines, read_receipt_lines

#: The year of sale of the later extract; the earlier extract covers the year before.
THIS_YEAR = 2027


def _usable() -> Column:
    """Accepted lines whose month is one of the year."""
    return accepted() & F.col(S.MOIS_VENTE).between(1, 12)


def compare_years(last_year: DataFrame, this_year: DataFrame) -> DataFrame:
    """Units and revenue per month and family in both years, for months with any sale this year."""
    sales = None
    for lines, year in ((last_year, "last_year"), (this_year, "this_year")):
        part = lines.where(_usable()).groupBy(S.MOIS_VENTE, S.FAMILLE).agg(
            F.count(F.lit(1)).alias(f"units_{year}"), F.sum(S.PRIX_NET).alias(f"revenue_{year}"))
        sales = part if sales is None else sales.join(part, [S.MOIS_VENTE, S.FAMILLE], "full")
    sales = sales.fillna(0).withColumn("month_units", F.sum("units_this_year").over(Window.partitionBy(S.MOIS_VENTE)))
    before, now = F.col("revenue_last_year"), F.col("revenue_this_year")
    return sales.where("month_units > 0").select(
        F.col(S.MOIS_VENTE).alias("month"), F.col(S.FAMILLE).alias("famille"), "units_last_year", "units_this_year",
        before, now, F.when(F.round(before, 2) > 0, now / before).alias("revenue_ratio"))


def sales_vs_last_year(spark: SparkSession, data_dir: str, year: int = THIS_YEAR) -> DataFrame:
    """Units and revenue per month and family against the same month of the year before.

    Lines that the later extract sends again were sold in the year before, so the year of sale leaves them out.
    """
    sold = F.col(SOLD_ON).between(date(year, 1, 1), date(year, 12, 31))
    return compare_years(read_receipt_lines(spark, data_dir), read_next_receipt_lines(spark, data_dir).where(sold))


def monthly_sales_by_shop(lines: DataFrame) -> DataFrame:
    """Receipts, cards, units, revenue and returned units per shop and calendar month.

    Lines are summed per receipt, then per card, then per shop, so distinct counts need no copies of the rows and the
    anonymous card, which carries a tenth of all lines, is combined before each shuffle.
    """
    month = [SHOP_ID, "year", "month"]
    receipts = lines.where(accepted()).groupBy(
        SHOP_ID, F.year(SOLD_ON).alias("year"), F.month(SOLD_ON).alias("month"), *S.RECEIPT_KEY
    ).agg(F.count(F.lit(1)).alias("units"), F.sum(S.PRIX_NET).alias("revenue"),
          F.count_if(F.col(S.PRIX_NET) < 0).alias("returned_units"))
    sums = [F.sum(c).alias(c) for c in ("units", "revenue", "returned_units")]
    cards = receipts.groupBy(*month, S.CLI_ID).agg(F.count(F.lit(1)).alias("receipts"), *sums)
    return cards.groupBy(*month).agg(F.sum("receipts").alias("receipts"), F.count(F.lit(1)).alias("cards"), *sums).select(
        F.col(SHOP_ID).alias("shop_id"), "year", "month", "receipts", "cards", "units", "revenue", "returned_units")


def _new_shop_lines(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Lines with a known shop, sold in ``year`` or later; earlier ones were already in the extract before."""
    return read_next_receipt_lines(spark, data_dir).where(F.col(SHOP_ID).isNotNull() & (F.col(SOLD_ON) >= date(year, 1, 1)))


def shop_monthly_sales(spark: SparkSession, data_dir: str, year: int = THIS_YEAR) -> DataFrame:
    """Compare the shops of the chain month by month."""
    return monthly_sales_by_shop(_new_shop_lines(spark, data_dir, year))


def silent_days(lines: DataFrame) -> DataFrame:
    """Runs of days without a line of a shop, from its first day to the last day on which any shop has a line."""
    days = lines.select(SHOP_ID, SOLD_ON).distinct()
    following = F.lead(SOLD_ON).over(Window.partitionBy(SHOP_ID).orderBy(SOLD_ON))
    watched_until = lines.agg(F.max(SOLD_ON)).scalar()
    gaps = days.withColumn("following", following).withColumn(
        "following", F.coalesce("following", F.date_add(watched_until, 1)))
    return gaps.select(
        F.col(SHOP_ID).alias("shop_id"), F.date_add(SOLD_ON, 1).alias("first_day"), F.date_sub("following", 1).alias("last_day"),
        (F.datediff("following", SOLD_ON) - 1).alias("days"),
    ).where("days > 0")


def missing_shop_days(spark: SparkSession, data_dir: str, year: int = THIS_YEAR) -> DataFrame:
    """Days on which a shop's sales never arrived, to ask for lost till exports again."""
    return silent_days(_new_shop_lines(spark, data_dir, year))


def retention(purchases: DataFrame) -> DataFrame:
    """Of the cards that first bought in one period, how many bought in each later one.

    ``purchases`` has CLI_ID and ``period``. A card holds at most one entry for each month of the data.
    """
    cards = purchases.groupBy(S.CLI_ID).agg(F.collect_set("period").alias("periods"))
    bought = cards.select(F.array_min("periods").alias("cohort"), F.explode("periods").alias("period"))
    counts = bought.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("cards"))
    # Every card of a cohort bought in its first period.
    whole = F.max(F.when(F.col("period") == F.col("cohort"), F.col("cards"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_cards", whole).withColumn("retention", F.col("cards") / F.col("cohort_cards"))


def cohort_retention(spark: SparkSession, data_dir: str, year: int = THIS_YEAR) -> DataFrame:
    """Of the cards that first bought in a given month, how many buy again in each later month of both years."""
    first = read_receipt_lines(spark, data_dir).withColumn("year", F.lit(year - 1))
    later = read_next_receipt_lines(spark, data_dir).withColumn("year", F.year(SOLD_ON)).where("year IS NOT NULL")
    periods = [lines.where(_usable()).select(S.CLI_ID, (F.col("year") * 100 + F.col(S.MOIS_VENTE)).alias("period"))
               for lines in (first, later)]
    return retention(periods[0].unionByName(periods[1]))


# ---------------------------------------------------------------- reference SQL

_ACCEPTED = """CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL AND FAMILLE IS NOT NULL
  AND LIBELLE IS NOT NULL AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)"""

SALES_VS_LAST_YEAR_SQL = f"""
WITH s AS (
  SELECT MOIS_VENTE AS month, FAMILLE AS famille, PRIX_NET AS old_price, NULL AS new_price FROM receipt_lines
  WHERE {_ACCEPTED} AND MOIS_VENTE BETWEEN 1 AND 12
  UNION ALL SELECT MOIS_VENTE, FAMILLE, NULL, PRIX_NET FROM next_receipt_lines
  WHERE {_ACCEPTED} AND MOIS_VENTE BETWEEN 1 AND 12 AND year(SOLD_AT) = 2027),
g AS (SELECT month, famille, count(old_price) AS ul, count(new_price) AS ut, coalesce(sum(old_price), 0) AS rl,
             coalesce(sum(new_price), 0) AS rt FROM s GROUP BY month, famille)
SELECT month, famille, ul AS units_last_year, ut AS units_this_year, rl AS revenue_last_year, rt AS revenue_this_year,
       CASE WHEN round(rl, 2) > 0 THEN rt / rl END AS revenue_ratio
FROM g WHERE month IN (SELECT month FROM g WHERE ut > 0)
"""

SHOP_MONTHLY_SALES_SQL = f"""
SELECT SHOP_ID AS shop_id, CAST(year(SOLD_AT) AS INTEGER) AS year, CAST(month(SOLD_AT) AS INTEGER) AS month,
       count(DISTINCT (CLI_ID, MOIS_VENTE, TICKET_ID)) AS receipts, count(DISTINCT CLI_ID) AS cards, count(*) AS units,
       sum(PRIX_NET) AS revenue, count(*) FILTER (WHERE PRIX_NET < 0) AS returned_units
FROM next_receipt_lines WHERE {_ACCEPTED} AND SHOP_ID IS NOT NULL AND year(SOLD_AT) >= 2027 GROUP BY 1, 2, 3
"""

MISSING_SHOP_DAYS_SQL = """
WITH d AS (SELECT DISTINCT SHOP_ID AS shop_id, CAST(SOLD_AT AS DATE) AS day FROM next_receipt_lines
           WHERE SHOP_ID IS NOT NULL AND year(SOLD_AT) >= 2027),
watched AS (SELECT shop_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day
            FROM d GROUP BY shop_id),
missing AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY day) AS INTEGER) AS run
            FROM watched ANTI JOIN d USING (shop_id, day))
SELECT shop_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM missing GROUP BY shop_id, run
"""

COHORT_RETENTION_SQL = f"""
WITH p AS (
  SELECT CLI_ID, 202600 + MOIS_VENTE AS period FROM receipt_lines WHERE {_ACCEPTED} AND MOIS_VENTE BETWEEN 1 AND 12
  UNION SELECT CLI_ID, year(SOLD_AT) * 100 + MOIS_VENTE FROM next_receipt_lines
  WHERE {_ACCEPTED} AND MOIS_VENTE BETWEEN 1 AND 12 AND SOLD_AT IS NOT NULL),
c AS (SELECT CLI_ID, min(period) AS cohort FROM p GROUP BY CLI_ID),
n AS (SELECT cohort, count(*) AS cohort_cards FROM c GROUP BY cohort)
SELECT CAST(cohort AS INTEGER) AS cohort, CAST(period AS INTEGER) AS period, count(*) AS cards, cohort_cards,
       count(*) / cohort_cards AS retention
FROM p JOIN c USING (CLI_ID) JOIN n USING (cohort) GROUP BY cohort, period, cohort_cards
"""
