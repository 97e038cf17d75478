"""Returned units that a card had not bought before.

Purchases and returns of a product by a card are a balance that never falls below zero: a return without an earlier
purchase changes nothing. That balance is the plain running sum less its lowest point so far, so sums and lowest points of
single days can be combined, and no task has to hold the whole history of the anonymous card.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted
from tillflow.plans.chain import THIS_YEAR
from tillflow.session import materialize
from tillflow.sources.receipts import SHOP_ID, SOLD_AT, SOLD_ON, read_next_receipt_lines, read_receipt_lines

_ITEM = [S.CLI_ID, *S.PRODUCT_KEY]
_DAY = 86_400_000_000


def unmatched_returns(last_year: DataFrame, this_year: DataFrame) -> DataFrame:
    """Returns of ``this_year`` that use up no earlier purchase of the same card and product.

    Lines of ``last_year`` are in order of their month, the others in order of SOLD_AT; at the same time purchases come before
    returns, and returns go by SRC_POS. Lines that miss a sale value, and lines of this year without a time, do not count.
    """
    this_year = this_year.where(accepted() & F.col(SOLD_AT).isNotNull()).withColumn("at", F.unix_micros(SOLD_AT))
    refund = F.col(S.PRIX_NET) < 0
    # Few items are ever returned. Lines of others are left out before anything is moved; one that shares its hash with a returned
    # item only takes part without effect.
    returned = this_year.where(refund).select(F.xxhash64(*_ITEM).alias("item")).distinct()
    # Months are small numbers and times are large ones, so all of last year comes first.
    moves = last_year.where(accepted()).select(*_ITEM, F.col(S.MOIS_VENTE).cast("bigint").alias("at"), refund.alias("refund")).unionByName(
        this_year.select(*_ITEM, "at", refund.alias("refund")))
    moves = materialize(moves.join(F.broadcast(returned), F.xxhash64(*_ITEM) == F.col("item"), "left_semi").groupBy(*_ITEM, "at").agg(
        F.count_if(~F.col("refund")).alias("bought"), F.count_if("refund").alias("returned")), "moves")
    moves = moves.withColumns({"day": F.floor(F.col("at") / _DAY), "change": F.col("bought") - F.col("returned")})
    so_far = Window.partitionBy(*_ITEM, "day").orderBy("at")
    past = so_far.rowsBetween(Window.unboundedPreceding, -1)
    moves = moves.withColumn("sum", F.sum("change").over(so_far)).withColumn("lowest", F.min("sum").over(past))

    earlier = Window.partitionBy(*_ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moves.groupBy(*_ITEM, "day").agg(F.sum("change").alias("day_change"), F.min("sum").alias("day_lowest"))
    days = days.withColumn("base", F.coalesce(F.sum("day_change").over(earlier), F.lit(0)))
    days = days.withColumn("floor", F.min(F.col("base") + F.col("day_lowest")).over(earlier)).select(*_ITEM, "day", "base", "floor")

    lowest = F.least(F.lit(0), "floor", F.col("base") + F.col("lowest"))  # ignores nulls
    short = moves.where("returned > 0").join(days, [*_ITEM, "day"]).withColumn(
        "unused", F.col("base") + F.col("sum") + F.col("returned") - lowest).where("returned > unused").select(*_ITEM, "at", "unused")
    nth = F.row_number().over(Window.partitionBy(*_ITEM, "at").orderBy(S.SRC_POS))
    return this_year.where(refund).join(short, [*_ITEM, "at"]).withColumn("nth", nth).where("nth > unused").select(
        S.SRC_POS, S.CLI_ID, S.TICKET_ID, *S.PRODUCT_KEY, S.PRIX_NET, SHOP_ID, SOLD_AT)


def returns_without_purchase(spark: SparkSession, data_dir: str, year: int = THIS_YEAR) -> DataFrame:
    """Returned units that the card had not bought before, to find wrong refunds and till errors.

    Earlier lines that the later extract sends again are counted once, by their year of sale.
    """
    later = read_next_receipt_lines(spark, data_dir).where(F.col(SOLD_ON) >= date(year, 1, 1))
    return unmatched_returns(read_receipt_lines(spark, data_dir), later)


# ---------------------------------------------------------------- reference SQL

_USABLE = "CLI_ID + TICKET_ID + MOIS_VENTE IS NOT NULL AND FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL AND NOT isnan(PRIX_NET)"

RETURNS_WITHOUT_PURCHASE_SQL = f"""
WITH m AS (
  SELECT SRC_POS, CLI_ID, TICKET_ID, FAMILLE, LIBELLE, PRIX_NET, NULL AS SHOP_ID, NULL::TIMESTAMP AS SOLD_AT, MOIS_VENTE AS moment
  FROM receipt_lines WHERE {_USABLE}
  UNION ALL SELECT SRC_POS, CLI_ID, TICKET_ID, FAMILLE, LIBELLE, PRIX_NET, SHOP_ID, SOLD_AT, epoch_us(SOLD_AT)
  FROM next_receipt_lines WHERE {_USABLE} AND year(SOLD_AT) >= 2027),
s AS (SELECT *, sum(CASE WHEN PRIX_NET < 0 THEN -1 ELSE 1 END) OVER w AS held FROM m
      WINDOW w AS (PARTITION BY CLI_ID, FAMILLE, LIBELLE ORDER BY moment, PRIX_NET < 0, SRC_POS ROWS UNBOUNDED PRECEDING)),
q AS (SELECT *, min(held) OVER (PARTITION BY CLI_ID, FAMILLE, LIBELLE ORDER BY moment, PRIX_NET < 0, SRC_POS
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low FROM s)
SELECT * EXCLUDE (moment, held, low) FROM q WHERE SOLD_AT IS NOT NULL AND held < least(0, coalesce(low, 0))
"""
