"""Sales reports over the accepted lines of a till extract and over the stored warehouse.

Every report aggregates before it ranks, windows or joins, so that the wide work is a
partial (map-side) aggregation and only one row per group crosses the shuffle. That keeps
the anonymous shop card, which carries about a tenth of all lines, from becoming one hot
task: its lines are combined inside each input partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted
from tillflow.plans.normalise import QUANTITY, line_groups
from tillflow.sources.receipts import read_receipt_lines, read_stored_table

MONTHS = list(range(1, 13))


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with all six sale values present and a price that is not NaN."""
    return read_receipt_lines(spark, data_dir).where(accepted())


# ---------------------------------------------------------------- revenue by month and family

def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per (month, family), per month, and in total, from one rollup."""
    lines = accepted_lines(spark, data_dir)
    g = F.grouping_id(S.MOIS_VENTE, S.FAMILLE)
    level = F.when(g == 0, "month_famille").when(g == 1, "month").otherwise("total")
    return lines.rollup(S.MOIS_VENTE, S.FAMILLE).agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("units"),
        F.sum(S.PRIX_NET).alias("revenue"),
    ).select(
        "level", F.col(S.MOIS_VENTE).cast("int").alias("month"), F.col(S.FAMILLE).alias("famille"), "units", "revenue"
    )


def family_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per family with one column per month 1..12 and a total; months outside 1..12 are left out."""
    lines = accepted_lines(spark, data_dir).where(F.col(S.MOIS_VENTE).between(1, 12))
    grid = lines.groupBy(S.FAMILLE).pivot(S.MOIS_VENTE, MONTHS).agg(F.sum(S.PRIX_NET))
    months = [F.coalesce(F.col(str(m)), F.lit(0.0)).alias(f"m{m:02d}") for m in MONTHS]
    out = grid.select(F.col(S.FAMILLE).alias("famille"), *months)
    total = sum((F.col(f"m{m:02d}") for m in MONTHS[1:]), F.col("m01"))
    return out.withColumn("total", total)


def warehouse_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and exact decimal revenue per month from stored lines that have a stored receipt.

    A product of price and quantity can have more digits than a decimal holds, so whole units and
    fractions are summed apart and added at the end. Only a month's revenue of 10^19 or more does not fit.
    """
    tx = read_stored_table(spark, data_dir, "transaction").select("ticket_id", "quantity", "price")
    tickets = read_stored_table(spark, data_dir, "ticket").select(F.col("id").alias("ticket_id"), "month")
    quantity, fraction = F.col("quantity").cast("decimal(10,0)"), F.col("price") % F.lit(1)
    whole = F.when(F.col("price") < 0, F.ceil("price")).otherwise(F.floor("price")).cast("decimal(20,0)")
    return (
        tx.join(tickets, "ticket_id")
        .groupBy("month")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            (F.sum(whole * quantity).cast("decimal(37,18)") + F.sum(fraction.cast("decimal(18,18)") * quantity).cast("decimal(37,18)"))
            .cast(S.PRICE_TYPE).alias("revenue"),
        )
        .select(F.col("month").cast("int").alias("month"), "units", "revenue")
    )


# ---------------------------------------------------------------- customers

def client_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month: distinct receipts, units and spend."""
    return (
        accepted_lines(spark, data_dir)
        .groupBy(S.CLI_ID, S.MOIS_VENTE)
        .agg(
            F.count_distinct(S.TICKET_ID).alias("receipts"),
            F.count(F.lit(1)).alias("units"),
            F.sum(S.PRIX_NET).alias("spend"),
        )
        .select(F.col(S.CLI_ID).alias("cli_id"), F.col(S.MOIS_VENTE).alias("month"), "receipts", "units", "spend")
    )


def _card_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (card, month) with its spend and its receipt numbers counted once."""
    return (
        accepted_lines(spark, data_dir)
        .groupBy(S.CLI_ID, S.MOIS_VENTE)
        .agg(F.sum(S.PRIX_NET).alias("spend"), F.count_distinct(S.TICKET_ID).alias("receipts"))
    )


def client_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: first and last month, months active, receipts and total spend.

    Receipts are distinct (month, number) pairs, so the per-month counts add up exactly.
    """
    return (
        _card_months(spark, data_dir)
        .groupBy(S.CLI_ID)
        .agg(
            F.min(S.MOIS_VENTE).alias("first_month"),
            F.max(S.MOIS_VENTE).alias("last_month"),
            F.count(F.lit(1)).alias("active_months"),
            F.sum("receipts").cast("bigint").alias("receipts"),
            F.sum("spend").alias("spend"),
        )
        .select(F.col(S.CLI_ID).alias("cli_id"), "first_month", "last_month", "active_months", "receipts", "spend")
    )


def monthly_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: cards that bought, and cards whose first month of the year it is."""
    months = accepted_lines(spark, data_dir).select(S.CLI_ID, S.MOIS_VENTE).distinct()
    first = F.min(S.MOIS_VENTE).over(Window.partitionBy(S.CLI_ID))
    return (
        months.withColumn("first_month", first)
        .groupBy(S.MOIS_VENTE)
        .agg(
            F.count(F.lit(1)).alias("active_clients"),
            F.count_if(F.col(S.MOIS_VENTE) == F.col("first_month")).alias("new_clients"),
        )
        .select(F.col(S.MOIS_VENTE).alias("month"), "active_clients", "new_clients")
    )


def client_spend_rank(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Cards ranked by total spend, dense ranks 1..``top``, ties sharing a rank.

    A global rank window would move every card into one task. Instead the ``top`` largest
    distinct spend values are taken with a distributed top-k, ranked on their own (at most
    ``top`` rows, so safe to broadcast) and joined back to the cards.
    """
    # Spend is summed in exact decimal: the same total whatever order the shuffle delivers the
    # lines in, so the two reads of ``cards`` agree and equal spends tie exactly.
    exact = F.sum(F.col(S.PRIX_NET).cast(S.PRICE_TYPE))
    cards = (
        accepted_lines(spark, data_dir)
        .groupBy(S.CLI_ID, S.MOIS_VENTE)
        .agg(exact.alias("exact"), F.count_distinct(S.TICKET_ID).alias("receipts"))
        .groupBy(S.CLI_ID)
        .agg(F.sum("exact").alias("exact"), F.sum("receipts").cast("bigint").alias("receipts"))
    )
    best = cards.select("exact").distinct().orderBy(F.col("exact").desc()).limit(top)
    ranked = best.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("exact").desc())).cast("int"))
    return cards.join(F.broadcast(ranked), "exact").select(
        "rank", F.col(S.CLI_ID).alias("cli_id"), F.col("exact").cast("double").alias("spend"), "receipts"
    )


def running_spend_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per card and month with the running total over the card's months so far."""
    monthly = accepted_lines(spark, data_dir).groupBy(S.CLI_ID, S.MOIS_VENTE).agg(F.sum(S.PRIX_NET).alias("spend"))
    so_far = Window.partitionBy(S.CLI_ID).orderBy(S.MOIS_VENTE).rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        F.col(S.CLI_ID).alias("cli_id"),
        F.col(S.MOIS_VENTE).alias("month"),
        "spend",
        F.sum("spend").over(so_far).alias("cumulative_spend"),
    )


# ---------------------------------------------------------------- receipts and products

def receipt_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt: lines, distinct products, returned units and total paid."""
    return (
        accepted_lines(spark, data_dir)
        .groupBy(*S.RECEIPT_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(S.FAMILLE, S.LIBELLE).alias("products"),
            F.count_if(F.col(S.PRIX_NET) < 0).alias("returned_units"),
            F.sum(S.PRIX_NET).alias("total"),
        )
        .select(
            F.col(S.CLI_ID).alias("cli_id"), F.col(S.MOIS_VENTE).alias("month"), F.col(S.TICKET_ID).alias("ticket_id"),
            "lines", "products", "returned_units", "total",
        )
    )


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: how many receipts hold 1, 2, 3 ... distinct products, their lines, and their share of the month.

    Sizes thresholds for basket mining: a support below the share of multi-product receipts finds nothing.
    The per-receipt counts are one partial aggregation; the second level holds one row per
    (month, size), so the share window over a month sorts only a handful of rows.
    """
    sizes = (
        receipt_basket_stats(spark, data_dir)
        .groupBy("month", "products")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"))
    )
    return sizes.select(
        "month", "products", "receipts", "lines",
        (F.col("receipts") / F.sum("receipts").over(Window.partitionBy("month"))).alias("share"),
    )


def _product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_lines(spark, data_dir).groupBy(S.FAMILLE, S.LIBELLE).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(S.PRIX_NET).alias("revenue"),
        F.count_if(F.col(S.PRIX_NET) < 0).alias("returned_units"),
        F.sum(F.when(F.col(S.PRIX_NET) < 0, F.col(S.PRIX_NET))).alias("refunded"),
        F.count_if(F.col(S.PRIX_NET) > 0).alias("sold_units"),
    )


def top_products_by_family(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products of each family by units, then revenue, then label."""
    order = Window.partitionBy(S.FAMILLE).orderBy(F.col("units").desc(), F.col("revenue").desc(), F.col(S.LIBELLE))
    return (
        _product_sales(spark, data_dir)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(
            F.col(S.FAMILLE).alias("famille"), F.col("rank").cast("int"), F.col(S.LIBELLE).alias("libelle"),
            "units", "revenue",
        )
    )


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with returns: returned units, refunded amount, units sold and their ratio."""
    return (
        _product_sales(spark, data_dir)
        .where(F.col("returned_units") > 0)
        .select(
            F.col(S.FAMILLE).alias("famille"), F.col(S.LIBELLE).alias("libelle"), "returned_units", "refunded",
            "sold_units",
            F.when(F.col("sold_units") > 0, F.col("returned_units") / F.col("sold_units")).alias("return_rate"),
        )
    )


def price_points_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold at two or more exact prices: count, range, most common price and units."""
    per_price = accepted_lines(spark, data_dir).groupBy(S.FAMILLE, S.LIBELLE, S.PRIX_NET).agg(
        F.count(F.lit(1)).alias("n")
    )
    # max over (count, -price) picks the most frequent price, the smaller one on a tie.
    modal = F.max(F.struct(F.col("n"), (-F.col(S.PRIX_NET)).alias("neg")))
    return (
        per_price.groupBy(S.FAMILLE, S.LIBELLE)
        .agg(
            F.count(F.lit(1)).alias("prices"),
            F.min(S.PRIX_NET).alias("min_price"),
            F.max(S.PRIX_NET).alias("max_price"),
            modal.alias("modal"),
            F.sum("n").cast("bigint").alias("units"),
        )
        .where(F.col("prices") >= 2)
        .select(
            F.col(S.FAMILLE).alias("famille"), F.col(S.LIBELLE).alias("libelle"), "prices", "min_price", "max_price",
            (-F.col("modal.neg")).alias("modal_price"), "units",
        )
    )


def price_changes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, each month of sale whose most common net price differs from that of the product's previous month.

    Months outside 1..12 are left out. Lines are first counted per (product, month, price), then each
    (product, month) keeps its most frequent price, the smaller one on a tie; the lag window over a
    product's months then runs over at most twelve rows, even for the label on most receipts.
    """
    per_price = (
        accepted_lines(spark, data_dir)
        .where(F.col(S.MOIS_VENTE).between(1, 12))
        .groupBy(S.FAMILLE, S.LIBELLE, S.MOIS_VENTE, S.PRIX_NET)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    monthly = per_price.groupBy(S.FAMILLE, S.LIBELLE, S.MOIS_VENTE).agg(
        F.max(F.struct(F.col("n"), (-F.col(S.PRIX_NET)).alias("neg"))).alias("modal"),
        F.sum("n").cast("bigint").alias("units"),
    )
    months = Window.partitionBy(S.FAMILLE, S.LIBELLE).orderBy(S.MOIS_VENTE)
    return (
        monthly.select(
            S.FAMILLE, S.LIBELLE, S.MOIS_VENTE, "units", (-F.col("modal.neg")).alias("price"),
        )
        .select(
            "*",
            F.lag(S.MOIS_VENTE).over(months).alias("previous_month"),
            F.lag("price").over(months).alias("previous_price"),
        )
        .where(F.col("previous_month").isNotNull() & (F.col("price") != F.col("previous_price")))
        .select(
            F.col(S.FAMILLE).alias("famille"), F.col(S.LIBELLE).alias("libelle"), F.col(S.MOIS_VENTE).alias("month"),
            "previous_month", "previous_price", "price", "units",
        )
    )


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many strict facts carry each quantity, and the units they hold.

    A strict fact is one group of equal accepted lines, so no ids are needed to count them.
    """
    groups = line_groups(accepted_lines(spark, data_dir), list(S.SALE_COLUMNS), None)
    return (
        groups.groupBy(QUANTITY)
        .agg(F.count(F.lit(1)).alias("facts"))
        .select(
            F.col(QUANTITY).cast("int").alias("quantity"), "facts",
            (F.col(QUANTITY) * F.col("facts")).cast("bigint").alias("units"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# What each report returns, as plain SQL over views named after the tables.

_ACC = """(SELECT * FROM receipt_lines
WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL
  AND FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET))"""

REVENUE_ROLLUP_SQL = f"""
SELECT 'month_famille' AS level, CAST(MOIS_VENTE AS INTEGER) AS month, FAMILLE AS famille,
       CAST(count(*) AS BIGINT) AS units, sum(PRIX_NET) AS revenue FROM {_ACC} GROUP BY MOIS_VENTE, FAMILLE
UNION ALL
SELECT 'month', CAST(MOIS_VENTE AS INTEGER), NULL, count(*), sum(PRIX_NET) FROM {_ACC} GROUP BY MOIS_VENTE
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(PRIX_NET) FROM {_ACC}
"""

FAMILY_MONTH_PIVOT_SQL = f"""
SELECT FAMILLE AS famille,
""" + ",\n".join(
    f"  coalesce(sum(PRIX_NET) FILTER (WHERE MOIS_VENTE = {m}), 0.0) AS m{m:02d}" for m in MONTHS
) + ",\n  " + " + ".join(
    f"coalesce(sum(PRIX_NET) FILTER (WHERE MOIS_VENTE = {m}), 0.0)" for m in MONTHS
) + f""" AS total
FROM {_ACC} WHERE MOIS_VENTE BETWEEN 1 AND 12 GROUP BY FAMILLE
"""

WAREHOUSE_REVENUE_BY_MONTH_SQL = """
SELECT CAST(t.month AS INTEGER) AS month, CAST(sum(x.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(x.quantity AS DECIMAL(38,0)) * x.price) AS DECIMAL(38,18)) AS revenue
FROM dw_transaction x JOIN dw_ticket t ON t.id = x.ticket_id GROUP BY t.month
"""

CLIENT_MONTHLY_SPEND_SQL = f"""
SELECT CLI_ID AS cli_id, CAST(MOIS_VENTE AS INTEGER) AS month, CAST(count(DISTINCT TICKET_ID) AS BIGINT) AS receipts,
       CAST(count(*) AS BIGINT) AS units, sum(PRIX_NET) AS spend
FROM {_ACC} GROUP BY CLI_ID, MOIS_VENTE
"""

CLIENT_ACTIVITY_SPAN_SQL = f"""
SELECT CLI_ID AS cli_id, CAST(min(MOIS_VENTE) AS INTEGER) AS first_month, CAST(max(MOIS_VENTE) AS INTEGER) AS last_month,
       CAST(count(DISTINCT MOIS_VENTE) AS BIGINT) AS active_months,
       CAST(count(DISTINCT (MOIS_VENTE, TICKET_ID)) AS BIGINT) AS receipts, sum(PRIX_NET) AS spend
FROM {_ACC} GROUP BY CLI_ID
"""

MONTHLY_ACTIVE_CLIENTS_SQL = f"""
WITH cm AS (SELECT DISTINCT CLI_ID, MOIS_VENTE FROM {_ACC}),
f AS (SELECT CLI_ID, min(MOIS_VENTE) AS fm FROM cm GROUP BY CLI_ID)
SELECT CAST(cm.MOIS_VENTE AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS active_clients,
       CAST(count(*) FILTER (WHERE cm.MOIS_VENTE = f.fm) AS BIGINT) AS new_clients
FROM cm JOIN f USING (CLI_ID) GROUP BY cm.MOIS_VENTE
"""

CLIENT_SPEND_RANK_SQL = f"""
WITH c AS (SELECT CLI_ID, sum(PRIX_NET) AS spend, count(DISTINCT (MOIS_VENTE, TICKET_ID)) AS receipts
           FROM {_ACC} GROUP BY CLI_ID),
r AS (SELECT *, dense_rank() OVER (ORDER BY spend DESC) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, CLI_ID AS cli_id, spend, CAST(receipts AS BIGINT) AS receipts FROM r WHERE rk <= 100
"""

RUNNING_SPEND_PER_CLIENT_SQL = f"""
WITH m AS (SELECT CLI_ID, MOIS_VENTE, sum(PRIX_NET) AS spend FROM {_ACC} GROUP BY CLI_ID, MOIS_VENTE)
SELECT CLI_ID AS cli_id, CAST(MOIS_VENTE AS INTEGER) AS month, spend,
       sum(spend) OVER (PARTITION BY CLI_ID ORDER BY MOIS_VENTE ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_spend
FROM m
"""

RECEIPT_BASKET_STATS_SQL = f"""
SELECT CLI_ID AS cli_id, CAST(MOIS_VENTE AS INTEGER) AS month, TICKET_ID AS ticket_id,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT (FAMILLE, LIBELLE)) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE PRIX_NET < 0) AS BIGINT) AS returned_units, sum(PRIX_NET) AS total
FROM {_ACC} GROUP BY CLI_ID, MOIS_VENTE, TICKET_ID
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT MOIS_VENTE, count(*) AS lines, count(DISTINCT (FAMILLE, LIBELLE)) AS products
           FROM {_ACC} GROUP BY CLI_ID, MOIS_VENTE, TICKET_ID)
SELECT CAST(MOIS_VENTE AS INTEGER) AS month, CAST(products AS BIGINT) AS products,
       CAST(count(*) AS BIGINT) AS receipts, CAST(sum(lines) AS BIGINT) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY MOIS_VENTE) AS share
FROM r GROUP BY MOIS_VENTE, products
"""

TOP_PRODUCTS_BY_FAMILY_SQL = f"""
WITH p AS (SELECT FAMILLE, LIBELLE, count(*) AS units, sum(PRIX_NET) AS revenue FROM {_ACC} GROUP BY FAMILLE, LIBELLE),
r AS (SELECT *, row_number() OVER (PARTITION BY FAMILLE ORDER BY units DESC, revenue DESC, LIBELLE COLLATE "binary")
        AS rk FROM p)
SELECT FAMILLE AS famille, CAST(rk AS INTEGER) AS rank, LIBELLE AS libelle, CAST(units AS BIGINT) AS units, revenue
FROM r WHERE rk <= 10
"""

RETURNS_BY_PRODUCT_SQL = f"""
WITH p AS (SELECT FAMILLE, LIBELLE, count(*) FILTER (WHERE PRIX_NET < 0) AS returned_units,
                  sum(PRIX_NET) FILTER (WHERE PRIX_NET < 0) AS refunded,
                  count(*) FILTER (WHERE PRIX_NET > 0) AS sold_units
           FROM {_ACC} GROUP BY FAMILLE, LIBELLE)
SELECT FAMILLE AS famille, LIBELLE AS libelle, CAST(returned_units AS BIGINT) AS returned_units, refunded,
       CAST(sold_units AS BIGINT) AS sold_units,
       CASE WHEN sold_units > 0 THEN returned_units / sold_units END AS return_rate
FROM p WHERE returned_units > 0
"""

PRICE_POINTS_BY_PRODUCT_SQL = f"""
WITH pp AS (SELECT FAMILLE, LIBELLE, PRIX_NET, count(*) AS n FROM {_ACC} GROUP BY FAMILLE, LIBELLE, PRIX_NET),
r AS (SELECT *, row_number() OVER (PARTITION BY FAMILLE, LIBELLE ORDER BY n DESC, PRIX_NET) AS rk FROM pp)
SELECT FAMILLE AS famille, LIBELLE AS libelle, CAST(count(*) AS BIGINT) AS prices, min(PRIX_NET) AS min_price,
       max(PRIX_NET) AS max_price, min(PRIX_NET) FILTER (WHERE rk = 1) AS modal_price, CAST(sum(n) AS BIGINT) AS units
FROM r GROUP BY FAMILLE, LIBELLE HAVING count(*) >= 2
"""

PRICE_CHANGES_BY_PRODUCT_SQL = f"""
WITH pp AS (SELECT FAMILLE, LIBELLE, MOIS_VENTE, PRIX_NET, count(*) AS n FROM {_ACC}
            WHERE MOIS_VENTE BETWEEN 1 AND 12 GROUP BY FAMILLE, LIBELLE, MOIS_VENTE, PRIX_NET),
r AS (SELECT *, row_number() OVER (PARTITION BY FAMILLE, LIBELLE, MOIS_VENTE ORDER BY n DESC, PRIX_NET) AS rk,
             sum(n) OVER (PARTITION BY FAMILLE, LIBELLE, MOIS_VENTE) AS units FROM pp),
m AS (SELECT FAMILLE, LIBELLE, MOIS_VENTE, PRIX_NET AS price, units FROM r WHERE rk = 1),
l AS (SELECT *, lag(MOIS_VENTE) OVER w AS pm, lag(price) OVER w AS pprice FROM m
      WINDOW w AS (PARTITION BY FAMILLE, LIBELLE ORDER BY MOIS_VENTE))
SELECT FAMILLE AS famille, LIBELLE AS libelle, CAST(MOIS_VENTE AS INTEGER) AS month,
       CAST(pm AS INTEGER) AS previous_month, pprice AS previous_price, price, CAST(units AS BIGINT) AS units
FROM l WHERE pm IS NOT NULL AND price <> pprice
"""

QUANTITY_HISTOGRAM_SQL = f"""
WITH g AS (SELECT count(*) AS q FROM {_ACC} GROUP BY CLI_ID, MOIS_VENTE, TICKET_ID, FAMILLE, LIBELLE, PRIX_NET)
SELECT CAST(q AS INTEGER) AS quantity, CAST(count(*) AS BIGINT) AS facts, CAST(q * count(*) AS BIGINT) AS units
FROM g GROUP BY q
"""
