"""Measuring product recommendations on purchases the model has not seen.

The last month of each card is held back where the card then bought products it never bought before. Recommendations
learned from all other sales are compared with a plain list of popular products: how many of the new products does each
method name among ten?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted
from tillflow.operators.keys import dense_ids
from tillflow.plans.customers import fit_factors, purchases, recommend
from tillflow.session import materialize
from tillflow.sources.receipts import read_receipt_lines

CARD_PRODUCT = [S.CLI_ID, *S.PRODUCT_KEY]


def hold_out_last_month(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training lines, and the (card, product) pairs first bought in a card's last month after earlier purchases."""
    usable = lines.where(accepted() & F.col(S.MOIS_VENTE).between(1, 12))
    cards = usable.groupBy(S.CLI_ID).agg(F.min(S.MOIS_VENTE).alias("first"), F.max(S.MOIS_VENTE).alias("last"))
    firsts = usable.groupBy(*CARD_PRODUCT).agg(F.min(S.MOIS_VENTE).alias("bought"))
    held = materialize(firsts.join(cards.where("first < last"), S.CLI_ID).where("bought = last").select(*CARD_PRODUCT, "last"), "held-out")
    tested = held.select(S.CLI_ID, "last").distinct()
    training = usable.join(tested, S.CLI_ID, "left").where(F.col("last").isNull() | (F.col(S.MOIS_VENTE) < F.col("last")))
    return training.drop("last"), held.drop("last")


def popular_hits(training: DataFrame, held: DataFrame, k: int = 10) -> int:
    """Held-out products among the ``k`` that most cards bought and the card itself has not.

    A product in place p of the list is recommended when at most ``k`` products up to p are new to the card, so each
    card needs only its own products, not the list.
    """
    bought = training.select(*CARD_PRODUCT).distinct()
    cards = bought.groupBy(*S.PRODUCT_KEY).agg(F.count(F.lit(1)).alias("cards"))
    places = dense_ids(cards, [F.desc("cards"), *S.PRODUCT_KEY], id_col="place")
    own = bought.join(held.select(S.CLI_ID).distinct(), S.CLI_ID, "left_semi").withColumn("owned", F.lit(1)).unionByName(
        held.withColumn("owned", F.lit(0))).join(places, list(S.PRODUCT_KEY))
    owned_before = F.sum("owned").over(Window.partitionBy(S.CLI_ID).orderBy("place"))
    return own.withColumn("new_place", F.col("place") - owned_before).where((F.col("owned") == 0) & (F.col("new_place") <= k)).count()


def learned_hits(training: DataFrame, held: DataFrame, k: int = 10) -> int:
    """Held-out products among the ``k`` that factors learned from the training lines recommend to the card."""
    units, cards, products = purchases(training)
    tested = cards.join(held.select(S.CLI_ID).distinct(), S.CLI_ID, "left_semi").select("uid")
    named = recommend(units.join(tested, "uid", "left_semi"), fit_factors(units), k)
    return named.join(cards, "uid").join(products, "pid").join(held, CARD_PRODUCT, "left_semi").count()


def evaluate(lines: DataFrame, k: int = 10) -> DataFrame:
    """Test cards, held-out products, hits and recall of learned and of popular recommendations."""
    training, held = hold_out_last_month(lines)
    cards, total = held.agg(F.count_distinct(S.CLI_ID), F.count(F.lit(1))).first()
    rows = []
    for method, count_hits in (("learned", learned_hits), ("popular", popular_hits)):
        hits = count_hits(training, held, k) if total else 0
        rows.append((method, cards, total, hits, hits / total if total else None))
    return lines.sparkSession.createDataFrame(rows, "method string, cards bigint, held_out bigint, hits bigint, recall double")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether learned recommendations predict what cards buy next better than popular products do."""
    return evaluate(read_receipt_lines(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

POPULAR_HITS_SQL = """
WITH a AS (SELECT * FROM receipt_lines WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND MOIS_VENTE BETWEEN 1 AND 12
             AND FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)),
l AS (SELECT CLI_ID, max(MOIS_VENTE) AS last FROM a GROUP BY CLI_ID HAVING min(MOIS_VENTE) < max(MOIS_VENTE)),
h AS (SELECT CLI_ID, FAMILLE, LIBELLE, any_value(last) AS last FROM a JOIN l USING (CLI_ID)
      GROUP BY ALL HAVING min(MOIS_VENTE) = any_value(last)),
b AS (SELECT DISTINCT a.CLI_ID, FAMILLE, LIBELLE FROM a LEFT JOIN (SELECT DISTINCT CLI_ID, last FROM h) t USING (CLI_ID)
      WHERE last IS NULL OR MOIS_VENTE < last),
p AS (SELECT FAMILLE, LIBELLE, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT t.CLI_ID, p.*, row_number() OVER (PARTITION BY t.CLI_ID ORDER BY n DESC, FAMILLE, LIBELLE) AS place
      FROM (SELECT DISTINCT CLI_ID FROM h) t CROSS JOIN p ANTI JOIN b USING (CLI_ID, FAMILLE, LIBELLE))
SELECT count(DISTINCT CLI_ID) AS cards, count(*) AS held_out,
       (SELECT count(*) FROM r SEMI JOIN h USING (CLI_ID, FAMILLE, LIBELLE) WHERE place <= 10) AS hits FROM h
"""
