"""Market-basket analysis over receipts: co-purchased pairs, frequent itemsets and association rules.

A receipt is a distinct (CLI_ID, MOIS_VENTE, TICKET_ID) among accepted lines and a product a
distinct (FAMILLE, LIBELLE); a receipt contains a product when it has any accepted line of it.

Itemsets and rules use Spark ML's parallel FP-Growth: transactions are grouped into conditional
databases by item and mined independently. Pairs alone are counted directly from each receipt. Products travel as dense integer ids
numbered in (FAMILLE, LIBELLE) code-point order, so sorting ids sorts products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted
from tillflow.operators.keys import dense_ids
from tillflow.sources.receipts import read_receipt_lines

# Mining threshold below the requested one by this share, so that a float rounding in the
# miner never drops a set exactly at the threshold; the exact test is applied afterwards.
_SLACK = 1e-9


@dataclass
class Baskets:
    """Receipts as sets of product ids, the product dimension and the receipt count."""

    transactions: DataFrame
    products: DataFrame
    receipts: int


def baskets(lines: DataFrame) -> Baskets:
    """Receipt baskets of accepted lines. One row per receipt: its distinct product ids."""
    ok = lines.where(accepted())
    contains = ok.select(*S.RECEIPT_KEY, *S.PRODUCT_KEY).distinct()
    products = dense_ids(contains.select(*S.PRODUCT_KEY).distinct(), list(S.PRODUCT_KEY), id_col="pid")
    tx = (
        contains.join(products, list(S.PRODUCT_KEY))
        .groupBy(*S.RECEIPT_KEY)
        .agg(F.array_sort(F.collect_set("pid")).alias("items"))
        .select("items")
        .checkpoint()
    )
    return Baskets(tx, products, tx.count())


def mine(b: Baskets, min_count: float, min_confidence: float | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Itemsets in at least ``min_count`` receipts, and rules when ``min_confidence`` is given."""
    n = max(b.receipts, 1)
    fp = FPGrowth(itemsCol="items", minSupport=max(min_count / n * (1 - _SLACK), 0.0),
                  minConfidence=min_confidence if min_confidence is not None else 1.0)
    model = fp.fit(b.transactions)
    sets = model.freqItemsets.where(F.col("freq") >= F.lit(min_count)).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("receipts"))
    rules = model.associationRules if min_confidence is not None else None
    return sets, rules


def named(df: DataFrame, products: DataFrame, col: str, out: str, keys: list[str]) -> DataFrame:
    """Add ``out``: the id array ``col`` as an array of (famille, libelle) structs in the same order.

    ``keys`` identify a row of ``df``; the ids are exploded, joined to the product dimension
    and collected back per key (a short array per set), then joined back on the key.
    """
    exploded = df.select(*keys, F.posexplode(col).alias("__pos", "pid"))
    names = exploded.join(products, "pid").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("__pos"), F.struct(F.col(S.FAMILLE).alias("famille"), F.col(S.LIBELLE).alias("libelle")).alias("p")
        ))).alias("__named"))
    return df.join(names, keys).withColumn(out, F.transform("__named", lambda x: x["p"])).drop("__named")


def _min_count(min_support: float, receipts: int) -> float:
    return min_support * receipts


def frequent_sets(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Sets of products together on at least ``min_support`` of receipts, with counts and support."""
    b = baskets(lines)
    sets, _ = mine(b, _min_count(min_support, b.receipts))
    out = named(sets.checkpoint(), b.products, "items", "named", ["items"])
    return out.select(
        F.col("named").alias("items"), F.size("named").cast("int").alias("size"), "receipts",
        (F.col("receipts") / F.lit(float(max(b.receipts, 1)))).alias("support"),
    )


def rules(lines: DataFrame, min_support: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    """Single-consequent rules of the frequent sets, with confidence and lift."""
    b = baskets(lines)
    n = float(max(b.receipts, 1))
    sets, _ = mine(b, _min_count(min_support, b.receipts))
    sets = sets.checkpoint()
    # Rules from the frequent sets themselves: X of two or more products, each y in X.
    big = sets.where(F.size("items") >= 2).select("items", "receipts")
    split = big.select("items", "receipts", F.explode("items").alias("y")).withColumn(
        "antecedent", F.array_remove("items", F.col("y")))
    support_of = sets.select(F.col("items").alias("antecedent"), F.col("receipts").alias("ante_receipts"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("y"), F.col("receipts").alias("y_receipts"))
    scored = (
        split.join(support_of, "antecedent").join(singles, "y")
        .withColumn("confidence", F.col("receipts") / F.col("ante_receipts"))
        .where(F.col("confidence") >= F.lit(min_confidence))
        .withColumn("lift", F.col("confidence") / (F.col("y_receipts") / F.lit(n)))
    )
    with_names = named(scored, b.products, "antecedent", "antecedent_named", ["antecedent", "y"]).join(
        b.products.select(F.col("pid").alias("y"), F.col(S.FAMILLE).alias("consequent_famille"),
                          F.col(S.LIBELLE).alias("consequent_libelle")), "y")
    return with_names.select(
        F.col("antecedent_named").alias("antecedent"), "consequent_famille", "consequent_libelle",
        "receipts", "confidence", "lift",
    )


def pairs(lines: DataFrame, min_receipts: int = 5) -> DataFrame:
    """Pairs of distinct products on at least ``min_receipts`` common receipts, product a before b.

    Each receipt's sorted products give its pairs, which are counted before they are shuffled.
    """
    b = baskets(lines)
    first = b.transactions.select("items", F.posexplode("items").alias("at", "a"))
    following = first.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    two = following.groupBy("a", "b").agg(F.count(F.lit(1)).cast("bigint").alias("receipts")).where(F.col("receipts") >= min_receipts)
    pa = b.products.select(F.col("pid").alias("a"), F.col(S.FAMILLE).alias("famille_a"), F.col(S.LIBELLE).alias("libelle_a"))
    pb = b.products.select(F.col("pid").alias("b"), F.col(S.FAMILLE).alias("famille_b"), F.col(S.LIBELLE).alias("libelle_b"))
    return two.join(pa, "a").join(pb, "b").select(
        "famille_a", "libelle_a", "famille_b", "libelle_b", "receipts",
        (F.col("receipts") / F.lit(float(max(b.receipts, 1)))).alias("support"),
    )


# ---------------------------------------------------------------- jobs over a data folder

def copurchase_pairs(spark: SparkSession, data_dir: str, min_receipts: int = 5) -> DataFrame:
    """Products bought together on at least five receipts, with receipt count and support."""
    return pairs(read_receipt_lines(spark, data_dir), min_receipts)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Every product set on at least 0.1% of receipts."""
    return frequent_sets(read_receipt_lines(spark, data_dir), min_support)


def association_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.001, min_confidence: float = 0.2
) -> DataFrame:
    """Cross-selling rules with confidence at least 0.2 over sets on at least 0.1% of receipts."""
    return rules(read_receipt_lines(spark, data_dir), min_support, min_confidence)


# ---------------------------------------------------------------- reference SQL

_CONTAINS_SQL = """
SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID, FAMILLE, LIBELLE FROM receipt_lines
WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL
  AND FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)
"""

COPURCHASE_PAIRS_SQL = f"""
WITH c AS ({_CONTAINS_SQL}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID FROM c))
SELECT a.FAMILLE AS famille_a, a.LIBELLE AS libelle_a, b.FAMILLE AS famille_b, b.LIBELLE AS libelle_b,
       CAST(count(*) AS BIGINT) AS receipts, count(*) / (SELECT n FROM n) AS support
FROM c a JOIN c b ON a.CLI_ID = b.CLI_ID AND a.MOIS_VENTE = b.MOIS_VENTE AND a.TICKET_ID = b.TICKET_ID
 AND (a.FAMILLE < b.FAMILLE OR (a.FAMILLE = b.FAMILLE AND a.LIBELLE < b.LIBELLE))
GROUP BY a.FAMILLE, a.LIBELLE, b.FAMILLE, b.LIBELLE
HAVING count(*) >= 5
"""
