"""Approximate dashboards and reproducible samples, each one pass over the extract.

Distinct cards use HyperLogLog++ sketches merged per month; price quantiles use the Greenwald-
Khanna style sketch of ``percentile_approx``; both combine partial sketches map-side, so the
shuffle carries one small sketch per month or family and partition, whatever the data volume.
Receipt samples are a salted hash of the receipt key: a filter with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted
from tillflow.sources.receipts import read_receipt_lines

# Relative standard deviation of the distinct-count sketch: 1% gives estimates well within 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the rows, here 0.01%.
QUANTILE_ACCURACY = 10_000
# Hash buckets for sampling; a receipt is kept when its bucket falls below rate * buckets.
SAMPLE_BUCKETS = 1_000_000


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_receipt_lines(spark, data_dir).where(accepted())


def distinct_clients_by_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col(S.MOIS_VENTE).alias("month")).agg(
        F.approx_count_distinct(S.CLI_ID, rsd=DISTINCT_RSD).cast("bigint").alias("clients"))


def approx_distinct_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct loyalty cards per month of sale."""
    return distinct_clients_by_month(_accepted(spark, data_dir))


def price_quantiles_by_family(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(S.PRIX_NET, [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy(F.col(S.FAMILLE).alias("famille")).agg(q.alias("q")).select(
        "famille", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_price_quantiles_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of unit net price per family, from a quantile sketch."""
    return price_quantiles_by_family(_accepted(spark, data_dir))


def top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most lines.

    Counting is a partial aggregation per partition, so the shuffle carries at most one row
    per product and partition; the catalogue bounds the products. Counts are therefore exact,
    well inside any approximate bound, and the top k is taken per partition then merged.
    """
    counts = lines.groupBy(F.col(S.FAMILLE).alias("famille"), F.col(S.LIBELLE).alias("libelle")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), "famille", "libelle").limit(k)
    # At most k rows remain: ranking them in one partition is bounded work.
    w = Window.orderBy(F.col("lines").desc(), "famille", "libelle")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "famille", "libelle", "lines")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products sold on the most lines, with their line counts."""
    return top_products(_accepted(spark, data_dir))


def sample_receipts(lines: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Whole receipts, each kept independently with probability ``rate``; same seed, same sample.

    The decision is a hash of (seed, card, month, receipt number), so every line of a receipt
    gets the same decision on any executor, in any order, with no shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in S.RECEIPT_KEY]), F.lit(SAMPLE_BUCKETS))
    return lines.where(bucket < F.lit(int(round(rate * SAMPLE_BUCKETS)))).select(S.SRC_POS, *S.SALE_COLUMNS)


def sample_receipts_by_month(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """About one receipt in a hundred, whole receipts only, reproducible from the seed."""
    return sample_receipts(_accepted(spark, data_dir), 0.01, seed)
