"""Repairing a stored warehouse: customers stored twice become one, orphaned rows are set aside.

Tables are repaired parents first, so a row that depends on a row set aside is set aside with it. The result is a new
warehouse; all its tables appear in one commit and the damaged one is left as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import schema as S
from tillflow.session import materialize, work_dir
from tillflow.sources.receipts import read_stored_warehouse
from tillflow.sources.warehouse import Warehouse

MERGED_CLIENTS = "merged_clients"
_MERGED_SCHEMA = T.StructType([
    T.StructField("client_number", T.StringType()), T.StructField("id", T.LongType()), T.StructField("kept_id", T.LongType())])


def set_aside(table: str) -> str:
    """The name of the table that holds the rows set aside from ``table``."""
    return f"quarantined_{table}"


def merged_clients(clients: DataFrame) -> DataFrame:
    """(client_number, id, kept_id) of every client that gives way to another with the same card number and a smaller id."""
    kept = clients.groupBy("client_number").agg(F.min("id").alias("kept_id"))
    return clients.join(kept, "client_number").where("id != kept_id").select("client_number", "id", "kept_id")


def repair(stored: dict[str, DataFrame], target: Warehouse) -> DataFrame:
    """Write the repaired tables to ``target``, with the rows set aside and the list of merged clients; report the changes."""
    spark = target.spark
    target.tables |= {set_aside(t): S.STORED_TABLES[t] for t in S.REPORT_ORDER} | {MERGED_CLIENTS: _MERGED_SCHEMA}
    merged = materialize(merged_clients(stored["client"]), "merged-clients")
    moved = merged.select(F.col("id").alias("client_id"), "kept_id")
    written, report = [target.write_folder(MERGED_CLIENTS, merged)], []
    kept_ids: dict[str, DataFrame] = {}
    for t in S.LOAD_ORDER:
        rows = stored[t]
        columns, repointed = rows.columns, 0
        if t == "client":
            rows = rows.join(merged, "id", "left_anti")
        elif t == "ticket":
            rows = rows.join(moved, "client_id", "left").withColumn("client_id", F.coalesce("kept_id", "client_id"))
            # A merged client's receipts now name a client that stays, so none of them is set aside.
            repointed = rows.where("kept_id IS NOT NULL").count()
        whole = F.lit(True)
        for child, column, parent in S.FOREIGN_KEYS:
            if child == t:
                found = f"has_{parent}"
                rows = rows.join(kept_ids[parent].select(F.col("id").alias(column), F.lit(True).alias(found)), column, "left")
                whole = whole & F.col(found).isNotNull()
        good = target.write_folder(t, rows.where(whole).select(columns), S.BATCH_LIMITS[t])
        bad = target.write_folder(set_aside(t), rows.where(~whole).select(columns))
        kept_ids[t] = spark.read.schema(S.STORED_TABLES[t]).parquet(good.folder).select("id")
        written += [good, bad]
        dropped = written[0].rows if t == "client" else 0
        report.append((t, good.rows + bad.rows + dropped, dropped, repointed, bad.rows, good.rows))
    target.commit(written)
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, merged bigint, repointed bigint, quarantined bigint, rows_after bigint")


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored warehouse of a data folder into a new one and report, per table, what changed."""
    report = repair(read_stored_warehouse(spark, data_dir), Warehouse(spark, work_dir(spark, "repaired")))
    return report.withColumn("table_name", F.concat(F.lit("dw_"), "table_name"))


# ---------------------------------------------------------------- reference SQL

REPAIR_WAREHOUSE_SQL = """
WITH k AS (SELECT id, min(id) OVER (PARTITION BY client_number) AS kept_id FROM dw_client),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE id <> kept_id) AS merged FROM k),
t AS (SELECT d.id, k.kept_id IS NOT NULL AS ok, coalesce(k.kept_id <> d.client_id, false) AS moved
      FROM dw_ticket d LEFT JOIN k ON k.id = d.client_id),
l AS (SELECT id, family_id IN (SELECT id FROM dw_famille) AS ok FROM dw_libelle),
x AS (SELECT ticket_id IN (SELECT id FROM t WHERE ok) AND libelle_id IN (SELECT id FROM l WHERE ok) AS ok FROM dw_transaction)
SELECT 'dw_client' AS table_name, n AS rows_before, merged, 0 AS repointed, 0 AS quarantined, n - merged AS rows_after FROM c
UNION ALL SELECT 'dw_famille', count(*), 0, 0, 0, count(*) FROM dw_famille
UNION ALL SELECT 'dw_libelle', count(*), 0, 0, count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok) FROM l
UNION ALL SELECT 'dw_ticket', count(*), 0, count(*) FILTER (WHERE moved), count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok) FROM t
UNION ALL SELECT 'dw_transaction', count(*), 0, 0, count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok) FROM x
"""
