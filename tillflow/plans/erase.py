"""Erasing the card numbers of customers who no longer buy, while keeping all their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.text import decimal_text
from tillflow.operators.keys import rows_with_keys
from tillflow.plans.load import stored_warehouse
from tillflow.session import materialize
from tillflow.sources.receipts import read_next_receipt_lines, read_receipt_lines
from tillflow.sources.warehouse import Warehouse

ERASED = "erased"


def erase_clients(wh: Warehouse, active_cards: DataFrame) -> DataFrame:
    """Delete the clients whose number is not among ``active_cards`` (``client_number``); report their receipts and lines.

    Their receipts move to one placeholder client. Both tables change in one commit. The report and the intermediate tables
    hold ids only, never numbers. Folders that held the clients before are no longer read, but they still hold the numbers:
    this deletes no file of an earlier load, so ``former_folders`` names them for whoever owns the storage.
    """
    clients, tickets = wh.read("client"), wh.read("ticket")
    inactive = materialize(clients.where(F.col("client_number") != ERASED).join(active_cards, "client_number", "left_anti").select(
        F.col("id").alias("client_id")).distinct(), "inactive-clients")
    placeholder = clients.where(F.col("client_number") == ERASED).agg(F.min("id")).first()[0]
    moved = materialize(tickets.join(inactive, "client_id", "left_semi").select("id", "client_id"), "moved-receipts")
    if inactive.first():
        kept = clients.join(inactive, F.col("id") == F.col("client_id"), "left_anti")
        if placeholder is None:
            placeholder = 1 + max(df.agg(F.coalesce(F.max(c), F.lit(0))).first()[0] for df, c in ((clients, "id"), (tickets, "client_id")))
            kept = kept.unionByName(wh.spark.createDataFrame([(placeholder, ERASED)], wh.schema("client")))
        owners = tickets.join(inactive.withColumn("gone", F.lit(True)), "client_id", "left").withColumn(
            "client_id", F.when(F.col("gone"), F.lit(placeholder)).otherwise(F.col("client_id"))).drop("gone")
        wh.replace([wh.write_folder("client", kept, S.BATCH_LIMITS["client"]), wh.write_folder("ticket", owners, S.BATCH_LIMITS["ticket"])])
    receipt = moved.select(F.col("id").alias("ticket_id"), "client_id")
    lines = rows_with_keys(wh.read("transaction"), receipt.select("ticket_id"), ["ticket_id"]).groupBy("ticket_id").agg(F.count(F.lit(1)).alias("lines"))
    sums = receipt.join(lines, "ticket_id", "left").groupBy("client_id").agg(F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"))
    return inactive.join(sums, "client_id", "left").fillna(0).select("client_id", "receipts", "lines")


def former_folders(wh: Warehouse, table: str = "client") -> list[str]:
    """Folders that were once part of a table and are no longer read."""
    current = set(wh.committed_folders(table))
    return sorted({r["folder"] for r in wh.log() if r["table_name"] == table and r["folder"]} - current)


def erase_inactive_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the stored cards that occur in neither extract, in a warehouse that shares the stored tables it does not change."""
    cards = read_receipt_lines(spark, data_dir).select(S.CLI_ID).unionByName(read_next_receipt_lines(spark, data_dir).select(S.CLI_ID))
    return erase_clients(stored_warehouse(spark, data_dir, "erased"), cards.distinct().select(decimal_text(S.CLI_ID).alias("client_number")))


# ---------------------------------------------------------------- reference SQL

ERASE_INACTIVE_CLIENTS_SQL = """
WITH a AS (SELECT CAST(CLI_ID AS VARCHAR) AS card FROM receipt_lines UNION SELECT CAST(CLI_ID AS VARCHAR) FROM next_receipt_lines)
SELECT c.id AS client_id, count(DISTINCT t.id) AS receipts, count(x.id) AS lines
FROM dw_client c LEFT JOIN dw_ticket t ON t.client_id = c.id LEFT JOIN dw_transaction x ON x.ticket_id = t.id
WHERE client_number <> 'erased' AND NOT EXISTS (SELECT 1 FROM a WHERE card = client_number) GROUP BY c.id
"""
