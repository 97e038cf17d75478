"""The warehouse as named, typed tables in Spark's catalog, for analysts who query, join and append in SQL.

Receipts and their lines are both bucketed by the id of the receipt, so the join between the two largest tables
moves no rows. The tables live in a folder of their own: a later session, whose catalog may be empty, opens them from there.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.plans.load import run_etl_into
from tillflow.session import work_dir
from tillflow.sources.receipts import read_receipt_lines
from tillflow.sources.warehouse import Warehouse

BUCKETED_BY = {"ticket": "id", "transaction": "ticket_id"}


def open_tables(spark: SparkSession, folder: str, database: str, buckets: int = 64) -> None:
    """Create the five tables in ``folder`` where they are missing, and make ``database`` the current one.

    Tables that exist keep their rows. ``buckets`` must be the number that the folder was created with.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, schema in S.STORED_TABLES.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        bucketed = f"CLUSTERED BY ({BUCKETED_BY[table]}) INTO {buckets} BUCKETS" if table in BUCKETED_BY else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet {bucketed} LOCATION '{folder}/{table}'")
    spark.catalog.setCurrentDatabase(database)


def append(spark: SparkSession, table: str, rows: DataFrame, buckets: int = 64) -> None:
    """Append rows to a table of the current database, matching columns by name."""
    if table in BUCKETED_BY:
        rows = rows.repartition(buckets, BUCKETED_BY[table])  # one file per bucket
    view = f"new_rows_{uuid.uuid4().hex}"
    rows.createTempView(view)
    try:
        rows.sparkSession.sql(f"INSERT INTO `{spark.catalog.currentDatabase()}`.`{table}` BY NAME SELECT * FROM {view}")
    finally:
        rows.sparkSession.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def describe_columns(spark: SparkSession) -> DataFrame:
    """Every column of the five tables as SQL sees it, with its table's rows and its own distinct values."""
    parts = []
    for table in S.REPORT_ORDER:
        rows = spark.table(table)
        counts = rows.agg(F.count(F.lit(1)).alias("n"), *(F.count_distinct(c).alias(f"different_{c}") for c in rows.columns))
        columns = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                                     F.col("n").alias("row_count"), F.col(f"different_{f.name}").alias("distinct_values"))
                            for i, f in enumerate(rows.schema, start=1)))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, parts)


def warehouse_as_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the normalised extract as SQL tables and describe them as a later session finds them."""
    loaded = Warehouse(spark, work_dir(spark, "etl"))
    run_etl_into(loaded, read_receipt_lines(spark, data_dir))
    folder, database = work_dir(spark, "sql"), f"till_{uuid.uuid4().hex[:12]}"
    writer, reader = spark.newSession(), spark.newSession()
    open_tables(writer, folder, database)
    for table in S.LOAD_ORDER:
        append(writer, table, loaded.read(table))
    open_tables(reader, folder, database)
    return describe_columns(reader)
