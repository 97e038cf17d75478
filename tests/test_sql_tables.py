"""Warehouse tables in SQL: found by name, kept when created again, appended to by name, joined in place."""

from __future__ import annotations

from tillflow.plans.normalise import fact_transaction
from tillflow.plans.sql_tables import append, open_tables, warehouse_as_sql_tables


def test_tables_stay_and_open_again(spark, tmp_path):
    first = spark.newSession()
    open_tables(first, f"{tmp_path}/shop", "shop_one", buckets=4)
    append(first, "ticket", spark.createDataFrame([(3, 7, "T1", 1), (2, 8, "T2", 2)], "month int, client_id bigint, ticket_number string, id bigint"), 4)
    first.sql("INSERT INTO transaction BY NAME SELECT 5 AS quantity, 1L AS id, 1L AS libelle_id, 2L AS ticket_id, 1.5BD AS price")
    # Another catalog entry over the same folder stands for a session that starts with an empty catalog.
    later = spark.newSession()
    open_tables(later, f"{tmp_path}/shop", "shop_two", buckets=4)
    open_tables(later, f"{tmp_path}/shop", "shop_two", buckets=4)
    joined = later.sql("SELECT /*+ MERGE(k) */ ticket_number, quantity, price FROM transaction t JOIN ticket k ON t.ticket_id = k.id")
    assert [(r[0], r[1], float(r[2])) for r in joined.collect()] == [("T2", 5, 1.5)]
    assert later.table("client").count() == 0 and later.table("ticket").columns == ["id", "ticket_number", "month", "client_id"]
    later.conf.set("spark.sql.shuffle.partitions", "4")
    assert "Exchange" not in joined._jdf.queryExecution().sparkPlan().toString()
    plan = later.sql("SELECT /*+ MERGE(k) */ count(*) c, k.id FROM transaction t JOIN ticket k ON t.ticket_id = k.id GROUP BY k.id")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()


def test_every_column_is_described(spark, small_dir):
    found = warehouse_as_sql_tables(spark, small_dir).collect()
    assert [(r.column_name, r.column_type) for r in sorted((r for r in found if r.table_name == "transaction"), key=lambda r: r.position)] == [
        ("id", "bigint"), ("libelle_id", "bigint"), ("ticket_id", "bigint"), ("quantity", "int"), ("price", "decimal(38,18)")]
    assert len(found) == 16 and all(r.row_count == r.distinct_values for r in found if r.column_name == "id")
    facts = fact_transaction(spark, small_dir)
    assert next(r.row_count for r in found if r.table_name == "transaction") <= facts.count()
