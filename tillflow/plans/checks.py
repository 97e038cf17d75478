"""Checks of the stored rules: keys, foreign keys, required columns, text lengths and stored types.

The stored warehouse declares a primary key ``id`` on every table, four foreign keys, required
columns (all but ``famille.name``) and 255-character text columns. These jobs find the rows
that break a rule, either in the stored tables or in a batch about to be appended.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.prices import price_fits, stored_price
from tillflow.operators.integrity import null_counts, orphans, too_long
from tillflow.plans.normalise import ACCEPTED_LINES_SQL, FACT_TRANSACTION_SQL, QUANTITY, TABLE_KEYS, CompatBuild, StrictBuild, line_groups, set_sizes
from tillflow.session import work_dir
from tillflow.sources.receipts import read_receipt_lines, read_stored_warehouse
from tillflow.sources.receipts import read_receipts as _read_receipts
from tillflow.sources.receipts import receipt_lines_path
from tillflow.functions.rules import accepted

log = logging.getLogger(__name__)

# Largest value of the stored integer type.
MAX_QUANTITY = 2**31 - 1
STORED_NAMES = {t: f"dw_{t}" for t in S.REPORT_ORDER}


def integrity_counts(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """One row per declared rule of the stored schema with its violation count, zeros included.

    Primary keys count ids found more than once; required columns count nulls; text columns
    count values over 255 code points; foreign keys count rows with a non-null key and no parent.
    """
    names = names or {t: t for t in tables}
    parts = []
    for t in S.REPORT_ORDER:
        df = tables[t]
        dup = (
            df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            .select(F.lit("primary_key").alias("check"), F.lit(names[t]).alias("table_name"),
                    F.lit("id").alias("column_name"), "violations")
        )
        parts.append(dup)
        # One scan of the table for all its null and length counts.
        aggs = [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"not_null|{c}") for c in S.not_null_columns(t)]
        aggs += [
            F.count_if(F.char_length(c) > S.MAX_TEXT).cast("bigint").alias(f"max_length|{c}")
            for tt, c in S.TEXT_LIMITED if tt == t
        ]
        row = df.agg(*aggs)
        stack = ", ".join(f"'{a}', `{a}`" for a in row.columns)
        parts.append(
            row.selectExpr(f"stack({len(row.columns)}, {stack}) as (rule, violations)").select(
                F.split("rule", r"\|")[0].alias("check"), F.lit(names[t]).alias("table_name"),
                F.split("rule", r"\|")[1].alias("column_name"), F.col("violations").cast("bigint"),
            )
        )
    found = orphans(tables, names=names)
    per_key = found.groupBy("child_table", "child_column").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    keys = tables["client"].sparkSession.createDataFrame(
        [(names[c], col) for c, col, _ in S.FOREIGN_KEYS], "child_table string, child_column string"
    )
    parts.append(
        keys.join(per_key, ["child_table", "child_column"], "left").select(
            F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
            F.col("child_column").alias("column_name"), F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every declared rule over the stored warehouse tables."""
    return integrity_counts(read_stored_warehouse(spark, data_dir), STORED_NAMES)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose non-null foreign key matches no parent id."""
    return orphans(read_stored_warehouse(spark, data_dir), names=STORED_NAMES)


def batch_key_collisions(stored: dict[str, DataFrame], batch_sizes: DataFrame) -> DataFrame:
    """Stored ids that occur more than once, together with a batch whose tables are numbered from 1.

    ``batch_sizes`` has the ``name`` and ``size`` of each table of the batch. Its ids are known from that, so it need not be numbered.
    """
    ids = [stored[t].select(F.lit(t).alias("name"), F.col("id").cast("bigint").alias("id")) for t in S.REPORT_ORDER]
    both = reduce(DataFrame.unionByName, ids).where("id IS NOT NULL").groupBy("name", "id").agg(F.count(F.lit(1)).alias("n"))
    # One row per table.
    occurrences = F.col("n") + F.col("id").between(1, F.col("size")).cast("bigint")
    return both.join(F.broadcast(batch_sizes.select("name", "size")), "name").select(
        F.concat(F.lit("dw_"), "name").alias("table_name"), "id", occurrences.alias("occurrences")).where("occurrences > 1")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that would repeat if the strictly normalised extract were appended to the stored tables."""
    sizes = set_sizes(read_receipt_lines(spark, data_dir).where(accepted()), TABLE_KEYS)
    return batch_key_collisions(read_stored_warehouse(spark, data_dir), sizes)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per stored column of the faithfully built tables; only ``famille.name`` may hold nulls."""
    tables = CompatBuild(read_receipt_lines(spark, data_dir)).tables()
    parts = [
        null_counts(tables[t], t, S.STORED_TABLES[t].fieldNames(), {c for tt, c in S.NULLABLE if tt == t})
        for t in S.REPORT_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw family names and labels longer than the stored 255 characters, by source position."""
    return too_long(read_receipt_lines(spark, data_dir), S.SRC_POS, S.TEXT_COLUMNS)


def unstorable_prices(lines: DataFrame) -> DataFrame:
    """Prices that the stored decimal column cannot hold, each with its reason; missing prices are no fault here."""
    price = F.col(S.PRIX_NET)
    reason = F.when(F.isnan(price), "nan").when(F.abs(price) == float("inf"), "infinite").otherwise("too_large")
    return lines.where(~price_fits(price)).select(S.SRC_POS, S.PRIX_NET, reason.alias("reason"))


def unstorable_quantities(lines: DataFrame, largest: int = MAX_QUANTITY) -> DataFrame:
    """Receipt lines whose units, summed over equal accepted lines, exceed the stored integer type."""
    return line_groups(lines.where(accepted()), list(S.SALE_COLUMNS), None).where(F.col(QUANTITY) > largest)


def check_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices that a load would fail on. Quantities too large to store are written to a table of the work folder."""
    lines = read_receipt_lines(spark, data_dir)
    folder = f"{work_dir(spark, 'numeric-types')}/quantities"
    unstorable_quantities(lines).write.parquet(folder)
    log.info("quantities that the stored type cannot hold: %s", folder)
    return unstorable_prices(lines)


def conform_facts(facts: DataFrame) -> DataFrame:
    """The transaction table in its stored types: int quantity, exact decimal(38,18) price."""
    return facts.select(
        F.col("id").cast("bigint"), F.col("libelle_id").cast("bigint"), F.col("ticket_id").cast("bigint"),
        F.col("quantity").cast("int"), stored_price("price").alias("price"),
    )


def conform_to_stored_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict facts converted to the stored transaction types."""
    build = StrictBuild(read_receipt_lines(spark, data_dir).where(accepted()), store=True)
    return conform_facts(build.facts)


def read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract with its declared schema, after checking its columns."""
    return _read_receipts(spark, receipt_lines_path(data_dir))


# ---------------------------------------------------------------- reference SQL

_FK_SQL = """
SELECT 'dw_ticket' AS child_table, 'client_id' AS child_column, c.id AS child_id, c.client_id AS missing_key
  FROM dw_ticket c WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_client p WHERE p.id = c.client_id)
UNION ALL
SELECT 'dw_libelle', 'family_id', c.id, c.family_id
  FROM dw_libelle c WHERE c.family_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_famille p WHERE p.id = c.family_id)
UNION ALL
SELECT 'dw_transaction', 'libelle_id', c.id, c.libelle_id
  FROM dw_transaction c WHERE c.libelle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_libelle p WHERE p.id = c.libelle_id)
UNION ALL
SELECT 'dw_transaction', 'ticket_id', c.id, c.ticket_id
  FROM dw_transaction c WHERE c.ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_ticket p WHERE p.id = c.ticket_id)
"""

CHECK_FOREIGN_KEY_SQL = f"""
SELECT child_table, child_column, CAST(child_id AS BIGINT) AS child_id, CAST(missing_key AS BIGINT) AS missing_key
FROM ({_FK_SQL})
"""


def _dup_count(table: str) -> str:
    return (f"SELECT 'primary_key' AS \"check\", '{table}' AS table_name, 'id' AS column_name, "
            f"(SELECT count(*) FROM (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)) AS violations")


def _null_count(table: str, col: str) -> str:
    return f"SELECT 'not_null', '{table}', '{col}', (SELECT count(*) FROM {table} WHERE {col} IS NULL)"


def _len_count(table: str, col: str) -> str:
    return f"SELECT 'max_length', '{table}', '{col}', (SELECT count(*) FROM {table} WHERE length({col}) > 255)"


INTEGRITY_REPORT_SQL = "SELECT \"check\", table_name, column_name, CAST(violations AS BIGINT) AS violations FROM (\n" + "\nUNION ALL\n".join(
    [_dup_count(f"dw_{t}") for t in S.REPORT_ORDER]
    + [_null_count(f"dw_{t}", c) for t in S.REPORT_ORDER for c in S.not_null_columns(t)]
    + [_len_count(f"dw_{t}", c) for t, c in S.TEXT_LIMITED]
    + [f"SELECT 'foreign_key', '{ct}', '{cc}', (SELECT count(*) FROM ({_FK_SQL}) WHERE child_table = '{ct}' "
       f"AND child_column = '{cc}')" for ct, cc in
       [("dw_ticket", "client_id"), ("dw_libelle", "family_id"), ("dw_transaction", "libelle_id"),
        ("dw_transaction", "ticket_id")]]
) + "\n)"

CHECK_PRIMARY_KEY_SQL = f"""
WITH acc AS ({ACCEPTED_LINES_SQL}),
ids AS (
  SELECT 'dw_client' AS table_name, id FROM dw_client
  UNION ALL SELECT 'dw_client', row_number() OVER () FROM (SELECT DISTINCT CLI_ID FROM acc)
  UNION ALL SELECT 'dw_famille', id FROM dw_famille
  UNION ALL SELECT 'dw_famille', row_number() OVER () FROM (SELECT DISTINCT FAMILLE FROM acc)
  UNION ALL SELECT 'dw_libelle', id FROM dw_libelle
  UNION ALL SELECT 'dw_libelle', row_number() OVER () FROM (SELECT DISTINCT FAMILLE, LIBELLE FROM acc)
  UNION ALL SELECT 'dw_ticket', id FROM dw_ticket
  UNION ALL SELECT 'dw_ticket', row_number() OVER () FROM (SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID FROM acc)
  UNION ALL SELECT 'dw_transaction', id FROM dw_transaction
  UNION ALL SELECT 'dw_transaction', row_number() OVER () FROM
    (SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID, FAMILLE, LIBELLE, PRIX_NET FROM acc)
)
SELECT table_name, CAST(id AS BIGINT) AS id, CAST(count(*) AS BIGINT) AS occurrences
FROM ids GROUP BY table_name, id HAVING count(*) > 1
"""

_COMPAT_TABLE_COLUMNS = [(t, f.name) for t in S.REPORT_ORDER for f in S.STORED_TABLES[t].fields]

# The faithful build only produces nulls in the client number and the family name: every other
# column is either a generated id or comes from rows filtered on that column being present.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST("
    + ("(SELECT count(*) FROM (SELECT DISTINCT CLI_ID FROM receipt_lines) WHERE CLI_ID IS NULL)"
       if (t, c) == ("client", "client_number") else
       "(SELECT count(*) FROM (SELECT DISTINCT FAMILLE FROM receipt_lines) WHERE FAMILLE IS NULL)"
       if (t, c) == ("famille", "name") else "0")
    + f" AS BIGINT) AS null_count, {'true' if (t, c) in S.NULLABLE else 'false'} AS allowed"
    for t, c in _COMPAT_TABLE_COLUMNS
)

CHECK_TEXT_LENGTHS_SQL = """
SELECT SRC_POS, 'FAMILLE' AS column_name, CAST(length(FAMILLE) AS INTEGER) AS length FROM receipt_lines
WHERE length(FAMILLE) > 255
UNION ALL
SELECT SRC_POS, 'LIBELLE', CAST(length(LIBELLE) AS INTEGER) FROM receipt_lines WHERE length(LIBELLE) > 255
"""

CHECK_NUMERIC_TYPES_SQL = """
SELECT SRC_POS, PRIX_NET, CASE WHEN isnan(PRIX_NET) THEN 'nan' WHEN isinf(PRIX_NET) THEN 'infinite' ELSE 'too_large' END AS reason
FROM receipt_lines WHERE isnan(PRIX_NET) OR abs(PRIX_NET) >= 1e20
"""

CONFORM_TO_STORED_TYPES_SQL = f"""
SELECT id, libelle_id, ticket_id, quantity, CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) AS price
FROM ({FACT_TRANSACTION_SQL})
"""

READ_RECEIPTS_SQL = """
SELECT SRC_POS, CLI_ID, TICKET_ID, MOIS_VENTE, FAMILLE, LIBELLE, PRIX_NET, EXTRACTED_AT FROM receipt_lines
"""
