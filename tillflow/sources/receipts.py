"""Reading the till extract and the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import schema as S

WAREHOUSE_PREFIX = "dw_"

# Columns that later extracts add: the shop, and the UTC date taken from the time of sale.
SHOP_ID = "SHOP_ID"
SOLD_AT = "SOLD_AT"
SOLD_ON = "SOLD_ON"

# Source types that read losslessly as the declared type.
_WIDENS_TO = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """The extract lacks required columns or holds them in unreadable types."""


def check_columns(df: DataFrame) -> None:
    """Fail, naming the columns, when a required column is missing or has an unreadable type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in S.REQUIRED_INPUT if c not in found]
    wanted = {**S.REQUIRED_INPUT, **{k: v for k, v in S.OPTIONAL_INPUT.items() if k in found}}
    unreadable = [
        f"{c} ({found[c].simpleString()}, wanted {t.simpleString()})"
        for c, t in wanted.items()
        if c in found and not isinstance(found[c], _WIDENS_TO[type(t)])
    ]
    problems = []
    if missing:
        problems.append("missing required columns: " + ", ".join(missing))
    if unreadable:
        problems.append("unreadable columns: " + ", ".join(unreadable))
    if problems:
        raise SchemaMismatch("; ".join(problems))


def conform_receipts(df: DataFrame) -> DataFrame:
    """Check the columns, then return the eight declared columns with their declared types."""
    check_columns(df)
    names = set(df.columns)
    cols = [F.col(c).cast(t).alias(c) for c, t in S.REQUIRED_INPUT.items()]
    ts = S.EXTRACTED_AT
    cols.append((_utc_instant(df, ts) if ts in names else F.lit(None).cast(T.TimestampType())).alias(ts))
    return df.select(*cols)


def receipt_lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/receipt_lines.parquet"


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw till extract at ``path`` with its declared schema, checked before any row is read."""
    return conform_receipts(spark.read.parquet(path))


def read_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract stored as ``receipt_lines`` in a data folder."""
    return read_receipts(spark, receipt_lines_path(data_dir))


def _utc_instant(df: DataFrame, name: str) -> Column:
    """A timestamp column as an instant; times without a zone are UTC, whatever the time zone of the session."""
    if not isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.col(name)
    days, clock = F.unix_date(F.to_date(name)), (F.hour(name) * 60 + F.minute(name)) * 60 + F.extract(F.lit("SECOND"), F.col(name))
    return F.timestamp_micros(((days.cast("bigint") * 86_400 + clock) * 1_000_000).cast("bigint"))


def _utc_date(df: DataFrame, name: str) -> Column:
    """The UTC date of a timestamp column, whatever the time zone of the session."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.to_date(name)
    return F.date_from_unix_date(F.floor(F.unix_seconds(name) / 86400).cast("int"))


def shop_lines(raw: DataFrame) -> DataFrame:
    """The sale columns of a later extract with the shop and the time and UTC date of sale."""
    check_columns(raw)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in S.REQUIRED_INPUT.items()], F.col(SHOP_ID).cast("bigint").alias(SHOP_ID),
                      _utc_instant(raw, SOLD_AT).alias(SOLD_AT), _utc_date(raw, SOLD_AT).alias(SOLD_ON))


def with_sale_day(raw: DataFrame) -> DataFrame:
    """The rows of a later extract as received, with the UTC date of sale."""
    return raw.withColumn(SOLD_ON, _utc_date(raw, SOLD_AT))


def later_lines_path(data_dir: str, name: str = "next_receipt_lines") -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_next_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract stored as ``next_receipt_lines``, as ``shop_lines`` gives it."""
    return shop_lines(spark.read.parquet(later_lines_path(data_dir)))


def read_stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored warehouse table, ``dw_<table>``, of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{WAREHOUSE_PREFIX}{table}.parquet")


def read_stored_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five stored warehouse tables of a data folder, keyed by their model names."""
    return {t: read_stored_table(spark, data_dir, t) for t in S.REPORT_ORDER}
