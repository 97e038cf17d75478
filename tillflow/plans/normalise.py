"""Normalisation of raw till lines into the five keyed tables.

Two builds share the operators:

* ``strict`` (the default) sets aside lines with a missing sale value, groups facts on all six
  sale columns and links them through full natural keys, so no sale is lost or doubled;
* ``compat`` rebuilds the tables exactly as the original single-machine job does, including
  the sales it loses (labels with apostrophes) and duplicates (reused receipt numbers,
  labels under two families).

Surrogate ids: clients and families by first appearance in the extract (smallest SRC_POS),
receipts and products in sorted natural-key order, facts by (ticket_id, libelle_id, price,
quantity). Every numbering is distributed. Facts are numbered in place; where only distinct keys are numbered, a stored
copy is cheaper than working them out again.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted, present, rejection_reason
from tillflow.functions.text import decimal_text, escape_quotes
from tillflow.operators.keys import dense_ids, lookup_key, nested_ids, ordered_ids, stored_nested_ids
from tillflow.session import materialize
from tillflow.sources.receipts import read_receipt_lines

FIRST_POS = "FIRST_POS"
QUANTITY = "QUANTITY"
FIRST_LINE = "FIRST_LINE"

# What tells the rows of each strict table apart in the extract.
TABLE_KEYS = {
    "client": [S.CLI_ID], "famille": [S.FAMILLE], "libelle": list(S.PRODUCT_KEY), "ticket": list(S.RECEIPT_KEY),
    "transaction": list(S.SALE_COLUMNS),
}


# ---------------------------------------------------------------- shared operators

def split_rejected(lines: DataFrame, max_text: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted lines, and rejected lines with their reason."""
    ok = lines.where(accepted(max_text))
    bad = lines.where(~accepted(max_text)).select(
        S.SRC_POS, *S.SALE_COLUMNS, rejection_reason(max_text).alias("reason")
    )
    return ok, bad


def first_seen_ids(src: DataFrame, key: str, pos: str) -> DataFrame:
    """One row per distinct ``key`` (null is one value), numbered 1..N by smallest ``pos``."""
    seen = src.groupBy(key).agg(F.min(pos).alias(FIRST_POS))
    return dense_ids(seen, [FIRST_POS]).drop(FIRST_POS)


def sorted_ids(src: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` combination, numbered 1..N in ascending key order."""
    return dense_ids(src.select(*keys).distinct(), keys)


def line_groups(src: DataFrame, keys: list[str], pos: str | None = S.SRC_POS) -> DataFrame:
    """Identical lines collapsed into a QUANTITY; price, when a key, is compared exactly."""
    aggs = [F.count(F.lit(1)).alias(QUANTITY)]
    if pos:
        aggs.append(F.min(pos).alias(FIRST_POS))
    return src.groupBy(*keys).agg(*aggs)


def set_sizes(lines: DataFrame, sets: dict[str, list[str]], with_null: tuple[str, ...] = ()) -> DataFrame:
    """How many distinct keys each named set of columns has, and how many lines they cover, from one scan.

    Returns ``name``, ``size`` and ``lines``, zeros included. Keys with a missing value count only for the sets in ``with_null``.
    """
    cols = list(dict.fromkeys(c for keys in sets.values() for c in keys))
    grouped = lines.groupingSets(list(sets.values()), *cols).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("set"))
    aggs = []
    for name, keys in sets.items():
        left_out = sum(1 << i for i, c in enumerate(reversed(cols)) if c not in keys)
        counts = (F.col("set") == left_out) & (F.lit(True) if name in with_null else present(*keys))
        aggs.append(F.struct(F.lit(name).alias("name"), F.count_if(counts).alias("size"),
                             F.coalesce(F.sum(F.when(counts, F.col("n"))), F.lit(0)).alias("lines")))
    return grouped.agg(F.array(*aggs).alias("sets")).select(F.inline("sets"))


# ---------------------------------------------------------------- output projections

def client_table(keyed: DataFrame) -> DataFrame:
    return keyed.select("id", decimal_text(S.CLI_ID).alias("client_number"))


def famille_table(keyed: DataFrame) -> DataFrame:
    return keyed.select("id", F.col(S.FAMILLE).alias("name"))


def libelle_table(keyed: DataFrame) -> DataFrame:
    return keyed.select("id", F.col(S.LIBELLE).alias("name"), "family_id")


def ticket_table(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "id", decimal_text(S.TICKET_ID).alias("ticket_number"), F.col(S.MOIS_VENTE).alias("month"), "client_id"
    )


# ---------------------------------------------------------------- strict build

@dataclass
class StrictBuild:
    """Strict normalisation of accepted lines. Keyed frames keep their natural keys.

    ``lines`` must already be the accepted lines. Each table is built once, on first use. With ``store``, the numbered lines
    are kept in the checkpoint folder: they are moved once less, and both receipts and facts are read from there. ``keep`` stores
    what is worked out from all lines, under a name; a restarted load gives one that reads what is stored already.
    """

    lines: DataFrame
    store: bool = False
    keep: Callable[[DataFrame, str], DataFrame] = materialize

    @cached_property
    def clients(self) -> DataFrame:
        return first_seen_ids(self.lines, S.CLI_ID, S.SRC_POS)

    @cached_property
    def families(self) -> DataFrame:
        if self.store:  # the list of products names every family and is far shorter than the lines
            return first_seen_ids(self.product_names, S.FAMILLE, FIRST_POS)
        return first_seen_ids(self.lines, S.FAMILLE, S.SRC_POS)

    @cached_property
    def product_names(self) -> DataFrame:
        """Families and labels with the position of their first line, stored."""
        return self.keep(self.lines.groupBy(*S.PRODUCT_KEY).agg(F.min(S.SRC_POS).alias(FIRST_POS)), "product-names")

    @cached_property
    def product_ids(self) -> DataFrame:
        """Families and labels with their ``libelle_id``, stored."""
        names = self.product_names.select(*S.PRODUCT_KEY)
        return materialize(ordered_ids(names, list(S.PRODUCT_KEY), id_col="libelle_id"), "products")

    @cached_property
    def products(self) -> DataFrame:
        keyed = self.product_ids.withColumnRenamed("libelle_id", "id") if self.store else sorted_ids(self.lines, list(S.PRODUCT_KEY))
        return lookup_key(keyed, self.families, [S.FAMILLE], "family_id")

    @cached_property
    def receipts(self) -> DataFrame:
        if self.store:
            keyed = self.numbered.where(FIRST_LINE).select(*S.RECEIPT_KEY, F.col("__ticket").alias("id"))
        else:
            keyed = sorted_ids(self.lines, list(S.RECEIPT_KEY))
        return lookup_key(keyed, self.clients, [S.CLI_ID], "client_id")

    @cached_property
    def numbered(self) -> DataFrame:
        """Equal lines as one, with their number and that of their receipt."""
        # Receipts and products are numbered in the order of their keys. Lines get the number of their product first, so that
        # they are moved and sorted as plain numbers.
        sold = self.lines.join(self.product_ids, list(S.PRODUCT_KEY))
        order = ["libelle_id", S.PRIX_NET]
        if self.store:
            # Zero has one sign, as in a grouping.
            sold = sold.withColumn(S.PRIX_NET, F.col(S.PRIX_NET) + F.lit(0.0))
            return stored_nested_ids(sold, S.RECEIPT_KEY, order, "__ticket", QUANTITY, FIRST_LINE, keep=self.keep)
        return nested_ids(sold, S.RECEIPT_KEY, order, "__ticket", count_col=QUANTITY, sample_by=[S.SRC_POS])

    @cached_property
    def facts(self) -> DataFrame:
        return self.numbered.select(
            "id", "libelle_id", F.col("__ticket").alias("ticket_id"), F.col(QUANTITY).cast("int").alias("quantity"), F.col(S.PRIX_NET).alias("price"))

    def tables(self, without: Collection[str] = ()) -> dict[str, DataFrame]:
        """The five tables in the stored column names; prices stay doubles. Those named in ``without`` are not built."""
        build = {
            "client": lambda: client_table(self.clients),
            "famille": lambda: famille_table(self.families),
            "libelle": lambda: libelle_table(self.products),
            "ticket": lambda: ticket_table(self.receipts),
            "transaction": lambda: self.facts,
        }
        return {t: table() for t, table in build.items() if t not in without}


# ---------------------------------------------------------------- compat build

def _pair_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line and product, in order within each receipt; the lines of a receipt follow each other, the first with ``nth`` 1."""

    def pair(lines: pa.Table) -> pa.RecordBatch:
        nth, start, receipt, quantity, price = (lines.column(c).to_numpy() for c in ("nth", "start", "receipt", "quantity", "price"))
        products = lines.column("products").combine_chunks()
        line = np.repeat(np.arange(len(nth)), pc.list_value_length(products).to_numpy())
        product, group = products.flatten().to_numpy(), np.cumsum(nth == 1)[line]
        order = np.lexsort((quantity[line], price[line], product, group))
        line, group = line[order], group[order]
        ids = start[line] + 1 + np.arange(len(line)) - np.searchsorted(group, group)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (ids, product[order], receipt[line], quantity[line], price[line])],
            names=["id", "libelle_id", "ticket_id", "quantity", "price"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        firsts = np.flatnonzero(batch.column("nth").to_numpy() == 1)
        if len(firsts) and (held or firsts[-1]):
            yield pair(pa.Table.from_batches([*held, batch.slice(0, firsts[-1])]))
            held = []
        held.append(batch.slice(firsts[-1] if len(firsts) else 0))
    if held:
        yield pair(pa.Table.from_batches(held))


@dataclass
class CompatBuild:
    """The original job's build over every raw line, nulls included.

    Each grouping drops only rows null in its own keys; clients and families keep a null as
    one value. Facts are grouped by (CLI_ID, TICKET_ID, LIBELLE, PRIX_NET), paired with every
    receipt sharing the receipt number and every product whose apostrophe-doubled label
    equals the raw label.
    """

    lines: DataFrame

    @cached_property
    def clients(self) -> DataFrame:
        return first_seen_ids(self.lines, S.CLI_ID, S.SRC_POS)

    @cached_property
    def families(self) -> DataFrame:
        return first_seen_ids(self.lines, S.FAMILLE, S.SRC_POS)

    @cached_property
    def products(self) -> DataFrame:
        keyed = sorted_ids(self.lines.where(present(*S.PRODUCT_KEY)), list(S.PRODUCT_KEY))
        return lookup_key(keyed, self.families.where(F.col(S.FAMILLE).isNotNull()), [S.FAMILLE], "family_id")

    @cached_property
    def receipts(self) -> DataFrame:
        keyed = sorted_ids(self.lines.where(present(*S.RECEIPT_KEY)), list(S.RECEIPT_KEY))
        return lookup_key(keyed, self.clients.where(F.col(S.CLI_ID).isNotNull()), [S.CLI_ID], "client_id")

    @cached_property
    def line_quantity(self) -> DataFrame:
        keys = [S.CLI_ID, S.TICKET_ID, S.LIBELLE, S.PRIX_NET]
        return line_groups(self.lines.where(present(*keys)), keys, None)

    @cached_property
    def facts(self) -> DataFrame:
        """Each line group with every receipt and product it pairs with, numbered by receipt, product, price and quantity.

        A label may stand for products of many families, so there are many times more facts than lines. Lines are moved and
        counted before they are multiplied: a receipt's facts start where those of all receipts before it end.
        """
        named = self.products.select(escape_quotes(S.LIBELLE).alias(S.LIBELLE), "id")
        labels = materialize(named.groupBy(S.LIBELLE).agg(
            F.min("id").alias("label"), F.count("id").alias("links"), F.collect_list("id").alias("products")), "labels")
        sold = self.lines.where(present(S.CLI_ID, S.TICKET_ID, S.LIBELLE, S.PRIX_NET)).join(labels.drop("products"), S.LIBELLE)
        # A fixed number of parts keeps each small enough to be sorted in memory; Spark would merge them by their compressed size.
        parts = int(self.lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        groups = line_groups(sold.repartition(parts, S.TICKET_ID), [S.CLI_ID, S.TICKET_ID, "label", "links", S.PRIX_NET], None)

        links = groups.groupBy(S.TICKET_ID).agg(F.sum("links").alias("links"))
        receipts = materialize(self.receipts.select(F.col("id").alias("receipt"), S.TICKET_ID).join(links, S.TICKET_ID), "receipt-links")
        block = F.floor(F.col("receipt") / 100_000).alias("block")
        # One row per 100,000 receipts.
        blocks = receipts.groupBy(block).agg(F.sum("links").alias("all")).select(
            "block", (F.sum("all").over(Window.orderBy("block")) - F.col("all")).alias("before"))
        placed = receipts.select("*", block).join(F.broadcast(blocks), "block").select(S.TICKET_ID, "receipt", (
            F.col("before") + F.sum("links").over(Window.partitionBy("block").orderBy("receipt")) - F.col("links")).alias("start"))

        nth = F.row_number().over(Window.partitionBy(S.TICKET_ID, "receipt").orderBy("label"))
        # Sending the few labels to the lines keeps the lines of a receipt together.
        return groups.drop("links").join(placed, S.TICKET_ID).withColumn("nth", nth).join(
            F.broadcast(labels.select("label", "products")), "label").select(
            "nth", "start", "receipt", "products", F.col(QUANTITY).cast("int").alias("quantity"), F.col(S.PRIX_NET).alias("price")).mapInArrow(
            _pair_products, "id long, libelle_id long, ticket_id long, quantity int, price double")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "client": client_table(self.clients),
            "famille": famille_table(self.families),
            "libelle": libelle_table(self.products),
            "ticket": ticket_table(self.receipts),
            "transaction": self.facts,
        }


# ---------------------------------------------------------------- public operators

def extract(lines: DataFrame, mode: str = "strict", max_text: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into the rows a build uses and the rows strict mode rejects."""
    if mode == "compat":
        return lines, lines.limit(0).select(S.SRC_POS, *S.SALE_COLUMNS, F.lit(None).cast("string").alias("reason"))
    return split_rejected(lines, max_text)


def transform(lines: DataFrame, mode: str = "strict", max_text: int | None = None) -> dict[str, DataFrame]:
    """The five keyed tables of ``lines``, and in strict mode the ``rejected`` lines."""
    if mode == "compat":
        return CompatBuild(lines).tables()
    ok, bad = split_rejected(lines, max_text)
    out = StrictBuild(ok).tables()
    out["rejected"] = bad
    return out


# ---------------------------------------------------------------- jobs over a data folder

def _strict(spark: SparkSession, data_dir: str) -> StrictBuild:
    return StrictBuild(read_receipt_lines(spark, data_dir).where(accepted()))


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one id per card among accepted lines, by first appearance."""
    return client_table(_strict(spark, data_dir).clients)


def dim_famille(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family dimension: one id per exact family name among accepted lines, by first appearance."""
    return famille_table(_strict(spark, data_dir).families)


def dim_libelle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one id per (family, label) in code-point order, linked to its family."""
    return libelle_table(_strict(spark, data_dir).products)


def dim_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt dimension: one id per (card, month, receipt number) in numeric order, linked to its client."""
    return ticket_table(_strict(spark, data_dir).receipts)


def fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-line facts: units of one product at one exact price on one receipt."""
    return _strict(spark, data_dir).facts


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that strict normalisation sets aside, with the offending columns."""
    return split_rejected(read_receipt_lines(spark, data_dir))[1]


def _compat(spark: SparkSession, data_dir: str) -> CompatBuild:
    return CompatBuild(read_receipt_lines(spark, data_dir))


def dim_client_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension as the original job builds it, a null card kept as one customer."""
    return client_table(_compat(spark, data_dir).clients)


def dim_famille_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family dimension as the original job builds it, a null family kept as one family."""
    return famille_table(_compat(spark, data_dir).families)


def dim_libelle_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension as the original job builds it, from rows with family and label present."""
    return libelle_table(_compat(spark, data_dir).products)


def dim_ticket_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt dimension as the original job builds it, from rows with card, month and number present."""
    return ticket_table(_compat(spark, data_dir).receipts)


def fact_transaction_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-line facts as the original job builds them, with its lost and duplicated sales."""
    return _compat(spark, data_dir).facts


def line_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original extract's line grouping: identical (card, receipt, label, price) lines counted."""
    return _compat(spark, data_dir).line_quantity.select(
        S.CLI_ID, S.TICKET_ID, S.LIBELLE, S.PRIX_NET, F.col(QUANTITY).cast("bigint").alias(QUANTITY)
    )


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the five entity sets the original extract step takes from the raw lines."""
    sets = {
        "clients": [S.CLI_ID], "tickets": list(S.RECEIPT_KEY), "famille": [S.FAMILLE], "libelle": list(S.PRODUCT_KEY),
        "transactions": [S.CLI_ID, S.TICKET_ID, S.LIBELLE, S.PRIX_NET],
    }
    sizes = set_sizes(read_receipt_lines(spark, data_dir), sets, with_null=("clients", "famille"))
    units = F.when(F.col("name") == "transactions", F.col("lines"))
    return sizes.select(F.col("name").alias("entity"), F.col("size").alias("row_count"), units.alias("units"))


def normalise_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict normalisation summarised per table: rows, id sum and units, rejected lines included."""
    lines = read_receipt_lines(spark, data_dir)
    ok, bad = split_rejected(lines)
    build = StrictBuild(ok, store=True)
    parts = []
    for name, df in build.tables().items():
        units = F.sum("quantity").cast("bigint") if name == "transaction" else F.lit(None).cast("bigint")
        parts.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.sum("id").cast("bigint").alias("id_sum"),
                units.alias("units"),
            ).select(F.lit(name).alias("table_name"), "row_count", "id_sum", "units")
        )
    parts.append(
        bad.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit("rejected").alias("table_name"), "row_count", F.lit(None).cast("bigint").alias("id_sum"),
            F.col("row_count").alias("units"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the jobs above return, over views named after the tables.
# Tests run them in DuckDB and compare the rows.

ACCEPTED_LINES_SQL = """
SELECT * FROM receipt_lines
WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL
  AND FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)
"""

DIM_CLIENT_SQL = f"""
WITH acc AS ({ACCEPTED_LINES_SQL}),
c AS (SELECT CLI_ID, min(SRC_POS) AS p FROM acc GROUP BY CLI_ID)
SELECT CAST(row_number() OVER (ORDER BY p) AS BIGINT) AS id, CAST(CLI_ID AS VARCHAR) AS client_number FROM c
"""

DIM_FAMILLE_SQL = f"""
WITH acc AS ({ACCEPTED_LINES_SQL}),
f AS (SELECT FAMILLE, min(SRC_POS) AS p FROM acc GROUP BY FAMILLE)
SELECT CAST(row_number() OVER (ORDER BY p) AS BIGINT) AS id, FAMILLE AS name FROM f
"""

_STRICT_DIMS = f"""
acc AS ({ACCEPTED_LINES_SQL}),
dc AS (SELECT row_number() OVER (ORDER BY p) AS id, CLI_ID FROM
       (SELECT CLI_ID, min(SRC_POS) AS p FROM acc GROUP BY CLI_ID)),
df AS (SELECT row_number() OVER (ORDER BY p) AS id, FAMILLE FROM
       (SELECT FAMILLE, min(SRC_POS) AS p FROM acc GROUP BY FAMILLE)),
dl AS (SELECT row_number() OVER (ORDER BY FAMILLE, LIBELLE) AS id, FAMILLE, LIBELLE FROM
       (SELECT DISTINCT FAMILLE, LIBELLE FROM acc)),
dt AS (SELECT row_number() OVER (ORDER BY CLI_ID, MOIS_VENTE, TICKET_ID) AS id, CLI_ID, MOIS_VENTE, TICKET_ID FROM
       (SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID FROM acc)),
g AS (SELECT CLI_ID, MOIS_VENTE, TICKET_ID, FAMILLE, LIBELLE, PRIX_NET, count(*) AS q FROM acc
      GROUP BY CLI_ID, MOIS_VENTE, TICKET_ID, FAMILLE, LIBELLE, PRIX_NET),
fx AS (SELECT dt.id AS ticket_id, dl.id AS libelle_id, g.PRIX_NET AS price, g.q AS quantity FROM g
       JOIN dt USING (CLI_ID, MOIS_VENTE, TICKET_ID) JOIN dl USING (FAMILLE, LIBELLE))
"""

DIM_LIBELLE_SQL = f"""
WITH {_STRICT_DIMS}
SELECT CAST(dl.id AS BIGINT) AS id, dl.LIBELLE AS name, CAST(df.id AS BIGINT) AS family_id
FROM dl JOIN df USING (FAMILLE)
"""

DIM_TICKET_SQL = f"""
WITH {_STRICT_DIMS}
SELECT CAST(dt.id AS BIGINT) AS id, CAST(dt.TICKET_ID AS VARCHAR) AS ticket_number,
       CAST(dt.MOIS_VENTE AS INTEGER) AS month, CAST(dc.id AS BIGINT) AS client_id
FROM dt JOIN dc USING (CLI_ID)
"""

FACT_TRANSACTION_SQL = f"""
WITH {_STRICT_DIMS}
SELECT CAST(row_number() OVER (ORDER BY ticket_id, libelle_id, price, quantity) AS BIGINT) AS id,
       CAST(libelle_id AS BIGINT) AS libelle_id, CAST(ticket_id AS BIGINT) AS ticket_id,
       CAST(quantity AS INTEGER) AS quantity, price
FROM fx
"""

REJECTED_ROWS_SQL = """
SELECT SRC_POS, CLI_ID, TICKET_ID, MOIS_VENTE, FAMILLE, LIBELLE, PRIX_NET,
       concat_ws(',',
         CASE WHEN CLI_ID IS NULL THEN 'CLI_ID' END,
         CASE WHEN TICKET_ID IS NULL THEN 'TICKET_ID' END,
         CASE WHEN MOIS_VENTE IS NULL THEN 'MOIS_VENTE' END,
         CASE WHEN FAMILLE IS NULL THEN 'FAMILLE' END,
         CASE WHEN LIBELLE IS NULL THEN 'LIBELLE' END,
         CASE WHEN PRIX_NET IS NULL OR isnan(PRIX_NET) THEN 'PRIX_NET' END) AS reason
FROM receipt_lines
WHERE CLI_ID IS NULL OR TICKET_ID IS NULL OR MOIS_VENTE IS NULL OR FAMILLE IS NULL OR LIBELLE IS NULL
   OR PRIX_NET IS NULL OR isnan(PRIX_NET)
"""

_COMPAT_DIMS = """
dc AS (SELECT row_number() OVER (ORDER BY p) AS id, CLI_ID FROM
       (SELECT CLI_ID, min(SRC_POS) AS p FROM receipt_lines GROUP BY CLI_ID)),
df AS (SELECT row_number() OVER (ORDER BY p) AS id, FAMILLE FROM
       (SELECT FAMILLE, min(SRC_POS) AS p FROM receipt_lines GROUP BY FAMILLE)),
dl AS (SELECT row_number() OVER (ORDER BY FAMILLE, LIBELLE) AS id, FAMILLE, LIBELLE FROM
       (SELECT DISTINCT FAMILLE, LIBELLE FROM receipt_lines WHERE FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL)),
dt AS (SELECT row_number() OVER (ORDER BY CLI_ID, MOIS_VENTE, TICKET_ID) AS id, CLI_ID, MOIS_VENTE, TICKET_ID FROM
       (SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID FROM receipt_lines
        WHERE CLI_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL AND TICKET_ID IS NOT NULL)),
lq AS (SELECT CLI_ID, TICKET_ID, LIBELLE, PRIX_NET, count(*) AS q FROM receipt_lines
       WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND LIBELLE IS NOT NULL
         AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)
       GROUP BY CLI_ID, TICKET_ID, LIBELLE, PRIX_NET),
fx AS (SELECT dt.id AS ticket_id, dl.id AS libelle_id, lq.PRIX_NET AS price, lq.q AS quantity
       FROM lq JOIN dt ON dt.TICKET_ID = lq.TICKET_ID JOIN dl ON replace(dl.LIBELLE, '''', '''''') = lq.LIBELLE)
"""

DIM_CLIENT_COMPAT_SQL = f"""
WITH {_COMPAT_DIMS}
SELECT CAST(id AS BIGINT) AS id, CAST(CLI_ID AS VARCHAR) AS client_number FROM dc
"""

DIM_FAMILLE_COMPAT_SQL = f"""
WITH {_COMPAT_DIMS}
SELECT CAST(id AS BIGINT) AS id, FAMILLE AS name FROM df
"""

DIM_LIBELLE_COMPAT_SQL = f"""
WITH {_COMPAT_DIMS}
SELECT CAST(dl.id AS BIGINT) AS id, dl.LIBELLE AS name, CAST(df.id AS BIGINT) AS family_id
FROM dl JOIN df ON df.FAMILLE = dl.FAMILLE
"""

DIM_TICKET_COMPAT_SQL = f"""
WITH {_COMPAT_DIMS}
SELECT CAST(dt.id AS BIGINT) AS id, CAST(dt.TICKET_ID AS VARCHAR) AS ticket_number,
       CAST(dt.MOIS_VENTE AS INTEGER) AS month, CAST(dc.id AS BIGINT) AS client_id
FROM dt JOIN dc ON dc.CLI_ID = dt.CLI_ID
"""

FACT_TRANSACTION_COMPAT_SQL = f"""
WITH {_COMPAT_DIMS}
SELECT CAST(row_number() OVER (ORDER BY ticket_id, libelle_id, price, quantity) AS BIGINT) AS id,
       CAST(libelle_id AS BIGINT) AS libelle_id, CAST(ticket_id AS BIGINT) AS ticket_id,
       CAST(quantity AS INTEGER) AS quantity, price
FROM fx
"""

LINE_QUANTITY_SQL = """
SELECT CLI_ID, TICKET_ID, LIBELLE, PRIX_NET, CAST(count(*) AS BIGINT) AS QUANTITY FROM receipt_lines
WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND LIBELLE IS NOT NULL
  AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)
GROUP BY CLI_ID, TICKET_ID, LIBELLE, PRIX_NET
"""

EXTRACT_ENTITIES_SQL = """
SELECT 'clients' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS units
  FROM (SELECT DISTINCT CLI_ID FROM receipt_lines)
UNION ALL
SELECT 'tickets', count(*), NULL FROM (SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID FROM receipt_lines
  WHERE CLI_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL AND TICKET_ID IS NOT NULL)
UNION ALL
SELECT 'famille', count(*), NULL FROM (SELECT DISTINCT FAMILLE FROM receipt_lines)
UNION ALL
SELECT 'libelle', count(*), NULL FROM (SELECT DISTINCT FAMILLE, LIBELLE FROM receipt_lines
  WHERE FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL)
UNION ALL
SELECT 'transactions', count(*), CAST(sum(q) AS BIGINT) FROM (SELECT count(*) AS q FROM receipt_lines
  WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND LIBELLE IS NOT NULL
    AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)
  GROUP BY CLI_ID, TICKET_ID, LIBELLE, PRIX_NET)
"""

NORMALISE_RECEIPTS_SQL = f"""
WITH {_STRICT_DIMS},
rej AS (SELECT count(*) AS n FROM receipt_lines) 
SELECT 'client' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(id) AS BIGINT) AS id_sum,
       CAST(NULL AS BIGINT) AS units FROM dc
UNION ALL SELECT 'famille', count(*), sum(id), NULL FROM df
UNION ALL SELECT 'libelle', count(*), sum(id), NULL FROM dl
UNION ALL SELECT 'ticket', count(*), sum(id), NULL FROM dt
UNION ALL SELECT 'transaction', count(*), CAST(count(*) * (count(*) + 1) / 2 AS BIGINT), sum(quantity) FROM fx
UNION ALL SELECT 'rejected', (SELECT n FROM rej) - (SELECT count(*) FROM acc), NULL,
                 (SELECT n FROM rej) - (SELECT count(*) FROM acc)
"""
