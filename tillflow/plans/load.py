"""Loading the normalised tables: checked loads, end-to-end jobs, incremental merges and restarts.

Every load goes through a :class:`~tillflow.sources.warehouse.Warehouse`: tables are written
parents first (famille, libelle, client, ticket, transaction) to uncommitted folders in files of
bounded size, and become visible only through a commit record. All stored rules are checked on what
was written, against the rows already in the target; after a failed check it is deleted again.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.prices import stored_price
from tillflow.functions.rules import accepted
from tillflow.functions.text import decimal_text, number_of_text
from tillflow.operators.keys import dense_ids, lookup_key, rows_with_keys
from tillflow.plans.normalise import FIRST_LINE, FIRST_POS, CompatBuild, StrictBuild, split_rejected, ticket_table
from tillflow.session import materialize, work_dir
from tillflow.sources.receipts import WAREHOUSE_PREFIX, read_receipt_lines
from tillflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadRefused(RuntimeError):
    """A stored rule fails on the batch; nothing was written."""

    def __init__(self, violations: list[tuple[str, str, str, int]]):
        self.violations = violations
        text = "; ".join(f"{c} {t}.{col}: {n}" for c, t, col, n in violations)
        super().__init__(f"load refused, rules broken: {text}")


class Interrupted(RuntimeError):
    """Raised by a load told to stop part-way, to exercise restarts."""


# ---------------------------------------------------------------- building the batch

def stored_types(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The given tables cast to the stored types; prices become exact decimals."""
    out = {t: stored_transactions(rows) if t == "transaction" else rows for t, rows in tables.items()}
    return {t: out[t].select(*[F.col(f.name).cast(f.dataType) for f in S.STORED_TABLES[t].fields])
            for t in S.REPORT_ORDER if t in out}


def stored_transactions(facts: DataFrame) -> DataFrame:
    """Receipt-line facts with their prices as exact decimals."""
    return facts.withColumn("price", stored_price("price"))


@dataclass
class Batch:
    """The five tables of one normalised extract, with its quarantined lines."""

    tables: dict[str, DataFrame]
    rejected: DataFrame | None = None


def strict_batch(lines: DataFrame, without: Collection[str] = (), keep: Callable[[DataFrame, str], DataFrame] = materialize) -> Batch:
    """Strict normalisation: lines missing a sale value or over-long text are quarantined.

    Tables named in ``without`` are left out; ``keep`` stores intermediate tables, as in ``StrictBuild``.
    """
    ok, bad = split_rejected(lines, S.MAX_TEXT)
    # A load counts the facts and writes them in batches, so they are worked out once.
    return Batch(stored_types(StrictBuild(ok, store=True, keep=keep).tables(without)), bad)


def compat_batch(lines: DataFrame) -> Batch:
    """The original job's build over every line, nulls included."""
    return Batch(stored_types(CompatBuild(lines).tables()))


# ---------------------------------------------------------------- checking

def id_spread(rows: DataFrame) -> tuple[bool, int | None, int | None]:
    """Whether an ``id`` occurs twice or is null, and the smallest and largest one.

    Ids that follow each other are counted by 64, with a bit for each, which moves far fewer rows than counting every id.
    """
    words = rows.groupBy(F.shiftright("id", 6)).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, cast(pmod(id, 64) AS int))")).alias("bits"),
        F.min("id").alias("low"), F.max("id").alias("high"))
    repeated, low, high = words.agg(F.max(F.col("n") > F.coalesce(F.bit_count("bits"), F.lit(0))), F.min("low"), F.max("high")).first()
    return bool(repeated), low, high


def load_violations(batch: dict[str, DataFrame], target: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every stored rule with its violation count, for ``batch`` appended to ``target``.

    An id of the batch may occur neither twice in it nor in the target; foreign keys of the batch
    must resolve in batch or target; required columns and text lengths are checked on the batch only, since
    target rows passed the same checks when they were loaded.
    """
    target = target or {}
    parts = []
    for t in S.REPORT_ORDER:
        own = batch[t].select("id")
        repeated, low, high = id_spread(own)
        # New ids usually lie above all stored ones; then this range lets the scan skip every stored row.
        overlap = t in target and low is not None and not target[t].where(F.col("id").between(low, high)).isEmpty()
        if not repeated and not overlap:
            own = own.limit(0)
        counted = own.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("taken"))
        if overlap:
            taken = target[t].where(F.col("id").between(low, high)).select(F.col("id").alias("stored_id")).distinct()
            counted = counted.join(taken, F.col("id") == F.col("stored_id"), "left").select(
                "id", "n", F.col("stored_id").isNotNull().alias("taken"))
        parts.append(
            counted.where((F.col("n") > 1) | F.col("taken"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            .select(F.lit("primary_key").alias("check"), F.lit(t).alias("table_name"),
                    F.lit("id").alias("column_name"), "violations")
        )
        faults = {f"not_null|{c}": F.col(c).isNull() for c in S.not_null_columns(t)}
        faults |= {f"max_length|{c}": F.char_length(c) > S.MAX_TEXT for tt, c in S.TEXT_LIMITED if tt == t}
        # Parquet files record where they have nulls, so a table without texts is read only there.
        row = batch[t].where(reduce(or_, faults.values())).agg(*(F.count_if(fault).cast("bigint").alias(rule) for rule, fault in faults.items()))
        stack = ", ".join(f"'{a}', `{a}`" for a in row.columns)
        parts.append(
            row.selectExpr(f"stack({len(row.columns)}, {stack}) as (rule, violations)").select(
                F.split("rule", r"\|")[0].alias("check"), F.lit(t).alias("table_name"),
                F.split("rule", r"\|")[1].alias("column_name"), F.col("violations").cast("bigint"),
            )
        )
    for child, column, parent in S.FOREIGN_KEYS:
        rows = batch[child].groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("id IS NOT NULL")
        missing = rows.join(batch[parent].select("id"), "id", "left_anti")
        if parent in target:
            missing = materialize(missing, "parents")
            missing = missing.join(rows_with_keys(target[parent].select("id"), missing, ["id"]), "id", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
            F.lit("foreign_key").alias("check"), F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broken_rules(batch: dict[str, DataFrame], target: dict[str, DataFrame] | None = None) -> list[tuple]:
    """The violated rules as (check, table, column, count); at most one row per declared rule."""
    rows = load_violations(batch, target).where(F.col("violations") > 0).collect()
    return [(r["check"], r["table_name"], r["column_name"], int(r["violations"])) for r in rows]


# ---------------------------------------------------------------- loading

@dataclass(frozen=True)
class TableLoad:
    table: str
    load_order: int
    rows_written: int
    largest_batch: int
    batches: int


def load_tables(
    wh: Warehouse,
    tables: dict[str, DataFrame],
    load_id: str | None = None,
    batch_limits: dict[str, int] | None = None,
    stop_after: int | None = None,
    stage_ids: int = 1_000_000_000,
    stop_in: str | None = None,
) -> list[TableLoad]:
    """Write the five tables aside, parents first, check every rule on what was written, then commit all of it at once.

    If a rule is broken, the written files go and the tables stay as they were. With a ``load_id``, every batch of ``stage_ids``
    consecutive ids is remembered as soon as it is written. A load that was stopped and is started again with the same
    id and input writes only the batches that are missing; once committed, it does nothing. ``tables`` may then leave out those
    that are ``finished``.
    ``stop_after`` stops the load after that many batches (for restarts), of the table ``stop_in`` if one is named.
    """
    limits = batch_limits or S.BATCH_LIMITS
    wh.create()
    if load_id and wh.committed_loads(load_id) >= set(S.LOAD_ORDER):
        return []
    staged = {(w.table, w.first_id): w for w in wh.staged(load_id)} if load_id else {}
    written, new = [], 0
    for t in S.LOAD_ORDER:
        if load_id and t not in tables:
            written += [w for w in staged.values() if w.table == t]
            continue
        for first, rows in id_batches(tables[t], stage_ids) if load_id else [(None, tables[t])]:
            if (t, first) not in staged:
                w = replace(wh.write_folder(t, rows, limits[t]), first_id=first)
                if stop_after is not None and new >= stop_after and stop_in in (None, t):
                    # The folder is written but never remembered, as when a run dies inside a batch.
                    raise Interrupted(f"stopped while writing {t}: {w.folder} left behind")
                if load_id:
                    wh.stage(w, load_id)
                staged[t, first], new = w, new + (stop_in in (None, t))
            written.append(staged[t, first])
    batch = {t: wh.read_folders(t, [w.folder for w in written if w.table == t]) for t in S.REPORT_ORDER}
    broken = broken_rules(batch, {t: wh.read(t) for t in S.REPORT_ORDER})
    if broken:
        wh.discard(written, load_id)
        raise LoadRefused(broken)
    wh.commit(written, load_id)
    parts = {t: [w for w in written if w.table == t] for t in S.LOAD_ORDER}
    return [TableLoad(t, i, sum(w.rows for w in ws), max(w.largest_batch for w in ws), sum(w.batches for w in ws))
            for i, (t, ws) in enumerate(parts.items(), start=1)]


def id_batches(rows: DataFrame, size: int) -> Iterator[tuple[int, DataFrame]]:
    """Rows with ids from 1 and without gaps, in batches of ``size`` consecutive ids, each with its first id."""
    n = max(rows.count(), 1)
    for first in range(1, n + 1, size):
        yield first, rows if n <= size else rows.where(F.col("id").between(first, first + size - 1))


def table_summary(wh: Warehouse) -> DataFrame:
    """Rows, id sum and units (sum of quantity for transaction) of every table, read back."""
    out = None
    for t in S.REPORT_ORDER:
        units = F.sum("quantity").cast("bigint") if t == "transaction" else F.lit(None).cast("bigint")
        part = wh.read(t).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"), F.sum("id").cast("bigint").alias("id_sum"),
            units.alias("units"),
        ).select(F.lit(t).alias("table_name"), "row_count", "id_sum", "units")
        out = part if out is None else out.unionByName(part)
    return out


def _loads_frame(spark: SparkSession, loads: list[TableLoad]) -> DataFrame:
    return spark.createDataFrame(
        [(x.table, x.load_order, x.rows_written, x.largest_batch) for x in loads],
        "table_name string, load_order int, rows_written bigint, largest_batch bigint",
    )


def _new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, work_dir(spark, name))


def stored_warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A new warehouse whose tables are the stored ``dw_*`` tables, attached by reference."""
    wh = _new_warehouse(spark, name)
    wh.attach({t: f"{data_dir.rstrip('/')}/{WAREHOUSE_PREFIX}{t}.parquet" for t in S.REPORT_ORDER})
    return wh


# ---------------------------------------------------------------- jobs

def run_etl_into(
    wh: Warehouse, lines: DataFrame, load_id: str | None = None, stop_after: int | None = None, stage_ids: int = 1_000_000_000,
    stop_in: str | None = None,
) -> DataFrame:
    """Quarantine bad lines, normalise the rest, write and check the five tables; report sizes.

    Started again after a stop, a load builds only tables that are not whole yet, from the numbered lines that it has stored.
    """
    batch = strict_batch(lines, wh.finished(load_id, stage_ids), partial(wh.keep, load_id=load_id)) if load_id else strict_batch(lines)
    wh.tables.setdefault(S.QUARANTINE, S.REJECTED_SCHEMA)
    load_tables(wh, batch.tables, load_id=load_id, stop_after=stop_after, stage_ids=stage_ids, stop_in=stop_in)
    if load_id is None or S.QUARANTINE not in wh.committed_loads(load_id):
        wh.commit([wh.write_folder(S.QUARANTINE, batch.rejected)], load_id)
    return size_report(wh)


def size_report(wh: Warehouse) -> DataFrame:
    """Rows and units of the five tables and the quarantine, as counted when they were written."""
    rows = []
    for t in (*S.REPORT_ORDER, S.QUARANTINE):
        n, units = wh.recorded_size(t) or wh.read(t).agg(F.count(F.lit(1)), F.sum("quantity") if t == "transaction" else F.lit(None)).first()
        rows.append((t, n, n if t == S.QUARANTINE else (units or 0) if t == "transaction" and n else units))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, units bigint")


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end strict job over a data folder's extract, into a new warehouse."""
    wh = _new_warehouse(spark, "etl")
    return run_etl_into(wh, read_receipt_lines(spark, data_dir), load_id=f"etl-{uuid.uuid4().hex}")


def run_etl_compat_into(wh: Warehouse, lines: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """Build the faithful tables, write them only if every stored rule holds.

    Returns the sizes of the built tables and the broken rules (empty when written).
    """
    batch = compat_batch(lines)
    wh.create()
    broken = broken_rules(batch.tables, {t: wh.read(t) for t in S.REPORT_ORDER})
    if broken:
        for rule in broken:
            log.warning("rule broken, nothing written: %s %s.%s: %d rows", *rule)
    else:
        load_tables(wh, batch.tables)
    parts = []
    for t in S.REPORT_ORDER:
        units = F.sum("quantity").cast("bigint") if t == "transaction" else F.lit(None).cast("bigint")
        parts.append(batch.tables[t].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), units.alias("units"))
                     .select(F.lit(t).alias("table_name"), "row_count", "units"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, broken


def run_etl_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original job's build, checked and written only when every stored rule holds."""
    return run_etl_compat_into(_new_warehouse(spark, "etl-compat"), read_receipt_lines(spark, data_dir))[0]


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked, batched load of the strictly normalised extract into new typed tables."""
    wh = _new_warehouse(spark, "load")
    return _loads_frame(spark, load_tables(wh, strict_batch(read_receipt_lines(spark, data_dir)).tables))


def resume_after_stop(wh: Warehouse, lines: DataFrame, load_id: str, stop_after: int, stage_ids: int, stop_in: str | None = None) -> DataFrame:
    """Run the job, stop it after ``stop_after`` batches (of ``stop_in``), start it again; report the tables."""
    try:
        run_etl_into(wh, lines, load_id, stop_after, stage_ids, stop_in)
    except Interrupted:
        log.info("load %s stopped after %d batches; restarting", load_id, stop_after)
    run_etl_into(wh, lines, load_id, stage_ids=stage_ids)
    return table_summary(wh)


def resume_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load stopped between two batches of receipt lines and started again gives the tables of one clean run."""
    lines = read_receipt_lines(spark, data_dir)
    # Only the size of a batch depends on this estimate: about a third of the receipt lines.
    facts = lines.where(accepted(S.MAX_TEXT)).agg(F.approx_count_distinct(F.xxhash64(*S.SALE_COLUMNS))).first()[0]
    return resume_after_stop(_new_warehouse(spark, "resume"), lines, f"etl-{uuid.uuid4().hex}", 1, facts // 3 + 1, "transaction")


# ---------------------------------------------------------------- incremental merge

def _resolve(new_keys: DataFrame, stored: DataFrame, keys: list[str], order: list[str], start: int) -> DataFrame:
    """Natural keys with their id: the smallest stored id when known, else a new dense id.

    Returns the keys with ``id`` and ``is_new``; new ids start at ``start`` in ``order``.
    """
    known = stored.groupBy(*keys).agg(F.min("id").alias("id"))
    matched = materialize(new_keys.join(known, keys, "left"), "matched")
    fresh = dense_ids(matched.where(F.col("id").isNull()).drop("id"), order, start=start)
    return (
        matched.where(F.col("id").isNotNull()).withColumn("is_new", F.lit(False))
        .unionByName(fresh.withColumn("is_new", F.lit(True)))
    )


def _max_id(df: DataFrame) -> int:
    return int(df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def merge_into(
    wh: Warehouse, lines: DataFrame, load_id: str | None = None, alongside: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Merge a new extract into a warehouse, reusing stored ids of known keys; all five commit together.

    Rows of further tables given as ``alongside`` are part of the same commit. Returns per table: distinct stored ids the accepted lines refer to, rows appended, max id after.
    """
    ok, bad = split_rejected(lines, S.MAX_TEXT)
    stored = {t: wh.read(t) for t in S.REPORT_ORDER}
    tops = {t: _max_id(stored[t]) for t in S.REPORT_ORDER}
    # The extract is numbered by itself first. From then on its lines are moved as plain numbers, and only keys are looked up.
    build = StrictBuild(ok, store=True)

    # The list of products names every family and is far shorter than the extract.
    fams = build.product_names.groupBy(F.col(S.FAMILLE).alias("name")).agg(F.min(FIRST_POS).alias(FIRST_POS))
    famille = _resolve(fams, rows_with_keys(stored["famille"], fams, ["name"]), ["name"], [FIRST_POS], tops["famille"] + 1)
    first_cards = ok.groupBy(S.CLI_ID).agg(F.min(S.SRC_POS).alias(FIRST_POS))
    cards = materialize(first_cards.withColumn("client_number", decimal_text(S.CLI_ID)), "cards")
    client = _resolve(cards, rows_with_keys(stored["client"], cards, ["client_number"]), ["client_number"], [FIRST_POS], tops["client"] + 1)

    products = build.product_ids.withColumnRenamed("libelle_id", "nth")
    stored_products = rows_with_keys(stored["libelle"], products.select(F.col(S.LIBELLE).alias("name")), ["name"]).join(
        stored["famille"].select(F.col("id").alias("family_id"), F.col("name").alias("__fam")), "family_id"
    ).select("id", F.col("__fam").alias(S.FAMILLE), F.col("name").alias(S.LIBELLE))
    libelle = _resolve(products, stored_products, list(S.PRODUCT_KEY), ["nth"], tops["libelle"] + 1)

    receipts = build.numbered.where(FIRST_LINE).select(*S.RECEIPT_KEY, F.col("__ticket").alias("nth"))
    # Stored receipts with a number and month of this batch, then the cards of just those.
    stored_numbers = stored["ticket"].select("id", "client_id", F.col("month").alias(S.MOIS_VENTE), number_of_text("ticket_number").alias(S.TICKET_ID))
    candidates = materialize(rows_with_keys(stored_numbers, receipts, [S.TICKET_ID, S.MOIS_VENTE]), "candidates")
    owners = rows_with_keys(stored["client"], candidates.select(F.col("client_id").alias("id")), ["id"])
    stored_receipts = candidates.join(
        owners.select(F.col("id").alias("client_id"), number_of_text("client_number").alias(S.CLI_ID)), "client_id").drop("client_id")
    ticket = _resolve(receipts, stored_receipts, list(S.RECEIPT_KEY), ["nth"], tops["ticket"] + 1)

    facts = (
        build.facts.withColumnsRenamed({"ticket_id": "nth_ticket", "libelle_id": "nth_libelle"}).drop("id")
        .join(ticket.select(F.col("nth").alias("nth_ticket"), F.col("id").alias("ticket_id")), "nth_ticket")
        .join(libelle.select(F.col("nth").alias("nth_libelle"), F.col("id").alias("libelle_id")), "nth_libelle")
        .select("ticket_id", "libelle_id", "price", "quantity")
    )
    facts = dense_ids(facts, ["ticket_id", "libelle_id", "price", "quantity"], start=tops["transaction"] + 1)

    new_rows = stored_types({
        "famille": famille.where("is_new").select("id", "name"),
        "client": client.where("is_new").select("id", "client_number"),
        "libelle": libelle.where("is_new").join(famille.select(F.col("name").alias(S.FAMILLE), F.col("id").alias("family_id")), S.FAMILLE).select(
            "id", F.col(S.LIBELLE).alias("name"), "family_id"),
        "ticket": ticket_table(lookup_key(ticket.where("is_new"), client, [S.CLI_ID], "client_id")),
        "transaction": facts,
    })
    wh.tables.setdefault(S.QUARANTINE, S.REJECTED_SCHEMA)
    written = [wh.write_folder(S.QUARANTINE, bad)]
    for t in S.LOAD_ORDER:
        written.append(wh.write_folder(t, new_rows[t], S.BATCH_LIMITS[t]))
    broken = broken_rules({w.table: wh.read_folders(w.table, [w.folder]) for w in written[1:]}, stored)
    if broken:
        wh.discard(written)
        raise LoadRefused(broken)
    written += [wh.write_folder(t, rows) for t, rows in (alongside or {}).items()]
    wh.commit(written, load_id)
    inserted = {w.table: w.rows for w in written}
    reused = {
        "famille": famille, "client": client, "libelle": libelle, "ticket": ticket,
    }
    spark = lines.sparkSession
    rows = []
    for t in S.REPORT_ORDER:
        n_reused = None
        if t in reused:
            n_reused = int(reused[t].where(~F.col("is_new")).select("id").distinct().count())
        # New ids are dense from the stored maximum on.
        rows.append((t, n_reused, inserted.get(t, 0), tops[t] + inserted.get(t, 0)))
    return spark.createDataFrame(rows, "table_name string, reused bigint, inserted bigint, max_id bigint")


def merge_batch_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into a copy-free view of the stored warehouse and report what changed."""
    wh = stored_warehouse(spark, data_dir, "merge")
    return merge_into(wh, read_receipt_lines(spark, data_dir), load_id=f"merge-{uuid.uuid4().hex}")
