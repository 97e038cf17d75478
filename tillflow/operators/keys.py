"""Dense, repeatable surrogate ids and natural-to-surrogate key lookups.

``row_number()`` over an unpartitioned window moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps. ``dense_ids`` numbers rows 1..N in a given
order with every step distributed:

1. range-partition on the order and sort within each partition;
2. tag each row with its partition and its index inside the partition;
3. write that to the shared checkpoint folder, since range bounds are sampled and a second
   evaluation could split rows differently (the written table survives the loss of an executor);
4. count rows per partition, a frame with one row per partition, and take a running sum;
5. broadcast those offsets back: id = offset + local index + start.

Where the order tells all rows apart, ``Ranges`` numbers them without that copy. It cuts the order at fixed points taken from a
sample, so that every evaluation splits the rows alike, and adds a row number within each range to the count of all rows before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.session import materialize

_PART = "__part"
_LOCAL = "__local"
_LOCAL_MASK = (1 << 33) - 1

# Keys that are sent to a stored table instead of shuffling it: some 50 MB at most.
BROADCAST_KEYS = 500_000


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``, a bigint numbering the rows ``start``.. in ``order_by`` order, with no gaps.

    Rows equal in every ``order_by`` column get distinct, interchangeable ids. The result is
    materialised in the session's checkpoint folder, so later actions see the same ids.
    """
    order = _as_cols(order_by)
    # Without a fixed number, Spark merges small neighbouring ranges, so that few rows are few tasks and files.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    tagged = materialize(tagged, "ids")
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col("__offset") + F.col(_LOCAL) + F.lit(start)).cast("bigint"))
        .drop(_PART, _LOCAL, "__offset")
    )


class Ranges:
    """Fixed ranges of an order, each with about the same number of rows.

    ``order_by`` names columns; nulls come first. The cut points come from the rows with the smallest hashes, a
    sample that is the same on every evaluation and holds at most ``SAMPLE`` rows per range.
    """

    SAMPLE = 50

    def __init__(self, df: DataFrame, order_by: Sequence[str], ranges: int | None = None, sample_by: Sequence[str] | None = None):
        self.order_by = list(order_by)
        n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hashed = F.xxhash64(*(sample_by or order_by))
        sample = df.select(*order_by, hashed.alias("__hash")).orderBy("__hash").limit(self.SAMPLE * n).orderBy(*order_by).collect()
        cuts = dict.fromkeys(tuple(sample[len(sample) * i // n])[:-1] for i in range(1, n)) if sample else {}
        self.types = [df.schema[c].dataType for c in order_by]
        self.cuts = list(cuts)

    def index(self) -> Column:
        """The number of the range a row lies in, from 0. Looks at groups of cut points first, then within one group."""
        if not self.cuts:
            return F.lit(0)
        key = F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(self.order_by)))
        cuts = [F.struct(*(F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(cut, self.types)))) for cut in self.cuts]
        width = ceil(len(cuts) ** 0.5)
        firsts, groups = F.array(*cuts[::width]), F.array(*(F.array(*cuts[i:i + width]) for i in range(0, len(cuts), width)))
        passed = lambda some: F.size(F.filter(some, lambda cut: cut <= key))
        group = passed(firsts)
        return F.when(group > 0, (group - 1) * width + passed(F.element_at(groups, group))).otherwise(0)

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add the number of each row's range as column ``name``; for large tables, where ``index`` would take most of the time.

        Halves the cut points that come into question step by step. Each step is a column of its own, since it uses the one before
        it several times and would otherwise work it out again each time.
        """
        marked = df.withColumn(name, F.lit(0))
        if not self.cuts:
            return marked
        key = F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(self.order_by)))
        cuts = F.array(*(F.struct(*(F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(cut, self.types)))) for cut in self.cuts))
        for bit in reversed(range(len(self.cuts).bit_length())):
            further = F.col(name) + (1 << bit)
            marked = marked.withColumn(name, F.when(F.get(cuts, further - 1) <= key, further).otherwise(F.col(name)))
        return marked


def before_ranges(counts: dict[int, int], index: Column) -> Column:
    """The sum of ``counts`` over all ranges before that of a row; at most one count per range."""
    sums = list(accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0))
    return F.element_at(F.array(*(F.lit(n).cast("bigint") for n in sums)), index + 1)


def ordered_ids(df: DataFrame, order_by: Sequence[str], id_col: str = "id", start: int = 1, ranges: int | None = None) -> DataFrame:
    """Like ``dense_ids`` for rows that differ in ``order_by``, without a stored copy of them.

    Ids are the same on every evaluation of ``df`` that gives the same rows. ``df`` is evaluated twice here, for
    the cut points and the counts, and once more by whatever reads the result.
    """
    cut = Ranges(df, order_by, ranges)
    ranged = df.withColumn(_PART, cut.index())
    counts = {r[0]: r[1] for r in ranged.groupBy(_PART).count().collect()}
    ranged = ranged.repartitionById(len(cut.cuts) + 1, F.col(_PART))
    number = F.row_number().over(Window.partitionBy(_PART).orderBy(*order_by))
    return ranged.withColumn(id_col, number + before_ranges(counts, F.col(_PART)) + F.lit(start - 1)).drop(_PART)


def nested_ids(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], group_col: str, id_col: str = "id",
               count_col: str | None = None, sample_by: Sequence[str] | None = None) -> DataFrame:
    """Number groups of rows and the rows themselves at once, both from 1 and without gaps.

    Groups are rows equal in ``group_by``, numbered in that order as ``group_col``. Rows follow each other by group and
    then by ``order_by``, which has to tell the rows of a group apart. With ``count_col`` it need not: rows equal in all these
    columns become one, with their number, in the same shuffle. No group is split between tasks. As with ``ordered_ids``, no
    copy is stored and ``df`` is evaluated twice here. ``sample_by`` names columns that differ between most rows of ``df``.
    """
    cut = Ranges(df, group_by, sample_by=sample_by or [*group_by, *order_by])
    index = F.col(_PART)
    ranged = cut.mark(df.select(*group_by, *order_by) if count_col else df, _PART).repartitionById(len(cut.cuts) + 1, index)
    if count_col:
        ranged = ranged.groupBy(_PART, *group_by, *order_by).agg(F.count(F.lit(1)).alias(count_col))
    counts = ranged.groupBy(_PART, *group_by).count().groupBy(_PART).agg(F.count(F.lit(1)), F.sum("count")).collect()
    within = Window.partitionBy(_PART)
    numbered = ranged.withColumn(
        id_col, F.row_number().over(within.orderBy(*group_by, *order_by)) + before_ranges({r[0]: r[2] for r in counts}, index))
    return numbered.withColumn(
        group_col, F.dense_rank().over(within.orderBy(*group_by)) + before_ranges({r[0]: r[1] for r in counts}, index)).drop(_PART)


def _differs(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; nulls are equal, and so are NaNs."""
    now, before = column.slice(1), column.slice(0, len(column) - 1)
    found = pc.fill_null(pc.not_equal(now, before), False).to_numpy(zero_copy_only=False)
    if pa.types.is_floating(column.type):
        found = found & ~pc.fill_null(pc.and_(pc.is_nan(now), pc.is_nan(before)), False).to_numpy(zero_copy_only=False)
    if column.null_count:
        found = found | (now.is_null().to_numpy(zero_copy_only=False) != before.is_null().to_numpy(zero_copy_only=False))
    return found


def _count_sorted(group_columns: int, added_names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the task that makes equal rows one and numbers the rows and their groups.

    Rows come sorted, with the number of their partition last. Added are how often each occurs, its number, that of its group, and whether it is the group's first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_count, group, first, done = None, 0, 1, True, 0

        def numbered(columns: list[pa.Array], counts: np.ndarray, groups: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
            added = [pa.array(c, pa.int64()) for c in (counts, done + 1 + np.arange(len(counts)), groups)]
            return pa.RecordBatch.from_arrays([*columns, *added, pa.array(firsts, pa.bool_())], names=[*names, *added_names])

        for batch in batches:
            if not batch.num_rows:
                continue
            names, columns, counts = batch.schema.names, batch.columns, np.ones(batch.num_rows, np.int64)
            if held:  # the last row so far, which may go on
                columns, counts = [pa.concat_arrays(pair) for pair in zip(held, columns)], np.concatenate([[held_count], counts])
            changes = [_differs(c) for c in columns]
            new_group = np.logical_or.reduce(changes[:group_columns])
            starts = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes)]))
            groups = group + np.concatenate([[0], np.cumsum(new_group)])[starts]
            firsts = np.concatenate([[first], new_group])[starts]
            counts, rows = np.add.reduceat(counts, starts), pa.array(starts)
            columns = [c.take(rows) for c in columns]
            if len(starts) > 1:
                yield numbered([c.slice(0, len(starts) - 1) for c in columns], counts[:-1], groups[:-1], firsts[:-1])
                done += len(starts) - 1
            held, held_count, group, first = [c.slice(len(starts) - 1) for c in columns], counts[-1], groups[-1], firsts[-1]
        if held:
            yield numbered(held, np.array([held_count]), np.array([group]), np.array([first]))

    return run


def stored_nested_ids(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], group_col: str, count_col: str, first_col: str,
                      id_col: str = "id", keep: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """Like ``nested_ids`` with ``count_col``, for results that are read more than once. ``first_col`` is true for the first row of each group.

    The numbered rows are stored in the session's checkpoint folder and counted there, so that the rows of ``df`` are moved only once.
    ``keep`` stores them; where it already has them from before, ``df`` is not evaluated.
    """
    keys = [*group_by, *order_by]
    rows = df.select(*keys)
    ranged = rows.repartitionByRange(*group_by).sortWithinPartitions(*keys).withColumn(_PART, F.spark_partition_id())
    added = [*(T.StructField(c, T.LongType()) for c in (count_col, id_col, group_col)), T.StructField(first_col, T.BooleanType())]
    result = T.StructType([*rows.schema.fields, T.StructField(_PART, T.IntegerType()), *added])
    stored = keep(ranged.mapInArrow(_count_sorted(len(group_by), [f.name for f in added]), result), "numbered")
    counts = stored.groupBy(_PART).agg(F.max(id_col), F.max(group_col)).collect()
    return stored.withColumns({
        id_col: F.col(id_col) + before_ranges({r[0]: r[1] for r in counts}, F.col(_PART)),
        group_col: F.col(group_col) + before_ranges({r[0]: r[2] for r in counts}, F.col(_PART))}).drop(_PART)


def row_key(*cols: str) -> Column:
    """A 64-bit key of what a row says in ``cols``, for tables whose ids may be null or repeated.

    It needs no stored numbering and is the same whenever the row is read. Rows equal in all columns share it.
    """
    return F.xxhash64(*cols)


def rows_with_keys(stored: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of a large stored table that have one of some keys; a null matches nothing.

    Up to ``BROADCAST_KEYS`` keys go to the stored rows, so these stay where they are and looking up a small batch costs no
    shuffle of the history. More keys are matched by an ordinary join.
    """
    wanted = keys.select(*on).distinct()
    if wanted.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return stored.join(wanted, list(on), "left_semi")


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    key_col: str,
    dim_id: str = "id",
    how: str = "inner",
    keep_natural: bool = True,
) -> DataFrame:
    """Add the surrogate id of ``dim`` under ``key_col``, matching the natural key columns ``on``.

    With ``keep_natural=False`` the natural key columns are dropped. The id travels under a
    private name through the join, since Spark resolves names case-insensitively and a
    surrogate such as ``ticket_id`` would otherwise collide with a natural ``TICKET_ID``.
    Adaptive execution picks broadcast or sort-merge from the dimension's measured size, and
    splits skewed keys.
    """
    tmp = f"__key_{key_col}"
    keyed = dim.select(*on, F.col(dim_id).alias(tmp))
    out = df.join(keyed, list(on), how)
    if not keep_natural:
        out = out.drop(*on)
    return out.withColumnRenamed(tmp, key_col)
