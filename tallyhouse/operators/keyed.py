"""Keyed merges, first-row-per-group selection and distributed row numbering.

Parquet files cannot be updated in place, so upserts, insert-if-absent loads and
de-duplication are expressed as aggregations by key. Aggregation (rather than a window
over each key) combines rows map-side before the shuffle, so a key that holds a large
share of the rows does not land whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Arrival order of a row: source rank, then event time, then name, then line number.
ARRIVAL = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("line", T.LongType()),
    ]
)


def arrival(rank: int, at: Column | None = None, name: Column | None = None, line: Column | None = None) -> Column:
    """Build an arrival-order struct. Rows compare by rank, then time, name and line."""

    def part(c, t):
        return (c if c is not None else F.lit(None)).cast(t)

    return F.struct(
        F.lit(rank).alias("rank"),
        part(at, T.TimestampType()).alias("at"),
        part(name, T.StringType()).alias("name"),
        part(line, T.LongType()).alias("line"),
    )


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    columns: Sequence[str],
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and overwrite existing ones, one row per key.

    ``batch`` carries an ``_arrival`` struct (see :func:`arrival`); stored rows arrive
    before every batch row. For each key, the columns come from its last arrival, NULLs
    included, except ``keep_first`` columns, which keep the value of its first arrival
    (the stored row when there is one). Exact copies of a row tie harmlessly.
    """
    latest = [c for c in columns if c != key and c not in keep_first]
    rows = stored.select(*columns, arrival(0).alias("_arrival")).unionByName(batch.select(*columns, "_arrival"))
    merged = rows.groupBy(key).agg(
        F.max_by(F.struct(*latest), F.col("_arrival")).alias("_last"),
        *[F.min_by(F.col(c), F.col("_arrival")).alias(c) for c in keep_first],
    )
    return merged.select(*[F.col(c) if c == key or c in keep_first else F.col("_last." + c).alias(c) for c in columns])


def first_by_order(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``.

    The aggregation form of ``DISTINCT ON (keys) ... ORDER BY keys, order``.
    """
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_first"))
    return picked.select(*keys, *[F.col("_first." + v).alias(v) for v in values])


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: str, values: Sequence[str], order: Column) -> DataFrame:
    """Rows to append so that every non-NULL key of ``candidates`` is in ``target``.

    One row per unseen key, taken from the candidate row with the smallest ``order``.
    Existing target rows never change. Candidates are reduced per key (map-side
    combined) before the anti-join, so the join sees one row per key.
    """
    firsts = first_by_order(candidates.where(F.col(key).isNotNull()), [key], values, order)
    return firsts.join(target.select(key), on=key, how="left_anti")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1, 2, 3 ... in a total order, without moving all rows to one task.

    The rows are range-partitioned and sorted by ``order``; each row's number is its
    position within its partition plus the row count of all earlier partitions. The
    per-partition counts (one row per partition, so bounded by the partition count)
    are the only thing combined in a single place. ``order`` must be a total order.

    Partition ids and positions are fixed by a reliable checkpoint before they are
    counted, since a plan re-run (or re-planned by adaptive execution) may split the
    rows into partitions differently.
    """
    from tallyhouse.session import ensure_checkpoint_dir

    ranked = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    ranked = ranked.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    ensure_checkpoint_dir(df.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ranked.join(F.broadcast(offsets), on="_part")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("int").alias(name),
    )


def assign_surrogate_keys(
    dim: DataFrame, new_members: DataFrame, natural_key: str, id_col: str, after: str | None = None
) -> DataFrame:
    """Ids for unseen natural keys: consecutive from the largest existing id + 1 (1 for
    an empty dimension), in ascending byte order of the key. Existing ids never change.
    With ``after``, members are ordered by that column first, and it is returned too.
    """
    columns = [after, natural_key] if after else [natural_key]
    start = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_start"))
    numbered = global_row_number(new_members.select(*columns), [F.col(c).asc() for c in columns], "_n")
    return numbered.crossJoin(F.broadcast(start)).select(
        (F.col("_start") + F.col("_n")).cast("long").alias(id_col), *columns
    )


def replace_by_key(df: DataFrame, keys: Sequence[str], newest: Column) -> DataFrame:
    """Keep the row with the largest ``newest`` per key, all columns unchanged: what a
    replacing table shows once repeated inserts are merged. NULL keys are one key."""
    others = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.max_by(F.struct(*others), newest).alias("_row"))
    return kept.select(*keys, *[F.col("_row." + c).alias(c) for c in others]).select(*df.columns)
