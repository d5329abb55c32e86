"""Sharding by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked. A row's fractional
rank, (rank + 1/2) / rows of its source, spreads every source evenly over 0 to 1; in
that order the corpus is cut into shards of equal row counts, so each shard holds the
mixture of the whole.

No task ranks a whole source: ranks are counts of the buckets before plus the place
within a bucket, so a source with a third of all rows is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import draw, null_safe_key, stored

BUCKETS = 1 << 12


def _before(counts: DataFrame, by: list[str]) -> DataFrame:
    """Rows in the buckets before each one, from one row per bucket."""
    upto = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_n").over(upto), F.lit(0)))


def interleave(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """A shard and a slot for every row: (key, source, size, text_crc32, shard, slot).

    Shards 0 to ``shards`` - 1 differ by one row at most, and hold each source in
    proportion, within one row. Slots run from 0 without gaps. ``size`` is the text's
    UTF-8 length plus 8 (8 for NULL), ``text_crc32`` its checksum. A NULL source is a
    source of its own. Fewer rows than shards leave shards empty; an empty table gives
    no rows. Copies are spread like any rows. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(key),
            F.col(source).alias("source"),
            null_safe_key(F.col(source)).alias("_source"),
            (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            draw(F.lit(seed), F.col(key), F.col(source), F.col(text)).alias("_draw"),
        ),
        "shard-rows",
    )
    rows = rows.withColumn("_bucket", F.shiftright("_draw", 63 - 12))
    counts = rows.groupBy("_source", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_source = F.sum("_n").over(Window.partitionBy("_source"))
    counts = _before(counts, ["_source"]).select("_source", "_bucket", "_before", per_source.alias("_rows"))
    order = [F.col("_draw"), F.col(key), F.col("text_crc32")]
    place = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy(*order))
    rank = F.col("_before") + F.col("_place") - F.lit(0.5)
    ranked = stored(
        rows.withColumn("_place", place)
        .join(counts, ["_source", "_bucket"])
        .withColumn("_share", rank / F.col("_rows"))
        .withColumn("_bucket", F.floor(F.col("_share") * BUCKETS))
        .drop("_place", "_before", "_rows"),
        "shard-ranks",
    )
    counts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket, BUCKETS at most, so a single task can add them up.
    total = F.sum("_n").over(Window.partitionBy())
    counts = _before(counts, []).select("_bucket", "_before", total.alias("_rows"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_share", "_source", *order))
    placed = ranked.withColumn("_place", place).join(counts, "_bucket").withColumn("_at", F.col("_before") + F.col("_place") - 1)
    return placed.withColumn("shard", F.expr(f"int(_at * {shards} div _rows)")).select(
        key, "source", "size", "text_crc32", "_draw", "shard", F.expr(f"_at - (shard * _rows + {shards} - 1) div {shards}").alias("slot")
    )


def with_shards(docs: DataFrame, shards: int, seed: int = 0, text: str = "text", source: str = "source") -> DataFrame:
    """All columns of ``docs`` and ``shard``, assigned as in ``interleave``.

    Rows are numbered first, so that equal rows are told apart. Within a source, shards
    are ranges of the shuffle's hash; only these cuts are joined to the rows, so texts
    are not shuffled. A column named ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    placed = interleave(rows, shards, seed, "_row", text, source)
    first = placed.groupBy(null_safe_key(F.col("source")).alias("_source"), "shard").agg(F.min("_draw").alias("_from"))
    cuts = stored(first.groupBy("_source").agg(F.sort_array(F.collect_list(F.struct("_from", "shard"))).alias("_cuts")), "shard-cuts")
    mine = draw(F.lit(seed), F.col("_row"), F.col(source), F.col(text))
    rows = rows.withColumn("_source", null_safe_key(F.col(source))).withColumn("_draw", mine).join(cuts, "_source")
    return rows.select(*docs.columns, F.expr("element_at(filter(_cuts, c -> c._from <= _draw), -1).shard").alias("shard"))
