"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a budget of words. Rows carry a repeatable random number (``draw``);
a source's rows are taken up to a threshold of that number. The threshold comes from
nested histograms: sum the sizes by source and leading bits of the draw, find the one
bucket where the running sum crosses the budget, and look only into that bucket with
the next bits. Rows are then filtered against the threshold, without sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import draw, null_safe_key, stored

DRAW_BITS = 63
# Bits of the draw that each nested histogram reads; together all of them.
LEVELS = (12, 20, 31)


def budgets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: all sizes together, shared
    by weight. A target stops at ``max_repeats`` times its source's size, and what is
    over goes to the others by weight, until none is above."""
    most = F.col("source_size") * F.lit(float(max_repeats))
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    rate, full = (total / free if free else 0.0), -1
    while True:
        stops = most <= F.col("weight") * F.lit(rate)
        n, taken, free = sources.agg(F.count_if(stops), F.sum(F.when(stops, most)), F.sum(F.when(~stops, F.col("weight")))).first()
        if n == full or not free:
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(rate)) if free else most)
        rate, full = (total - (taken or 0.0)) / free, n


def thresholds(rows: DataFrame, extra: DataFrame) -> DataFrame:
    """For each ``_source`` of ``extra`` (_source, _left): ``_cut``, so that the rows with
    a smaller ``_draw`` have sizes that sum to ``_left``, within half a row."""
    found, bits = extra, DRAW_BITS
    for level, width in enumerate(LEVELS):
        bits -= width
        rows = rows.withColumn("_bucket", F.shiftright("_draw", bits))
        sums = rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_size"))
        running = F.sum("_size").over(Window.partitionBy("_source").orderBy("_bucket"))
        crossed = (
            sums.withColumn("_upto", running)
            .join(found, "_source")
            .where((F.col("_upto") > F.col("_left")) & (F.col("_upto") - F.col("_size") <= F.col("_left")))
            .select("_source", "_bucket", "_size", (F.col("_left") - F.col("_upto") + F.col("_size")).alias("_left"))
        )
        crossed = stored(crossed, f"mix-thresholds-{level}")
        rows = rows.join(crossed.select("_source", "_bucket"), ["_source", "_bucket"], "left_semi")
        found = crossed.select("_source", "_left")
    # The last buckets hold one draw each: take that row if this comes nearer.
    return crossed.select("_source", (F.col("_bucket") + (F.col("_left") * 2 > F.col("_size")).cast("long")).alias("_cut"))


def _plan(docs: DataFrame, weights: DataFrame, size: Column, max_repeats: int, key: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """(the rows' sizes and draws, per source: _whole times every row, and once more below _cut)."""
    rows = stored(
        docs.select(
            F.col(key),
            F.col(source).alias("source"),
            null_safe_key(F.col(source)).alias("_source"),
            size.cast("long").alias("size"),
            draw(F.col(key), F.col(source), F.col(text)).alias("_draw"),
        ),
        "mix-rows",
    )
    weights = weights.select(null_safe_key(F.col("source")).alias("_source"), F.col("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    planned = budgets(stored(sizes.join(weights, "_source"), "mix-sources"), max_repeats)
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeats))).otherwise(0)
    planned = planned.withColumn("_whole", whole.cast("long"))
    extra = planned.select("_source", (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_left"))
    planned = planned.join(thresholds(rows.select("_source", "_draw", "size"), extra), "_source", "left")
    return rows, stored(planned, "mix-plan")


def _times() -> Column:
    return F.col("_whole") + F.coalesce(F.col("_draw") < F.col("_cut"), F.lit(False)).cast("long")


def mix_to_weights(docs: DataFrame, weights: DataFrame, size: Column, max_repeats: int = 3, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How much of each row a mix takes: (key, source, size, source_size, target, taken).

    ``weights`` has one row (source, weight) per source, NULL being a source too; the
    sources share the whole size by weight as ``budgets`` says. A row is taken whole, 0
    to ``max_repeats`` times; ``taken`` is its size times that. A source's sum comes
    within half a row of its target. The same input gives the same mix in any order or
    partitioning; rows alike in key, source and text are taken alike. Rows of size 0
    and empty tables take nothing. Other columns are not read.
    """
    rows, planned = _plan(docs, weights, size, max_repeats, key, text, source)
    return rows.join(planned, "_source").select(key, "source", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def mixed(docs: DataFrame, weights: DataFrame, size: Column, max_repeats: int = 3, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_to_weights`` takes it, with
    its columns unchanged. Only the plan, a row per source, is joined to the texts."""
    planned = _plan(docs, weights, size, max_repeats, key, text, source)[1].select("_source", "_whole", "_cut")
    rows = docs.withColumn("_source", null_safe_key(F.col(source))).withColumn("_draw", draw(F.col(key), F.col(source), F.col(text)))
    times = F.explode(F.array_repeat(F.lit(0), _times().cast("int"))).alias("_copy")
    return rows.join(planned, "_source").select(*docs.columns, times).drop("_copy")
