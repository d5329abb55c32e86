"""What the corpus operators have in common."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyhouse.session import new_run_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BLANKS = " \t\n\v\f\r"

# A filter takes 8 bits or more for each hash it holds, within these bounds: 128 KB to 32 MB.
# It reaches the driver in packs of 64 KB.
FILTER_BITS = (1 << 20, 1 << 28)
PACK_WORDS = 1 << 13

# A key with more than this share of all rows is dealt to several tasks.
HOT_SHARE = 1000

# Some texts are long, so the batches that Python gets are bounded in rows and bytes.
ROWS_AT_ONCE = 1000
TEXT_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(ROWS_AT_ONCE),
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# A word: a run of anything but space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared warehouse folder and read back: later steps
    don't compute it again, lost executors take nothing with them, and Spark plans
    joins with its measured size."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, label: str, *folders: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a large table that only the ``with`` block reads: its folder
    is deleted at the end. What is still needed then must have been stored. Each value of
    the columns ``folders`` gets a folder of its own, so that it can be read alone."""
    spark, path = df.sparkSession, new_run_folder(df.sparkSession, label)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.partitionBy(*folders).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Runs the ``with`` block under other Spark settings."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def fold_ascii(text: Column) -> Column:
    """A-Z lower-cased; every other character stays as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def null_safe_key(column: Column) -> Column:
    """A string that is never NULL and differs for different values, NULL included."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def draw(*columns: Column) -> Column:
    """A repeatable random number from 0 to 2**63 - 1 for a row, from its content."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def fingerprint(*columns: Column) -> Column:
    """128 bits that stand for the columns' content."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


class HashFilter:
    """A set of 64-bit hashes as a bitmap of bounded size, shared with all tasks. Every hash
    it holds passes and few others do; with more hashes than it has room for, more pass."""

    def __init__(self, wanted: DataFrame, name: str) -> None:
        least, most = FILTER_BITS
        self.size = min(max(1 << (8 * wanted.count()).bit_length(), least), most)
        bit = F.pmod(F.col(name), F.lit(self.size))
        words = wanted.select(F.floor(bit / 64).alias("at"), (bit % 64).cast("int").alias("bit"))
        words = words.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))

        def pack(words: pd.DataFrame) -> pd.DataFrame:
            bits = np.zeros(PACK_WORDS, dtype=np.int64)
            bits[words["at"] % PACK_WORDS] = words["bits"]
            return pd.DataFrame({"at": [words["at"].iloc[0] // PACK_WORDS * PACK_WORDS], "bits": [bits.tobytes()]})

        bits = np.zeros(self.size // 64, dtype=np.uint64)
        for part in words.groupBy(F.floor(F.col("at") / PACK_WORDS)).applyInPandas(pack, "at long, bits binary").collect():
            bits[part.at : part.at + PACK_WORDS] = np.frombuffer(part.bits, dtype=np.uint64)
        self.bits = wanted.sparkSession.sparkContext.broadcast(bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes.view(np.uint64) & np.uint64(self.size - 1)
        return (self.bits.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def perhaps_in(wanted: DataFrame, name: str) -> Callable[[Column | str], Column]:
    """A test for column ``name`` of ``wanted`` that drops most rows that a join with
    ``wanted`` would move in vain."""
    found = HashFilter(wanted, name)

    @F.pandas_udf(BooleanType())
    def held(column: pd.Series) -> pd.Series:
        return pd.Series(found.passes(column.to_numpy(dtype=np.int64)))

    return held


def join_evenly(rows: DataFrame, groups: DataFrame, key: str, count: str, spread: Column) -> DataFrame:
    """``rows`` joined with ``groups``, a stored table with one row for each ``key`` and the
    number of rows that have it. Rows of a frequent key are dealt to several tasks by the hash
    ``spread``; there are fewer than ``HOT_SHARE`` such keys, so these alone are broadcast."""
    total = groups.agg(F.sum(count)).first()[0] or 0
    copies = F.least(F.ceil(F.col(count) * HOT_SHARE / F.lit(max(total, 1))), count).cast("int")
    hot = groups.where(F.col(count) > total // HOT_SHARE).select(key, copies.alias("_copies"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("_copy", F.pmod(spread, F.coalesce("_copies", F.lit(1))).cast("int"))
    copied = groups.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return dealt.drop("_copies").join(copied, [key, "_copy"]).drop("_copy")
