"""Warehouse tables stored as folders of Parquet segments.

Parquet files cannot be changed in place and a path being read must not be
overwritten, so each table is a folder of numbered segments: a *snapshot* holds the
whole table as of its write, an *append* adds rows and a *merge* holds the rows that take
the place of earlier ones with the same key. A table's contents are the newest snapshot (or
the seed table it started from) plus every later append and merge. A segment counts only once its ``_SUCCESS`` marker exists, so a write that died midway is
invisible and the step can simply be run again. One writer per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import MERGE_KEYS, MERGE_KEEPS_FIRST, TABLES, conform

# In a merge, marks keys whose row is taken out of the table.
REMOVED = "_removed"


@dataclass(frozen=True)
class Segment:
    seq: int
    kind: str
    path: str


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose write was finished, found by one listing of markers."""
    fs, p = _hadoop_fs(spark, path)
    markers = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "*/_SUCCESS"))
    return [m.getPath().toString().rsplit("/", 1)[0] for m in markers or []]


class TableStore:
    """The warehouse tables under ``root``. ``seeds`` maps a table name to the
    Parquet path holding its contents before this store's first snapshot of it."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})

    def _segments(self, name: str) -> list[Segment]:
        out = []
        for folder in committed_folders(self.spark, f"{self.root}/{name}"):
            seq, _, kind = folder.rsplit("/", 1)[-1].partition("-")
            if seq.isdigit() and kind in ("snapshot", "append", "merge"):
                out.append(Segment(int(seq), kind, folder))
        return sorted(out, key=lambda s: s.seq)

    def paths(self, name: str, kind: str = "append") -> list[str]:
        """Where a table's rows are; with ``kind='merge'``, where the merges into them are."""
        segments = self._segments(name)
        snapshots = [s for s in segments if s.kind == "snapshot"]
        if snapshots:
            base, after = [snapshots[-1].path], snapshots[-1].seq
        else:
            seed = self.seeds.get(name)
            base, after = ([seed] if seed else []), -1
        return (base if kind == "append" else []) + [s.path for s in segments if s.kind == kind and s.seq > after]

    def schema(self, name: str) -> T.StructType:
        return TABLES[name]

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """The table's rows; with ``keys`` (a small frame of its key column), only theirs."""
        schema = self.schema(name)
        paths = self.paths(name)
        rows = conform(self.spark.read.schema(schema).parquet(*paths), schema) if paths else self.spark.createDataFrame([], schema)
        if keys is not None:
            rows = rows.join(F.broadcast(keys), keys.columns, "left_semi")
        merges = self.paths(name, "merge") if name in MERGE_KEYS else []
        return self._merged(name, rows, merges, keys) if merges else rows

    def _merged(self, name: str, rows: DataFrame, merges: list[str], keys: DataFrame | None) -> DataFrame:
        """``rows`` with the merges applied in the order they were written."""
        schema, key, first = self.schema(name), MERGE_KEYS[name], MERGE_KEEPS_FIRST.get(name, [])
        latest = [c for c in schema.names if c != key and c not in first]
        changes = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(REMOVED, T.BooleanType())])).parquet(*merges)
        changes = changes.withColumn("_at", F.regexp_extract("_metadata.file_path", r"/(\d+)-merge/[^/]*$", 1).cast("long"))
        if keys is not None:
            changes = changes.join(F.broadcast(keys), keys.columns, "left_semi")
        found = rows.withColumns({REMOVED: F.lit(False), "_at": F.lit(0).cast("long")}).unionByName(changes).groupBy(key).agg(
            F.max_by(F.struct(*latest, REMOVED), "_at").alias("_last"), *[F.min_by(c, "_at").alias(c) for c in first]
        )
        return conform(found.select(key, *first, "_last.*").where(~F.col(REMOVED)), schema)

    def _next_path(self, name: str, kind: str) -> str:
        segments = self._segments(name)
        seq = (segments[-1].seq + 1) if segments else 1
        return f"{self.root}/{name}/{seq:08d}-{kind}"

    def append(self, name: str, df: DataFrame) -> str:
        path = self._next_path(name, "append")
        conform(df, self.schema(name)).write.mode("errorifexists").parquet(path)
        return path

    def merge(self, name: str, df: DataFrame) -> str:
        """Write only what changes: ``df`` holds one row per changed key, with a boolean
        ``_removed`` for keys to take out. It costs no more than the changes; readers apply it."""
        path = self._next_path(name, "merge")
        schema = T.StructType([*self.schema(name).fields, T.StructField(REMOVED, T.BooleanType())])
        conform(df, schema).write.mode("errorifexists").parquet(path)
        return path

    def replace(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's new full contents (a full refresh)."""
        out = conform(df, self.schema(name))
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        path = self._next_path(name, "snapshot")
        out.write.mode("errorifexists").parquet(path)
        return path


def seeds_from_folder(folder: str) -> dict[str, str]:
    """Seed paths for a folder of source tables, one Parquet file per table."""
    from tallyhouse.schemas import SOURCE_TABLES

    return {target: f"{folder.rstrip('/')}/{source}.parquet" for source, target in SOURCE_TABLES.items() if target}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, location: str, format: str = "parquet", **options) -> DataFrame:
    """Read a table: Parquet by default; ``format='jdbc'`` with url/dbtable options
    reads a relational database table."""
    reader = spark.read.format(format).options(**options)
    return reader.load() if format == "jdbc" else reader.load(location)


def write_table(df: DataFrame, location: str, mode: str = "errorifexists", format: str = "parquet", **options) -> None:
    """Bulk-write a table. For JDBC, overwriting truncates the target table and keeps
    its definition (``truncate=true``) instead of dropping it."""
    writer = df.write.format(format).mode(mode)
    if format == "jdbc":
        opts = {"truncate": "true", **options} if mode == "overwrite" else options
        writer.options(**opts).save()
    else:
        writer.options(**options).save(location)
