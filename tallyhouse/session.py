"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the warehouse expects: UTC sessions, adaptive execution with partition
# coalescing and skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session setting naming the folder warehouse jobs write into.
WAREHOUSE_DIR_CONF = "spark.tallyhouse.warehouse.dir"


def build_session(app_name: str = "tallyhouse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_base(spark: SparkSession) -> str:
    """Shared folder for warehouse tables: the session's ``spark.tallyhouse.warehouse.dir``,
    else a folder under ``spark.checkpoint.dir``, else under the SQL warehouse folder."""
    explicit = _conf(spark, WAREHOUSE_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/tallyhouse-warehouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tallyhouse"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the warehouse base for one job run."""
    return f"{warehouse_base(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names in ``spark.checkpoint.dir``; only when
    none is set does this set one, under the warehouse base."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = _conf(spark, "spark.checkpoint.dir") or warehouse_base(spark) + "/checkpoints"
    sc.setCheckpointDir(folder)
    return folder
