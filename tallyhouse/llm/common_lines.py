"""Removing lines that many documents share: menus, licences, cookie notices.

Lines are normalised, hashed and counted by document. Only hashes and line numbers move
between tasks; a text moves only if it loses lines, to meet their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import BLANKS, fingerprint, fold_ascii, join_evenly, perhaps_in, stored


def drop_common_lines(
    docs: DataFrame, least_documents: int = 5, least_length: int = 40, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (key, n_lines, n_dropped, kept), where ``kept`` is the
    text without its common lines.

    Texts are split at line feeds. Lines are equal when they are so without blanks at
    either end and with A-Z lower-cased. Lines of at least ``least_length`` characters in at
    least ``least_documents`` documents go, all their repeats included, except in the document
    with the largest key among those that hold them. NULL and empty texts have one empty
    line. Rows with equal key and text count as one document; a NULL key is the smallest. A
    text that loses all its lines becomes empty. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"), fingerprint(F.col(key), F.col(text)).alias("_row"))
    lines, line = F.split("_text", "\n", -1), F.btrim(F.col("_line"), F.lit(BLANKS))

    long = rows.select("_key", "_row", F.posexplode(lines).alias("_at", "_line")).where(F.length(line) >= least_length)
    long = long.select("_key", "_row", "_at", fingerprint(fold_ascii(line)).alias("_hash"))
    counts = long.groupBy("_hash").agg(
        F.count_distinct("_row").alias("_documents"), F.count(F.lit(1)).alias("_uses"), F.max("_key").alias("_keeper")
    )
    common = stored(counts.where(F.col("_documents") >= least_documents), "common-lines")

    perhaps = long.where(perhaps_in(common.select("_hash.a"), "a")(F.col("_hash.a")))
    found = join_evenly(perhaps, common, "_hash", "_uses", F.col("_row.a")).where(~F.col("_key").eqNullSafe(F.col("_keeper")))
    dropped = stored(found.groupBy("_row").agg(F.collect_set("_at").alias("_dropped")), "dropped-lines")

    n_lines = F.size(lines).cast("long").alias("n_lines")
    touched = perhaps_in(dropped.select("_row.a"), "a")(F.col("_row.a"))
    whole = rows.where(~touched).select("_key", n_lines, F.lit(0).cast("long").alias("n_dropped"), F.col("_text").alias("kept"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
    cut = rows.where(touched).join(dropped, "_row", "left").withColumns({"_lines": lines, "_left": left}).select(
        "_key",
        n_lines,
        (F.size("_lines") - F.size("_left")).cast("long").alias("n_dropped"),
        F.array_join(F.transform("_left", lambda i: F.get("_lines", i)), "\n").alias("kept"),
    )
    return whole.unionByName(cut).withColumnRenamed("_key", key)
