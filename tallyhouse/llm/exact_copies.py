"""Exact deduplication by progressive refinement.

Copies must agree in length, then in a hash of their first characters, then in a hash
of the whole text. Each step looks only at rows that share their value so far with
another row; whole texts are hashed only for those that pass the first two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import fold_ascii, stored

PREFIX_CHARS = 64


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """One row per row of ``docs``: (key, keep_id, group_size, kept, digest).

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty, and
    empty texts equal each other. Of equal texts the row with the largest key stays
    (NULL is the smallest); where rows share that key, exactly one of them. ``digest`` is the
    SHA-256 of the lower-cased text. Rows that the length or the prefix already shows to
    be unique have none, unless ``digests`` asks for all. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(
        F.col(key),
        body.alias("_text"),
        F.octet_length(body).alias("_length"),
        F.xxhash64(fold_ascii(F.substring(body, 1, PREFIX_CHARS))).alias("_prefix"),
    )
    lengths = texts.groupBy("_length").agg(F.count(F.lit(1)).alias("_all")).where("_all > 1")
    # Counting before the join leaves one row per prefix, however common a length is.
    prefixes = texts.groupBy("_length", "_prefix").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").join(lengths, "_length", "left_semi")
    prefixes = stored(prefixes.select("_length", "_prefix", F.lit(True).alias("_shared")), "copy-prefixes")
    shared = F.coalesce(F.col("_shared"), F.lit(False))
    rows = stored(
        texts.join(prefixes, ["_length", "_prefix"], "left").select(
            key,
            shared.alias("_shared"),
            F.when(shared | F.lit(digests), F.sha2(fold_ascii(F.col("_text")), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "copy-digests",
    )
    groups = (
        rows.where("_shared")
        .groupBy("digest")
        .agg(F.max(F.struct(key, "_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size"))
    )
    copies = rows.where("_shared").join(groups, "digest").select(
        key, F.col(f"_keep.{key}").alias("keep_id"), "group_size", (F.col("_row") == F.col("_keep._row")).alias("kept"), "digest"
    )
    single = rows.where("not _shared").select(
        key, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return copies.unionByName(single)
