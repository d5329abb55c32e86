"""The corpus operators applied to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.archives import http_header, read_arc, read_warc, with_revisits, write_warc
from tallyhouse.llm.common_lines import drop_common_lines
from tallyhouse.llm.exact_copies import mark_copies
from tallyhouse.llm.language import fit_languages, identify_language
from tallyhouse.llm.leaks import find_leaks
from tallyhouse.llm.mixing import mix_to_weights
from tallyhouse.llm.personal_data import KINDS, find_personal_data, span_list
from tallyhouse.llm.phrases import collocations
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.shared import WORD, join_evenly, null_safe_key, stored, table
from tallyhouse.llm.sharding import interleave
from tallyhouse.llm.similar_texts import similar_texts
from tallyhouse.llm.urls import ALLOW, BLOCK, Rule, judge_urls
from tallyhouse.llm.vector_codes import compress_vectors
from tallyhouse.operators.keyed import global_row_number
from tallyhouse.session import new_run_folder

SHARDS = 24

URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def screen_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by ``URL_RULES``; unlisted URLs are allowed."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources in code-point order, NULL last."""
    sources = stored(docs.select("source").distinct(), "sources")
    numbered = global_row_number(sources, [F.col("source").asc_nulls_last()], "_n")
    return numbered.select("source", ((F.col("_n") - 1) % 3 + 1).alias("weight"))


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of all sources by ``source_weights``."""
    docs = table(spark, folder, "documents")
    return mix_to_weights(docs, source_weights(docs), word_count())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shard sizes differ by one row at most."""
    placed = interleave(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts stays, for every document, with the text's digest."""
    marked = mark_copies(table(spark, folder, "documents"), digests=True)
    return marked.withColumnRenamed("digest", "text_sha256")


def held_out(key: str = "doc_id"):
    """A third of the documents, chosen by id, from which no language is learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def learn_languages(docs: DataFrame):
    return fit_languages(docs.where(~held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    docs = table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    found = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("text_hash")


def convert_archives(spark: SparkSession, archives: DataFrame, page_header: str) -> DataFrame:
    """ARC archives written as WARC and read back: one row per page, which the HTTP header
    ``page_header`` names. Of pages with equal payloads the largest page keeps it."""
    records = read_arc(archives)
    page = http_header(page_header).cast("long")
    path = new_run_folder(spark, "warc")
    write_warc(with_revisits(records, page), path)
    full_length = http_header("Content-Length").cast("long")
    pages = stored(
        read_warc(spark, path)
        .where(F.col("type").isin("response", "revisit"))
        .select(
            page.alias("page_id"),
            F.when(F.col("type") == "revisit", full_length).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
            "payload_digest",
            F.col("type").alias("record_type"),
            "record_id",
            "refers_to",
        ),
        "warc-pages",
    )
    keepers = pages.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("_page"))
    return pages.join(keepers, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("_page").alias("refers_to")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_texts(table(spark, folder, "documents"), words=3, percent=90)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind the fixed patterns find, a
    digest of their spans, and all spans with those that contexts add."""
    found = find_personal_data(table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    spans = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(spans).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once: sizes
    and a digest."""
    return remove_repeats(table(spark, folder, "documents")).drop("removed")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that many documents share: line
    counts and a digest."""
    kept = drop_common_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return collocations(table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest
    of the codebooks."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    coded = coded.withColumn("_label", null_safe_key(F.col("label")))
    labels = stored(coded.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_n")), "label-errors")
    return join_evenly(coded, labels, "_label", "_n", F.xxhash64("vec_id")).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
