"""Finding benchmark questions in a corpus, also with other numbers and names.

Texts become templates: numbers, units after numbers and names turn into typed
placeholders. Windows of a template are hashed and joined with those of the benchmark.
A question asked again with new values has the same template; it counts if its values
changed consistently, one for one. Items too short or with too few words for that are
looked for word for word. Only built-in functions run on the texts.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored

WINDOW = 8
# What an item must at least have in common with a text: windows of it, or tokens if it is short.
LEAST_WINDOWS = 5
LEAST_TOKENS = 4
# The first character of a token says what it stands for; words have none of these.
NUMBER, NAME, UNIT, AFTER_MARKS = "\x01", "\x02", "\x03", "\x04"
NUMBERS = r"[0-9]+(?:[.,][0-9]+)*"
# Units of length, weight, volume, time, speed, money and share that follow a number.
UNITS = "mm|cm|km|m|mg|kg|g|t|ml|cl|l|ms|s|min|h|mph|kmh|ft|in|lb|oz|mi|usd|eur|gbp|percent|metres|meters|hours|minutes|seconds|days|years|dollars|euros|miles"
# Benchmark windows that fit in every executor's memory at once.
BLOCK_WINDOWS = 2_000_000


def tokens(text: Column) -> Column:
    """Words in lower case, numbers, units and names, the last three marked as such.

    A name is a capitalised word within a sentence; after a colon, a sentence may begin."""
    marked = F.regexp_replace(text, rf"({NUMBERS}) ?(?i:({UNITS}))\b", f"{NUMBER}$1 {UNIT}$2")
    # Patterns begin with what is rare in a text, so that most places fail at once. Of
    # capitalised words in a row, every other one is a name.
    marked = F.regexp_replace(marked, rf"(?=[0-9])(?<![{NUMBER}0-9.,]){NUMBERS}", f"{NUMBER}$0")
    marked = F.regexp_replace(marked, r" (?<=[\p{Ll},;] )(\p{Lu}\p{L}*)((?: \p{Lu}\p{L}*)?)", f" {NAME}$1$2")
    return F.regexp_extract_all(F.lower(marked), F.lit(rf"{NUMBER}{NUMBERS}|[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+"), F.lit(0))


def _placeholder(token: Column) -> Column:
    return F.when(token < F.lit(AFTER_MARKS), F.substring(token, 1, 1)).otherwise(token)


def _windows(rows: DataFrame, *keep: str) -> DataFrame:
    """(*keep, _tokens, _at, _hash): a row for every window of the template, with all tokens
    of its text. A text shorter than a window has none."""
    # Exploding places, not a column of hashes, keeps Spark from computing the tokens a
    # second time to drop texts without any.
    template = F.transform("_tokens", lambda token: F.xxhash64(_placeholder(token))).alias("_template")
    places = F.when(F.size("_template") >= WINDOW, F.sequence(F.lit(0), F.size("_template") - F.lit(WINDOW)))
    rows = rows.select(*keep, "_tokens", template).select("*", F.explode(places).alias("_at"))
    window = [F.get("_template", F.col("_at") + F.lit(i)) for i in range(WINDOW)]
    return rows.select(*keep, "_tokens", "_at", F.xxhash64(*window).alias("_hash"))


def _held(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` joined with ``wanted``, which has one row for each ``_hash``. It is
    broadcast in blocks of bounded size, each against all rows."""
    blocks = max(1, ceil(wanted.count() / BLOCK_WINDOWS))
    hits = None
    for block in range(blocks):
        found = rows.join(F.broadcast(wanted.where(F.pmod("_hash", F.lit(blocks)) == block)), "_hash")
        hits = found if hits is None else hits.unionByName(found)
    return hits


def _is_plain(token: Column) -> Column:
    return token >= F.lit(AFTER_MARKS)


def _usable_windows(words: Column) -> Column:
    """How many windows have enough plain words to be searched for."""
    starts = F.sequence(F.lit(1), F.size(words) - F.lit(WINDOW - 1))
    usable = F.filter(starts, lambda i: F.size(F.filter(F.slice(words, i, WINDOW), _is_plain)) >= WINDOW // 2)
    return F.when(F.size(words) >= WINDOW, F.size(usable)).otherwise(0)


def _word_for_word(body: DataFrame, items: DataFrame) -> DataFrame:
    """(text_hash, _ask) for each of ``items`` whose whole token sequence, values
    included, appears in a text."""
    # What precedes a word decides whether it counts as a name or unit, so marks don't count.
    # No token has a space, so they can be rid of them all at once.
    values = F.split(F.translate(F.array_join("_tokens", " "), NUMBER + NAME + UNIT, ""), " ").alias("_values")
    items = items.select("_ask", values).select(
        "_ask",
        F.size("_values").alias("_length"),
        F.xxhash64(F.slice("_values", 1, LEAST_TOKENS)).alias("_hash"),
        F.xxhash64("_values").alias("_whole"),
    )
    items = stored(items, "short-items")
    if items.isEmpty():
        return items.select(F.col("_whole").alias("text_hash"), "_ask")
    # Only where an item's first tokens stand are sequences of its length hashed.
    lengths = items.groupBy("_hash").agg(F.collect_set("_length").alias("_lengths"))
    starts = F.sequence(F.lit(1), F.size("_values") - F.lit(LEAST_TOKENS - 1))
    firsts = F.transform(starts, lambda i: F.xxhash64(F.slice("_values", i, LEAST_TOKENS)))
    ours = body.select("text_hash", values).where(F.size("_values") >= LEAST_TOKENS)
    ours = _held(ours.select("text_hash", "_values", F.posexplode(firsts).alias("_at", "_hash")), lengths)
    ours = ours.select("text_hash", "_values", "_at", F.explode("_lengths").alias("_length"))
    ours = ours.select("text_hash", F.xxhash64(F.slice("_values", F.col("_at") + 1, F.col("_length"))).alias("_hash"))
    found = stored(_held(ours, items.select(F.col("_whole").alias("_hash")).distinct()).distinct(), "short-item-texts")
    return found.join(items.select("_ask", F.col("_whole").alias("_hash")), "_hash").select("text_hash", "_ask")


def _weighed(items: DataFrame, min_share: float) -> DataFrame:
    """Windows of items with their ``_weight``, one by the number of items that have the
    window, and whether the window is an ``_anchor``. From the rarest window on, as many are
    anchors as it takes for the others to weigh less than ``min_share`` of the item: a text
    with enough of an item has an anchor."""
    weights = items.groupBy("_hash").agg((1 / F.count_distinct("_ask")).alias("_weight"))
    items = items.join(weights, "_hash")
    rarest_last = Window.partitionBy("_ask").orderBy("_weight", "_item_at").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_weight").over(Window.partitionBy("_ask"))
    # The margin is for sums of fractions in another order.
    return items.withColumn("_anchor", F.sum("_weight").over(rarest_last) >= total * min_share * (1 - 1e-9))


def _one_to_one(pairs: Column) -> Column:
    """Whether equal values stand for equal values, both ways."""
    return (F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["theirs"])))) & (
        F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["ours"])))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.3, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items found in documents: (key, text_hash, item, n_windows, share, changed).

    A document holds an item if windows of eight tokens that make up at least ``min_share``
    of the item appear in it, their placeholders filled consistently. A window weighs the
    less the more items share it, so a common opening counts little. There must be five such
    windows, or all of an item that has fewer: a turn of phrase is no leak. ``changed``
    counts the values that differ. Windows with fewer than four plain words are not searched
    for.

    An item with fewer than five other windows, such as a short question or a sum, is also
    found where all its tokens appear in a row with the same values, as one window with
    share 1. Items of fewer than four tokens ("Yes") are in too many texts by chance and are
    not searched for. Every occurrence in a long text counts; rows alike in key and text, or
    in item and item text, give one result. Other columns are not read.
    """
    asked = benchmark.select(F.col(item).alias("_item"), tokens(F.col(item_text)).alias("_tokens"))
    asked = stored(asked.withColumn("_ask", F.xxhash64("_tokens")), "benchmark-tokens")
    questions = asked.select("_ask", "_tokens").dropDuplicates(["_ask"])
    items = _windows(questions, "_ask").select("_ask", F.col("_at").alias("_item_at"), "_hash", F.expr(f"slice(_tokens, _at + 1, {WINDOW})").alias("_theirs"))
    items = items.where(F.size(F.filter("_theirs", _is_plain)) >= WINDOW // 2)
    items = stored(_weighed(items, min_share), "benchmark-windows")
    sizes = items.groupBy("_ask").agg(F.count(F.lit(1)).alias("_windows"), F.sum("_weight").alias("_total"))

    body = docs.select(F.xxhash64(F.col(text)).alias("text_hash"), tokens(F.col(text)).alias("_tokens"))
    hashes = items.select("_hash").distinct()
    short = questions.where((F.size("_tokens") >= LEAST_TOKENS) & (_usable_windows(F.col("_tokens")) < LEAST_WINDOWS))
    if hashes.count() > BLOCK_WINDOWS or not short.isEmpty():
        body = stored(body, "document-tokens")  # read again for each block and for short items
    hits = _held(_windows(body, "text_hash"), hashes)
    hits = stored(hits.select("text_hash", "_at", "_hash", F.expr(f"slice(_tokens, _at + 1, {WINDOW})").alias("_ours")).distinct(), "leak-windows")

    # An anchor says where in a text an item would lie; its other windows must be there too.
    places = hits.select("text_hash", "_at", "_hash").join(items.where("_anchor").select("_ask", "_item_at", "_hash"), "_hash")
    places = places.select("text_hash", "_ask", (F.col("_at") - F.col("_item_at")).alias("_shift")).distinct()
    expected = places.join(items.drop("_anchor"), "_ask").withColumn("_at", F.col("_shift") + F.col("_item_at"))
    slots = F.filter(F.arrays_zip(F.col("_theirs").alias("theirs"), F.col("_ours").alias("ours")), lambda p: p["theirs"] < F.lit(AFTER_MARKS))
    aligned = expected.join(hits, ["text_hash", "_at", "_hash"]).groupBy("text_hash", "_ask", "_shift")
    found = aligned.agg(F.collect_set(F.struct("_item_at", "_weight")).alias("_found"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("_pairs"))
    changed = F.size(F.filter("_pairs", lambda p: p["theirs"] != p["ours"]))
    found = found.where(_one_to_one(F.col("_pairs"))).groupBy("text_hash", "_ask")
    found = found.agg(F.array_distinct(F.flatten(F.collect_set("_found"))).alias("_found"), F.min(changed).alias("changed")).join(sizes, "_ask")
    weight = F.aggregate("_found", F.lit(0.0), lambda total, window: total + window["_weight"])
    found = found.select("text_hash", "_ask", F.size("_found").alias("n_windows"), F.round(weight / F.col("_total"), 9).alias("share"), "changed", "_windows")
    found = found.where((F.col("share") >= min_share) & (F.col("n_windows") >= F.least("_windows", F.lit(LEAST_WINDOWS)))).drop("_windows")

    whole = _word_for_word(body, short).select("*", F.lit(1).alias("n_windows"), F.lit(1.0).alias("share"), F.lit(0).alias("changed"))
    both = found.unionByName(whole).groupBy("text_hash", "_ask")
    both = both.agg(F.max("n_windows").alias("n_windows"), F.max("share").alias("share"), F.min("changed").alias("changed"))
    both = stored(both.join(asked.select("_item", "_ask").distinct(), "_ask"), "leaks")
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("text_hash")).join(both, "text_hash").distinct()
    return rows.select(F.col("_key").alias(key), "text_hash", F.col("_item").alias(item), "n_windows", "share", "changed")


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no benchmark item, unchanged."""
    leaks = find_leaks(docs, benchmark, key=key, text=text, **options)
    leaks = stored(leaks.select(F.col("text_hash").alias("_leak")).distinct(), "leaking-texts")
    return docs.join(leaks, F.xxhash64(docs[text]) == leaks["_leak"], "left_anti")
