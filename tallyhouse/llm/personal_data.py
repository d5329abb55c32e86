r"""Finding personal data: fixed patterns, and contexts learned from what they find.

E-mail addresses, IP addresses, card and phone numbers have patterns of their own. What
those find are seeds. The word before a seed is a lexical pattern ("phone", "card");
other number-like strings follow some of the same words. A graph of patterns and the
values they introduce is scored in rounds: a pattern that nearly always introduces known
values is accepted, and its other values count as known when the remaining patterns are
scored again. Values behind accepted patterns are then reported too. Only built-in
functions run on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored

# In the order in which kinds are listed. Possessive quantifiers and the looks behind keep
# matching linear on long runs; they don't change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string>>"
# Strings that may be an identifier: numbers of seven characters or more, and anything with an @.
CANDIDATE = r"[+(]?[0-9][0-9 ().-]{5,}[0-9]|(?<![^\s@])[^\s@]++@[^\s@]++"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _located(text: str, pattern: str, found: str) -> Column:
    """The matches in the column ``found`` with their places in characters and the text
    just before: what lies between matches, and the matches, add up to positions."""
    gaps = F.slice(F.split(F.col(text), pattern, -1), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.substring(gap, -40, 40).alias("before"), value.alias("value")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        match = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"), step["before"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["all"], match).alias("all"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("all"))
    return F.when(F.size(found) > 0, F.aggregate(steps, start, add, lambda done: done["all"])).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number of digits has a valid check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.when(digits.between(14, 19), _luhn(_digits(value))).otherwise(False),
        "phone": digits.between(10, 15),
    }[kind]


def _spans(kind: str) -> Column:
    valid = F.filter(f"_at_{kind}", lambda m: _valid(kind, m["value"]))
    return F.transform(
        valid, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _kind_of(value: Column) -> Column:
    """What a candidate that no fixed pattern accepts would be, by its shape."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(r"^[0-9]+(?:\.[0-9]+)+$"), "ip")
        .when(value.rlike(r"^[+(]") | (F.length(_digits(value)) < 12), "phone")
        .otherwise("card")
    )


def context_patterns(mentions: DataFrame, min_seeds: int = 10, min_confidence: float = 0.9) -> DataFrame:
    """The contexts (kind, word) of ``mentions`` (kind, word, value, known) that introduce
    personal data, with their ``confidence``.

    A context is accepted if it has at least ``min_seeds`` different known values and these,
    with the values that contexts accepted before it introduce too, make up
    ``min_confidence`` of its values (one value counted in addition, so rare contexts prove
    little). A value thus never speaks for the context that it was found by. Each accepted
    context may prove others; the search ends when none is left to accept.
    """
    edges = mentions.groupBy("kind", "word", "value").agg(F.max("known").alias("known"))
    edges = stored(edges.withColumn("proven", F.col("known")), "context-values")
    accepted = None
    while True:
        found = edges.groupBy("kind", "word").agg(
            (F.count_if("proven") / (F.count(F.lit(1)) + 1)).alias("confidence"), F.count_if("known").alias("_seeds")
        )
        found = found.where((F.col("_seeds") >= min_seeds) & (F.col("confidence") >= min_confidence)).drop("_seeds")
        found = stored(found, "accepted-contexts")
        accepted = found if accepted is None else accepted.unionByName(found)
        if found.isEmpty():
            return accepted
        # Accepted contexts are settled: only what they introduce matters for the others.
        new = edges.where("not proven").join(found, ["kind", "word"], "left_semi").select("kind", "value", F.lit(True).alias("_new")).distinct()
        others = edges.join(found, ["kind", "word"], "left_anti").join(new, ["kind", "value"], "left")
        others = others.withColumn("proven", F.col("proven") | F.coalesce("_new", F.lit(False))).drop("_new")
        edges = stored(others, "context-values")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: (key, base, added), both arrays of spans.

    ``base`` holds what the fixed patterns find, from left to right and without overlap
    within a kind: addresses of parts up to 255, card numbers of 14 to 19 digits with a
    valid check digit, phone numbers of 10 to 15 digits. A match that fails is dropped.
    ``added`` holds what learned contexts find besides; it never overlaps ``base``. Spans
    count characters, the end not included, and are sorted by start and kind. NULL counts
    as empty. Other columns are not read.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    every = PATTERNS | {"candidate": CANDIDATE}
    rows = rows.select("*", *[F.regexp_extract_all("_text", F.lit(p), F.lit(0)).alias(f"_found_{k}") for k, p in every.items()])
    rows = rows.select(key, *[_located("_text", p, f"_found_{k}").alias(f"_at_{k}") for k, p in every.items()])
    rows = rows.select(key, "_at_candidate", F.array_sort(F.concat(*[_spans(k) for k in KINDS])).alias("base"))

    def mention(m: Column) -> Column:
        meets = F.filter("base", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
        return F.struct(
            F.coalesce(F.get(meets, F.lit(0))["kind"], _kind_of(m["value"])).alias("kind"),
            F.lower(F.regexp_extract(m["before"], r"(\p{L}+)[^\p{L}\s]{0,3}\s*$", 1)).alias("word"),
            m["value"].alias("value"),
            (F.size(meets) > 0).alias("known"),
            m["start"].alias("start"),
            m["end"].alias("end"),
        )

    rows = rows.select(F.monotonically_increasing_id().alias("_row"), key, "base", F.transform("_at_candidate", mention).alias("_mentions"))
    rows = stored(rows, "personal-data")
    mentions = rows.select("_row", F.inline("_mentions")).where("word <> ''")
    contexts = context_patterns(mentions.select("kind", "word", "value", "known"))
    new = mentions.where("not known").join(contexts, ["kind", "word"], "left_semi")
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    span = F.struct("start", order.alias("kind_order"), "end", "kind")
    new = new.groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("added"))
    return rows.drop("_mentions").join(new, "_row", "left").select(key, "base", F.coalesce("added", F.array().cast(SPAN)).alias("added"))
