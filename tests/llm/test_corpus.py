"""Corpus operators against plain Python, on rows built here. All texts, addresses and
numbers are made up for the tests."""

import gzip
import hashlib
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tallyhouse.llm import archives, exact_copies, language, leaks, mixing, personal_data, repeats, sharding, similar_texts, urls
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jobs import source_weights, word_count
from tallyhouse.llm.leaks import without_leaks

SCHEMA = "doc_id long, text string, lang string, source string, _shared string"
VOCABULARY = ["ba", "ko", "mi", "tur", "sel", "Dan", "fo", "gri", "hul", "jep", "lum", "nox", "pra", "quil"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary, odd, repeated and near-equal rows; ``_shared`` clashes with inner names."""
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(3, 160)) for _ in range(60)]
    long = texts[0] + " " + prose(rng, 300)
    texts += [None, "", " \n", "x", "One two", long, long.upper(), long + " end", long.replace("ba", "bo", 1), "ab" * 400, prose(rng, 20_000)]
    texts += [texts[3]] * 5
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "z") for i, t in enumerate(texts)]
    return out + [out[5], (None, texts[5], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_longest_rule_decides(spark):
    rules = [urls.Rule("allow", "org"), urls.Rule("block", "b.org", "/es/"), urls.Rule("block", "b.org", "/en/1"), urls.Rule("allow", "b.org", "/en/1")]
    cases = {
        "http://a.b.ORG/es/x?y": ("a.b.org", "/es/x", "b.org/es/", "block"),
        "http://b.org/en/12": ("b.org", "/en/12", "b.org/en/1", "block"),
        "http://b.org/es": ("b.org", "/es", "org/", "allow"),
        "http://xb.org/es/": ("xb.org", "/es/", "org/", "allow"),
        "http://b.org": ("b.org", "", None, "allow"),
        "b.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_mix_comes_near_targets_and_reruns_agree(docs, nothing):
    got = mixing.mix_to_weights(docs, source_weights(docs), word_count()).collect()
    again = mixing.mix_to_weights(docs.repartition(3), source_weights(docs), word_count()).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    by_source = {}
    for r in got:
        by_source.setdefault(r.source, []).append(r)
        assert r.taken <= 3 * r["size"]
    total = sum(r["size"] for r in got)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert mixing.mixed(docs, source_weights(docs), word_count()).agg(F.sum(word_count())).first()[0] == sum(r.taken for r in got)
    assert mixing.mix_to_weights(nothing, source_weights(nothing), word_count()).count() == 0


def test_shards_are_even_and_hold_the_mixture(docs, rows, nothing):
    got = sharding.interleave(docs, 4).collect()
    assert len(got) == len(rows)
    for source in {r.source for r in got}:
        counts = [sum(r.shard == k and r.source == source for r in got) for k in range(4)]
        assert max(counts) - min(counts) <= 2
    sizes = [sorted(r.slot for r in got if r.shard == k) for k in range(4)]
    assert all(own == list(range(len(own))) for own in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    counts = [r["count"] for r in sharding.with_shards(docs, 4).groupBy("shard").count().collect()]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert sharding.interleave(nothing, 4).count() == 0


def test_one_of_equal_texts_stays(docs, rows, nothing):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(fold(text), []).append(-1 if i is None else i)
    got = exact_copies.mark_copies(docs, digests=True).collect()
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): own for t, own in groups.items()}
    assert len(got) == len(rows)
    for r in got:
        own = by_digest[r.digest]
        assert (r.keep_id, r.group_size) == (max(own), len(own))
    assert sum(r.kept for r in got) == len(groups)
    assert exact_copies.mark_copies(nothing).count() == 0


def test_languages_are_told_apart(spark, nothing):
    rng = random.Random(3)
    words = {"aa": ["tik", "rel", "sio", "ban"], "bb": ["dow", "hum", "gry", "vex"]}
    make = [(i, " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) for _ in range(30)), lang) for i in range(60) for lang in words]
    labelled = spark.createDataFrame(make, "doc_id long, text string, lang string")
    filters = language.fit_languages(labelled.where("doc_id < 40"))
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, ""), (4, "a"), (5, "tik" * 500_000)], "doc_id long, text string")
    held = language.identify_language(labelled.where("doc_id >= 40"), filters)
    assert held.where("lang = lang_pred and score between 0 and 1").count() == 40
    assert [r.lang_pred for r in language.identify_language(odd, filters).orderBy("doc_id").collect()] == ["und", "und", "und", "aa", "aa"]
    assert language.identify_language(odd, language.fit_languages(nothing)).where("lang_pred <> 'und'").count() == 0


def test_many_texts_are_judged_in_little_memory():
    filters = language.LanguageFilters.build({"aa": language.grams(["ba ko mi"])[0]})
    texts = ["ba ko mi"] + ["ba ko mi " * 1000] * 200
    tracemalloc.start()
    names, scores = filters.predict(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert names == ["aa"] * 201 and scores[0] == 1
    assert peak < 30e6


def test_benchmark_items_are_found_with_other_values(spark, docs, nothing):
    item = "If Anna buys 3 red apples and 5 green pears for Anna at the old market, how many fruits did they carry home that day?"
    changed = item.replace("Anna", "Boris").replace("3", "12").replace("5", "7")
    mixed_up = changed.replace("for Boris", "for Carl")
    texts = [item, "Well then. " + changed + " Yes.", mixed_up, "Anna buys 3 red apples.", None, ""]
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    assert {r.doc_id for r in leaks.find_leaks(own, benchmark, min_share=0.6).collect()} == {0, 1}
    assert without_leaks(docs, benchmark).count() == docs.count()
    assert without_leaks(docs, nothing.selectExpr("doc_id as item_id", "text")).count() == docs.count()


def test_texts_become_tokens_once(spark, docs, capsys):
    body = docs.select("doc_id", leaks.tokens(F.col("text")).alias("_tokens"))
    leaks._windows(body, "doc_id").explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1


def test_every_other_capitalised_word_in_a_row_is_a_name(spark):
    texts = [("we met Ann Bea Cid Dee, Eve at 1.50 m or .5 kg",), ("Ann: Bea met FOO Bar; Cid",), (None,)]
    found = spark.createDataFrame(texts, "text string").select(leaks.tokens(F.col("text")).alias("t")).collect()
    assert [r.t and " ".join(r.t).translate({1: "#", 2: "@", 3: "%"}) for r in found] == [
        "we met @ann bea @cid dee @eve at #1.50 %m or #5 %kg",
        "ann bea met @foo bar @cid",
        None,
    ]


def test_shared_phrases_are_no_leaks(spark):
    asks = "Which of the following best describes the role of "
    items = [(1, asks + "mitochondria?"), (2, asks + "ribosomes in the living cells of plants?"), (3, "Yes"), (4, "the role")]
    own = spark.createDataFrame([(1, asks + "management in large firms?"), (2, "Yes, the role is small."), (3, "So: " + items[0][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(own, benchmark).collect()] == [(3, 1)]
    assert {r.doc_id for r in without_leaks(own, benchmark).collect()} == {1, 2}


def test_a_common_opening_does_not_pair_all_texts_with_all_items(spark):
    rng = random.Random(3)
    opening = "read the passage below with care and then choose the one answer that fits it best "
    items = [(i, opening + prose(rng, 20)) for i in range(40)]
    texts = [(i, opening + prose(rng, 20)) for i in range(40)] + [(100 + i, text) for i, text in items[::10]]
    own = spark.createDataFrame(texts, "doc_id long, text string")
    weighed = leaks._weighed(leaks._windows(spark.createDataFrame(items, "_ask long, text string").select("_ask", leaks.tokens(F.col("text")).alias("_tokens")), "_ask").withColumnRenamed("_at", "_item_at"), 0.3)
    # No window of the opening leads from a text to an item.
    assert weighed.where("_anchor").agg(F.max(1 / F.col("_weight"))).first()[0] == 1
    found = leaks.find_leaks(own, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(100 + i, i, 1.0) for i in range(0, 40, 10)]


def test_short_benchmark_items_are_found_word_for_word(spark):
    question, total = "What is the capital of France?", "Compute 12 + 7 - 3 * 4 + 9 / 3 - 5"
    one_window = "Which river flows through the old town today?"
    items = [(1, question), (2, total), (3, one_window), (4, "?!"), (5, None)]
    texts = ["So, " + question + " Paris.", total, "He said: " + total + ".", question.replace("France", "Spain"), total.replace("12", "13")]
    texts += ["What is the capital of", "Quiz: " + one_window, one_window, "?!", None]
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = leaks.find_leaks(own, benchmark).select("doc_id", "item_id", "n_windows", "share", "changed").collect()
    assert sorted(map(tuple, got)) == [(d, i, 1, 1.0, 0) for d, i in ((0, 1), (1, 2), (2, 2), (6, 3), (7, 3))]
    assert {r.doc_id for r in without_leaks(own, benchmark).collect()} == {3, 4, 5, 8, 9}


def test_similar_texts_equal_brute_force(docs, rows, nothing):
    def shingles(text, n):
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    for n, percent in ((3, 90), (5, 80)):
        sets = [(i, shingles(t, n)) for i, t, *_ in rows]
        root = list(range(len(sets)))
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets[:a]):
                if root[a] != root[b] and x and 100 * len(x & y) >= percent * len(x | y):
                    root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        least = {r: min((i for (i, _), q in zip(sets, root) if q == r and i is not None), default=None) for r in root}
        want = sorted(str((i, len(x), least[r])) for (i, x), r in zip(sets, root))
        got = similar_texts.similar_texts(docs, n, percent).collect()
        assert sorted(str(tuple(r)) for r in got) == want
    assert similar_texts.similar_texts(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeats_equal_brute_force(docs, rows, nothing):
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    times = {}
    for _, d in data:
        for p in range(len(d) - 199):
            times[d[p : p + 200]] = times.get(d[p : p + 200], 0) + 1
    want = []
    for i, d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - 199):
            if times[d[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        want.append(str((i, len(d), sum(gone), len(spans), hashlib.sha256(kept).hexdigest(), spans)))
    got = repeats.remove_repeats(docs).collect()
    assert sorted(str((*r[:5], [tuple(s) for s in r.removed])) for r in got) == sorted(want)
    assert repeats.remove_repeats(nothing).count() == 0


def test_fixed_patterns_equal_plain_expressions(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(5)
    texts = ["".join(rng.choice("aé1 2.@-+(😀") for _ in range(60)) for _ in range(400)] + ["a" * 50_000, None]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        for kind, pattern in plain.items():
            found = [m for m in re.finditer(pattern, texts[r.doc_id] or "")]
            if kind == "ip":
                found = [m for m in found if all(int(x) <= 255 for x in m[0].split("."))]
            if kind == "phone":
                found = [m for m in found if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [(s.start, s.end) for s in r.base if s.kind == kind] == [m.span() for m in found]


def test_contexts_reveal_new_identifiers(spark):
    rng = random.Random(2)
    known = [f"hello phone +1 555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)} thanks" for _ in range(40)]
    texts = known + ["my phone 555 0199 123 is new", "we sold 555 0199 124 units"]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.added] for r in got.where("size(added) > 0").collect()} == {40: [("phone", 9, 21)]}


def test_contexts_are_proven_by_others_only(spark):
    def behind(word, known, unknown):
        return [("phone", word, value, True) for value in known] + [("phone", word, value, False) for value in unknown]

    mentions = behind("call", [f"k{i}" for i in range(40)], ["u1", "u2"])  # 40 of 42 known
    mentions += behind("ring", [f"r{i}" for i in range(18)], ["u1", "u2"])  # enough with what "call" introduces
    mentions += behind("order", [f"o{i}" for i in range(550)], [f"n{i}" for i in range(450)])  # nothing else speaks for these
    mentions += behind("fax", ["f1"], ["u1", "u2"])  # too few of its own
    found = personal_data.context_patterns(spark.createDataFrame(mentions * 2, "kind string, word string, value string, known boolean"))
    assert {r.word: round(r.confidence, 3) for r in found.collect()} == {"call": round(40 / 43, 3), "ring": round(20 / 21, 3)}
    assert personal_data.context_patterns(found.selectExpr("kind", "word", "word as value", "true as known").limit(0)).isEmpty()


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    more = " 200 - - 0 -" if version == 2 else ""
    opening = f"{version} 0 test\n".encode() + archives.FIELDS[str(version).encode()] + b"\n"
    out = f"filedesc://t.arc 0.0.0.0 20200102030405 text/plain{more} {len(opening)}\n".encode() + opening + b"\n"
    for url, block in records:
        out += f"{url} 192.0.2.7 20200102030405 text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_survive_conversion(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n"
    bodies = {1: b"same\r\n\r\nWARC/1.1\r\n", 2: b"same\r\n\r\nWARC/1.1\r\n", 3: b"", 4: "ü\n".encode(), 5: bytes(range(256))}
    records = [(f"http://a.org/{i} x", page % i + b) for i, b in bodies.items()]
    files = [("a.arc", arc(1, records[:3])), ("b.arc.gz", gzip.compress(arc(2, records[3:]))), ("c.arc", b"")]
    read = archives.read_arc(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(archives.with_revisits(read, archives.http_header("X-Id").cast("long")), str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).withColumn("id", archives.http_header("X-Id").cast("int"))
    rows = {r.id: r for r in got.where("type <> 'warcinfo'").collect()}
    assert {i: (r.type, bytes(r.payload)) for i, r in rows.items()} == {i: ("revisit", b"") if i == 1 else ("response", b) for i, b in bodies.items()}
    assert rows[1].refers_to == rows[2].record_id and rows[1].url == "http://a.org/1 x" and rows[4].date == "2020-01-02T03:04:05Z"
    with pytest.raises(ValueError, match="no whole record"):
        list(archives.arc_records("cut.arc", files[0][1][:-20]))
