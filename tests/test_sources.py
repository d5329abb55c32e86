"""Source readers and the CSV writer: exact round trips and edge cases.

Rows, file names and document bodies here are invented for the test.
"""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.coerce import coerce_csv_lines, coerce_documents
from tallyhouse.schemas import CSV_LINES, SALES_FIELDS
from tallyhouse.sources.csv_drop import read_csv_drop
from tallyhouse.sources.documents import read_document_export
from tallyhouse.sources.export import HEADER, csv_file_report, write_csv_chunks
from tests.conftest import data_dir
from tests.helpers import doc_rows_from_dicts

GOOD = ["T1", "C1", "26-35", "F", "Austin", "Loyal", "P1", "Home, Kitchen", "100", "20", "80", "2", "160", "Card", "2025-11-28", "10", "0", "1"]


def _line(**changes):
    cells = dict(zip(SALES_FIELDS, GOOD))
    cells.update(changes)
    return [cells[f] for f in SALES_FIELDS]


def test_read_csv_drop_binds_by_position_and_skips_non_csv(spark, tmp_path):
    root = tmp_path / "drop"
    (root / "a" / "b").mkdir(parents=True)
    rows = [_line(), _line(transaction_id="T2", city=" Reno ", payment_method=" Cash"), _line(transaction_id="T3", gender="")]
    with open(root / "a" / "b" / "one.csv", "w") as fh:
        fh.write("x1,x2,x3,x4,x5,x6,x7,x8,x9,x10,x11,x12,x13,x14,x15,x16,x17,x18\n")
        for r in rows:
            fh.write(",".join('"' + c + '"' if "," in c else c for c in r) + "\n")
    (root / "a" / "header_only.csv").write_text(HEADER + "\n")
    (root / "a" / "empty.csv").write_text("")
    for name in ("upper.CSV", "partial.csv.tmp", "notes.txt"):
        (root / name).write_text(HEADER + "\n" + ",".join(GOOD) + "\n")
    got = read_csv_drop(spark, str(root)).orderBy("line_no").collect()
    assert [(r.object_key, r.line_no) for r in got] == [("a/b/one.csv", 1), ("a/b/one.csv", 2), ("a/b/one.csv", 3)]
    assert got[0].product_category == "Home, Kitchen"
    assert (got[1].city, got[1].payment_method) == (" Reno ", " Cash")
    assert got[2].gender is None


def test_csv_coercion_rules(spark):
    lines = [
        ("o", 1, *_line()),
        ("o", 2, *_line(discount_pct="10.9", purchase_date="2025-11-28T23:30:00-05:00")),
        ("o", 3, *_line(quantity="two")),
        ("o", 4, *_line(transaction_id=None)),
        ("o", 5, *_line(purchase_date="28/11/2025")),
        ("o", 6, *_line(original_price=None, purchase_date="2025-11-28 14:05:09")),
        ("o", 7, *_line(original_price="N/A", purchase_hour=None)),
    ]
    got = {r.line_no: r for r in coerce_csv_lines(spark.createDataFrame(lines, CSV_LINES)).collect()}
    assert got[1].bad_field is None and got[1].discount_pct == Decimal("20.0000")
    assert got[2].discount_pct == Decimal("10.9000")
    assert got[2].purchase_date == dt.datetime(2025, 11, 29, 4, 30, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)
    assert got[3].bad_field == "quantity"
    assert got[4].bad_field == "transaction_id"
    assert got[5].bad_field == "purchase_date"
    assert got[6].bad_field is None and got[6].original_price is None
    assert got[7].bad_field == "original_price"


def _literal_fields(body):
    """Brute force: the expected text of each field, parsed with Python's json."""

    class Num(str):
        pass

    class Const(str):
        pass

    doc = json.loads(body, parse_float=Num, parse_int=Num, parse_constant=Const)
    out = {}
    for f in SALES_FIELDS:
        v = doc.get(f)
        out[f] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
    return out


def test_document_export_matches_brute_force(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "doc_rows.parquet"))
    bodies = {r.doc_oid: r.body for r in docs.select("doc_oid", "body").collect()}
    got = read_document_export(docs).collect()
    assert len(got) == len(bodies)
    for r in got:
        assert {f: r[f] for f in SALES_FIELDS} == _literal_fields(bodies[r.doc_oid])


def test_document_coercion_truncates_and_flags(spark):
    at = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    base = dict(zip(SALES_FIELDS, GOOD))
    base.update(original_price=100.0, discount_pct=20, final_price=80.0, quantity=2, purchase_amount=160.0, purchase_hour=10, is_weekend=0, is_black_friday=1)
    odd = dict(base, discount_pct=10.9, quantity=2.0, note='he wrote "quantity": 99, here')
    missing = {k: v for k, v in base.items() if k != "city"}
    bodies = [("a", at, base), ("b", at, odd), ("c", at, missing)]
    df = doc_rows_from_dicts(spark, bodies)
    nan_price = spark.createDataFrame([("d", at, json.dumps(base).replace('"original_price": 100.0', '"original_price": NaN'))], df.schema)
    nan_qty = spark.createDataFrame([("e", at, json.dumps(base).replace('"quantity": 2', '"quantity": NaN'))], df.schema)
    got = {r.doc_oid: r for r in coerce_documents(df.unionByName(nan_price).unionByName(nan_qty)).collect()}
    assert got["a"].bad_field is None and got["a"].quantity == Decimal("2")
    assert got["b"].discount_pct == Decimal("10") and got["b"].quantity == Decimal("2")
    assert got["c"].bad_field == "city"
    assert got["d"].bad_field is None and got["d"].original_price is None
    assert got["e"].bad_field == "quantity"


def test_every_source_row_is_normalized_or_malformed_once(spark):
    folder = data_dir("sf0.001")
    csv_total = spark.read.parquet(folder + "/drop_rows.parquet").where(F.col("object_key").endswith(".csv")).count()
    docs_total = spark.read.parquet(folder + "/doc_rows.parquet").count()
    bad = jobs.malformed_source_rows(spark, folder)
    assert jobs.normalize_csv_rows(spark, folder).count() + bad.where("source = 'csv'").count() == csv_total
    assert jobs.normalize_document_rows(spark, folder).count() + bad.where("source = 'doc'").count() == docs_total
    assert bad.select("source", "locator").distinct().count() == bad.count()


def test_csv_chunks_round_trip(spark, tmp_path):
    rows = [(*_line(transaction_id=f"T{i}", city=(" Reno" if i % 7 == 0 else "Austin"), gender=(None if i % 11 == 0 else "F")),) for i in range(4500)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in SALES_FIELDS)).repartition(3)
    out = str(tmp_path / "chunks")
    write_csv_chunks(df, out, rows_per_file=2000)
    report = csv_file_report(spark, out).collect()
    assert all(1 <= r.data_lines <= 2000 and r.header_ok for r in report)
    assert sum(r.data_lines for r in report) == 4500
    back = spark.read.schema(df.schema).option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_approximate_distinct_customers_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {(r.purchase_date, r.product_category): r.unique_customers for r in jobs.sales_performance_mart(spark, folder).collect()}
    approx = {(r.purchase_date, r.product_category): r.approx_unique_customers for r in jobs.approx_unique_customers(spark, folder).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_csv_cells_survive_a_round_trip(spark, tmp_path):
    """Cells with quotes, commas, backslashes and line breaks, made up for the test."""
    import csv

    from tallyhouse.schemas import SALES_FIELDS, SALES_TEXT
    from tallyhouse.sources.csv_drop import read_csv_drop
    from tallyhouse.sources.export import csv_file_report, write_csv_chunks

    cells = ['5" pipe', "a,b", "back\\slash", "two\nlines", ' "padded" ', "plain"]
    rows = [tuple([c] * len(SALES_FIELDS)) for c in cells]
    empty_first = spark.createDataFrame([], SALES_TEXT).repartition(1).union(spark.createDataFrame(rows, SALES_TEXT).coalesce(1))
    path = str(tmp_path / "out")
    write_csv_chunks(empty_first, path, rows_per_file=4)
    assert sorted(r.city for r in read_csv_drop(spark, path).collect()) == sorted(cells)
    standard = [row["city"] for f in (tmp_path / "out").glob("*.csv") for row in csv.DictReader(f.open(newline=""))]
    assert sorted(standard) == sorted(cells)
    report = csv_file_report(spark, path).collect()
    assert sorted(r.data_lines for r in report) == [2, 4] and all(r.header_ok for r in report)


def test_documents_out_of_range_are_malformed(spark):
    """Values no purchase has, made up for the test."""
    import datetime as dt

    from tallyhouse.operators.coerce import coerce_documents
    from tests.helpers import doc_rows_from_dicts

    good = {f: "1" for f in ("original_price", "final_price", "purchase_amount")} | {f: 1 for f in ("discount_pct", "quantity", "purchase_hour", "is_weekend", "is_black_friday")}
    text = ("transaction_id", "customer_id", "age_group", "gender", "city", "customer_segment", "product_id", "product_category", "payment_method")
    good |= {f: "x" for f in text} | {"purchase_date": "2025-11-28T09:05:09.123-05:00"}
    cases = {"ok": {}, "quantity": {"quantity": 10**15}, "purchase_hour": {"purchase_hour": 99999999999}, "half": {"city": "\ud83d"}}
    at = dt.datetime(2025, 12, 1)
    got = {r.doc_oid: r for r in coerce_documents(doc_rows_from_dicts(spark, [(k, at, good | v) for k, v in cases.items()])).collect()}
    assert {k: r.bad_field for k, r in got.items()} == {"ok": None, "quantity": "quantity", "purchase_hour": "purchase_hour", "half": None}
    assert got["half"].city == "\ufffd"


def test_a_date_is_parsed_once_per_line(spark):
    lines = spark.range(1).select(F.lit("a.csv").alias("object_key"), F.col("id").alias("line_no"), *[F.col("id").cast("string").alias(f) for f in CSV_LINES.names[2:]])
    plan = coerce_csv_lines(lines).select("purchase_date", "bad_field")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("yyyy-MM-dd Z") == 1
