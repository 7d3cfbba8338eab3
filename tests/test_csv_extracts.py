"""CSV extract loading checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import duckdb
import pytest

from starsight.sources import csv_extracts
from starsight.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_dir

COLUMNS = {
    "customers": ["key", "key", "text", "text", "text", "text", "text", "text", "date", "req_date"],
    "products": ["key", "key", "text", "text", "text", "text", "text", "text", "cost", "text", "tdate"],
    "sales": ["text", "key", "key", "tdate", "tdate", "tdate", "int", "tiny", "int"],
}


def tokenize(line: str) -> list[tuple[str, bool]]:
    """Fields as (text, was_quoted); a naive state machine over characters."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, cur, quoted, in_q, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_q = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            in_q, quoted = True, True
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append(("".join(cur), quoted))
    return fields


def real_day(s: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def half_away(s: str):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", s):
        return None
    return int(decimal.Decimal(s).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def check_line(extract: str, line: str):
    """(reason or None, typed values)."""
    kinds = COLUMNS[extract]
    toks = tokenize(line)
    if len(toks) != len(kinds):
        return "field_count", None
    vals = [None if (t == "\\N" and not q) else t for t, q in toks]
    failures = set()
    out = []
    for kind, v in zip(kinds, vals):
        if kind in ("tdate", "cost", "int", "tiny") and v is not None:
            v = v.strip()
        empty = v is None or v == ""
        if kind == "key":
            if empty:
                failures.add("missing_key")
                out.append(None)
            elif not re.fullmatch(r"[+-]?\d+", v) or not -(2**63) <= int(v) < 2**63:
                failures.add("bad_integer")
                out.append(None)
            else:
                out.append(int(v))
        elif kind in ("date", "tdate", "req_date"):
            if empty:
                if kind == "req_date":
                    failures.add("missing_key")
                out.append(None)
            else:
                d = real_day(v)
                if d is None:
                    failures.add("bad_date")
                out.append(d)
        elif kind in ("cost", "int", "tiny"):
            if empty:
                out.append(None)
                continue
            n = half_away(v)
            lo, hi = (-128, 127) if kind == "tiny" else (-(2**31), 2**31 - 1)
            if n is None or not lo <= n <= hi:
                failures.add("bad_integer")
                out.append(None)
            else:
                out.append(n)
        else:
            if v is not None and len(v) > 50:
                failures.add("too_long")
            out.append(v)
    for reason in ("missing_key", "bad_integer", "bad_date", "too_long"):
        if reason in failures:
            return reason, None
    return None, out


def expected(root: str, extract: str):
    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{root}/csv_lines.parquet') WHERE extract = '{extract}'"
    ).fetchall()
    rejects, rows_by_file = [], {}
    for file_name, line_no, line in lines:
        if line_no == 1:
            continue
        reason, vals = check_line(extract, line)
        if reason:
            rejects.append((extract, file_name, line_no, reason))
        else:
            rows_by_file.setdefault(file_name, []).append(vals)
    bad = {r[1] for r in rejects}
    rows = [v for f, vs in rows_by_file.items() if f not in bad for v in vs]
    norm = [tuple(x.isoformat() if isinstance(x, dt.date) else x for x in r) for r in rows]
    return sorted(rejects), sorted(norm, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("extract", ["customers", "products", "sales"])
def test_load_matches_plain_python(spark, folder, extract):
    root = data_dir(folder)
    result = csv_extracts.load_extract(read_table(spark, root, "csv_lines"), extract)
    want_rejects, want_rows = expected(root, extract)
    got_rejects = sorted(tuple(r) for r in result.rejects.collect())
    assert got_rejects == want_rejects
    assert sorted(rows_of_spark(result.rows), key=repr) == want_rows


def test_made_up_lines_cover_every_rule(spark):
    # Made-up extract lines, one per rule, plus a good file with quoting and NULL markers.
    rows = [
        ("sales", "bad.csv", 1, "order_number,product_key,customer_key,order_date,shipping_date,due_date,a,q,p"),
        ("sales", "bad.csv", 2, "SO1,1,2,2021-01-01,,,10,1,10"),
        ("sales", "bad.csv", 3, "SO1,1,2,2021-01-01,,,10,1"),
        ("sales", "bad.csv", 4, "SO1,,2,2021-01-01,,,10,1,10"),
        ("sales", "bad.csv", 5, "SO1,1,2,2021-01-01,,,10,128,10"),
        ("sales", "bad.csv", 6, "SO1,1,2,2021-02-30,,,10,1,10"),
        ("sales", "bad.csv", 7, "SO1,1,2,2021,,,10,1,10"),
        ("sales", "bad.csv", 8, "S" + "O" * 50 + ",1,2,2021-01-01,,,10,1,10"),
        ("sales", "good.csv", 1, "header\r"),
        ("sales", "good.csv", 2, '"SO2, retry",3,4, 2021-03-04 ,,\\N, 12.5 ,2,-6.5\r'),
        ("sales", "good.csv", 3, '"",3,4,,,,,,'),
    ]
    lines = spark.createDataFrame(rows, "extract string, file_name string, line_no int, line string")
    result = csv_extracts.load_extract(lines, "sales")
    reasons = {r.line_no: r.reason for r in result.rejects.collect()}
    assert reasons == {3: "field_count", 4: "missing_key", 5: "bad_integer", 6: "bad_date", 7: "bad_date", 8: "too_long"}
    got = sorted(rows_of_spark(result.rows), key=repr)
    assert got == sorted(
        [
            ("SO2, retry", 3, 4, "2021-03-04", None, None, 13, 2, -7),
            ("", 3, 4, None, None, None, None, None, None),
        ],
        key=repr,
    )


@pytest.mark.parametrize("extract", ["customers", "sales"])
def test_reading_files_round_trips_the_lines(spark, scratch_dir, extract):
    import os

    root = data_dir("sf0.01")
    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{root}/csv_lines.parquet') "
        f"WHERE extract = '{extract}' ORDER BY file_name, line_no"
    ).fetchall()
    files: dict = {}
    for file_name, _, line in lines:
        files.setdefault(file_name, []).append(line)
    for file_name, body in files.items():
        with open(os.path.join(scratch_dir, file_name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = csv_extracts.read_csv_files(spark, os.path.join(scratch_dir, f"{extract}_*.csv"), extract)
        got_rows = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got_rows == sorted(lines)
    assert {r.extract for r in got.select("extract").distinct().collect()} == {extract}


def test_made_up_product_files_load_the_same_with_lf_and_crlf(spark, scratch_dir):
    import os

    # Made-up product extract: renamed header, quoting, NULL markers, padding and a fraction.
    lines = [
        "key,id,number,name,cat_id,cat,subcat,maint,cost_value,line,start",
        '1,101,P1,"Bike, red",BK,Bikes,Road,Yes, 12 ,n/a, 2013-07-01 ',
        '2,102,P2,"Say ""hi""",AC,,,"",   ,Other,',
        "3,103,P3,\\N,AC,Acc,Locks,No,12.5,Urban,\\N",
    ]
    for name, sep in (("products_lf.csv", "\n"), ("products_crlf.csv", "\r\n")):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(sep.join(lines) + sep)
    lf = csv_extracts.load_extract_files(spark, os.path.join(scratch_dir, "products_lf.csv"), "products")
    crlf = csv_extracts.load_extract_files(spark, os.path.join(scratch_dir, "products_crlf.csv"), "products")
    assert lf.rejects.count() == crlf.rejects.count() == 0
    got_lf = sorted(rows_of_spark(lf.rows), key=repr)
    assert got_lf == sorted(rows_of_spark(crlf.rows), key=repr)
    assert got_lf == sorted(
        [
            (1, 101, "P1", "Bike, red", "BK", "Bikes", "Road", "Yes", 12, "n/a", "2013-07-01"),
            (2, 102, "P2", 'Say "hi"', "AC", "", "", "", None, "Other", None),
            (3, 103, "P3", None, "AC", "Acc", "Locks", "No", 13, "Urban", None),
        ],
        key=repr,
    )


def test_hostile_lines_and_files_of_the_same_name(spark, scratch_dir):
    """A made-up field of 20,000 escaped quotes rejects only the file that holds it."""
    import os

    row = "1,2,C1,{},Doe,France,Single,Male,1990-01-01,2020-01-01"
    for day, name in (("d1", "Ann"), ("d2", '"' + '""' * 20_000 + '"')):
        os.makedirs(os.path.join(scratch_dir, day))
        with open(os.path.join(scratch_dir, day, "customers.csv"), "w", encoding="utf-8") as fh:
            fh.write("header\n" + row.format(name) + "\n")
    result = csv_extracts.load_extract_files(spark, os.path.join(scratch_dir, "*", "customers.csv"), "customers")
    assert [r.first_name for r in result.rows.collect()] == ["Ann"]
    (reject,) = result.rejects.collect()
    assert reject.reason == "too_long" and reject.file_name.endswith("d2/customers.csv")
