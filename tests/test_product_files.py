"""Delivered product files against a reader that goes through the text letter by letter.

All products and files of these tests are made up.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from starsight.plans import warehouse
from starsight.plans._tables import table_name
from starsight.sources import schemas
from starsight.sources.product_files import catalog_history, current_catalog, load_deliveries, read_product_files
from starsight.sources.tables import read_table
from tests.conftest import data_dir

HEADER = ",".join(schemas.PRODUCTS.fieldNames())


def records_of(text):
    """Records as lists of fields, by a plain state machine."""
    records, fields, field, quoted, was_quoted, n = [], [], "", False, False, 0

    def end_field():
        nonlocal field, was_quoted
        fields.append(None if field == "\0N" else field.replace("\0N", "\\N"))
        field, was_quoted = "", False

    def end_record():
        nonlocal fields
        end_field()
        records.append(fields)
        fields = []

    while n < len(text):
        c, two = text[n], text[n : n + 2]
        if c == "\\" and two[1:] in ('"', "\\", "n", "N"):
            field += {"n": "\n", "N": "\0N"}.get(two[1], two[1])
            n += 1
        elif quoted and two == '""':
            field += '"'
            n += 1
        elif c == '"':
            quoted = not quoted
        elif c == "," and not quoted:
            end_field()
        elif not quoted and (c == "\n" or two == "\r\n"):
            n += two == "\r\n"
            end_record()
        else:
            field += c
        n += 1
    if text and not text.endswith("\n"):
        end_record()
    return records


def typed(fields):
    """The product, or None if the record is bad."""
    if len(fields) != 11:
        return None
    key, number, *texts, cost, line, start = fields
    cost, start = ((v or "").strip(" ") for v in (cost, start))
    texts = [*texts, line]
    if not all(re.fullmatch(r"[+-]?\d+", v or "") for v in (key, number)) or any(len(t or "") > 50 for t in texts):
        return None
    try:
        day = dt.date.fromisoformat(start) if start else None
        amount = int(float(cost) + 0.5) if cost else None
    except ValueError:
        return None
    return (int(key), int(number), *texts[:-1], amount, line, day)


def versions(files):
    """{product: [(delivered_at, delivery_id, product row)]} in good files, each product's last record in a file."""
    found = {}
    for delivery, _, at, text in sorted(files, key=lambda f: (f[2], f[0])):
        rows = [typed(r) for r in records_of(text)[1:]]
        if None not in rows:
            for row in {r[0]: r for r in rows}.values():
                found.setdefault(row[0], []).append((at, delivery, row))
    return found


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_given_files(spark, folder):
    root = data_dir(folder)
    known = versions([tuple(r) for r in read_table(spark, root, "catalog_files").collect()])
    loaded = [tuple(r) for r in warehouse.load_catalog_deliveries(spark, root).collect()]
    assert sorted(loaded, key=str) == sorted((v[-1][2] for v in known.values()), key=str)
    rejects = spark.table(table_name("catalog_rejects", root)).collect()
    assert rejects and all(r.file_path and r.reason for r in rejects)
    history = warehouse.product_dim_history(spark, root)
    assert sorted(map(tuple, history.where("is_current").select(*schemas.PRODUCTS.fieldNames()).collect()), key=str) == sorted(loaded, key=str)
    changed = {(at, d, row) for v in known.values() for n, (at, d, row) in enumerate(v) if not n or v[n - 1][2] != row}
    assert {(r.valid_from, r.delivery_id, tuple(r)[:11]) for r in history.collect()} == changed


def file_of(*records, end="\n", last=True):
    return end.join([HEADER, *records]) + (end if last else "")


def product(key, name="n", cost="5", day="2020-01-01", category="c"):
    return f"{key},9,x,{name},i,{category},s,Yes,{cost},Road,{day}"


def test_quoting(spark):
    day = dt.datetime(2023, 1, 1)
    long = "y" * 200_000
    texts = [
        file_of(product(1, '"two\nlines, ""and"" \\"quotes\\""'), product(2, r"back\\slash \\n"), product(3, '"\\N"'), product(4, r"\N"), end="\r\n"),
        file_of(product(5, '"a\r\nb"', " 12.5 "), product(6, '""', "   ", " "), product(5, "last one", "7"), last=False),
        file_of(product(7), "only,three,fields"),
        file_of(product(8, f'"{long}"')),
        file_of(product(9, '"never closed')),
        file_of(product(10), ""),  # an empty line is a record without a key
        HEADER,
        "",
        file_of(product(11, '"' + "é" * 49 + '\\""')),
        file_of(product(12, day="2021-02-30")),
    ]
    rows = [(n, f"day-{n}/products.csv", day, text) for n, text in enumerate(texts)]
    loaded = load_deliveries(spark.createDataFrame(rows, schemas.CATALOG_FILES))
    found = {r.product_key: r for r in current_catalog(loaded.products).collect()}
    names = {1: 'two\nlines, "and" "quotes"', 2: "back\\slash \\n", 3: None, 4: None, 5: "last one", 6: "", 11: "é" * 49 + '"'}
    assert {key: row.product_name for key, row in found.items()} == names
    assert (found[5].cost, found[6].cost, found[6].start_date) == (7, None, None)
    assert {r.file_path: r.reason for r in loaded.rejects.collect()} == {
        "day-2/products.csv": "field_count", "day-3/products.csv": "too_long", "day-4/products.csv": "field_count",
        "day-5/products.csv": "field_count", "day-9/products.csv": "bad_date",
    }


def test_delivering_a_file_again_adds_no_version(spark):
    days = [dt.datetime(2023, 1, n) for n in (1, 2, 2, 3)]
    files = [file_of(product(1)), file_of(product(1, cost="6"), product(2)), file_of(product(1, cost="7")), file_of(product(1, cost="7"))]
    rows = [(n, f"f{n}", at, text) for n, (at, text) in enumerate(zip(days, files, strict=True))]
    for some in (rows[:3], rows, rows[::-1]):
        products = load_deliveries(spark.createDataFrame(some, schemas.CATALOG_FILES)).products
        found = sorted(catalog_history(products).select("product_key", "cost", "delivery_id", "valid_to", "is_current").collect())
        assert [tuple(r) for r in found] == [(1, 5, 0, days[1], False), (1, 6, 1, days[2], False), (1, 7, 2, None, True), (2, 5, 1, None, True)]


def test_files_on_disk(spark, tmp_path):
    for n, text in enumerate([file_of(product(1, '"a\nb"')), file_of(product(2), end="\r\n")]):
        (tmp_path / str(n)).mkdir()
        (tmp_path / str(n) / "products.csv").write_bytes(text.encode())
    files = read_product_files(spark, f"{tmp_path}/*/products.csv")
    assert {r.product_key: r.product_name for r in current_catalog(load_deliveries(files).products).collect()} == {1: "a\nb", 2: "n"}
