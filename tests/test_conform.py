"""One spelling for each descriptive value. Names and places with odd spellings are made up for the test."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from starsight.operators.conform import bare, conform_customer_values
from starsight.plans import customers, warehouse
from starsight.plans._tables import table_name
from starsight.sources import schemas
from starsight.sources.tables import read_table
from tests.conftest import data_dir


def plain(rows):
    """Rows with the most frequent spelling of columns 5 to 7, found by counting."""
    counts = [Counter(r[c].strip(" ") for r in rows if r[c] is not None) for c in (5, 6, 7)]
    best = [defaultdict(list) for _ in counts]
    for count, of in zip(counts, best, strict=True):
        for value, n in count.items():
            of[bare(value)].append((-n, value))
    return Counter(tuple(v if c not in (5, 6, 7) or v is None else min(best[c - 5][bare(v.strip(" "))])[1] for c, v in enumerate(r)) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_given_customers(spark, folder):
    root = data_dir(folder)
    rows = [tuple(r) for r in read_table(spark, root, "dim_customers").collect()]
    found = customers.conform_customer_values(spark, root)
    assert Counter(map(tuple, found.collect())) == plain(rows)
    assert Counter(map(tuple, conform_customer_values(found).collect())) == plain(rows)


def test_equal_texts(spark):
    apart = unicodedata.normalize("NFD", "Café")
    spelled = [" cafe", apart, apart, "CAFÉ ", "Café", None, "", " ", "n/a", "N/A", "n/a", "ß", "SS", "o", "ø"]
    rows = [(n, n, "x", "a", "b", value, "Single", value, None, None) for n, value in enumerate(spelled)]
    found = [r.country for r in conform_customer_values(spark.createDataFrame(rows, schemas.CUSTOMERS)).orderBy("customer_key").collect()]
    assert found == [apart] * 5 + [None, "", "", "n/a", "n/a", "n/a", "SS", "SS", "o", "ø"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_and_quarantined_lines_are_all_lines(spark, folder):
    root = data_dir(folder)
    for _ in range(2):  # a rerun replaces both tables
        clean = warehouse.clean_sales_fact(spark, root)
        quarantine = spark.table(table_name("sales_quarantine", root))
        both = [tuple(r) for r in clean.unionByName(quarantine.select(*clean.columns)).collect()]
        assert len(both) == len(set(both)) and set(both) == {tuple(r) for r in read_table(spark, root, "fact_sales").collect()}
    kinds = {d for r in quarantine.select("defects").distinct().collect() for d in r.defects}
    assert {"orphan_customer", "orphan_product", "undated_line", "zero_quantity", "amount_mismatch"} <= kinds
    assert quarantine.where("size(defects) = 0").isEmpty()


def test_no_line_without_defect(spark, tmp_path):
    line = ("S1", 1, 2, None, None, None, 0, 0, 5)
    for name, rows in (("fact_sales", [line, line]), ("dim_customers", []), ("dim_products", [])):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert warehouse.clean_sales_fact(spark, str(tmp_path)).count() == 0
    (row,) = spark.table(table_name("sales_quarantine", str(tmp_path))).collect()
    assert row.defects == ["orphan_customer", "orphan_product", "undated_line", "zero_quantity"]
