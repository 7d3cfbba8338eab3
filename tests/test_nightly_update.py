"""The nightly update reports exactly the rows it changed, and a second run on its result changes nothing."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest

from starsight.operators.table_changes import table_changes
from starsight.plans import nightly, warehouse
from starsight.plans._tables import table_name
from starsight.sources.tables import read_table
from tests.conftest import data_dir

TABLES = {"customers": "dim_customers", "products": "dim_products", "sales": "fact_sales"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_second_run_changes_nothing(spark, folder, tmp_path):
    root = data_dir(folder)
    report = {r.table_name: tuple(r)[1:] for r in nightly.nightly_warehouse_update(spark, root).collect()}
    for name, table in TABLES.items():
        old = Counter(map(tuple, read_table(spark, root, table).collect()))
        new = Counter(map(tuple, spark.table(table_name(f"nightly_{name}", root)).collect()))
        assert report[name] == (old.total(), (old - new).total(), (new - old).total(), new.total())
        spark.table(table_name(f"nightly_{name}", root)).write.parquet(f"{tmp_path}/{table}.parquet")
    for table in ("customer_updates", "catalog_files", "sales_feed"):
        shutil.copy(f"{root}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    catalog = {r.product_key for r in warehouse.load_catalog_deliveries(spark, root).collect()}
    assert catalog <= {r.product_key for r in read_table(spark, str(tmp_path), "dim_products").collect()}
    again = nightly.nightly_warehouse_update(spark, str(tmp_path)).collect()
    assert {r.table_name: (r.rows_before, r.rows_removed, r.rows_added) for r in again} == {n: (r[3], 0, 0) for n, r in report.items()}


def test_repeated_rows_need_partners(spark):
    frames = [spark.createDataFrame(rows, "a int, b string") for rows in ([(1, None), (1, None), (2, "x")], [(1, None), (3, "x"), (3, "x")])]
    assert [tuple(r) for r in table_changes(*frames).collect()] == [(3, 2, 2, 3)]
    assert [tuple(r) for r in table_changes(frames[0].limit(0), frames[1].limit(0)).collect()] == [(0, 0, 0, 0)]
