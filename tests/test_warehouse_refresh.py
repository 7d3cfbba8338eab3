"""The warehouse refresh replaces the tables atomically and is idempotent."""

from __future__ import annotations

from starsight.sources import csv_extracts, warehouse
from starsight.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_refresh_twice_gives_identical_tables(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.01"), "csv_lines")
    first = {r.table_name: r.asDict() for r in warehouse.refresh_warehouse(spark, lines, scratch_dir, "wh_test").collect()}
    snap = {t: sorted(rows_of_spark(spark.table(f"wh_test.{t}")), key=repr) for t in warehouse.WAREHOUSE_TABLES.values()}
    second = {r.table_name: r.asDict() for r in warehouse.refresh_warehouse(spark, lines, scratch_dir, "wh_test").collect()}
    assert first == second
    for t, rows in snap.items():
        assert sorted(rows_of_spark(spark.table(f"wh_test.{t}")), key=repr) == rows
    for extract, table in warehouse.WAREHOUSE_TABLES.items():
        result = csv_extracts.load_extract(lines, extract)
        assert first[extract]["rows_loaded"] == spark.table(f"wh_test.{table}").count() == result.rows.count()
        assert first[extract]["lines_rejected"] == result.rejects.count()
        files = result.files.collect()
        assert first[extract]["files_rejected"] == sum(f.rejected for f in files)
        assert first[extract]["files_loaded"] == sum(not f.rejected for f in files)


def test_readers_of_the_old_version_are_not_disturbed(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.001"), "csv_lines")
    warehouse.refresh_warehouse(spark, lines, scratch_dir, "wh_old")
    old_location = spark.sql("DESCRIBE TABLE EXTENDED wh_old.gold_fact_sales").where("col_name = 'Location'").first()
    before = spark.read.parquet(old_location.data_type).count()
    warehouse.refresh_warehouse(spark, lines, scratch_dir, "wh_old")
    new_location = spark.sql("DESCRIBE TABLE EXTENDED wh_old.gold_fact_sales").where("col_name = 'Location'").first()
    assert new_location.data_type != old_location.data_type
    assert spark.read.parquet(old_location.data_type).count() == before


def test_refresh_from_files_matches_refresh_from_lines(spark, scratch_dir):
    import os

    import duckdb

    root = data_dir("sf0.001")
    lines = duckdb.sql(
        f"SELECT extract, file_name, line FROM read_parquet('{root}/csv_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    bodies: dict = {}
    for extract, file_name, line in lines:
        bodies.setdefault((extract, file_name), []).append(line)
    for (_, file_name), body in bodies.items():
        with open(os.path.join(landing, file_name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    extracts = {e: os.path.join(landing, f"{e}_*.csv") for e in warehouse.WAREHOUSE_TABLES}
    from_files = warehouse.refresh_warehouse_from_files(spark, extracts, os.path.join(scratch_dir, "a"), "wh_files")
    from_lines = warehouse.refresh_warehouse(
        spark, read_table(spark, root, "csv_lines"), os.path.join(scratch_dir, "b"), "wh_lines"
    )
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_lines.collect()))
    for table in warehouse.WAREHOUSE_TABLES.values():
        a = sorted(rows_of_spark(spark.table(f"wh_files.{table}")), key=repr)
        b = sorted(rows_of_spark(spark.table(f"wh_lines.{table}")), key=repr)
        assert a == b
