"""Customer changes, order-feed merging and duplicate clusters."""

from __future__ import annotations

import unicodedata

import duckdb
import pytest

from starsight.operators import customer_changes, customer_clusters, order_feed
from starsight.plans import customers as jobs
from starsight.sources.tables import read_table
from tests.compare import duck, rows_of_spark, same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    out = customer_changes.apply_customer_changes(
        read_table(spark, root, "dim_customers"), read_table(spark, root, "customer_updates")
    )
    ok, detail = same_rows(out, duck(root), customer_changes.CUSTOMER_DIM_UPSERT_SQL)
    assert ok, detail


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    out = customer_changes.customer_history(read_table(spark, root, "customer_updates"))
    ok, detail = same_rows(out, duck(root), customer_changes.CUSTOMER_DIM_HISTORY_SQL)
    assert ok, detail


def test_upsert_job_is_idempotent(spark):
    root = data_dir("odd")
    first = sorted(rows_of_spark(jobs.customer_dim_upsert(spark, root)), key=repr)
    second = sorted(rows_of_spark(jobs.customer_dim_upsert(spark, root)), key=repr)
    assert first == second
    history_a = sorted(rows_of_spark(jobs.customer_dim_history(spark, root)), key=repr)
    history_b = sorted(rows_of_spark(jobs.customer_dim_history(spark, root)), key=repr)
    assert history_a == history_b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_merge_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    out = order_feed.sales_feed_merge(read_table(spark, root, "sales_feed"))
    ok, detail = same_rows(out, duck(root), order_feed.SALES_FEED_MERGE_SQL)
    assert ok, detail


def test_feed_merge_in_any_batches_and_replayed_gives_the_same_lines(spark):
    root = data_dir("odd")
    feed = order_feed.first_deliveries(read_table(spark, root, "sales_feed"))
    whole = sorted(rows_of_spark(order_feed.sales_feed_merge(feed)), key=repr)
    late_first = feed.where("event_id % 3 = 0")
    rest = feed.where("event_id % 3 <> 0")
    state = order_feed.merge_line_state(None, late_first)
    state = order_feed.merge_line_state(state, rest)
    state = order_feed.merge_line_state(state, feed)
    assert sorted(rows_of_spark(order_feed.current_order_lines(state)), key=repr) == whole
    job_a = sorted(rows_of_spark(jobs.sales_feed_merge(spark, root)), key=repr)
    job_b = sorted(rows_of_spark(jobs.sales_feed_merge(spark, root)), key=repr)
    assert job_a == job_b == whole


def brute_force_clusters(root: str) -> dict:
    rows = duckdb.sql(
        f"SELECT customer_key, first_name, last_name, birthdate, customer_number "
        f"FROM read_parquet('{root}/dim_customers.parquet')"
    ).fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict = {}
    for key, first, last, birth, number in rows:
        find(key)
        tokens = []
        norm = [None if n is None else unicodedata.normalize("NFC", n.strip()).casefold() for n in (first, last)]
        if all(norm) and birth is not None:
            tokens.append(("p", norm[0], norm[1], birth))
        if number is not None:
            tokens.append(("n", number))
        for t in tokens:
            if t in owner:
                a, b = find(owner[t]), find(key)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[t] = key
    groups: dict = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for k in members:
                out[k] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_clusters_match_union_find(spark, folder):
    root = data_dir(folder)
    got = {r.customer_key: (r.cluster_id, r.cluster_size) for r in jobs.customer_duplicate_clusters(spark, root).collect()}
    assert got == brute_force_clusters(root)


def test_made_up_names_cluster_across_case_padding_and_unicode_form(spark):
    # Made-up customers: the same person written in composed, decomposed, padded and upper-case forms.
    rows = [
        (1, "CU1", "Zoë", "Brandt", "1990-01-02"),
        (2, "CU2", "Zoë", " BRANDT ", "1990-01-02"),
        (3, "CU3", "zoë", "brandt", "1990-01-03"),
        (4, "CU3", None, "Other", "1990-01-03"),
        (5, "CU5", "", "Brandt", "1990-01-02"),
    ]
    df = spark.createDataFrame(rows, "customer_key bigint, customer_number string, first_name string, "
                                     "last_name string, birthdate string").selectExpr("*", "to_date(birthdate) AS b")
    df = df.drop("birthdate").withColumnRenamed("b", "birthdate")
    got = {r.customer_key: (r.cluster_id, r.cluster_size) for r in customer_clusters.customer_duplicate_clusters(df).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2)}
