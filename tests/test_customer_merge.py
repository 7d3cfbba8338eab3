"""Merged customers against a choice made row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from starsight.plans import customers
from starsight.plans._tables import table_name
from starsight.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_merged_customers(spark, folder):
    root = data_dir(folder)
    found = {r.customer_key: tuple(r) for r in customers.merge_duplicate_customers(spark, root).collect()}
    person = {r.customer_key: r.cluster_id for r in customers.customer_duplicate_clusters(spark, root).collect()}
    assert person and {(r.old_key, r.new_key) for r in spark.table(table_name("customer_keys", root)).collect()} == set(person.items())
    rows, lines = defaultdict(list), defaultdict(list)
    for r in read_table(spark, root, "dim_customers").collect():
        rows[person.get(r.customer_key, r.customer_key)].append(tuple(r))
    sales = [tuple(r) for r in read_table(spark, root, "fact_sales").collect()]
    for r in sales:
        lines[person.get(r[2], r[2])].append(r[6])

    def best(of, column):
        def order(r):
            value, made = r[column], r[9]
            return (value in (None, "", "n/a"), made is None, -made.toordinal() if made else 0, value is None, 0 if value is None else value)

        return min(of, key=order)[column]

    wanted = {}
    for key, of in rows.items():
        amounts = [a for a in lines[key] if a is not None]
        made = min((r[9] for r in of if r[9]), default=None)
        chosen = [best(of, c) for c in range(1, 9)]
        wanted[key] = (key, *chosen, made, len({r[0] for r in of}), len(lines[key]), sum(amounts) if amounts else None)
    assert found == wanted
    moved = Counter(map(tuple, spark.table(table_name("sales_merged", root)).collect()))
    assert moved == Counter((*r[:2], person.get(r[2], r[2]), *r[3:]) for r in sales)
