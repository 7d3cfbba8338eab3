"""Both analysis scripts store, step by step, what the single queries return; large orders do not stall basket analysis."""

from __future__ import annotations

from collections import Counter

import pytest

from starsight.operators import baskets
from starsight.plans import scripts
from starsight.sources import schemas
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize(
    ("run", "steps"),
    [(scripts.exploratory_analysis_run, scripts.EXPLORATION_STEPS), (scripts.advanced_analytics_run, scripts.ADVANCED_STEPS)],
)
def test_stored_steps(spark, run, steps):
    root = data_dir("sf0.001")
    manifest = run(spark, root).orderBy("step_no").collect()
    assert [r.step for r in manifest] == [name for name, _ in steps]
    for row, (name, job) in zip(manifest, steps, strict=True):
        stored = Counter(rows_of_spark(spark.read.parquet(row.output)))
        assert stored == Counter(rows_of_spark(job(spark, root))) and stored.total() == row.rows, name


def test_large_orders(spark):
    """Two orders share 40 products, so nearly 2^40 sets are frequent; only those of up to three are built."""
    rows = [(order, product, 1, None, None, None, 1, 1, 1) for order in ("A", "B", "C") for product in range(40 if order != "C" else 1)]
    sales = spark.createDataFrame(rows, schemas.SALES)
    found = Counter(r["size"] for r in baskets.frequent_itemsets(sales).collect())
    assert found == {1: 40, 2: 780, 3: 9880}
    assert baskets.frequent_product_pairs(sales).count() == 780
    assert baskets.frequent_itemsets(sales.limit(0)).collect() == []
