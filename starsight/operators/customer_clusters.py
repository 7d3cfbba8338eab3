"""Group customer keys that appear to be the same person (connected components).

Two keys are linked when any of their rows share a match key -- first name,
last name and birthdate, with names trimmed, Unicode-normalised to composed
form and case-folded -- or share a customer number. Clusters are connected
components of that graph, labelled with their smallest key.

Rather than emitting every pair of keys that share a value, each key is
linked to the *values* it holds (a bipartite key-value table, one row per
row and value), and components are found by min-label propagation: a value
takes the smallest label among its keys, a key the smallest label among its
values, until nothing changes. Hot values (one shared by many keys) are
reduced by partial aggregation. Each round is checkpointed to cut lineage,
so the iteration neither grows the plan nor recomputes earlier rounds after
a lost executor.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from starsight.operators._checkpoint import materialize


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim, normalise to composed Unicode form and case-fold (NULL stays NULL)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).casefold())


def match_values(customers: DataFrame) -> DataFrame:
    """(customer_key, value) rows: each row's match key and customer number."""
    first = fold_name(F.col("first_name"))
    last = fold_name(F.col("last_name"))
    usable = first.isNotNull() & (first != "") & last.isNotNull() & (last != "") & F.col("birthdate").isNotNull()
    person = F.when(usable, F.concat_ws("\u0001", F.lit("p"), first, last, F.col("birthdate").cast("string")))
    number = F.when(F.col("customer_number").isNotNull(), F.concat(F.lit("n\u0001"), F.col("customer_number")))
    values = customers.select(
        "customer_key", F.explode(F.array_compact(F.array(person, number))).alias("value")
    )
    return values.distinct()


def customer_duplicate_clusters(customers: DataFrame) -> DataFrame:
    """One row per key in a cluster of two or more keys: cluster_id (smallest key) and size."""
    membership = materialize(match_values(customers))
    labels = materialize(membership.select("customer_key").distinct().withColumn("label", F.col("customer_key")))
    while True:
        value_label = membership.join(labels, "customer_key").groupBy("value").agg(F.min("label").alias("label"))
        proposed = membership.join(value_label, "value").groupBy("customer_key").agg(F.min("label").alias("proposed"))
        updated = materialize(
            labels.join(proposed, "customer_key", "left").select(
                "customer_key", F.least("label", F.coalesce("proposed", "label")).alias("label")
            )
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "customer_key").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("customer_key", F.col("label").alias("cluster_id"), "cluster_size")
    )
