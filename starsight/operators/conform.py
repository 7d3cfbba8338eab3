"""One spelling for each value of the customers' descriptive columns.

Values are the same if only case, accents or outer spaces tell them apart, in composed or decomposed
Unicode form. Each becomes the most frequent spelling among its equals. Spellings are
counted in one pass over the customers; Python sees each distinct spelling once.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

COLUMNS = ("country", "gender", "marital_status")


def bare(text: str) -> str:
    """``text`` without case and combining marks."""
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return "".join(c for c in letters if not unicodedata.combining(c))


@pandas_udf(StringType())
def _bare(texts: pd.Series) -> pd.Series:
    return texts.map(bare)


def spellings(customers: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """(name, value, spelling): what each value of a column, without outer spaces, is to become."""
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.trim(c).alias("value")) for c in columns])).alias("v")
    counted = customers.select(held).select("v.*").where("value is not null").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("bare", _bare("value"))
    best = counted.groupBy("name", "bare").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("spelling"))
    return counted.join(best, ["name", "bare"]).select("name", "value", "spelling")


def conform_customer_values(customers: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """``customers`` with one spelling for each value of ``columns``; NULL stays, and so do all rows.

    Of equally frequent spellings the first by code points is taken, so applying this again changes nothing.
    """
    known = spellings(customers, columns)

    def conformed(rows: DataFrame, name: str) -> DataFrame:
        of_column = known.where(F.col("name") == name).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        joined = rows.join(of_column, F.trim(name) == F.col("_value"), "left")
        return joined.withColumn(name, F.col("_spelling")).drop("_value", "_spelling")

    return reduce(conformed, columns, customers).select(*customers.columns)
