"""Parse raw CSV extracts into the typed warehouse tables.

Input is a table of text lines (extract, file_name, line_no, line). Each
file is loaded all-or-nothing: one bad data line rejects the whole file,
and every bad line is reported with the first rule it breaks.

Dialect: comma-separated, ``"``-enclosed with ``""`` for a quote inside, an
unquoted ``\\N`` for NULL, line 1 of each file a header, and an optional
trailing CR. Splitting, unquoting and type checks are Column expressions
(a quote-aware split regex plus ``try_cast`` / ``try_to_date``), so parsing
runs inside the JVM in parallel over all lines; whole-file rejection is a
``groupBy`` on the file name and an anti-join, never a per-file loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsight.operators._checkpoint import materialize
from starsight.sources import schemas

# A comma splits fields only when an even number of quotes follows it. Nothing is ever
# matched again (++ and *+), so lines with very many quotes need no deep stack.
FIELD_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
MAX_TEXT = 50
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REASONS = ("field_count", "missing_key", "bad_integer", "bad_date", "too_long")


@dataclass(frozen=True)
class ColumnRule:
    """How one positional field is cleaned and validated."""

    kind: str  # "key", "text", "date", "number"
    trim: bool = False
    required: bool = False  # an empty (or NULL) value makes the line bad ('missing_key')
    low: int | None = None
    high: int | None = None


INT_RANGE = (-(2**31), 2**31 - 1)

RULES: dict[str, dict[str, ColumnRule]] = {
    "customers": {
        "customer_key": ColumnRule("key", required=True),
        "customer_id": ColumnRule("key", required=True),
        "customer_number": ColumnRule("text"),
        "first_name": ColumnRule("text"),
        "last_name": ColumnRule("text"),
        "country": ColumnRule("text"),
        "marital_status": ColumnRule("text"),
        "gender": ColumnRule("text"),
        "birthdate": ColumnRule("date"),
        "create_date": ColumnRule("date", required=True),
    },
    "products": {
        "product_key": ColumnRule("key", required=True),
        "product_id": ColumnRule("key", required=True),
        "product_number": ColumnRule("text"),
        "product_name": ColumnRule("text"),
        "category_id": ColumnRule("text"),
        "category": ColumnRule("text"),
        "subcategory": ColumnRule("text"),
        "maintenance": ColumnRule("text"),
        "cost": ColumnRule("number", trim=True, low=INT_RANGE[0], high=INT_RANGE[1]),
        "product_line": ColumnRule("text"),
        "start_date": ColumnRule("date", trim=True),
    },
    "sales": {
        "order_number": ColumnRule("text"),
        "product_key": ColumnRule("key", required=True),
        "customer_key": ColumnRule("key", required=True),
        "order_date": ColumnRule("date", trim=True),
        "shipping_date": ColumnRule("date", trim=True),
        "due_date": ColumnRule("date", trim=True),
        "sales_amount": ColumnRule("number", trim=True, low=INT_RANGE[0], high=INT_RANGE[1]),
        "quantity": ColumnRule("number", trim=True, low=-128, high=127),
        "price": ColumnRule("number", trim=True, low=INT_RANGE[0], high=INT_RANGE[1]),
    },
}

TARGET_SCHEMAS: dict[str, StructType] = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "sales": schemas.SALES,
}


def _raw_fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, "\r$", ""), FIELD_SPLIT, -1)


def _field(fields: Column, i: int) -> Column:
    """Field ``i``: quotes removed and ``""`` unescaped; an unquoted ``\\N`` is NULL."""
    raw = F.try_element_at(fields, F.lit(i + 1))
    quoted = raw.rlike(r'^".*"$') & (F.length(raw) >= 2)
    body = F.when(quoted, F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')).otherwise(raw)
    return F.when(~quoted & (raw == F.lit("\\N")), F.lit(None)).otherwise(body)


def _checked(extract: str, lines: DataFrame) -> DataFrame:
    """Typed values plus the first failing rule (``reason``) for every data line.

    Built in stages -- split, clean, type and flag, then classify -- so each
    field expression is evaluated once and generated code stays small.
    """
    rules = RULES[extract]
    names = list(rules)
    split = lines.where((F.col("extract") == extract) & (F.col("line_no") > 1)).select(
        "extract", "file_name", "line_no", _raw_fields(F.col("line")).alias("_f")
    )
    cleaned = split.select(
        "extract",
        "file_name",
        "line_no",
        F.size("_f").alias("_n"),
        *[
            (F.trim(_field(F.col("_f"), i)) if rules[n].trim else _field(F.col("_f"), i)).alias(f"_s_{n}")
            for i, n in enumerate(names)
        ],
    )
    return typed_fields(extract, cleaned, ["extract", "file_name", "line_no"])


def typed_fields(extract: str, cleaned: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the first failing rule (``reason``) and the typed columns of an extract.

    ``cleaned`` has the number of fields as ``_n`` and each column's text as ``_s_<name>``.
    """
    rules = RULES[extract]
    target = TARGET_SCHEMAS[extract]
    names = list(rules)
    typed: list[Column] = []
    flags: list[Column] = []
    for name in names:
        rule = rules[name]
        value = F.col(f"_s_{name}")
        empty = value.isNull() | (value == "")
        dtype = target[name].dataType.simpleString()
        missing = empty if rule.required else F.lit(False)
        bad_int = F.lit(False)
        bad_date = F.lit(False)
        too_long = F.lit(False)
        if rule.kind == "key":
            as_long = value.try_cast("bigint")
            bad_int = ~empty & (~value.rlike(INTEGER) | as_long.isNull())
            out = as_long
        elif rule.kind == "number":
            rounded = F.round(value.try_cast("decimal(38,10)"), 0)
            bad_int = ~empty & (~value.rlike(NUMBER) | rounded.isNull() | ~rounded.between(rule.low, rule.high))
            out = F.when(~empty & rounded.between(rule.low, rule.high), rounded)
        elif rule.kind == "date":
            day = F.try_to_date(value, "yyyy-MM-dd")
            bad_date = ~empty & (~value.rlike(ISO_DAY) | day.isNull())
            out = F.when(~empty, day)
        else:
            too_long = F.coalesce(F.length(value) > MAX_TEXT, F.lit(False))
            out = value
        typed.append(out.cast(dtype).alias(name))
        flags.append(
            F.struct(
                F.coalesce(missing, F.lit(False)).alias("m"),
                F.coalesce(bad_int, F.lit(False)).alias("i"),
                F.coalesce(bad_date, F.lit(False)).alias("d"),
                too_long.alias("t"),
            ).alias(f"_k_{name}")
        )
    flagged = cleaned.select(*keep, "_n", *typed, *flags)

    def any_flag(letter: str) -> Column:
        out = F.lit(False)
        for name in names:
            out = out | F.col(f"_k_{name}.{letter}")
        return out

    reason = (
        F.when(F.col("_n") != len(names), "field_count")
        .when(any_flag("m"), "missing_key")
        .when(any_flag("i"), "bad_integer")
        .when(any_flag("d"), "bad_date")
        .when(any_flag("t"), "too_long")
    )
    return flagged.select(*keep, reason.alias("reason"), *names)


@dataclass(frozen=True)
class LoadResult:
    """Typed rows of the good files, the rejected lines, and per-file status."""

    rows: DataFrame
    rejects: DataFrame
    files: DataFrame  # file_name, rejected (boolean)


def load_extract(lines: DataFrame, extract: str, parse_once: bool = False) -> LoadResult:
    """Load one extract ('customers', 'products' or 'sales') all-or-nothing per file.

    Rows, rejects and file status all derive from one parse. With
    ``parse_once`` the parsed lines are checkpointed first, so a job that
    uses all three (a warehouse refresh) parses each line once.
    """
    checked = _checked(extract, lines)
    if parse_once:
        checked = materialize(checked)
    # Each line yields its failing rule, if any, as a 0- or 1-element list;
    # exploding it keeps the parse stages intact (a filter on the reason
    # would be pushed down and re-inline the whole parser into one predicate).
    failures = F.filter(F.array(F.col("reason")), lambda r: r.isNotNull())
    rejects = checked.select("extract", "file_name", "line_no", F.explode(failures).alias("reason"))
    bad_files = rejects.select("file_name").distinct()
    files = (
        lines.where(F.col("extract") == extract)
        .select("file_name")
        .distinct()
        .join(bad_files.withColumn("rejected", F.lit(True)), "file_name", "left")
        .select("file_name", F.coalesce("rejected", F.lit(False)).alias("rejected"))
    )
    good = checked.join(bad_files, "file_name", "left_anti")
    target = TARGET_SCHEMAS[extract]
    rows = good.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    return LoadResult(rows=rows, rejects=rejects, files=files)


def load_customers_csv(lines: DataFrame) -> DataFrame:
    """Typed customer rows from the good customer files."""
    return load_extract(lines, "customers").rows


def load_products_csv(lines: DataFrame) -> DataFrame:
    """Typed product rows from the good product files (cost and start date trimmed)."""
    return load_extract(lines, "products").rows


def load_sales_csv(lines: DataFrame) -> DataFrame:
    """Typed order lines from the good sales files (dates and measures trimmed)."""
    return load_extract(lines, "sales").rows


def csv_load_rejects(lines: DataFrame) -> DataFrame:
    """Every bad data line of every extract with the first rule it breaks."""
    out = None
    for extract in RULES:
        r = load_extract(lines, extract).rejects
        out = r if out is None else out.unionByName(r)
    return out


def read_csv_files(spark, paths: str | list[str], extract: str) -> DataFrame:
    """Read CSV extract files into the lines table (extract, file_name, line_no, line).

    ``file_name`` is the full path, so files of the same name in different folders
    are loaded or rejected each on its own. Lines split on ``\\n`` only, so a CRLF file keeps its trailing ``\\r``
    (the parser drops it). Line numbers are exact and computed without
    sending a file to one task: each input split numbers its own lines, and
    the splits of a file are offset by the line counts of the splits before
    them (one row per split).
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    numbered = raw.withColumn(
        "_in_block", F.row_number().over(Window.partitionBy("file_path", "block_start").orderBy("_pos"))
    )
    blocks = numbered.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_path", "block_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return numbered.join(offsets, ["file_path", "block_start"]).select(
        F.lit(extract).alias("extract"),
        F.col("file_path").alias("file_name"),
        (F.col("_off") + F.col("_in_block")).cast("int").alias("line_no"),
        "line",
    )


def load_extract_files(spark, paths: str | list[str], extract: str) -> LoadResult:
    """Load CSV extract files (paths or globs) of one extract, all-or-nothing per file."""
    return load_extract(read_csv_files(spark, paths, extract), extract)
