"""The same calendar and rounding rules written as portable SQL text.

The reference SQL kept beside each operator states what the operator
returns in plain SQL (runnable on DuckDB over the same tables); these
fragments keep that SQL consistent with the Column expressions.
"""


def months_sql(a: str, b: str) -> str:
    """Completed calendar months from date ``a`` to date ``b``."""
    return (
        f"(12 * (year({b}) - year({a})) + month({b}) - month({a})"
        f" - CASE WHEN {b} >= {a} AND day({b}) < day({a}) THEN 1"
        f" WHEN {b} < {a} AND day({b}) > day({a}) THEN -1 ELSE 0 END)"
    )


def years_sql(a: str, b: str) -> str:
    """Completed calendar years from date ``a`` to date ``b``."""
    return f"CAST(trunc({months_sql(a, b)} / 12) AS BIGINT)"


def div4_sql(num: str, den: str, precision: int = 23) -> str:
    """``num / den`` rounded half away from zero to four places (NULL if den = 0)."""
    return (
        f"CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((abs({num})::HUGEINT * 20000 + abs({den})) // (2 * abs({den}))) / 10000.0 END "
        f"AS DECIMAL({precision},4))"
    )


def avg4_sql(col: str, precision: int = 14) -> str:
    """Mean of an integer column rounded half away from zero to four places."""
    return div4_sql(f"sum({col})", f"count({col})", precision)
