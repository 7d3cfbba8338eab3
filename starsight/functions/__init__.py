"""Column expressions shared by the operators."""

from starsight.functions.dates import month_start, whole_months, whole_years, year_start_text
from starsight.functions.numeric import avg4, div4, percent_text, round_half_even, sum_long

__all__ = [
    "avg4",
    "div4",
    "month_start",
    "percent_text",
    "round_half_even",
    "sum_long",
    "whole_months",
    "whole_years",
    "year_start_text",
]
