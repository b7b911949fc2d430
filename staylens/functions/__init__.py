"""Column expressions shared by the queries."""

from staylens.functions.columns import (
    city_or_market,
    in_later_year,
    in_year,
    is_weekend,
    listing_flag,
    money,
    month_number,
    month_start,
    percent_change,
    ratio,
    title_key,
    year_number,
)

__all__ = [
    "city_or_market",
    "in_later_year",
    "in_year",
    "is_weekend",
    "listing_flag",
    "money",
    "month_number",
    "month_start",
    "percent_change",
    "ratio",
    "title_key",
    "year_number",
]
