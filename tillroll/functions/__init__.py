"""Column expressions shared by the models; all are Spark built-ins, evaluated in the JVM."""

from tillroll.functions.columns import (
    DEC9,
    MONEY,
    cents_to_dollars,
    days_between,
    distinct_sorted_list,
    full_id,
    order_date_of,
    parse_utc_timestamp,
    rate_to_decimal,
    ratio_dec9,
    short_id,
    weighted_score,
    with_full_ids,
    with_short_ids,
)

__all__ = [
    "DEC9",
    "MONEY",
    "cents_to_dollars",
    "days_between",
    "distinct_sorted_list",
    "full_id",
    "order_date_of",
    "parse_utc_timestamp",
    "rate_to_decimal",
    "ratio_dec9",
    "short_id",
    "weighted_score",
    "with_full_ids",
    "with_short_ids",
]
