"""Scalar and aggregate column expressions used across the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money in dollars with cents, and ratios kept to nine decimal places.
MONEY = "decimal(18,2)"
DEC9 = "decimal(20,9)"

UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Accepted shape of a local wall-clock time: date, 'T' or a space, time, optional fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def short_id(text: Column) -> Column:
    """An id as bytes, for joins and groups that move many ids; `full_id` gives the text back.

    A lower-case UUID takes its 16 bytes instead of 36.  Any other text keeps its own bytes and gets
    17 more, so that it never equals a UUID.
    """
    is_uuid = (F.length(text) == 36) & text.rlike(UUID_TEXT)
    return F.when(is_uuid, F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(
        F.concat(text.cast("binary"), F.lit(bytes(17))))


def full_id(short: Column) -> Column:
    """The text of an id made by `short_id`."""
    digits = F.lower(F.hex(short))
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    size = F.octet_length(short)
    return F.when(size == 16, F.concat_ws("-", *parts)).otherwise(
        F.substring(short, F.lit(1), size - 17).cast("string"))


def with_short_ids(df: DataFrame, *names: str) -> DataFrame:
    """`df` with `short_id` of the named columns in their place."""
    return df.withColumns({name: short_id(F.col(name)) for name in names})


def with_full_ids(df: DataFrame, *names: str) -> DataFrame:
    """`df` with `full_id` of the named columns in their place."""
    return df.withColumns({name: full_id(F.col(name)) for name in names})


def cents_to_dollars(cents: Column) -> Column:
    """Exact dollars from integer cents as 2-decimal money; null stays null."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD[T ]HH:MM:SS[.fff]` as a UTC instant, whatever the session zone.

    Null, other shapes and impossible dates (Feb 30) give null instead of an error.
    """
    iso = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.when(text.rlike(TIMESTAMP_TEXT), iso.try_cast("timestamp"))


def order_date_of(text: Column) -> Column:
    """Calendar date of a parsed time, read from its text so no session zone shifts it."""
    return F.when(parse_utc_timestamp(text).isNotNull(), F.substring(text, 1, 10).try_cast("date"))


def days_between(later_date: Column, earlier_date: Column) -> Column:
    """Whole calendar days from one date to another; 23:59 to 00:01 next day is 1."""
    return F.datediff(later_date, earlier_date).cast("bigint")


def rate_to_decimal(rate: Column) -> Column:
    """A fractional rate as an exact 9-place decimal, rounded half away from zero."""
    return F.round(rate.cast("decimal(20,12)"), 9).cast("decimal(10,9)")


def ratio_dec9(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-up to 9 places; null on a zero divisor.

    Both sides are brought to 2-decimal money first so the quotient keeps 20 decimals
    before the single rounding step.
    """
    q = F.try_divide(numerator.cast(MONEY), denominator.cast(MONEY))
    return F.round(q, 9).cast(DEC9)


def distinct_sorted_list(values: Column, separator: str = ", ") -> Column:
    """Aggregate: distinct non-null values, sorted by binary order, joined; null if none.

    Values are kept as they are, leading and trailing blanks included.
    """
    return F.when(
        F.count(values) > 0, F.array_join(F.array_sort(F.collect_set(values)), separator)
    )


def weighted_score(weighted: list[tuple[Column, float]], digits: int = 4) -> Column:
    """Signed weighted sum of features, a null feature adding 0, rounded half-up.

    Terms are added as doubles in the order given.
    """
    total = None
    for feature, weight in weighted:
        term = F.lit(float(abs(weight))) * F.coalesce(feature.cast(T.DoubleType()), F.lit(0.0))
        if total is None:
            total = term if weight >= 0 else -term
        else:
            total = total + term if weight >= 0 else total - term
    return F.round(total, digits)
