"""Column expressions shared by the operators; all are JVM-side built-ins."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from lastmile.schema import AS_OF, HIGH_VALUE_THRESHOLD

FOLD_COLLATION = "UNICODE_CI_AI_RTRIM"
"""Text comparison without case, accents or trailing spaces, as names and plates are compared in the back office."""


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Enum text as compared: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def is_in(c: str | Column, *values: str) -> Column:
    """Normalised enum membership; NULL text gives false, never NULL."""
    return F.coalesce(norm(c).isin(*values), F.lit(False))


def enum_rank(c: str | Column, values: list[str]) -> Column:
    """1-based declaration rank of normalised enum text; unknown or NULL text ranks last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), norm(c))
    return F.when(F.coalesce(pos, F.lit(0)) == 0, F.lit(len(values) + 1)).otherwise(pos).cast("int")


def fold(c: str | Column) -> Column:
    """Collated view of a text column for case- and accent-insensitive compare, group and sort."""
    return F.collate(col(c), FOLD_COLLATION)


def blank(c: str | Column) -> Column:
    """True when text is NULL or only white space."""
    return F.coalesce(F.length(F.trim(col(c))) == 0, F.lit(True))


def empty_to_null(c: str | Column) -> Column:
    return F.when(blank(c), F.lit(None).cast("string")).otherwise(col(c))


def as_of_ts(as_of: str | _dt.datetime | None = None) -> Column:
    """The evaluation moment (now, for a live report) as a TIMESTAMP_NTZ literal."""
    value = AS_OF if as_of is None else as_of
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast(TimestampNTZType())


def as_of_date(as_of: str | _dt.datetime | None = None) -> Column:
    return as_of_ts(as_of).cast(DateType())


def date_lit(day: str | _dt.date) -> Column:
    return F.lit(str(day)).cast(DateType())


def whole_hours(start: Column, end: Column) -> Column:
    """Signed whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def grouped_whole(x: str | Column) -> Column:
    """Comma-grouped whole number, rounded half up first (format_number alone rounds half-even)."""
    c = col(x)
    return F.format_number(F.round(c.cast(DecimalType(38, 2)), 0), 0)


def grouped_half_even(x: str | Column) -> Column:
    """Comma-grouped whole number rounded half to even, as the invoice screen formats totals."""
    return F.format_number(F.bround(col(x), 0), 0)


def high_value(value: str | Column) -> Column:
    """Declared value (NULL as 0) strictly above the high-value threshold."""
    return F.coalesce(col(value), F.lit(0)) > F.lit(HIGH_VALUE_THRESHOLD)


def rate_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole rounded half up to one decimal, exact decimal arithmetic; NULL when whole is 0."""
    num = part.cast(DecimalType(20, 0)) * F.lit(100)
    return F.round(F.try_divide(num, F.nullif(whole, F.lit(0)).cast(DecimalType(20, 0))), 1).cast(
        DecimalType(5, 1)
    )


def rank_top(df: DataFrame, order: list[Column], n: int | None, name: str = "rank") -> DataFrame:
    """Rank rows 1.. by a total order and keep the first n.

    With n given, Spark plans a per-partition top-n merge (TakeOrderedAndProject) and numbers
    at most n rows. With n None every row is kept and numbered by the distributed global rank.
    """
    if n is None:
        from lastmile.functions.ranking import global_rank

        return global_rank(df, order, name)
    top = df.orderBy(*order).limit(int(n))
    # The window sees at most n rows.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
