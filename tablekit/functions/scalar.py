"""Column expressions used inside table queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are exported as month-first text without zero padding,
# such as "12/1/2009 7:43".
INVOICE_DATE_PATTERN = "M/d/yyyy H:m"

# Money is carried as whole ten-thousandths of a pound in 64-bit integers: a
# price with cents becomes an exact integer, so products and sums are exact
# and do not depend on the order in which partitions are added up, and they
# stay in cheap fixed-width arithmetic instead of wide decimals.
MONEY_SCALE = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str | None = None, *, strict: bool = True) -> Column:
    """Calendar day of a date, a timestamp, ISO text or text in pattern ``fmt``.

    With ``strict`` (the default) non-NULL text that does not parse raises an
    error whatever the session's ANSI setting, instead of becoming a silent
    NULL. Time of day is discarded.
    """
    c = _col(c)
    if fmt is None:
        parsed = F.to_date(F.try_to_timestamp(c)) if strict else F.to_date(c)
    else:
        parsed = F.try_to_date(c, fmt)
    if not strict:
        return parsed
    # parsed is evaluated once: the error branch runs only where it is NULL
    failure = F.raise_error(F.concat(F.lit("unparsable date text: "), c.cast("string")))
    return F.coalesce(parsed, F.when(c.isNotNull(), failure))


def parse_invoice_day(c: Column | str = "invoice_date", *, strict: bool = True) -> Column:
    """Calendar day of month-first invoice time text."""
    return parse_date(c, INVOICE_DATE_PATTERN, strict=strict)


def parse_invoice_time(c: Column | str = "invoice_date") -> Column:
    """Local time, to the minute, of month-first invoice time text; text that does
    not parse raises an error."""
    c = _col(c)
    failure = F.raise_error(F.concat(F.lit("unparsable time text: "), c.cast("string")))
    parsed = F.to_timestamp_ntz(c, F.lit(INVOICE_DATE_PATTERN))
    return F.coalesce(parsed, F.when(c.isNotNull(), failure))


def year_of(c: Column | str) -> Column:
    """Calendar year of a date."""
    return F.year(_col(c))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def days_before(c: Column | str, n: int) -> Column:
    """The date ``n`` days before ``c``."""
    return F.date_sub(_col(c), n)


def money_units(price: Column | str) -> Column:
    """A price in whole ten-thousandths (exact for prices with cents)."""
    return F.round(_col(price) * F.lit(MONEY_SCALE)).cast("long")


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exactly, in ten-thousandths of the currency.
    Sum these and hand totals out with ``money``."""
    return _col(quantity).cast("long") * money_units(price)


def money(total: Column) -> Column:
    """An exact amount in ten-thousandths handed out as a double."""
    return total.cast("double") / F.lit(float(MONEY_SCALE))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Floating-point division; NULL instead of an error for a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den))


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous`` as a fraction; NULL when previous is 0."""
    current, previous = _col(current), _col(previous)
    return F.try_divide((current - previous).cast("double"), previous)


def case_when(cond: Column, value, default=None) -> Column:
    """``value`` where ``cond`` holds, else ``default`` (also for a NULL condition)."""
    return F.when(cond, value).otherwise(default)


def literal_array(values: Sequence[float]) -> Column:
    """The same array of doubles on every row."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
NUMBER_LIST = rf"^\s*\[\s*({NUMBER}\s*(,\s*{NUMBER}\s*)*)?\]\s*$"


def parse_thresholds(c: Column | str) -> Column:
    """JSON list text such as ``[1.5, 3]`` as an array of doubles.

    Text that is not a JSON list of numbers gives NULL; ``[]`` gives an empty
    array.
    """
    arr = F.from_json(_col(c), "array<double>")
    # the parser stops after the first value and takes quoted NaN for a number
    return F.when(_col(c).rlike(NUMBER_LIST) & ~F.exists(arr, lambda x: x.isNull()), arr)


def count_below(
    value: Column | str, cuts: Sequence[float] | Column, size: int | None = None
) -> Column:
    """Number of cut points strictly below ``value`` (0 to the number of cuts).

    A NULL or NaN value gives NULL, as does a NULL array of cuts. A fixed list
    of cuts, or an array column whose length is at most ``size``, becomes a
    sum of comparisons that compiles into generated code; an array column of
    unknown length is counted with a higher-order filter.
    """
    v = _col(value).cast("double")
    if isinstance(cuts, Column):
        if size is None:
            counted = F.size(F.filter(cuts, lambda t: t < v))
        else:
            counted = F.lit(0)
            for i in range(1, size + 1):
                below = (F.try_element_at(cuts, F.lit(i)) < v).cast("int")
                counted = counted + F.coalesce(below, F.lit(0))
        missing = v.isNull() | F.isnan(v) | cuts.isNull()
    else:
        counted = F.lit(0)
        for cut in cuts:
            counted = counted + (v > F.lit(float(cut))).cast("int")
        missing = v.isNull() | F.isnan(v)
    return F.when(missing, F.lit(None)).otherwise(counted).cast("int")
