"""Column expressions for names, failure flags, rates and report text."""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def reusable(builder):
    """Build an expression once per Spark context and set of (hashable) arguments, then reuse it.

    Column expressions are immutable and unresolved, so one object can serve
    every plan that needs it; building them afresh costs hundreds of calls
    into the JVM each. Calls with unhashable arguments (such as Column
    objects) are built every time.
    """
    built: dict = {}

    @functools.wraps(builder)
    def wrapper(*args, **kwargs):
        context = SparkContext._active_spark_context
        key = (id(context), args, tuple(sorted(kwargs.items())))
        try:
            hash(key)
        except TypeError:
            return builder(*args, **kwargs)
        if key not in built:
            built[key] = builder(*args, **kwargs)
        return built[key]

    return wrapper


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(flag) -> Column:
    """A boolean that is NULL counts as false (a NULL error flag is not a failure)."""
    return F.coalesce(col(flag), F.lit(False))


@reusable
def display_name(account, customer_id) -> Column:
    """The account name, or the customer id as decimal text when the name is NULL or ''."""
    account, customer_id = col(account), col(customer_id)
    return F.when(account.isNull() | (account == F.lit("")), customer_id.cast("string")).otherwise(account)


def sum_when(cond: Column, value) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 when no row does."""
    return F.coalesce(F.sum(F.when(cond, col(value))), F.lit(0)).cast("long")


def total(value) -> Column:
    return F.coalesce(F.sum(col(value)), F.lit(0)).cast("long")


@reusable
def contains_ci(text, pattern: str) -> Column:
    """Case-insensitive substring test; NULL text never matches."""
    return F.coalesce(F.lower(col(text)).contains(F.lower(F.lit(pattern))), F.lit(False))


@reusable
def rate(part, whole) -> Column:
    """``part * 100 / whole`` as a double, 0 when the whole is 0 or NULL."""
    part, whole = col(part), col(whole)
    return (F.when(whole.isNull() | (whole == 0), F.lit(0.0))
            .otherwise(part.cast("double") * F.lit(100.0) / whole.cast("double")))


def _hundredths(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-even to an integer, for integral ``num`` and positive ``den``."""
    rem = F.pmod(num, den)
    quot = (num - rem) / den
    up = (rem * 2 > den) | ((rem * 2 == den) & (F.pmod(quot, F.lit(2)) == 1))
    return quot + F.when(up, F.lit(1)).otherwise(F.lit(0))


@reusable
def percent_text(part, whole) -> Column:
    """``part * 100 / whole`` rounded half-even to two decimals, as text without trailing zeros.

    The rounding is done on the exact rational value with 38-digit decimal
    integer arithmetic (``45``, ``12.5``, ``0.12``), never on a binary double,
    so a value such as 2.675 rounds the way the decimal number does. The
    rounded value is written as a two-place decimal and its trailing zeros
    (and a bare point) are dropped. A zero or NULL whole gives ``0``.
    """
    part, whole = col(part), col(whole)
    hundredths = _hundredths(part.cast("decimal(38,0)") * F.lit(10000), whole.cast("decimal(38,0)"))
    two_places = (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")
    text = F.regexp_replace(two_places, r"\.?0+\z", "")
    return F.when(whole.isNull() | (whole == 0), F.lit("0")).otherwise(text)


@reusable
def summary_line(name, failed, total_flows) -> Column:
    """``<name> : <failed>/<total> : <pct>%`` as in the on-call report."""
    return F.concat(col(name), F.lit(" : "), col(failed).cast("string"), F.lit("/"),
                    col(total_flows).cast("string"), F.lit(" : "), percent_text(failed, total_flows), F.lit("%"))


@reusable
def metric_value(count, total_flows) -> Column:
    """``<count>:<pct>%`` as in the on-call report."""
    return F.concat(col(count).cast("string"), F.lit(":"), percent_text(count, total_flows), F.lit("%"))


def module_tokens(modules) -> Column:
    """The distinct modules of a comma-separated list, trimmed and in lower case; NULL for NULL."""
    tokens = F.transform(F.split(col(modules), ","), lambda t: F.lower(strip_ws(t)))
    return F.array_distinct(F.filter(tokens, lambda t: t != ""))


def strip_ws(text) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line feeds)."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")
