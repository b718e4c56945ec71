"""Row filters on the flow table: epoch windows and customer lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T


def in_window(flows: DataFrame, start: int, end: int, column: str = "bucket_ts") -> DataFrame:
    """Rows with ``start <= bucket_ts <= end`` (epoch seconds, both ends included).

    The bounds become timestamp literals, so the predicate is pushed into the
    Parquet scan. When the table carries a ``day`` partition column the
    matching day range is added too, so only the needed day folders are read.
    """
    start, end = int(start), int(end)
    out = flows.filter(F.col(column).between(T.epoch_literal(start), T.epoch_literal(end)))
    if "day" in flows.columns:
        first = F.lit(dt.datetime.fromtimestamp(start, tz=dt.timezone.utc).date())
        last = F.lit(dt.datetime.fromtimestamp(end, tz=dt.timezone.utc).date())
        out = out.filter(F.col("day").between(first, last))
    return out


def for_customers(flows: DataFrame, customer_ids: Iterable[int] | None) -> DataFrame:
    """Rows of the listed customers; ``None`` keeps every customer, an empty list none.

    A listed id counts once however often it is listed.
    """
    if customer_ids is None:
        return flows
    ids = sorted({int(i) for i in customer_ids})
    if not ids:
        return flows.filter(F.lit(False))
    return flows.filter(F.col("customer_id").isin(ids))
