"""The busiest customers of many time windows at once.

Summing every customer in every window would make customers times windows
rows. Here each task holds some customers with all their rows, takes each
window's sum as the difference of two running sums, and passes on only the
few customers that lead a window among its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import time as T
from flowlens.functions.columns import total
from flowlens.operators.accounts import name_copies
from flowlens.operators.filters import in_window
from flowlens.operators.ranking import top_n_per_group

# Largest table of running sums, in cells, that a task holds at once.
CELLS = 2_000_000
NONE = -np.iinfo(np.int64).max


def window_leaders(flows: DataFrame, accounts: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """The first ``n`` customers of every window, as (``window_id``, ``customer_id``, ``total``, ``place``).

    ``total`` is that of the customer's largest name group, so the ``n``
    busiest groups of a window all belong to these customers.
    """
    windows = windows.filter(F.col("start") <= F.col("end"))
    # Windows with the same bounds have the same leaders.
    bounds = np.array(windows.select("start", "end").distinct().collect(), np.int64).reshape(-1, 2)
    rows = in_window(flows, *((int(bounds[:, 0].min()), int(bounds[:, 1].max())) if len(bounds) else (1, 0)))
    sums = rows.groupBy("customer_id", F.unix_micros("bucket_ts").alias("time")).agg(
        total("flows").alias("total"), F.count("*").alias("rows"))
    # A customer's first row, the one without a time, says how often its accounts repeat its flows.
    copies = name_copies(accounts).groupBy(F.col("config_id").alias("customer_id")).agg(
        F.max("account_rows").alias("total"), F.min("account_rows").alias("rows"))
    by_customer = sums.unionByName(copies, allowMissingColumns=True).repartition("customer_id").sortWithinPartitions("customer_id", "time")
    found = by_customer.mapInArrow(lambda batches: _leaders(batches, bounds, n), "start long, end long, customer_id long, total long")
    top = top_n_per_group(found, ["start", "end"], n, [F.col("total").desc(), F.col("customer_id")], "place")
    return windows.select("window_id", "start", "end").join(top, ["start", "end"]).select("window_id", "customer_id", "total", "place")


def _leaders(batches: Iterator[pa.RecordBatch], bounds: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    """The first ``n`` customers of each window among those of one task, which come in order."""
    starts, ends = bounds[:, 0] * T.MICROS, bounds[:, 1] * T.MICROS + 1
    cuts = np.unique([starts, ends])
    first, last = np.searchsorted(cuts, starts), np.searchsorted(cuts, ends)
    totals, leaders = np.full((len(bounds), n), NONE), np.zeros((len(bounds), n), np.int64)
    for ids, who, time, values in _some_customers(batches, max(1, CELLS // (len(cuts) + 1))):
        copies = np.ones((2, len(ids)), np.int64)
        named = time == NONE
        copies[:, who[named]] = values[:, named]
        who, values, piece = who[~named], values[:, ~named], np.searchsorted(cuts, time[~named], "right")
        sums, rows = (_in_windows(who, piece, v, (len(cuts) + 1, len(ids)), first, last) for v in values)
        sums = np.where(rows > 0, np.maximum(sums * copies[0], sums * copies[1]), NONE)
        # Of equal totals the earlier customer leads, so only a larger one changes anything.
        changed = np.flatnonzero(sums.max(axis=1) > totals[:, -1])
        both = np.hstack([totals[changed], sums[changed]])
        order = np.argsort(-both, axis=1, kind="stable")[:, :n]
        whose = np.hstack([leaders[changed], np.broadcast_to(ids, (len(changed), len(ids)))])
        totals[changed], leaders[changed] = np.take_along_axis(both, order, 1), np.take_along_axis(whose, order, 1)
    window, place = np.nonzero(totals != NONE)
    yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*bounds[window].T, leaders[window, place], totals[window, place])],
                                     ["start", "end", "customer_id", "total"])


def _in_windows(who: np.ndarray, piece: np.ndarray, values: np.ndarray, shape: tuple[int, int], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Each customer's sum in each window: up to the window's end less up to its start."""
    running = np.zeros(shape, np.int64)
    np.add.at(running, (piece, who), values)
    np.cumsum(running, axis=0, out=running)
    return running[last] - running[first]


def _some_customers(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """At most ``most`` customers at a time, with all their rows: ids, each row's position among them, times and values."""
    def parts(rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        ids, begin = np.unique(rows[0], return_index=True)
        begin = np.append(begin, rows.shape[1])
        for i in range(0, len(ids), most):
            some, mine = ids[i:i + most], rows[:, begin[i]:begin[min(i + most, len(ids))]]
            yield some, np.searchsorted(some, mine[0]), mine[1], mine[2:]

    held = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = [batch.column(c).fill_null(NONE).to_numpy(zero_copy_only=False) for c in ("customer_id", "time", "total", "rows")]
        held = np.hstack([held, np.array(columns, np.int64)])
        # The last customer may go on in the next batch.
        whole = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
        yield from parts(held[:, :whole])
        held = held[:, whole:]
    yield from parts(held)
