"""Lasting shifts in a store's daily revenue.

The days of a store are cut into levels such that the squared distance of the days to the
mean of their level, plus a price for every further level, is least. The price grows with
how much the revenue differs from one day to the next, so a store with restless days
needs a larger shift before it counts.

Spark sums the postings by store and day. A store's calendar then goes to one task: it
has one number a day, however many orders there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 28
LEVEL = "store_id string, first_day date, last_day date, mean_revenue double, change double"


def level_starts(days: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the levels of the best cut begin; on a tie fewer levels win, then earlier starts.

    Costs within a billionth of all variation count as equal, which is above the error of the sums.
    """
    n = len(days)
    if n < 2 * shortest:
        return [0]
    x = days - days.mean()
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    equal = 1e-9 * squares[-1]
    cost, starts = np.full(n + 1, np.inf), [[]] * (n + 1)
    cost[0] = -price
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + price + spread
        best = min((len(starts[b]), [*starts[b], int(b)]) for b in np.flatnonzero(total <= total.min() + equal))[1]
        cost[end], starts[end] = total[best[-1]], best
    return starts[n]


def _levels(store: pd.DataFrame) -> pd.DataFrame:
    booked = store.set_index(pd.to_datetime(store["day"]))["cents"].astype(float)
    days = booked.reindex(pd.date_range(booked.index.min(), booked.index.max()), fill_value=0.0)
    starts = level_starts(days.to_numpy())
    ends = [*starts[1:], len(days)]
    means = pd.Series([days.iloc[a:b].mean() / 100 for a, b in zip(starts, ends)])
    return pd.DataFrame(
        {
            "store_id": store["store_id"].iloc[0],
            "first_day": [days.index[a].date() for a in starts],
            "last_day": [days.index[b - 1].date() for b in ends],
            "mean_revenue": means,
            "change": means.diff(),
        }
    )


def revenue_level_shifts(postings: DataFrame) -> DataFrame:
    """One row for each store and level, from ``store_id, posting_date, amount``; days without postings count as 0."""
    cents = (F.sum("amount") * 100).cast("long").alias("cents")
    daily = postings.groupBy("store_id", F.col("posting_date").alias("day")).agg(cents)
    return daily.groupBy("store_id").applyInPandas(_levels, LEVEL)
