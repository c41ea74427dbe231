"""Changes over time in how violations spread over the places."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_SCHEMA = "Location string, Change_Date date, Share_Before double, Share_After double"
#: Costs that differ by less than this part of the total are equal but for rounding.
ROUNDING = 1e-11


def change_positions(counts: np.ndarray, totals: np.ndarray, min_days: int) -> tuple[int, ...]:
    """Where to split a series of days so that each period has its own share of the totals.

    A period with s of t records costs -2 s ln(s/t), and each split costs
    2 ln(days). The cheapest split counts; of equal ones that with fewer and
    then earlier positions. Shares hold for at least ``min_days`` days.
    """
    days = len(counts)
    s, t = (np.concatenate([[0], np.cumsum(v, dtype=np.int64)]) for v in (counts, totals))
    rounding = ROUNDING * (1 + s[-1] * math.log(max(t[-1], 2)))
    # For each day: the least cost of all days before it, and the splits that give it.
    cost, splits = np.full(days + 1, np.inf), [()] * (days + 1)
    cost[0] = -2 * math.log(max(days, 1))  # the first period is no change
    for end in range(min_days, days + 1):
        starts = np.arange(end - min_days + 1)
        own, all_ = s[end] - s[starts], t[end] - t[starts]
        period = -2 * own * np.log(np.where(own > 0, own, 1) / np.where(own > 0, all_, 1))
        sums = cost[starts] + period + 2 * math.log(days)
        cost[end] = sums.min()
        if cost[end] < np.inf:
            cheapest = np.flatnonzero(sums <= cost[end] + rounding)
            splits[end] = min(((*splits[b], int(b)) if b else () for b in cheapest), key=lambda path: (len(path), path))
    return splits[days]


def location_change_points(current: DataFrame, min_days: int = 7) -> DataFrame:
    """Dates on which a place's share of all violations changed for ``min_days`` days or more.

    ``current`` has one row per violation. Its calendar holds the dates with any record. Each place is one
    task's work, on one number per date, so neither a busy place nor a large feed makes it grow.
    """
    daily = current.groupBy("Location", F.to_date("Timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    calendar = daily.groupBy("day").agg(F.sum("n").alias("n")).orderBy("day").collect()  # one row per date
    days = [r.day for r in calendar]
    position = {day: i for i, day in enumerate(days)}
    totals = np.array([r.n for r in calendar], dtype=np.int64)

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(days), dtype=np.int64)
        counts[[position[day] for day in rows["day"]]] = rows["n"]
        ends = [0, *change_positions(counts, totals, min_days), len(days)]
        shares = [counts[a:b].sum() / totals[a:b].sum() for a, b in zip(ends, ends[1:])]
        found = [(rows["Location"].iloc[0], days[at], *pair) for at, pair in zip(ends[1:-1], zip(shares, shares[1:]))]
        return pd.DataFrame(found, columns=["Location", "Change_Date", "Share_Before", "Share_After"])

    return daily.groupBy("Location").applyInPandas(changes, CHANGE_SCHEMA)
