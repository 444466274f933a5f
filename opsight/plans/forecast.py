"""Forecasting orders per day and shift period from their trend, season and weekday."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.datetime_text import parse_us_date
from opsight.plans.links import timings_with_shifts

HORIZON_DAYS = 28
# Keeps effects small that few days speak for, such as the season of a history under a year.
RIDGE = 1e-3


def daily_orders(od: DataFrame, om: DataFrame, sm: DataFrame) -> DataFrame:
    """Distinct orders per order date and shift period: shift_time, order_date, orders.

    An order counts on every valid date of its lines, in every period that it was timed in.
    """
    dates = od.select("order_id", parse_us_date("order_date").alias("order_date")).where("order_date IS NOT NULL").distinct()
    periods = timings_with_shifts(om.select("order_id", "shift_id"), sm.select("shift_id", "shift_time"))
    both = dates.join(periods.select("order_id", "shift_time").distinct(), "order_id")
    return both.groupBy("shift_time", "order_date").agg(F.count(F.lit(1)).alias("orders"))


def day_effects(days: np.ndarray) -> np.ndarray:
    """Columns for level, yearly trend, season and weekday of days counted from 1970."""
    year = days / 365.25
    season = [wave(2 * np.pi * k * year) for k in (1, 2) for wave in (np.sin, np.cos)]
    weekdays = [(days % 7 == k).astype(float) for k in range(6)]
    return np.column_stack([np.ones(len(days)), year - 50, *season, *weekdays])


def expected_orders(days: np.ndarray, orders: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Orders expected on the ``wanted`` days by a ridge regression on the roots of past ones.

    Roots make the noise of busy and quiet days alike. Without past days nothing is expected.
    """
    if not len(days):
        return np.zeros(len(wanted))
    x = day_effects(days)
    penalty = RIDGE * len(days) * np.eye(x.shape[1])
    penalty[0, 0] = 1e-9
    weights = np.linalg.solve(x.T @ x + penalty, x.T @ np.sqrt(orders))
    return np.maximum(day_effects(wanted) @ weights, 0) ** 2


def order_forecast(daily: DataFrame, sm: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Orders and forecasts per period for the last ``horizon`` days and as many to come.

    Forecasts of past days learn only from the days before them, so they show how far off those
    of coming days may be. ``daily`` comes from ``daily_orders`` and is read twice, so pass a
    stored table; each period is one small series of days. Without any orders there are no rows.
    """
    schema = "shift_time string, order_date date, orders long, forecast double"
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    if last is None:
        return daily.sparkSession.createDataFrame([], schema)
    day = F.explode(F.sequence(F.lit(first), F.lit(last + timedelta(horizon)))).alias("order_date")
    calendar = sm.select("shift_time").distinct().select("shift_time", day)
    series = calendar.join(daily, ["shift_time", "order_date"], "left").fillna(0, ["orders"])
    today = (last - date(1970, 1, 1)).days

    def forecast(period: pd.DataFrame) -> pd.DataFrame:
        # Sums of doubles depend on their order, and a shuffle brings the days in any.
        period = period.sort_values("order_date")
        days = (pd.to_datetime(period["order_date"]) - pd.Timestamp(0)).dt.days.to_numpy()
        orders = period["orders"].to_numpy()
        parts = []
        for since in (today - horizon, today):
            known, wanted = days <= since, (days > since) & (days <= since + horizon)
            part = period[wanted].assign(forecast=expected_orders(days[known], orders[known], days[wanted]))
            parts.append(part.assign(orders=part["orders"].astype("Int64").where(days[wanted] <= today)))
        return pd.concat(parts)

    return series.groupBy("shift_time").applyInPandas(forecast, schema)
