"""Forecast daily earnings with an exponential trend and multiplicative day-of-week seasonality.

Spark aggregates the orders to daily totals; the eight coefficients are fitted to them on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from exportlake import sizing
from exportlake.functions.times import DAY
from exportlake.operators import reports
from exportlake.operators.entities import Entities
from exportlake.tables import TOTAL_TYPE

_IRLS_ITERATIONS = 30
# The Huber loss switches from quadratic to linear at this multiple of the median absolute error.
_HUBER_DELTA = 2.0


def forecast_earnings(
    entities: Entities, train_start: date, train_end: date, horizon: int
) -> DataFrame:
    """Fit on `train_start` through `train_end`; return `forecast` and `actual` for the next `horizon` days."""
    train_days = [
        train_start + offset * DAY
        for offset in range((train_end - train_start).days + 1)
    ]
    forecast_days = [train_end + offset * DAY for offset in range(1, horizon + 1)]
    daily = reports.daily_earnings(entities).filter(
        col("order_date").between(train_start, forecast_days[-1])
    )
    totals = dict(sizing.collect_control_rows(daily.dropna(), "days"))
    forecasts = extrapolate(
        {day: float(totals.get(day, 0)) for day in train_days}, forecast_days
    )
    rows = [
        (day, totals.get(day, Decimal(0)), value)
        for day, value in zip(forecast_days, forecasts, strict=True)
    ]
    schema = f"order_date date, actual {TOTAL_TYPE}, forecast double"
    return sizing.create_control_df(entities.orders.sparkSession, rows, schema)


def extrapolate(history: dict[date, float], days: Sequence[date]) -> list[float]:
    """Forecast earnings for `days` from the daily totals in `history`.

    Uses robust regression on log earnings so promotional spikes do not inflate the fit. Days without
    positive earnings are excluded, as their log is undefined. A weekday with mostly such days is forecast as zero.
    """
    active_days = [day for day, total in history.items() if total > 0]
    if not active_days:
        return [0.0] * len(days)
    log_earnings = np.log([history[day] for day in active_days])
    baseline = np.median(log_earnings)
    reference_day = active_days[len(active_days) // 2]

    def build_design_matrix(dates: Sequence[date]) -> np.ndarray:
        weeks = [(day - reference_day).days / 7 for day in dates]
        return np.column_stack([weeks, np.eye(7)[[day.weekday() for day in dates]]])

    x_train = build_design_matrix(active_days)
    weights = np.ones(len(active_days))
    ridge = np.diag([10.0] + [0.1] * 7)
    for _ in range(_IRLS_ITERATIONS):
        weighted_xt = x_train.T * weights
        coefficients = np.linalg.solve(
            weighted_xt @ x_train + ridge, weighted_xt @ (log_earnings - baseline)
        )
        abs_residuals = np.abs(log_earnings - baseline - x_train @ coefficients) + 1e-9
        weights = np.minimum(
            1.0, _HUBER_DELTA * np.median(abs_residuals) / abs_residuals
        )

    def is_usually_active(weekday: int) -> bool:
        was_active = [
            total > 0 for day, total in history.items() if day.weekday() == weekday
        ]
        return 2 * sum(was_active) >= len(was_active)

    forecasts = np.exp(baseline + build_design_matrix(days) @ coefficients)
    return [
        float(value) * is_usually_active(day.weekday())
        for day, value in zip(days, forecasts, strict=True)
    ]
