"""Time series forecasting for market-level data, with one value per month."""

import numpy as np

MONTHS_PER_YEAR = 12
# Six months of history cannot separate trend from seasonality. The weight of the fitted change
# therefore ramps linearly from 0 at six months to 1 at nine months.
_SHRINKAGE_MONTHS = (6, 9)


def _fit_autoregression(values: np.ndarray, order: int) -> tuple[np.ndarray, float]:
    """Return Yule-Walker coefficients, oldest lag first, and noise variance. The fit is always stable."""
    padded = np.concatenate([values, np.zeros(order)])
    lag_products = np.array([padded @ np.roll(padded, lag) for lag in range(order + 1)])
    lags = np.arange(order)
    coefficients = np.linalg.lstsq(
        lag_products[abs(lags - lags[:, None])], lag_products[1:], rcond=None
    )[0]
    noise_variance = max(lag_products[0] - coefficients @ lag_products[1:], 0.0) / max(
        len(values) - order - 1, 1
    )
    return coefficients[::-1], noise_variance


def _forecast_ar2(
    initial_values: np.ndarray,
    coefficients: np.ndarray,
    noise_variance: float,
    steps: int,
) -> np.ndarray:
    """Return the means and variances of the next `steps` values of an AR(2) process."""
    values = list(initial_values)
    impulse_response = [0.0, 1.0]
    for _ in range(steps):
        values.append(coefficients @ values[-2:])
        impulse_response.append(coefficients @ impulse_response[-2:])
    return np.array(
        [values[2:], noise_variance * np.cumsum(np.square(impulse_response[1:-1]))]
    )


def _interpolate_gaps(series: dict[int, float]) -> np.ndarray:
    months = sorted(series)
    return np.interp(
        range(months[0], months[-1] + 1), months, [series[month] for month in months]
    )


def forecast_series(
    series: dict[int, float], future_months: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast means and variances of a monthly series for `future_months`.

    A year or less of history cannot separate seasonality from a level shift, so the forecast
    averages a model for each: a mean-reverting autoregression and a damped trend.
    """
    values = _interpolate_gaps(series)
    centred = values - values.mean()
    initial_values = np.append(0.0, centred)[-2:]
    steps = future_months[-1] - max(series)
    (damping,), trend_variance = _fit_autoregression(np.diff(values), order=1)
    ar_forecast = _forecast_ar2(
        initial_values, *_fit_autoregression(centred, order=2), steps
    )
    trend_forecast = _forecast_ar2(
        initial_values, np.array([-damping, 1 + damping]), trend_variance, steps
    )
    means, variances = ((ar_forecast + trend_forecast) / 2)[:, -len(future_months) :]
    return values.mean() + means, variances


def _baseline_forecast(values: np.ndarray, steps: int) -> np.ndarray:
    """Forecast `steps` values. With over a year of history, use each calendar month's mean change."""
    if len(values) > MONTHS_PER_YEAR:
        diffs = np.diff(values)
        mean_diffs = [
            diffs[(len(diffs) + step) % MONTHS_PER_YEAR :: MONTHS_PER_YEAR].mean()
            for step in range(steps)
        ]
        return values[-1] + np.cumsum(mean_diffs)
    forecast, _ = forecast_series(
        dict(enumerate(values)), range(len(values), len(values) + steps)
    )
    return values[-1] + np.interp(len(values), _SHRINKAGE_MONTHS, (0, 1)) * (
        forecast - values[-1]
    )


def backtested_forecast(
    series: dict[int, float], steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast means and variances for the next `steps` months.

    With a short history, the means shrink towards the last value. The one-step variance is the mean
    squared error of an expanding-window backtest over the last twelve months, and is assumed to grow
    linearly with the horizon.
    """
    values = _interpolate_gaps(series)
    test_months = range(1, len(values))[-MONTHS_PER_YEAR:]
    errors = [
        values[month] - _baseline_forecast(values[:month], 1)[0]
        for month in test_months
    ]
    mse = np.square(errors).sum() / max(len(errors), 1)
    return _baseline_forecast(values, steps), mse * np.arange(1, steps + 1)
