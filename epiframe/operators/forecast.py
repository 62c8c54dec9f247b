"""Per-series forecasting over every (key, measure) series at once.

Training: the last 60 days up to ``as_of`` (``as_of - 60 < stat_date <=
as_of``), no gap fill, NULL recovered read as 0. A series needs at least ten
rows and no NULL value to be forecast.

The linear forecast is pure Spark aggregates. ARIMA(1,1,1) runs as a grouped
pandas function: each group is one series of at most 60 rows, so no task ever
holds more than one small series at a time.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators import arima

TRAINING_DAYS = 60
MIN_ROWS = 10
FIT_POINTS = 30
Z95 = 1.96
MEASURES = ["cases", "deaths", "recovered"]


def clamp_days(days: int) -> int:
    return max(3, min(30, int(days)))


def training_set(history: DataFrame, keys: list[str], as_of: dt.date) -> DataFrame:
    """(keys, measure, stat_date, y, eligible) for the training window."""
    window = ((F.col("stat_date") > F.date_sub(F.lit(as_of), TRAINING_DAYS))
              & (F.col("stat_date") <= F.lit(as_of)))
    rows = history.filter(window).select(
        *keys, "stat_date", F.col("cases").cast("bigint").alias("cases"),
        F.col("deaths").cast("bigint").alias("deaths"),
        F.coalesce(F.col("recovered"), F.lit(0)).cast("bigint").alias("recovered"))
    long = rows.unpivot([*keys, "stat_date"], MEASURES, "measure", "y")
    series = Window.partitionBy(*keys, "measure")
    eligible = ((F.count(F.lit(1)).over(series) >= MIN_ROWS)
                & (F.count_if(F.col("y").isNull()).over(series) == 0))
    return long.select(*keys, "measure", "stat_date", "y", eligible.alias("eligible"))


def linear_forecast(training: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Least squares on each eligible series' last ``min(30, rows)`` points,
    ``x`` by position; bands of +-1.96 population deviations of those points.
    All rounding is half-even and floored at 0."""
    series = [*keys, "measure"]
    ordered = Window.partitionBy(*series).orderBy(F.col("stat_date").desc())
    whole = Window.partitionBy(*series)
    pts = (training.filter(F.col("eligible"))
           .withColumn("_rn", F.row_number().over(ordered))
           .withColumn("_n", F.least(F.count(F.lit(1)).over(whole), F.lit(FIT_POINTS)))
           .withColumn("_last", F.max("stat_date").over(whole))
           .filter(F.col("_rn") <= FIT_POINTS)
           .withColumn("_x", (F.col("_n") - F.col("_rn")).cast("double"))
           .withColumn("_y", F.col("y").cast("double")))
    fit = pts.groupBy(*series).agg(
        F.regr_slope("_y", "_x").alias("_b"), F.regr_intercept("_y", "_x").alias("_a"),
        F.stddev_pop("_y").alias("_s"), F.max("_n").alias("_n"), F.max("_last").alias("_last"))
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(int(days)))))
    value = F.greatest(F.lit(0.0), F.bround(F.col("_a") + F.col("_b") * (F.col("_n") + F.col("step") - 1), 0))
    out = steps.withColumn("value", value)
    band = F.lit(Z95) * F.col("_s")
    return out.select(
        *series, F.col("step").cast("int").alias("step"),
        F.date_add(F.col("_last"), F.col("step")).alias("stat_date"),
        F.col("value").cast("bigint").alias("value"),
        F.greatest(F.lit(0.0), F.bround(F.col("value") - band, 0)).cast("bigint").alias("lower"),
        F.greatest(F.lit(0.0), F.bround(F.col("value") + band, 0)).cast("bigint").alias("upper"))


# ------------------------------------------------------------ ARIMA(1,1,1)

def _half_even_floor0(x: np.ndarray) -> np.ndarray:
    return np.maximum(0, np.round(x)).astype("int64")


def _ship_code() -> None:
    """Ship the fitting code with the functions that use it, so Python workers need
    only NumPy and pandas, not this package installed."""
    for module in (arima, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def arima_models(training: DataFrame, keys: list[str]) -> DataFrame:
    """The most likely ARIMA(1,1,1) model of every eligible series; ``fitted`` is false
    and the parameters are NULL where a series never changes."""
    series = [*keys, "measure"]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        w = np.diff(pdf.sort_values("stat_date")["y"].to_numpy(dtype=float))
        model = arima.fit(w)
        phi, theta, sigma2, loglik = model or (None,) * 4
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in series}, "n_diffs": len(w),
                              "fitted": model is not None, "phi": phi, "theta": theta,
                              "sigma2": sigma2, "loglik": loglik}])

    _ship_code()
    schema = ", ".join([f"{k} string" for k in series] + [
        "n_diffs int, fitted boolean, phi double, theta double, sigma2 double, loglik double"])
    return (training.filter(F.col("eligible")).select(*series, "stat_date", "y")
            .groupBy(*series).applyInPandas(fit_group, schema))


def arima_forecast(training: DataFrame, keys: list[str], days: int) -> DataFrame:
    """ARIMA(1,1,1) for every eligible series; series whose fit fails fall back
    to the linear forecast. Adds ``method_used``."""
    series = [*keys, "measure"]
    schema = ", ".join([f"{k} string" for k in keys] + [
        "measure string", "step int", "stat_date date", "value bigint", "lower bigint",
        "upper bigint"])
    days = int(days)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("stat_date")
        result = arima.forecast(pdf["y"].to_numpy(dtype=float), days)
        if result is None:
            return pd.DataFrame(columns=[*series, "step", "stat_date", "value", "lower", "upper"])
        mean, spread = result
        last = pd.Timestamp(pdf["stat_date"].iloc[-1])
        out = {k: pdf[k].iloc[0] for k in series}
        value = _half_even_floor0(mean)
        return pd.DataFrame({
            **{k: [v] * days for k, v in out.items()},
            "step": np.arange(1, days + 1, dtype="int32"),
            "stat_date": [(last + pd.Timedelta(days=int(s))).date() for s in range(1, days + 1)],
            "value": value, "lower": _half_even_floor0(mean - Z95 * spread),
            "upper": _half_even_floor0(mean + Z95 * spread)})

    _ship_code()
    eligible = training.filter(F.col("eligible")).select(*series, "stat_date", "y")
    fitted = eligible.groupBy(*series).applyInPandas(fit_group, schema)
    # The linear forecast is cheap enough to make for every series, so that the
    # fits run once and are only joined to it.
    linear = linear_forecast(training, keys, days)
    same = [linear[c].eqNullSafe(fitted[c]) for c in (*series, "step")]
    has_fit = fitted["value"].isNotNull()
    return linear.join(fitted, same, "left").select(
        *[linear[c] for c in (*series, "step", "stat_date")],
        *[F.when(has_fit, fitted[c]).otherwise(linear[c]).alias(c)
          for c in ("value", "lower", "upper")],
        F.when(has_fit, "arima").otherwise("linear").alias("method_used"))
