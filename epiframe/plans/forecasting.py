"""Forecast jobs: world and per-country history followed by forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.forecast import (MEASURES, arima_forecast, arima_models, clamp_days,
                                         linear_forecast, training_set)
from epiframe.tables import read_table

FORECAST_AS_OF = dt.date(2023, 3, 9)
METHODS = ("linear", "arima")


def _forecast(training: DataFrame, keys: list[str], days: int, method: str) -> DataFrame:
    if method == "linear":
        return linear_forecast(training, keys, days)
    if method == "arima":
        return arima_forecast(training, keys, days).drop("method_used")
    raise ValueError(f"unknown forecast method {method!r}; expected one of {METHODS}")


def history_and_forecast(history: DataFrame, keys: list[str], as_of: dt.date, days: int = 7,
                         method: str = "linear") -> DataFrame:
    """Training rows as kind 'history', then forecasts of eligible series as
    kind 'forecast'; forecast dates count on from each series' last date."""
    days = clamp_days(days)
    training = training_set(history, keys, as_of)
    past = training.select(
        *keys, F.lit("history").alias("kind"), "measure", "stat_date",
        F.lit(None).cast("int").alias("step"), F.col("y").alias("value"),
        F.lit(None).cast("bigint").alias("lower"), F.lit(None).cast("bigint").alias("upper"))
    ahead = _forecast(training, keys, days, method).select(
        *keys, F.lit("forecast").alias("kind"), "measure", "stat_date", "step", "value",
        "lower", "upper")
    return past.unionByName(ahead)


def forecast_backtest(history: DataFrame, keys: list[str], as_of: dt.date, holdout: int = 7,
                      methods: tuple[str, ...] = METHODS) -> DataFrame:
    """Held-out accuracy of each forecast method for every series.

    Each series is trained as of ``as_of - holdout`` days and forecast
    ``holdout`` days ahead; the forecasts are joined by date to the rows that
    were held out (``as_of - holdout < stat_date <= as_of``, NULL recovered
    read as 0). Per (keys, measure, method): ``n`` matched days, mean
    absolute error, mean absolute percentage error (days with a zero actual
    skipped) and the share of actuals inside the forecast band.
    """
    cutoff = as_of - dt.timedelta(days=int(holdout))
    training = training_set(history, keys, cutoff)
    actual_rows = history.filter((F.col("stat_date") > F.lit(cutoff))
                                 & (F.col("stat_date") <= F.lit(as_of))).select(
        *keys, "stat_date", F.col("cases").cast("bigint").alias("cases"),
        F.col("deaths").cast("bigint").alias("deaths"),
        F.coalesce(F.col("recovered"), F.lit(0)).cast("bigint").alias("recovered"))
    actual = actual_rows.unpivot([*keys, "stat_date"], MEASURES, "measure", "actual")
    parts = []
    for method in methods:
        predicted = _forecast(training, keys, int(holdout), method).select(
            *keys, "measure", "stat_date", "value", "lower", "upper")
        parts.append(predicted.withColumn("method", F.lit(method)))
    forecasts = parts[0]
    for part in parts[1:]:
        forecasts = forecasts.unionByName(part)
    joined = forecasts.join(actual, [*keys, "measure", "stat_date"]).filter(
        F.col("actual").isNotNull())
    error = F.abs(F.col("value") - F.col("actual"))
    inside = (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))
    return joined.groupBy(*keys, "measure", "method").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(error).alias("mae"),
        (F.avg(F.try_divide(error, F.nullif(F.col("actual"), F.lit(0)))) * 100).alias("mape"),
        F.avg(inside.cast("double")).alias("coverage"))


def forecast_backtest_job(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                          holdout: int = 7) -> DataFrame:
    return forecast_backtest(read_table(spark, root, "daily_country_history"), ["country_code"],
                             as_of, holdout)


def forecast_training_set_job(spark: SparkSession, root: str,
                              as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    return training_set(read_table(spark, root, "daily_country_history"), ["country_code"], as_of)


def forecast_linear_job(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                        days: int = 7) -> DataFrame:
    training = training_set(read_table(spark, root, "daily_country_history"), ["country_code"], as_of)
    return linear_forecast(training, ["country_code"], days)


def forecast_arima_job(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                       days: int = 7) -> DataFrame:
    training = training_set(read_table(spark, root, "daily_country_history"), ["country_code"], as_of)
    return arima_forecast(training, ["country_code"], clamp_days(days))


def arima_fit_job(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    history = read_table(spark, root, "daily_country_history")
    return arima_models(training_set(history, ["country_code"], as_of), ["country_code"])


def forecast_global_job(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                        days: int = 7, method: str = "linear") -> DataFrame:
    return history_and_forecast(read_table(spark, root, "daily_global_history"), [], as_of,
                                days, method)


def forecast_country_job(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                         days: int = 7, method: str = "linear") -> DataFrame:
    return history_and_forecast(read_table(spark, root, "daily_country_history"),
                                ["country_code"], as_of, days, method)


# ------------------------------------------------- reference SQL (DuckDB)

def _training_sql(table: str, key: str) -> str:
    key_col = f"{key}, " if key else ""
    return f"""
WITH t AS (
  SELECT {key_col}stat_date, cases, deaths, coalesce(recovered, 0) AS recovered FROM {table}
  WHERE stat_date > DATE '2023-03-09' - INTERVAL 60 DAY AND stat_date <= DATE '2023-03-09'),
u AS (
  SELECT {key_col}'cases' AS measure, stat_date, cases AS y FROM t UNION ALL
  SELECT {key_col}'deaths', stat_date, deaths FROM t UNION ALL
  SELECT {key_col}'recovered', stat_date, recovered FROM t),
s AS (SELECT {key_col}measure, count(*) AS cnt, count(y) AS nn, max(stat_date) AS last_date
      FROM u GROUP BY ALL),
tr AS (SELECT u.*, (s.cnt >= 10 AND s.nn = s.cnt) AS eligible, s.cnt, s.last_date
       FROM u JOIN s USING ({key_col}measure))
"""


def _linear_sql(key: str) -> str:
    key_col = f"{key}, " if key else ""
    part = f"PARTITION BY {key_col}measure"
    return f"""
, r AS (SELECT *, row_number() OVER ({part} ORDER BY stat_date DESC) AS rn, least(cnt, 30) AS n
        FROM tr WHERE eligible),
fit AS (SELECT {key_col}measure, any_value(n) AS n, any_value(last_date) AS last_date,
               regr_slope(y, n - rn) AS b, regr_intercept(y, n - rn) AS a, stddev_pop(y) AS sd
        FROM r WHERE rn <= 30 GROUP BY ALL),
v AS (SELECT fit.*, st.step, greatest(0, round_even(a + b * (n + st.step - 1), 0)) AS value
      FROM fit, range(1, 8) AS st(step)),
fc AS (SELECT {key_col}measure, CAST(step AS INTEGER) AS step,
              CAST(last_date + CAST(step AS INTEGER) AS DATE) AS stat_date,
              CAST(value AS BIGINT) AS value,
              CAST(greatest(0, round_even(value - 1.96 * sd, 0)) AS BIGINT) AS lower,
              CAST(greatest(0, round_even(value + 1.96 * sd, 0)) AS BIGINT) AS upper FROM v)
"""


FORECAST_TRAINING_SET_SQL = _training_sql("daily_country_history", "country_code") + """
SELECT country_code, measure, stat_date, y, eligible FROM tr
"""

FORECAST_LINEAR_SQL = (_training_sql("daily_country_history", "country_code")
                       + _linear_sql("country_code") + "SELECT * FROM fc")

FORECAST_COUNTRY_SQL = (_training_sql("daily_country_history", "country_code")
                        + _linear_sql("country_code") + """
SELECT country_code, 'history' AS kind, measure, stat_date, CAST(NULL AS INTEGER) AS step, y AS value,
       CAST(NULL AS BIGINT) AS lower, CAST(NULL AS BIGINT) AS upper FROM tr
UNION ALL
SELECT country_code, 'forecast', measure, stat_date, step, value, lower, upper FROM fc
""")

FORECAST_GLOBAL_SQL = (_training_sql("daily_global_history", "")
                       + _linear_sql("") + """
SELECT 'history' AS kind, measure, stat_date, CAST(NULL AS INTEGER) AS step, y AS value,
       CAST(NULL AS BIGINT) AS lower, CAST(NULL AS BIGINT) AS upper FROM tr
UNION ALL
SELECT 'forecast', measure, stat_date, step, value, lower, upper FROM fc
""")
