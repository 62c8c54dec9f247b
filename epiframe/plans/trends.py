"""How the epidemic moves in every country, from its cumulative daily history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.tables import read_table

#: How likely one infection leads to the next after 1, 2, ... 20 days, not yet scaled to 1.
INFECTIOUSNESS = [s * math.exp(-s / 2.5) for s in range(1, 21)]
WEEK = 7

def weekly_closings(history: DataFrame) -> DataFrame:
    """``cases`` and ``deaths`` per country and week, from its first week to its last.

    Weeks start on Monday and close with the newest known value up to their
    Sunday; a week without one carries the value of the week before.
    """
    weeks = history.groupBy("country_code", F.trunc("stat_date", "week").alias("week_start")).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("stat_date"))).alias(c)
          for c in ("cases", "deaths")])
    in_order = Window.partitionBy("country_code").orderBy("week_start")
    until = F.coalesce(F.date_sub(F.lead("week_start").over(in_order), 7), F.col("week_start"))
    return weeks.select(
        "country_code",
        F.sequence("week_start", until, F.expr("INTERVAL 7 DAYS")).alias("covered"),
        *[F.last(c, ignorenulls=True).over(in_order).alias(c) for c in ("cases", "deaths")]
    ).select("country_code", F.explode("covered").alias("week_start"), "cases", "deaths")


def weekly_incidence(history: DataFrame, country: DataFrame) -> DataFrame:
    """New cases and deaths per week, cases per 100,000 people and growth.

    Downward revisions give negative values. The rate is NULL without a known
    positive population, growth without new cases in the week before.
    """
    in_order = Window.partitionBy("country_code").orderBy("week_start")
    weeks = weekly_closings(history).select(
        "country_code", "week_start",
        *[(F.col(c) - F.lag(c).over(in_order)).alias(f"new_{c}") for c in ("cases", "deaths")])
    before = F.lag("new_cases").over(in_order)
    people = F.when(F.col("latest_population") > 0, F.col("latest_population"))
    return (weeks.withColumn("growth", F.col("new_cases") / F.when(before > 0, before))
            .join(country.select("country_code", people.alias("people")), "country_code", "left")
            .select("country_code", "week_start", "new_cases", "new_deaths",
                    (F.col("new_cases") * 100_000.0 / F.col("people")).alias("cases_per_100k"),
                    "growth"))


def weekly_incidence_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_incidence(read_table(spark, root, "daily_country_history"),
                            read_table(spark, root, "country"))


def daily_new_cases(history: DataFrame) -> DataFrame:
    """country_code, stat_date, day (0 for the first) and new_cases, for every calendar day.

    Cases between two known days are spread evenly over the days up to the later one.
    Downward revisions count as no cases. Rows with NULL cases are left out.
    """
    in_order = Window.partitionBy("country_code").orderBy("stat_date")
    known = history.where("cases IS NOT NULL").select(
        "country_code", "stat_date", "cases", F.lag("stat_date").over(in_order).alias("since"),
        F.lag("cases").over(in_order).alias("before"), F.min("stat_date").over(
            Window.partitionBy("country_code")).alias("first"))
    a_day = F.greatest((F.col("cases") - F.col("before")) / F.datediff("stat_date", "since"), F.lit(0.0))
    return known.select(
        "country_code", "first", F.coalesce(a_day, F.lit(0.0)).alias("new_cases"),
        F.explode(F.sequence(F.coalesce(F.date_add("since", 1), "stat_date"), "stat_date"))
        .alias("stat_date")).select(
        "country_code", "stat_date", F.datediff("stat_date", "first").alias("day"), "new_cases")


def reproduction_number(history: DataFrame) -> DataFrame:
    """How many people one case infects: a week's new cases over the infectious pressure
    of the cases before them. ``r`` is NULL where that pressure is below one case; the
    first week of a country is left out."""
    in_order = Window.partitionBy("country_code").orderBy("stat_date")
    week = in_order.rowsBetween(1 - WEEK, 0)
    total = sum(INFECTIOUSNESS)
    pressure = sum((F.lag("new_cases", s, 0.0).over(in_order) * (weight / total)
                    for s, weight in enumerate(INFECTIOUSNESS, 1)), F.lit(0.0))
    pressed = F.sum("pressure").over(week)
    return (daily_new_cases(history).withColumn("pressure", pressure)
            .select("country_code", "stat_date", "day", "new_cases",
                    F.when(pressed >= 1, F.sum("new_cases").over(week) / pressed).alias("r"))
            .where(F.col("day") >= WEEK).drop("day"))


def reproduction_number_job(spark: SparkSession, root: str) -> DataFrame:
    return reproduction_number(read_table(spark, root, "daily_country_history"))


REPRODUCTION_NUMBER_SQL = """
WITH h AS (SELECT country_code, stat_date, cases FROM daily_country_history WHERE cases IS NOT NULL),
d AS (
  SELECT country_code, min(stat_date) AS first,
         CAST(unnest(generate_series(min(stat_date), max(stat_date), INTERVAL 1 DAY)) AS DATE) AS stat_date
  FROM h GROUP BY country_code),
ends AS (
  SELECT d.*, b.stat_date AS bd, b.cases AS bc, a.stat_date AS ad, a.cases AS ac
  FROM d ASOF JOIN h a ON a.country_code = d.country_code AND a.stat_date >= d.stat_date
  ASOF LEFT JOIN h b ON b.country_code = d.country_code AND b.stat_date < d.stat_date),
i AS (SELECT country_code, first, stat_date,
             coalesce(greatest((ac - bc) / (ad - bd), 0), 0) AS new_cases FROM ends),
w AS (SELECT s, s * exp(-s / 2.5) / sum(s * exp(-s / 2.5)) OVER () AS weight
      FROM (SELECT CAST(unnest(range(1, 21)) AS INT) AS s)),
p AS (
  SELECT i.country_code, i.stat_date + w.s AS stat_date, sum(i.new_cases * w.weight) AS pressure
  FROM i, w GROUP BY ALL),
t AS (
  SELECT i.*, sum(new_cases) OVER week AS fresh, sum(coalesce(pressure, 0)) OVER week AS pressed
  FROM i LEFT JOIN p USING (country_code, stat_date)
  WINDOW week AS (PARTITION BY i.country_code ORDER BY i.stat_date ROWS 6 PRECEDING))
SELECT country_code, stat_date, new_cases, CASE WHEN pressed >= 1 THEN fresh / pressed END AS r
FROM t WHERE stat_date >= first + 7
"""

WEEKLY_INCIDENCE_SQL = """
WITH span AS (
  SELECT country_code, date_trunc('week', min(stat_date)) AS a, date_trunc('week', max(stat_date)) AS b
  FROM daily_country_history GROUP BY country_code),
weeks AS (
  SELECT country_code, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM span),
closing AS (
  SELECT w.country_code, w.week_start,
         arg_max(h.cases, h.stat_date) FILTER (h.cases IS NOT NULL) AS cases,
         arg_max(h.deaths, h.stat_date) FILTER (h.deaths IS NOT NULL) AS deaths
  FROM weeks w JOIN daily_country_history h
    ON h.country_code = w.country_code AND h.stat_date < w.week_start + 7
  GROUP BY ALL),
fresh AS (
  SELECT country_code, week_start,
         cases - lag(cases) OVER w AS new_cases, deaths - lag(deaths) OVER w AS new_deaths
  FROM closing WINDOW w AS (PARTITION BY country_code ORDER BY week_start)),
before AS (
  SELECT *, lag(new_cases) OVER (PARTITION BY country_code ORDER BY week_start) AS earlier FROM fresh)
SELECT b.country_code, week_start, new_cases, new_deaths,
       CASE WHEN latest_population > 0 THEN new_cases * 100000.0 / latest_population END
         AS cases_per_100k,
       CASE WHEN earlier > 0 THEN new_cases / earlier END AS growth
FROM before b LEFT JOIN country c ON c.country_code = b.country_code
"""
