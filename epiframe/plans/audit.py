"""Findings in the stored fact tables, to be looked at before anyone reports from them.

Checks: ``copy`` (rows beyond the first with one key), ``orphan`` (countries that the
dimension lacks), ``gap`` (days without a row in a daily table), ``missing`` (NULL
measures) and ``fall`` (a cumulative measure below its value before).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.operators.carry import previous_known
from epiframe.session import run_folder
from epiframe.tables import read_table, write_table

FACT_TABLES = [name for name in schemas.STORED_TABLES if name != "country"]
MEASURES = ["cases", "deaths", "recovered", "doses"]
FINDING = ("array<struct<check_name: string, measure: string, n: bigint, day: date>>")


def _tables_with(column: str) -> list[str]:
    return [name for name in FACT_TABLES if column in schemas.TABLES[name].fieldNames()]


def fact_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All fact tables in one layout: table_name, entity (country, continent, or NULL for
    the world), time and the measures, NULL where a table has none."""
    parts = []
    for name, rows in tables.items():
        entity = next((c for c in ("country_code", "continent") if c in schemas.KEYS[name]), None)
        time = next(c for c in ("stat_date", "collected_at") if c in schemas.KEYS[name])
        parts.append(rows.select(
            F.lit(name).alias("table_name"),
            (F.col(entity) if entity else F.lit(None).cast("string")).alias("entity"),
            F.col(time).cast("timestamp").alias("time"),
            *[(F.col(c) if c in rows.columns else F.lit(None).cast("bigint")).alias(c)
              for c in MEASURES]))
    return reduce(DataFrame.unionByName, parts)


def _finding(found: Column, check: str, measure: str | None = None, n: Column | None = None) -> Column:
    row = F.struct(F.lit(check), F.lit(measure), F.lit(1) if n is None else n, F.to_date("time"))
    return F.when(found, F.array(row)).otherwise(F.array()).cast(FINDING)


def audit_findings(tables: dict[str, DataFrame], country: DataFrame) -> DataFrame:
    """Every finding: table_name, entity, time, check_name, measure, n, day.

    ``n`` is 1, but for copies, of which a key has one row with their number. A gap has
    one row per day that lacks; its time is that of the row behind the gap. The checks
    other than ``copy`` see repeated rows once.
    """
    keys = ["table_name", "entity"]
    once = fact_rows(tables).groupBy(*keys, "time").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(*MEASURES)).alias("m")).select(
        *keys, "time", "rows", "m.*")
    known = country.select(F.col("country_code").alias("_known")).distinct()
    rows = previous_known(once.withColumn("day", F.to_date("time")), keys, "time", ["day", *MEASURES])
    rows = rows.join(known, F.col("entity") == F.col("_known"), "left")

    table = F.col("table_name")
    lacking = F.when(table.isin(_tables_with("stat_date"))
                     & (F.datediff("day", "previous_day") > 1),
                     F.sequence(F.date_add("previous_day", 1), F.date_sub("day", 1)))
    gaps = F.transform(lacking, lambda day: F.struct(
        F.lit("gap"), F.lit(None).cast("string"), F.lit(1), day)).cast(FINDING)
    findings = [_finding(F.col("rows") > 1, "copy", n=F.col("rows") - 1),
                _finding(table.isin(_tables_with("country_code")) & F.col("_known").isNull(), "orphan"),
                F.coalesce(gaps, F.array().cast(FINDING))]
    for c in MEASURES:
        measured = table.isin(_tables_with(c))
        findings += [_finding(measured & F.col(c).isNull(), "missing", c),
                     _finding(F.col(c) < F.col(f"previous_{c}"), "fall", c)]
    return rows.select(*keys, "time", F.inline(F.concat(*findings)))


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Number and first and last day of the findings per table, entity, check and measure."""
    return findings.groupBy("table_name", "entity", "check_name", "measure").agg(
        F.sum("n").alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def store_quality_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every finding to a table of its own and sum them up."""
    findings = audit_findings({name: read_table(spark, root, name) for name in FACT_TABLES},
                              read_table(spark, root, "country"))
    path = write_table(findings, run_folder(spark, "audit"), "findings")
    return summarize_findings(spark.read.schema(findings.schema).parquet(path))


def _table_sql(name: str) -> str:
    """The findings of one table, in SQL."""
    names = schemas.TABLES[name].fieldNames()
    entity = next((c for c in ("country_code", "continent") if c in names), "CAST(NULL AS VARCHAR)")
    time = "stat_date" if "stat_date" in names else "collected_at"
    rows = f"(SELECT DISTINCT {entity} AS entity, {time} AS t, * FROM {name})"
    parts = [f"SELECT entity, 'copy' AS check_name, NULL AS measure, n - 1 AS n, t AS d FROM ("
             f"SELECT {entity} AS entity, {time} AS t, count(*) AS n FROM {name} GROUP BY ALL) WHERE n > 1"]
    if "country_code" in names:
        parts.append(f"SELECT entity, 'orphan', NULL, 1, t FROM {rows} "
                     "WHERE entity NOT IN (SELECT country_code FROM country)")
    if time == "stat_date":
        parts.append(f"SELECT entity, 'gap', NULL, 1, d FROM (SELECT entity, "
                     f"unnest(generate_series(min(t), max(t), INTERVAL 1 DAY)) AS d FROM {rows} GROUP BY 1) g "
                     f"WHERE NOT EXISTS (SELECT 1 FROM {rows} r WHERE r.t = g.d "
                     "AND r.entity IS NOT DISTINCT FROM g.entity)")
    for c in MEASURES:
        if c in names:
            parts.append(f"SELECT entity, 'missing', '{c}', 1, t FROM {rows} WHERE {c} IS NULL")
            parts.append(f"SELECT entity, 'fall', '{c}', 1, t FROM (SELECT entity, t, {c} AS v, "
                         f"lag({c}) OVER (PARTITION BY entity ORDER BY t) AS p FROM {rows} "
                         f"WHERE {c} IS NOT NULL) WHERE v < p")
    return f"SELECT '{name}' AS table_name, * FROM ({' UNION ALL '.join(parts)})"


STORE_QUALITY_AUDIT_SQL = f"""
SELECT table_name, entity, check_name, measure, CAST(sum(n) AS BIGINT) AS n,
       CAST(min(d) AS DATE) AS first_day, CAST(max(d) AS DATE) AS last_day
FROM ({" UNION ALL ".join(_table_sql(name) for name in FACT_TABLES)}) GROUP BY ALL
"""
