"""Readers of feed records into typed table rows, with a reason for every reject.

Each stored table has a record reader: where its key sits in the feed record,
which fields become which columns, and which fields must carry the right
JSON type for the record to be stored. A record gets the first outcome that
applies, in this order:

``bad_json``     the record is not a JSON object
``missing_key``  the key (code, continent or stat_date) is absent, null or empty
``bad_value``    the key or a checked field has the wrong JSON type, or the
                 date text does not parse
``orphan``       a country record whose code is not in the dimension
``duplicate``    a snapshot record losing to an earlier write of its key
``saved``        everything else (last-write losers included)

The first three are decided per record, without any shuffle. ``orphan`` needs
the (small) set of known codes and ``duplicate`` the first write per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions import jsonval as jv
from epiframe.operators.envelope import SEQ
from epiframe.operators.timeline import feed_date

I, N, S = jv.INTEGER, jv.NUMBER, jv.STRING


@dataclass(frozen=True)
class Field:
    column: str
    path: str
    kind: str
    spark_type: str
    checked: bool = True


def _counters(pairs: list[tuple[str, str]], spark_types: dict | None = None) -> list[Field]:
    spark_types = spark_types or {}
    return [Field(col, f"$.{name}", I, spark_types.get(col, "bigint")) for col, name in pairs]


# Snapshot counters: stored column and feed (camelCase) field.
COUNTRY_COUNTERS = _counters([
    ("updated", "updated"), ("cases", "cases"), ("today_cases", "todayCases"),
    ("deaths", "deaths"), ("today_deaths", "todayDeaths"), ("recovered", "recovered"),
    ("today_recovered", "todayRecovered"), ("active", "active"), ("critical", "critical"),
    ("tests", "tests"), ("population", "population")])

GLOBAL_COUNTERS = _counters([
    ("updated", "updated"), ("cases", "cases"), ("today_cases", "todayCases"),
    ("deaths", "deaths"), ("today_deaths", "todayDeaths"), ("recovered", "recovered"),
    ("today_recovered", "todayRecovered"), ("active", "active"), ("critical", "critical"),
    ("tests", "tests"), ("population", "population"),
    ("affected_countries", "affectedCountries")], {"affected_countries": "int"})

GLOBAL_RATES = [
    Field("cases_per_one_million", "$.casesPerOneMillion", N, "double", False),
    Field("deaths_per_one_million", "$.deathsPerOneMillion", N, "double", False),
    Field("tests_per_one_million", "$.testsPerOneMillion", N, "double", False)]

CONTINENT_COUNTERS = _counters([
    ("updated", "updated"), ("cases", "cases"), ("today_cases", "todayCases"),
    ("deaths", "deaths"), ("today_deaths", "todayDeaths"), ("recovered", "recovered"),
    ("active", "active"), ("critical", "critical"), ("tests", "tests"),
    ("population", "population")])

# Display attributes carried by a country snapshot record (never checked).
COUNTRY_DISPLAY = [
    Field("country_name", "$.country", S, "string", False),
    Field("continent", "$.continent", S, "string", False),
    Field("lat", "$.countryInfo.lat", N, "double", False),
    Field("long", "$.countryInfo.long", N, "double", False),
    Field("flag_url", "$.countryInfo.flag", S, "string", False)]

# Dimension attributes of a country_info record (stored names).
COUNTRY_INFO_ATTRS = [
    Field("country_name", "$.country_name", S, "string"),
    Field("iso3", "$.iso3", S, "string"),
    Field("geo_id", "$.geo_id", I, "int"),
    Field("latitude", "$.latitude", N, "double"),
    Field("longitude", "$.longitude", N, "double"),
    Field("continent", "$.continent", S, "string"),
    Field("flag_url", "$.flag_url", S, "string"),
    Field("latest_population", "$.latest_population", I, "bigint")]

# Dimension attributes as a country snapshot record carries them.
COUNTRY_FEED_ATTRS = [
    Field("country_name", "$.country", S, "string", False),
    Field("iso3", "$.countryInfo.iso3", S, "string", False),
    Field("geo_id", "$.countryInfo._id", I, "int", False),
    Field("latitude", "$.countryInfo.lat", N, "double", False),
    Field("longitude", "$.countryInfo.long", N, "double", False),
    Field("continent", "$.continent", S, "string", False),
    Field("flag_url", "$.countryInfo.flag", S, "string", False),
    Field("latest_population", "$.population", I, "bigint", False)]

HISTORY_COUNTS = _counters([("cases", "cases"), ("deaths", "deaths"), ("recovered", "recovered")])
DOSES = _counters([("doses", "doses")])


@dataclass(frozen=True)
class Reader:
    """How one table reads its records."""
    table: str
    code_path: str | None = None        # country code (or continent) key
    code_column: str = "country_code"
    dated: bool = False                 # keyed by stat_date text
    fields: tuple[Field, ...] = ()
    keys: tuple[str, ...] = ()          # stored key columns
    rule: str = "first"                 # first | last | upsert
    needs_known_code: bool = False      # code must be in the dimension
    resolve_names: bool = False         # code may be a country name


READERS = {
    "country": Reader("country", "$.country_code", fields=tuple(COUNTRY_INFO_ATTRS),
                      keys=("country_code",), rule="upsert"),
    "realtime_global_stats": Reader("realtime_global_stats", fields=tuple(GLOBAL_COUNTERS),
                                    keys=("collected_at",)),
    "realtime_country_stats": Reader("realtime_country_stats", "$.countryInfo.iso2",
                                     fields=tuple(COUNTRY_COUNTERS),
                                     keys=("collected_at", "country_code"),
                                     needs_known_code=True),
    "continent_stats": Reader("continent_stats", "$.continent", "continent",
                              fields=tuple(CONTINENT_COUNTERS), keys=("collected_at", "continent")),
    "daily_global_history": Reader("daily_global_history", dated=True,
                                   fields=tuple(HISTORY_COUNTS), keys=("stat_date",), rule="last"),
    "daily_country_history": Reader("daily_country_history", "$.country_code", dated=True,
                                    fields=tuple(HISTORY_COUNTS),
                                    keys=("stat_date", "country_code"), rule="last",
                                    needs_known_code=True),
    "daily_vaccine_global": Reader("daily_vaccine_global", dated=True, fields=tuple(DOSES),
                                   keys=("stat_date",), rule="last"),
    "daily_vaccine_country": Reader("daily_vaccine_country", "$.country_code", dated=True,
                                    fields=tuple(DOSES), keys=("stat_date", "country_code"),
                                    rule="last", resolve_names=True),
}


def lenient(rec: Column, fields) -> list[Column]:
    """Typed columns, NULL when absent, null or wrongly typed."""
    return [jv.typed(jv.get(rec, f.path), f.kind, f.spark_type).alias(f.column) for f in fields]


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _reader_exprs(reader: Reader) -> tuple[Column, Column, Column]:
    """(outcome, key_text, stat_date) expressions of one reader over ``rec``."""
    rec = F.col("rec")
    missing, wrong = [], []
    key_text = F.lit(None).cast("string")
    if reader.code_path:
        code = jv.get(rec, reader.code_path)
        key_text = jv.typed(code, S, "string")
        missing.append(code.isNull() | jv.is_json_null(code) | (key_text == ""))
        wrong.append(key_text.isNull())
    stat_date = F.lit(None).cast("date")
    if reader.dated:
        date_v = jv.get(rec, "$.stat_date")
        date_text = jv.typed(date_v, S, "string")
        stat_date = feed_date(date_text)
        missing.append(date_v.isNull() | jv.is_json_null(date_v) | (date_text == ""))
        wrong.append(stat_date.isNull())
    checks = [jv.type_ok(jv.get(rec, f.path), f.kind, f.spark_type)
              for f in reader.fields if f.checked]
    any_missing = F.lit(False)
    for m in missing:
        any_missing = any_missing | m
    any_wrong = F.lit(False)
    for w in wrong:
        any_wrong = any_wrong | w
    outcome = (F.when(~jv.is_object(rec), "bad_json")
               .when(any_missing, "missing_key")
               .when(any_wrong | ~_all(checks), "bad_value"))
    return outcome, key_text, stat_date


_EXPR_CACHE: dict = {}


def _cached(key, build):
    """Column expressions are unresolved, so one built set serves every
    DataFrame (every micro-batch) of the same Spark context."""
    from pyspark import SparkContext
    full_key = (SparkContext._active_spark_context.applicationId, key)
    if full_key not in _EXPR_CACHE:
        _EXPR_CACHE[full_key] = build()
    return _EXPR_CACHE[full_key]


def read_table_records(records: DataFrame, reader: Reader, extra: tuple[Field, ...] = ()) -> DataFrame:
    """Records of one table with typed columns and a per-record ``outcome``
    (``bad_json``, ``missing_key``, ``bad_value`` or NULL for a candidate).

    Output: partition, offset, position, ts, collected_at, table_name, rec,
    outcome, key_text (code or continent as written), stat_date, the fields.
    """
    outcome, key_text, stat_date = _cached(("reader", reader), lambda: _reader_exprs(reader))
    fields = _cached(("fields", reader.fields + tuple(extra)),
                     lambda: lenient(F.col("rec"), reader.fields + tuple(extra)))
    return records.filter(F.col("table_name") == reader.table).select(
        "partition", "offset", "position", "ts", "collected_at", "table_name", "rec",
        outcome.alias("outcome"), key_text.alias("key_text"), stat_date.alias("stat_date"),
        *fields)


def read_all_records(records: DataFrame) -> DataFrame:
    """Every record of every table (``topic_records`` output) in one layout: typed
    columns of its own table (others NULL), the per-record outcome, and the raw JSON
    of rejects. Messages of other types are left out.

    Each table has a projection of its own, small enough for generated code, so
    ``records`` is read once per table and should be written before
    (``session.materialize``).
    """
    place = ["partition", "offset", "position", "ts", "collected_at", "table_name"]
    raw = F.when(F.col("outcome").isNotNull(), F.to_json(F.col("rec"))).alias("raw")
    good = records.filter(F.col("message_outcome").isNull())
    out = records.filter(F.col("message_outcome") == "bad_json").select(
        *place, F.col("message_outcome").alias("outcome"), F.lit(None).cast("string").alias("key_text"),
        F.lit(None).cast("date").alias("stat_date"), F.col("raw_message").alias("raw"))
    for reader in READERS.values():
        out = out.unionByName(read_table_records(good, reader).select("*", raw).drop("rec"),
                              allowMissingColumns=True)
    return out


def known_codes(country: DataFrame, info_rows: DataFrame) -> DataFrame:
    """Codes of the stored dimension plus those of qualifying country_info
    records (one row per code). Bounded by the number of countries."""
    stored = country.select("country_code")
    fed = info_rows.filter(F.col("outcome").isNull()).select(F.col("key_text").alias("country_code"))
    return stored.unionByName(fed).distinct()


def name_resolver(country: DataFrame) -> DataFrame:
    """(name_key, name_code): trimmed country names owned by exactly one code."""
    names = country.filter(F.col("country_name").isNotNull()).select(
        F.trim(F.col("country_name")).alias("name_key"), "country_code")
    return (names.groupBy("name_key")
            .agg(F.count_distinct("country_code").alias("_n"), F.min("country_code").alias("name_code"))
            .filter(F.col("_n") == 1).drop("_n"))


def resolve_codes(rows: DataFrame, reader: Reader, known: DataFrame | None,
                  country: DataFrame | None) -> DataFrame:
    """Add ``code`` (the stored key value) and mark orphans.

    Dimension-sized lookups are joined without a hint: Spark broadcasts them
    when their measured size is small and falls back to a shuffle join
    otherwise.
    """
    if reader.resolve_names:
        codes = country.select(F.col("country_code").alias("_by_code"))
        names = name_resolver(country)
        joined = (rows.join(codes, rows["key_text"] == codes["_by_code"], "left")
                  .join(names, F.trim(rows["key_text"]) == names["name_key"], "left"))
        code = F.coalesce(F.col("_by_code"), F.col("name_code"))
        out = joined.withColumn("code", code).drop("_by_code", "name_key", "name_code")
        orphan = F.col("code").isNull()
    elif reader.needs_known_code:
        marks = known.select(F.col("country_code").alias("_known"))
        out = (rows.join(marks, rows["key_text"] == marks["_known"], "left")
               .withColumn("code", F.col("key_text")))
        orphan = F.col("_known").isNull()
        out = out.withColumn("_orphan", orphan).drop("_known")
        orphan = F.col("_orphan")
    else:
        out = rows.withColumn("code", F.col("key_text"))
        orphan = F.lit(False)
    out = out.withColumn("outcome", F.when(F.col("outcome").isNull() & orphan, "orphan")
                         .otherwise(F.col("outcome")))
    return out.drop("_orphan")


def key_columns(reader: Reader) -> list[Column]:
    """Stored key columns from a resolved record frame."""
    cols = []
    for k in reader.keys:
        if k in ("country_code", "continent"):
            cols.append(F.col("code").alias(k))
        else:
            cols.append(F.col(k))
    return cols


def seq_struct() -> Column:
    return F.struct(*[F.col(c) for c in SEQ])
