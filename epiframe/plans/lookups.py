"""Lookups answered from the store, or from the message feed where it has nothing.

While a table is being reloaded its lookups still get an answer. One answer
never mixes the two sources: an answer is a whole lookup, or for the country
lookups one country's series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators import envelope
from epiframe.operators.latest import latest_per_key, newest_row
from epiframe.plans.ingest import ingest_table
from epiframe.session import materialize

#: Lookup and the table that answers it.
LOOKUPS = {
    "world": "realtime_global_stats",
    "continents": "continent_stats",
    "global_history": "daily_global_history",
    "global_vaccines": "daily_vaccine_global",
    "country_history": "daily_country_history",
    "country_vaccines": "daily_vaccine_country",
}
MEASURES = ["cases", "deaths", "doses"]


def lookup_rows(rows: DataFrame, lookup: str, country: DataFrame) -> DataFrame:
    """The answer of one lookup from its table's rows.

    Column ``asked`` names the part that is answered as a whole: the country
    for the country lookups, else the empty text.
    """
    newest_first = [F.col("collected_at").desc()] if "collected_at" in rows.columns else None
    entity, asked = F.lit(None).cast("string"), F.lit("")
    if lookup == "world":
        rows = newest_row(rows, newest_first)
    elif lookup == "continents":
        rows = latest_per_key(rows, ["continent"], newest_first)
        entity = F.col("continent")
    elif "country_code" in rows.columns:
        rows = rows.join(country.select("country_code"), "country_code", "left_semi")
        entity = asked = F.col("country_code")
    day = F.to_date("collected_at") if newest_first else F.col("stat_date")
    measures = [(F.col(m) if m in rows.columns else F.lit(None)).cast("bigint").alias(m)
                for m in MEASURES]
    return rows.select(F.lit(lookup).alias("lookup"), asked.alias("asked"), entity.alias("entity"),
                       day.alias("stat_date"), *measures)


def _all_lookups(tables: dict[str, DataFrame], country: DataFrame) -> DataFrame:
    out = None
    for lookup, table in LOOKUPS.items():
        rows = lookup_rows(tables[table], lookup, country)
        out = rows if out is None else out.unionByName(rows)
    return out


def lookup_fallback(store: dict[str, DataFrame], country: DataFrame,
                    messages: DataFrame) -> DataFrame:
    """Every lookup's rows with their source, ``db`` or ``feed``.

    The topic is parsed once for all tables. A lookup that neither source can
    answer gives no row.
    """
    types = [envelope.TYPE_OF_TABLE[t] for t in ("country", *LOOKUPS.values())]
    records = materialize(envelope.feed_records(envelope.messages_of_types(messages, types)))
    fed = {t: ingest_table(messages, country, t, records) for t in LOOKUPS.values()}
    stored = _all_lookups(store, country)
    answered = stored.select("lookup", "asked").distinct()
    missing = _all_lookups(fed, country).join(answered, ["lookup", "asked"], "left_anti")
    return (stored.withColumn("source", F.lit("db"))
            .unionByName(missing.withColumn("source", F.lit("feed"))).drop("asked"))
