"""Feed ingestion: from a landed message topic to the eight stored tables.

The pipeline is the same in batch and in streaming:

1. parse every envelope once and split payloads into records, each with its
   write order ``seq`` (``operators.envelope``);
2. read each table's records into typed rows with a per-record outcome
   (``operators.records``);
3. resolve country codes against the dimension (stored codes plus those of
   this feed's own ``country_info`` records, so dimension rows always apply
   before facts) and mark orphans;
4. apply the table's write rule (``operators.keyed``).

Rejected records are kept with a reason; ``ingest_audit`` proves that saved
plus rejected equals received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.functions import jsonval as jv
from epiframe.operators import envelope, keyed
from epiframe.operators.envelope import SEQ
from epiframe.operators.records import (COUNTRY_COUNTERS, COUNTRY_DISPLAY, COUNTRY_FEED_ATTRS,
                                        CONTINENT_COUNTERS, GLOBAL_COUNTERS, GLOBAL_RATES,
                                        READERS, key_columns, known_codes, lenient,
                                        read_table_records, resolve_codes, seq_struct)
from epiframe.session import materialize, run_folder
from epiframe.sources.feed import read_topic
from epiframe.tables import read_table, table_path, write_table

FIRST_WRITE_TABLES = ("realtime_global_stats", "realtime_country_stats", "continent_stats")
REJECT_REASONS = ("bad_json", "missing_key", "bad_value", "orphan", "duplicate")


# ------------------------------------------------------------ record layer

def resolved_records(records: DataFrame, country: DataFrame, table: str,
                     extra=(), info_records: DataFrame | None = None) -> DataFrame:
    """Records of one table, typed, with ``code`` resolved and ``outcome``
    up to ``orphan`` (NULL for a record that qualifies). The country feed's
    records come from ``info_records`` when given, else from ``records``."""
    rows = read_table_records(records, READERS[table], tuple(extra))
    info = read_table_records(records if info_records is None else info_records,
                              READERS["country"])
    return resolve_table_rows(rows, info, country, table)


def own_records(messages: DataFrame, table: str) -> DataFrame:
    """Records of one table's message type only (prefiltered before parsing)."""
    return envelope.feed_records(
        envelope.messages_of_types(messages, [envelope.TYPE_OF_TABLE[table]]))


def resolve_table_rows(rows: DataFrame, info_rows: DataFrame, country: DataFrame,
                       table: str) -> DataFrame:
    """Resolve codes of typed table rows against the stored dimension plus
    the typed ``country_info`` rows of the same feed."""
    reader = READERS[table]
    known = known_codes(country, info_rows) if reader.needs_known_code else None
    return resolve_codes(rows, reader, known, country)


def candidate_rows(resolved: DataFrame, table: str) -> DataFrame:
    """Qualifying records in stored columns plus the seq columns."""
    reader = READERS[table]
    fields = [F.col(f.column) for f in reader.fields]
    return (resolved.filter(F.col("outcome").isNull())
            .select(*key_columns(reader), *fields, *SEQ))


def apply_rule(candidates: DataFrame, table: str, stored: DataFrame | None = None) -> DataFrame:
    """The stored table after its write rule, in declared column order."""
    reader = READERS[table]
    columns = [f.name for f in schemas.TABLES[table].fields]
    keys = list(reader.keys)
    if reader.rule == "upsert":
        return keyed.upsert(stored.select(*columns), candidates.select(*columns, *SEQ), keys)
    chosen = (keyed.first_write(candidates, keys) if reader.rule == "first"
              else keyed.last_write(candidates, keys))
    return chosen.select(*columns)


def ingest_table(messages: DataFrame, country: DataFrame, table: str,
                 records: DataFrame | None = None) -> DataFrame:
    """One stored table built from a whole topic and the given dimension
    (``records``: the topic's records when already split, e.g. materialized
    once for several tables)."""
    if records is None:
        # each branch parses only its own message type: the table's records,
        # and the country feed's records for the known codes
        resolved = resolved_records(own_records(messages, table), country, table,
                                    info_records=own_records(messages, "country"))
    else:
        resolved = resolved_records(records, country, table)
    return apply_rule(candidate_rows(resolved, table), table,
                      country if table == "country" else None)


def record_outcomes(topic: DataFrame, country: DataFrame) -> DataFrame:
    """Every record and non-table message with its final outcome. ``topic`` is read once
    per table: write the split topic before (``session.materialize``).

    Columns: partition, offset, position, table_name, outcome, raw.
    """
    records = topic.filter(F.col("message_outcome").isNull()).drop("message_outcome", "raw_message")
    parts = [topic.filter(F.col("message_outcome").isNotNull()).select(
        "partition", "offset", "position", "table_name",
        F.col("message_outcome").alias("outcome"), F.col("raw_message").alias("raw"))]
    for table in schemas.STORED_TABLES:
        resolved = final_outcomes(resolved_records(records, country, table), table)
        parts.append(resolved.select(
            "partition", "offset", "position", "table_name", "outcome",
            F.when(F.col("outcome") != "saved", F.to_json(F.col("rec"))).alias("raw")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def final_outcomes(resolved: DataFrame, table: str) -> DataFrame:
    """Complete ``outcome`` of resolved records: ``duplicate`` for a
    qualifying snapshot record that loses to an earlier write of its key,
    ``saved`` for every other qualifying record.

    The first write per key is a grouped minimum (partially aggregated
    before its shuffle) joined back, so a hot key needs no single-task sort.
    """
    if table in FIRST_WRITE_TABLES:
        keys = ["collected_at"] + (["code"] if READERS[table].code_path else [])
        first = (resolved.filter(F.col("outcome").isNull())
                 .groupBy(*keys).agg(F.min(seq_struct()).alias("_first")))
        joined = resolved.join(first, keys, "left")
        outcome = (F.when(F.col("outcome").isNotNull(), F.col("outcome"))
                   .when(seq_struct() != F.col("_first"), "duplicate")
                   .otherwise("saved"))
        return joined.withColumn("outcome", outcome).drop("_first")
    return resolved.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("saved")))


def ingest_audit(messages: DataFrame, country: DataFrame) -> DataFrame:
    return (record_outcomes(materialize(envelope.topic_records(messages)), country).groupBy("table_name", "outcome")
            .agg(F.count(F.lit(1)).alias("n")))


def ingest_rejects(messages: DataFrame, country: DataFrame) -> DataFrame:
    return topic_rejects(materialize(envelope.topic_records(messages)), country)


def topic_rejects(topic: DataFrame, country: DataFrame) -> DataFrame:
    """The rejected records of a split topic, with position and reason."""
    return (record_outcomes(topic, country)
            .filter(F.col("outcome").isin(list(REJECT_REASONS)))
            .select("partition", "offset", "position", "table_name",
                    F.col("outcome").alias("reason"), "raw"))


# ------------------------------------------------------------ flatteners

def _object_records(messages: DataFrame, table: str) -> DataFrame:
    wanted = envelope.messages_of_types(messages, [envelope.TYPE_OF_TABLE[table]])
    records = envelope.feed_records(wanted)
    return records.filter((F.col("table_name") == table) & jv.is_object(F.col("rec")))


def _iso2() -> F.Column:
    return jv.typed(jv.get(F.col("rec"), "$.countryInfo.iso2"), jv.STRING, "string")


def country_dim_extract(messages: DataFrame) -> DataFrame:
    """Dimension rows from country snapshot records that carry a code."""
    recs = _object_records(messages, "realtime_country_stats")
    return (recs.select("partition", "offset", "position", _iso2().alias("country_code"),
                        *lenient(F.col("rec"), COUNTRY_FEED_ATTRS))
            .filter(F.col("country_code").isNotNull() & (F.col("country_code") != "")))


def global_snapshot_flatten(messages: DataFrame) -> DataFrame:
    """World snapshot rows, per-million rates passed through."""
    recs = _object_records(messages, "realtime_global_stats")
    return recs.select("partition", "offset", "collected_at",
                       *lenient(F.col("rec"), GLOBAL_COUNTERS + GLOBAL_RATES))


def country_snapshot_flatten(messages: DataFrame) -> DataFrame:
    """Country snapshot rows with display attributes; no orphan check."""
    recs = _object_records(messages, "realtime_country_stats")
    return (recs.select("partition", "offset", "position", "collected_at",
                        _iso2().alias("country_code"),
                        *lenient(F.col("rec"), COUNTRY_COUNTERS + COUNTRY_DISPLAY))
            .filter(F.col("country_code").isNotNull() & (F.col("country_code") != "")))


def continent_snapshot_flatten(messages: DataFrame) -> DataFrame:
    recs = _object_records(messages, "continent_stats")
    continent = jv.typed(jv.get(F.col("rec"), "$.continent"), jv.STRING, "string")
    return recs.select("partition", "offset", "position", "collected_at",
                       continent.alias("continent"), *lenient(F.col("rec"), CONTINENT_COUNTERS))


# ------------------------------------------------------- keyed table upkeep

def upsert_dimension(country: DataFrame, records: DataFrame) -> DataFrame:
    """The dimension after the updates that country snapshot ``records`` carry."""
    columns = [f.name for f in schemas.COUNTRY.fields]
    updates = (records.filter((F.col("table_name") == "realtime_country_stats")
                              & jv.is_object(F.col("rec")))
               .select(_iso2().alias("country_code"), *lenient(F.col("rec"), COUNTRY_FEED_ATTRS),
                       *SEQ)
               .filter(F.col("country_code").isNotNull() & (F.col("country_code") != "")))
    return keyed.upsert(country.select(*columns), updates.select(*columns, *SEQ), ["country_code"])


def dim_upsert(country: DataFrame, messages: DataFrame) -> DataFrame:
    return upsert_dimension(country, own_records(messages, "realtime_country_stats"))


def new_country_snapshots(messages: DataFrame, country: DataFrame) -> DataFrame:
    resolved = resolved_records(own_records(messages, "realtime_country_stats"), country,
                                "realtime_country_stats",
                                info_records=own_records(messages, "country"))
    return candidate_rows(resolved, "realtime_country_stats")


def snapshot_append(stored: DataFrame, messages: DataFrame, country: DataFrame) -> DataFrame:
    """Accepted new snapshot rows (first new row per key, key not yet stored)."""
    columns = [f.name for f in schemas.REALTIME_COUNTRY_STATS.fields]
    # the new rows feed both the accepted set and the instants that cut the
    # stored side, so they are written once rather than parsed twice
    new_rows = materialize(new_country_snapshots(messages, country).select(*columns, *SEQ))
    return keyed.accepted_appends(stored.select(*columns), new_rows,
                                  ["collected_at", "country_code"], time_key="collected_at")


def new_country_history(messages: DataFrame, country: DataFrame) -> DataFrame:
    resolved = resolved_records(own_records(messages, "daily_country_history"), country,
                                "daily_country_history",
                                info_records=own_records(messages, "country"))
    return candidate_rows(resolved, "daily_country_history")


def daily_replace(stored: DataFrame, messages: DataFrame, country: DataFrame) -> DataFrame:
    columns = ["stat_date", "country_code", "cases", "deaths", "recovered"]
    new_rows = new_country_history(messages, country).select(*columns, *SEQ)
    return keyed.replace(stored.select(*columns), new_rows, ["stat_date", "country_code"])


def fk_split(messages: DataFrame, country: DataFrame) -> DataFrame:
    """Country snapshot records with a code, flagged when the code is not in
    the stored dimension (exact comparison)."""
    recs = _object_records(messages, "realtime_country_stats").select(
        "partition", "offset", "position", _iso2().alias("country_code"))
    recs = recs.filter(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    marks = country.select(F.col("country_code").alias("_known")).distinct()
    return (recs.join(marks, recs["country_code"] == marks["_known"], "left")
            .select("partition", "offset", "position", "country_code",
                    F.col("_known").isNull().alias("is_orphan")))


# ------------------------------------------------------- feed fallbacks

def latest_feed_country_records(messages: DataFrame) -> DataFrame:
    """Object records of the newest usable country snapshot message (largest
    envelope timestamp, then partition, then offset), whatever its payload
    holds."""
    wanted = envelope.messages_of_types(messages, ["realtime_country_stats"])
    env = envelope.parse_envelopes(envelope.unique_messages(wanted))
    newest = (env.filter(F.col("ok") & (F.col("type") == "realtime_country_stats"))
              .select("ts", "partition", "offset")
              .orderBy(F.col("ts").desc(), F.col("partition").desc(), F.col("offset").desc())
              .limit(1))
    recs = _object_records(messages, "realtime_country_stats")
    return recs.join(newest, ["ts", "partition", "offset"], "left_semi")


def source_fallback(stats: DataFrame, country: DataFrame, messages: DataFrame) -> DataFrame:
    """Per code of the dimension: the stored newest snapshot's cases and
    deaths (source 'db'), else the latest feed record for it ('feed')."""
    from epiframe.plans.snapshots import newest_country_snapshots
    codes = country.select("country_code").distinct()
    stored = (newest_country_snapshots(stats.join(codes, "country_code", "left_semi"))
              .select("country_code", "cases", "deaths", F.lit("db").alias("source")))
    fed = (_object_records(messages, "realtime_country_stats")
           .select(_iso2().alias("country_code"),
                   jv.typed(jv.get(F.col("rec"), "$.cases"), jv.INTEGER, "bigint").alias("cases"),
                   jv.typed(jv.get(F.col("rec"), "$.deaths"), jv.INTEGER, "bigint").alias("deaths"),
                   *SEQ)
           .join(codes, "country_code", "left_semi"))
    newest_fed = keyed.last_write(fed, ["country_code"])
    missing = newest_fed.join(stored.select("country_code"), "country_code", "left_anti")
    return stored.unionByName(missing.select("country_code", "cases", "deaths",
                                             F.lit("feed").alias("source")))


# ---------------------------------------------------------------- jobs

def _messages(spark, root):
    return read_topic(spark, table_path(root, "feed_messages"))


def _country(spark, root):
    return read_table(spark, root, "country")


def envelope_decode_job(spark: SparkSession, root: str) -> DataFrame:
    return envelope.decode(_messages(spark, root))


def route_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return envelope.route_by_type(_messages(spark, root))


def envelope_encode_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode country snapshots as topic messages, write them as message
    files and read them back."""
    stats = read_table(spark, root, "realtime_country_stats")
    messages = envelope.encode(stats, "realtime_country_stats", "collected_at", ("country_code",))
    folder = run_folder(spark, "messages")
    path = write_table(messages, folder, "realtime_country_stats_messages")
    return spark.read.schema("timestamp bigint, type string, n_records bigint, value string") \
        .parquet(path)


def ingest_country_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(_messages(spark, root), _country(spark, root), "country")


def ingest_country_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(_messages(spark, root), _country(spark, root), "realtime_country_stats")


def ingest_global_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(_messages(spark, root), _country(spark, root), "realtime_global_stats")


def ingest_continent_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(_messages(spark, root), _country(spark, root), "continent_stats")


def _scoped(world: DataFrame, by_country: DataFrame, measures: list[str]) -> DataFrame:
    world_rows = world.select(F.lit("global").alias("scope"), "stat_date",
                              F.lit(None).cast("string").alias("country_code"), *measures)
    country_rows = by_country.select(F.lit("country").alias("scope"), "stat_date",
                                     "country_code", *measures)
    return world_rows.unionByName(country_rows)


def _two_tables(spark: SparkSession, root: str, world: str, by_country: str,
                measures: list[str]) -> DataFrame:
    messages, country = _messages(spark, root), _country(spark, root)
    types = [envelope.TYPE_OF_TABLE[t] for t in (world, by_country, "country")]
    records = materialize(envelope.feed_records(envelope.messages_of_types(messages, types)))
    return _scoped(ingest_table(messages, country, world, records),
                   ingest_table(messages, country, by_country, records), measures)


def ingest_daily_history_job(spark: SparkSession, root: str) -> DataFrame:
    return _two_tables(spark, root, "daily_global_history", "daily_country_history",
                       ["cases", "deaths", "recovered"])


def ingest_vaccines_job(spark: SparkSession, root: str) -> DataFrame:
    return _two_tables(spark, root, "daily_vaccine_global", "daily_vaccine_country", ["doses"])


def ingest_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_audit(_messages(spark, root), _country(spark, root))


def ingest_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejects to a quarantine table and return it as stored."""
    rejects = ingest_rejects(_messages(spark, root), _country(spark, root))
    path = write_table(rejects, run_folder(spark, "quarantine"), "rejects")
    return spark.read.schema(rejects.schema).parquet(path)


def country_dim_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return country_dim_extract(_messages(spark, root))


def global_snapshot_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    return global_snapshot_flatten(_messages(spark, root))


def country_snapshot_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    return country_snapshot_flatten(_messages(spark, root))


def continent_snapshot_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    return continent_snapshot_flatten(_messages(spark, root))


def dim_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert feed dimension updates, write the new dimension, return it."""
    table = dim_upsert(_country(spark, root), _messages(spark, root))
    path = write_table(table, run_folder(spark, "dimension"), "country")
    return spark.read.schema(schemas.COUNTRY).parquet(path)


def snapshot_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted feed snapshots to the stored (distinct) log: only the
    accepted rows are written, as a new folder next to the stored data, and
    the table is read back as stored rows plus that folder."""
    stored = read_table(spark, root, "realtime_country_stats").distinct()
    accepted = snapshot_append(stored, _messages(spark, root), _country(spark, root))
    path = write_table(accepted, run_folder(spark, "snapshot-append"), "realtime_country_stats")
    appended = spark.read.schema(schemas.REALTIME_COUNTRY_STATS).parquet(path)
    return stored.unionByName(appended)


def daily_replace_job(spark: SparkSession, root: str) -> DataFrame:
    stored = read_table(spark, root, "daily_country_history")
    table = daily_replace(stored, _messages(spark, root), _country(spark, root))
    path = write_table(table, run_folder(spark, "history"), "daily_country_history")
    return spark.read.parquet(path).select("stat_date", "country_code", "cases", "deaths",
                                           "recovered")


def fk_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted records and orphans to folders of their own, in one pass,
    and read both back."""
    split = fk_split(_messages(spark, root), _country(spark, root))
    path = f"{run_folder(spark, 'fk-split')}/records"
    split.write.partitionBy("is_orphan").parquet(path)
    return spark.read.schema(split.schema).parquet(path)


def source_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    return source_fallback(read_table(spark, root, "realtime_country_stats"),
                           _country(spark, root), _messages(spark, root))
