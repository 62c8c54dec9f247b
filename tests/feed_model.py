"""A plain-Python model of the ingest rules, record by record.

It reads a small landed topic with ``json.loads`` and applies the write rules
in a loop, the way a single machine would. Tests compare the distributed
jobs with it on the small and the odd test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TABLE_OF_TYPE = {
    "country_info": "country", "realtime_global_stats": "realtime_global_stats",
    "realtime_country_stats": "realtime_country_stats", "continent_stats": "continent_stats",
    "daily_global_history": "daily_global_history",
    "daily_country_history": "daily_country_history",
    "daily_vaccine_global": "daily_vaccine_global",
    "daily_vaccine_country": "daily_vaccine_country",
}

SNAPSHOT_COUNTERS = ["updated", "cases", "todayCases", "deaths", "todayDeaths", "recovered",
                     "todayRecovered", "active", "critical", "tests", "population"]
GLOBAL_COUNTERS = SNAPSHOT_COUNTERS + ["affectedCountries"]
CONTINENT_COUNTERS = ["updated", "cases", "todayCases", "deaths", "todayDeaths", "recovered",
                      "active", "critical", "tests", "population"]
INFO_FIELDS = [("country_name", "str"), ("iso3", "str"), ("geo_id", "int"),
               ("latitude", "num"), ("longitude", "num"), ("continent", "str"),
               ("flag_url", "str"), ("latest_population", "int")]


def is_int(v):
    return type(v) is int


def kind_ok(v, kind):
    if v is None:
        return True
    if kind == "int":
        return type(v) is int
    if kind == "num":
        return type(v) in (int, float)
    return type(v) is str


def parse_date(text):
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{2}", text):
        m, d, y = (int(p) for p in text.split("/"))
        try:
            return dt.date(2000 + y, m, d)
        except ValueError:
            return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return None


def load(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def unique_messages(root):
    seen = {}
    for row in load(root, "feed_messages"):
        seen.setdefault((row["partition"], row["offset"]), row)
    return [seen[k] for k in sorted(seen)]


def usable(value):
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if isinstance(doc, dict) and type(doc.get("type")) is str and is_int(doc.get("timestamp")):
        return doc
    return None


def records(root):
    """(table, partition, offset, position, ts, record) of table types, and
    message-level outcomes (table or None, partition, offset, outcome)."""
    recs, message_level = [], []
    for m in unique_messages(root):
        doc = usable(m["value"])
        if doc is None:
            message_level.append((None, m["partition"], m["offset"], "bad_json"))
            continue
        table = TABLE_OF_TYPE.get(doc["type"])
        if table is None:
            message_level.append((doc["type"], m["partition"], m["offset"], "ignored"))
            continue
        data = doc.get("data")
        if table == "realtime_global_stats":
            elems = [data] if isinstance(data, dict) else []
        else:
            elems = data if isinstance(data, list) else []
        for pos, rec in enumerate(elems):
            recs.append((table, m["partition"], m["offset"], pos, doc["timestamp"], rec))
    return recs, message_level


def _text_key(rec, getter):
    """(value, outcome) for a text key: missing_key, bad_value or None."""
    v = getter(rec)
    if v is None or v == "":
        return None, "missing_key"
    if type(v) is not str:
        return None, "bad_value"
    return v, None


def _iso2(rec):
    info = rec.get("countryInfo")
    return info.get("iso2") if isinstance(info, dict) else None


def read(table, rec):
    """(outcome or None, key dict, values dict) before orphan and duplicate checks."""
    if not isinstance(rec, dict):
        return "bad_json", {}, {}
    key, values, missing, wrong = {}, {}, False, False
    code_getter = {"country": lambda r: r.get("country_code"),
                   "realtime_country_stats": _iso2,
                   "continent_stats": lambda r: r.get("continent"),
                   "daily_country_history": lambda r: r.get("country_code"),
                   "daily_vaccine_country": lambda r: r.get("country_code")}.get(table)
    if code_getter:
        v, problem = _text_key(rec, code_getter)
        missing |= problem == "missing_key"
        wrong |= problem == "bad_value"
        key["code"] = v
    if table.startswith("daily_"):
        v, problem = _text_key(rec, lambda r: r.get("stat_date"))
        missing |= problem == "missing_key"
        wrong |= problem == "bad_value"
        if v is not None:
            key["stat_date"] = parse_date(v)
            wrong |= key["stat_date"] is None
    if table == "country":
        checks = INFO_FIELDS
        for name, kind in INFO_FIELDS:
            v = rec.get(name)
            values[name] = v if kind_ok(v, kind) else None
    else:
        names = {"realtime_global_stats": GLOBAL_COUNTERS,
                 "realtime_country_stats": SNAPSHOT_COUNTERS,
                 "continent_stats": CONTINENT_COUNTERS}.get(table)
        if names is None:
            names = ["doses"] if "vaccine" in table else ["cases", "deaths", "recovered"]
        checks = [(n, "int") for n in names]
        for n in names:
            v = rec.get(n)
            values[n] = v if is_int(v) else None
    wrong |= not all(kind_ok(rec.get(n), k) for n, k in checks)
    if missing:
        return "missing_key", key, values
    if wrong:
        return "bad_value", key, values
    return None, key, values


def outcomes(root):
    """Per record: (table, partition, offset, position, outcome, key, values, seq)."""
    country = load(root, "country")
    stored_codes = {r["country_code"] for r in country}
    recs, message_level = records(root)
    read_out = []
    for table, part, off, pos, ts, rec in recs:
        outcome, key, values = read(table, rec)
        read_out.append([table, part, off, pos, outcome, key, values, (ts, part, off, pos)])
    known = stored_codes | {r[5]["code"] for r in read_out
                            if r[0] == "country" and r[4] is None}
    names = defaultdict(set)
    for r in country:
        if r["country_name"] is not None:
            names[r["country_name"].strip()].add(r["country_code"])
    for r in read_out:
        table, outcome, key = r[0], r[4], r[5]
        if outcome is not None:
            continue
        if table in ("realtime_country_stats", "daily_country_history"):
            if key["code"] not in known:
                r[4] = "orphan"
        elif table == "daily_vaccine_country":
            code = key["code"]
            if code not in stored_codes:
                owners = names.get(code.strip(), set())
                code = next(iter(owners)) if len(owners) == 1 else None
            if code is None:
                r[4] = "orphan"
            key["code"] = code
    first = {}
    for r in read_out:
        table, outcome, key, seq = r[0], r[4], r[5], r[7]
        if outcome is None and table in ("realtime_global_stats", "realtime_country_stats",
                                         "continent_stats"):
            k = (table, r[7][0], key.get("code"))
            first[k] = min(first.get(k, seq), seq)
    for r in read_out:
        table, outcome, key, seq = r[0], r[4], r[5], r[7]
        if outcome is None:
            k = (table, seq[0], key.get("code"))
            r[4] = "duplicate" if k in first and first[k] != seq else "saved"
    return read_out, message_level


def audit(root):
    read_out, message_level = outcomes(root)
    counts = Counter((r[0], r[4]) for r in read_out)
    counts.update((t, o) for t, _, _, o in message_level)
    return counts


def collected_at(ts):
    return dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(tzinfo=None)


SNAPSHOT_COLUMNS = ["updated", "cases", "todayCases", "deaths", "todayDeaths", "recovered",
                    "todayRecovered", "active", "critical", "tests", "population"]


def tables(root):
    """The eight stored tables as lists of tuples in stored column order."""
    read_out, _ = outcomes(root)
    saved = [r for r in read_out if r[4] == "saved"]
    out = {}
    last = {}
    for r in sorted(saved, key=lambda r: r[7]):
        table, key, values = r[0], r[5], r[6]
        if table == "country":
            last[(table, key["code"])] = (key["code"], *[values[n] for n, _ in INFO_FIELDS])
        elif table.startswith("daily_"):
            code = key.get("code")
            names = ["doses"] if "vaccine" in table else ["cases", "deaths", "recovered"]
            row = (key["stat_date"],) + ((code,) if code is not None else ()) + tuple(
                values[n] for n in names)
            last[(table, key["stat_date"], code)] = row
    country = {r["country_code"]: tuple(r.values()) for r in load(root, "country")}
    for (table, *k), row in last.items():
        if table == "country":
            country[k[0]] = row
        out.setdefault(table, []).append(row)
    out["country"] = list(country.values())
    for r in saved:
        table, key, values, seq = r[0], r[5], r[6], r[7]
        at = collected_at(seq[0])
        if table == "realtime_country_stats":
            out.setdefault(table, []).append(
                (at, key["code"], *[values[n] for n in SNAPSHOT_COLUMNS]))
        elif table == "realtime_global_stats":
            out.setdefault(table, []).append((at, *[values[n] for n in GLOBAL_COUNTERS]))
        elif table == "continent_stats":
            out.setdefault(table, []).append((at, key["code"], *[values[n] for n in CONTINENT_COUNTERS]))
    return out


# ------------------------------------------------- jobs on single feed types

FEED_ATTRS = [("str", "country"), ("str", "countryInfo", "iso3"), ("int", "countryInfo", "_id"),
              ("num", "countryInfo", "lat"), ("num", "countryInfo", "long"), ("str", "continent"),
              ("str", "countryInfo", "flag"), ("int", "population")]
DISPLAY = [("str", "country"), ("str", "continent"), ("num", "countryInfo", "lat"),
           ("num", "countryInfo", "long"), ("str", "countryInfo", "flag")]
RATES = [("num", n) for n in ("casesPerOneMillion", "deathsPerOneMillion", "testsPerOneMillion")]


def pick(rec, kind, *path):
    """The value at ``path`` if it has the right JSON type, else None."""
    for name in path:
        rec = rec.get(name) if isinstance(rec, dict) else None
    if rec is None or not kind_ok(rec, kind):
        return None
    return float(rec) if kind == "num" else rec


def picks(rec, fields):
    return tuple(pick(rec, *f) for f in fields)


def ints(names):
    return [("int", n) for n in names]


def objects(root, table):
    """(partition, offset, position, ts, record) of object records in write order."""
    rows = [(p, o, pos, ts, rec) for t, p, o, pos, ts, rec in records(root)[0]
            if t == table and isinstance(rec, dict)]
    return sorted(rows, key=lambda r: (r[3], *r[:3]))


def coded(root):
    """Country snapshot records with a code, as (place, ts, code, record)."""
    for p, o, pos, ts, rec in objects(root, "realtime_country_stats"):
        code = pick(rec, "str", "countryInfo", "iso2")
        if code:
            yield (p, o, pos), ts, code, rec


def stored_rows(root, name):
    """Stored rows as tuples, times without a zone."""
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r.values())
            for r in load(root, name)]


def country_dim_extract(root):
    return [(*place, code, *picks(rec, FEED_ATTRS)) for place, _, code, rec in coded(root)]


def country_snapshot_flatten(root):
    return [(*place, collected_at(ts), code, *picks(rec, ints(SNAPSHOT_COUNTERS) + DISPLAY))
            for place, ts, code, rec in coded(root)]


def global_snapshot_flatten(root):
    return [(p, o, collected_at(ts), *picks(rec, ints(GLOBAL_COUNTERS) + RATES))
            for p, o, _, ts, rec in objects(root, "realtime_global_stats")]


def continent_snapshot_flatten(root):
    return [(p, o, pos, collected_at(ts), pick(rec, "str", "continent"),
             *picks(rec, ints(CONTINENT_COUNTERS)))
            for p, o, pos, ts, rec in objects(root, "continent_stats")]


def dim_upsert(root):
    country = {r[0]: r for r in stored_rows(root, "country")}
    for _, _, code, rec in coded(root):
        country[code] = (code, *picks(rec, FEED_ATTRS))
    return list(country.values())


def snapshot_append(root):
    stored = set(stored_rows(root, "realtime_country_stats"))
    taken = {r[:2] for r in stored}
    return list(stored) + [r for r in tables(root)["realtime_country_stats"] if r[:2] not in taken]


def daily_replace(root):
    new = tables(root)["daily_country_history"]
    replaced = {r[:2] for r in new}
    return new + [r for r in stored_rows(root, "daily_country_history") if r[:2] not in replaced]


def fk_split(root):
    known = {r[0] for r in stored_rows(root, "country")}
    return [(*place, code, code not in known) for place, _, code, _ in coded(root)]


def source_fallback(root):
    known = {r[0] for r in stored_rows(root, "country")}
    fed = {code: (code, *picks(rec, ints(["cases", "deaths"])), "feed")
           for _, _, code, rec in coded(root)}
    names = ["country_code", "cases", "deaths"]
    stored = {r["country_code"]: (*[r[n] for n in names], "db") for r in sorted(
        load(root, "realtime_country_stats"), key=lambda r: r["collected_at"])}
    return [row for code, row in (fed | stored).items() if code in known]
