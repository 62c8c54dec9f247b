"""World dashboard views and the full reload."""

import json

import pytest

from epiframe.plans import dashboards as DB
from epiframe.plans import ingest as I
from epiframe.plans import refresh as RF
from epiframe.plans import snapshots as SN
from epiframe import schemas
from epiframe.tables import read_table
from tests.conftest import data_dir


def test_dashboard_views_agree_with_their_queries(spark):
    root = data_dir("odd")
    rows = DB.dashboard_refresh_job(spark, root).collect()
    views = {}
    for r in rows:
        views.setdefault(r.view, []).append(json.loads(r.payload))
    assert len(views["kpi"]) == 4 and len(views["active"]) == 7
    top = sorted(views["top"], key=lambda p: p["rank"])
    direct = SN.countries_top_job(spark, root, 20).orderBy("rank").collect()
    assert [p["country_code"] for p in top] == [r.country_code for r in direct]
    assert len(views["history"]) == 1 and len(views["history"][0]["dates"]) == 30
    assert len(views["markers"]) == SN.marker_scale_job(spark, root).count()
    layer = json.loads(views["map_layer"][0]["geojson"])
    assert len(layer["features"]) == len(views["map"])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["odd"])
def test_full_refresh_reloads_and_keeps_history(spark, scale):
    root = data_dir(scale)
    stored = {n: read_table(spark, root, n) for n in schemas.STORED_TABLES}
    messages = read_table(spark, root, "feed_messages")
    tables = RF.full_refresh(messages, stored)
    for name in RF.RELOADED:
        assert _rows(tables[name]) == _rows(I.ingest_table(messages, stored["country"], name))
    for name in RF.KEPT:
        kept = stored[name].exceptAll(tables[name]).count()
        assert kept == 0
        keys = ["collected_at"] + (["country_code"] if name == "realtime_country_stats" else [])
        new = tables[name].join(stored[name].select(*keys).distinct(), keys, "left_anti")
        assert new.count() == new.select(*keys).distinct().count()
    assert _rows(tables["country"]) == _rows(I.ingest_table(messages, stored["country"], "country"))


def test_reload_reads_country_snapshot_records_once(spark):
    stored = {name: read_table(spark, data_dir("sf0.001"), name) for name in schemas.STORED_TABLES}
    tables = RF.full_refresh(read_table(spark, data_dir("sf0.001"), "feed_messages"), stored)
    plan = tables["realtime_country_stats"]._jdf.queryExecution().optimizedPlan().toString()
    assert len([step for step in plan.splitlines() if "todayCases" in step]) == 1
