"""Plan shape of every library job: the work stays in the JVM and nothing
pairs every row with every other."""

import datetime as dt
import inspect

import pytest

from epiframe import schemas
from epiframe.operators import envelope
from epiframe.plans import (dashboards, dimension, forecasting, ingest, maintenance, refresh,
                            regional, snapshots, timeseries)
from tests.conftest import data_dir

MODULES = [dashboards, dimension, forecasting, ingest, maintenance, refresh, regional,
           snapshots, timeseries]
JOBS = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if name.endswith("_job") and fn.__module__ == m.__name__]
# the only jobs allowed to run Python: grouped pandas over one series at a time
PANDAS_JOBS = {"forecast_arima_job", "forecast_backtest_job", "arima_fit_job"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_shape(spark, module, name, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if "FlatMapGroupsInPandas" in plan:
        assert name in PANDAS_JOBS


def test_every_message_is_parsed_once(spark):
    messages = spark.createDataFrame([(0, 1, dt.datetime(2021, 1, 2), "{}")], schemas.FEED_MESSAGES)
    plan = envelope.topic_records(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
