"""Forecasts: reference SQL, the worked examples and ARIMA behaviour."""

import datetime as dt

import numpy as np
import pytest

from epiframe.operators import arima
from epiframe.operators import forecast as FC
from epiframe.plans import forecasting as P
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (P.forecast_training_set_job, P.FORECAST_TRAINING_SET_SQL),
    (P.forecast_linear_job, P.FORECAST_LINEAR_SQL),
    (P.forecast_country_job, P.FORECAST_COUNTRY_SQL),
    (P.forecast_global_job, P.FORECAST_GLOBAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck_cache, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck_cache(scale), sql)


def _history(spark, values, code="AA"):
    start = dt.date(2023, 3, 9) - dt.timedelta(days=len(values) - 1)
    rows = [(code, start + dt.timedelta(days=i), v, 0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "country_code string, stat_date date, cases bigint, deaths bigint, recovered bigint")


def _cases(df):
    return [tuple(r) for r in df.filter("measure = 'cases'").orderBy("step")
            .select("value", "lower", "upper").collect()]


def test_linear_worked_example(spark):
    hist = _history(spark, [100, 110, 125, 135, 150, 170, 180, 200, 215, 230])
    tr = FC.training_set(hist, ["country_code"], dt.date(2023, 3, 9))
    got = _cases(FC.linear_forecast(tr, ["country_code"], 3))
    assert got == [(243, 160, 326), (257, 174, 340), (272, 189, 355)]


def test_linear_floors_at_zero(spark):
    hist = _history(spark, [90, 80, 70, 60, 50, 40, 30, 20, 10, 0])
    tr = FC.training_set(hist, ["country_code"], dt.date(2023, 3, 9))
    got = _cases(FC.linear_forecast(tr, ["country_code"], 3))
    assert got == [(0, 0, 56)] * 3


def test_nine_rows_are_ineligible_ten_are_eligible(spark):
    nine = FC.training_set(_history(spark, list(range(9)), "AA"), ["country_code"], dt.date(2023, 3, 9))
    ten = FC.training_set(_history(spark, list(range(10)), "BB"), ["country_code"], dt.date(2023, 3, 9))
    assert {r.eligible for r in nine.collect()} == {False}
    assert {r.eligible for r in ten.collect()} == {True}


def test_days_are_clamped():
    assert FC.clamp_days(1) == 3 and FC.clamp_days(99) == 30


def test_unknown_method_raises(spark):
    with pytest.raises(ValueError):
        P.history_and_forecast(_history(spark, list(range(20))), ["country_code"],
                               dt.date(2023, 3, 9), 7, "prophet")


def _process(phi, theta, n, seed=7):
    rng = np.random.default_rng(seed)
    e, w = rng.normal(size=n + 100), np.zeros(n + 100)
    for t in range(1, n + 100):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    return w[100:]


@pytest.mark.parametrize("phi,theta", [(0.6, 0.3), (-0.5, 0.7), (0.8, -0.4)])
def test_arima_recovers_a_known_process(phi, theta):
    got_phi, got_theta, sigma2, _ = arima.fit(_process(phi, theta, 2000))
    assert abs(got_phi - phi) < 0.1 and abs(got_theta - theta) < 0.1
    assert 0.9 < sigma2 < 1.1


@pytest.mark.parametrize("phi,theta", [(0.6, 0.3), (0.99, -0.9), (0.2, -0.2), (-0.9, 0.99)])
def test_likelihood_equals_the_density_with_the_full_covariance(phi, theta):
    w = 100 * _process(phi, theta, 40)
    loglik, sigma2, _ = arima.kalman_filter(w, phi, theta)
    lag = np.abs(np.subtract.outer(np.arange(40), np.arange(40)))
    first = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    covariance = sigma2 * np.where(lag == 0, 1 + (phi + theta) ** 2 / (1 - phi ** 2),
                                   first * phi ** np.maximum(lag - 1.0, 0))
    density = -0.5 * (40 * np.log(2 * np.pi) + np.linalg.slogdet(covariance)[1]
                      + w @ np.linalg.solve(covariance, w))
    assert loglik == pytest.approx(density, abs=1e-6)


def test_no_pair_of_a_dense_grid_is_more_likely():
    grid = np.meshgrid(*[np.linspace(-0.99, 0.99, 150)] * 2)
    jump, steady = np.zeros(30), np.full(30, 5.0)
    jump[11] = 1000
    for w in (_process(0.3, 0.2, 25), _process(0.9, -0.95, 59), jump, steady):
        assert arima.kalman_filter(w, *grid)[0].max() <= arima.fit(w)[3] + 0.001


def test_models_of_changing_and_constant_series(spark):
    hist = _history(spark, [100 + i * i % 17 for i in range(30)])
    training = FC.training_set(hist, ["country_code"], dt.date(2023, 3, 9))
    got = {r.measure: r for r in FC.arima_models(training, ["country_code"]).collect()}
    constant = _history(spark, [500] * 30)
    training = FC.training_set(constant, ["country_code"], dt.date(2023, 3, 9))
    flat = FC.arima_models(training, ["country_code"]).where("measure = 'cases'").first()
    assert got["cases"].fitted and got["cases"].n_diffs == 29 and got["cases"].sigma2 > 0
    assert not flat.fitted and flat.phi is None and flat.loglik is None


def test_arima_constant_series_falls_back_with_exact_days(spark):
    hist = _history(spark, [500] * 30)
    tr = FC.training_set(hist, ["country_code"], dt.date(2023, 3, 9))
    out = FC.arima_forecast(tr, ["country_code"], 5).filter("measure = 'cases'")
    rows = out.collect()
    assert len(rows) == 5 and {r.method_used for r in rows} == {"linear"}


def test_arima_bounds_are_ordered(spark):
    out = P.forecast_arima_job(spark, data_dir("sf0.01")).collect()
    assert out
    assert all(0 <= r.lower <= r.value <= r.upper for r in out)


def test_backtest_scores_a_perfect_line_as_exact(spark):
    hist = _history(spark, [100 + 10 * i for i in range(40)])
    out = P.forecast_backtest(hist, ["country_code"], dt.date(2023, 3, 9), holdout=7,
                              methods=("linear",))
    row = out.filter("measure = 'cases'").collect()[0]
    assert (row.n, row.mae, row.mape, row.coverage) == (7, 0.0, 0.0, 1.0)


def test_backtest_matches_a_brute_force_linear_fit(spark):
    values = [5, 9, 14, 13, 20, 26, 25, 31, 40, 38, 45, 50, 49, 60, 66, 70, 71, 80]
    hist = _history(spark, values)
    out = P.forecast_backtest(hist, ["country_code"], dt.date(2023, 3, 9), holdout=5,
                              methods=("linear",)).filter("measure = 'cases'").collect()[0]
    train, held = values[:-5], values[-5:]
    n = min(30, len(train))
    x = np.arange(n, dtype=float)
    b, a = np.polyfit(x, np.array(train[-n:], dtype=float), 1)
    preds = [max(0.0, float(np.round(a + b * (n + s - 1)))) for s in range(1, 6)]
    mae = float(np.mean([abs(p - y) for p, y in zip(preds, held)]))
    assert out.n == 5 and abs(out.mae - mae) < 1e-9
