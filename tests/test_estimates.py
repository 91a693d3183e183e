"""Test sketches against exact results, and models against held-out data or a brute-force fit."""

from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from airtally.functions.clock import timestamp_ntz_literal
from airtally.models import duration_mixture
from airtally.models.duration_mixture import MIN_LOG_SD, fit_duration_mixture
from airtally.models.failure_risk import predict_failure_risk
from airtally.models.load_clusters import province_load_clusters
from airtally.models.volume_forecast import hourly_volume_forecast
from airtally.operators.events import parse_notices
from airtally.plans import estimates
from airtally.plans.events_sql import LOG_EVENTS_SQL
from airtally.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    create_lines_df,
    notice,
    to_sorted_rows,
    run_sql,
)

HISTORY_START = datetime(2024, 2, 26)
SPLIT = datetime(2024, 3, 11)


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_all_notices(data_dir):
    columns = "request_id, day, hour, province, ok, fee, started_at, duration_ms"
    sql = f"{LOG_EVENTS_SQL} SELECT {columns}, hour(started_at) AS hour_of_day FROM notices"
    return run_sql(sql, data_dir).to_pandas()


def create_notices_df(spark, lines):
    return parse_notices(create_lines_df(spark, lines)).withColumnRenamed(
        "province_code", "province"
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    successes_pdf = read_all_notices(data_dir).query("ok")
    durations_by_period = {
        "all": successes_pdf.duration_ms,
        **dict(list(successes_pdf.groupby("day").duration_ms)),
    }
    rows = to_sorted_rows(estimates.approx_duration_percentiles(spark, data_dir))
    assert [row[0] for row in rows] == sorted(durations_by_period)
    for period, count, *values in rows:
        assert count == len(durations_by_period[period])
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.95, 0.99), values, strict=True):
            assert (durations_by_period[period] <= value).mean() >= quantile - 0.005
            assert (durations_by_period[period] < value).mean() <= quantile + 0.005


def test_approx_distinct_order_count_is_within_five_percent(spark, data_dir):
    exact_sql = f"""{LOG_EVENTS_SQL}
        SELECT coalesce(day, 'all'), coalesce(province, 'all'), count(*), count(DISTINCT request_id)
        FROM notices GROUP BY CUBE (day, province)"""
    rows = to_sorted_rows(estimates.approx_distinct_orders(spark, data_dir))
    for estimate, expected in zip(
        rows, to_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_heavy_hitters_include_all_frequent_orders_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts = Counter(read_all_notices(data_dir).request_id)
    total = exact_counts.total()
    rows = to_sorted_rows(estimates.approx_most_repeated_orders(spark, data_dir))
    frequent_orders = {
        order for order, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_orders and frequent_orders <= {row[0] for row in rows}
    for order, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            exact_counts[order] >= 0.001 * total >= abs(estimate - exact_counts[order])
        )


def test_risk_model_outperforms_base_rate_on_holdout(spark, large_sample_dir):
    notices_pdf = read_all_notices(large_sample_dir).dropna(
        subset=["started_at", "fee"]
    )
    notices_pdf["failed"], is_holdout = ~notices_pdf.ok, notices_pdf.started_at >= SPLIT
    feature_cols = ["province", "hour_of_day", "fee"]
    expected_pdf = (
        notices_pdf[is_holdout]
        .groupby(feature_cols)
        .failed.agg(["size", "sum"])
        .reset_index()
    )
    scored_pdf = (
        estimates.failure_risk_model(spark, large_sample_dir)
        .toPandas()
        .sort_values(feature_cols)
    )
    assert (
        scored_pdf.drop(columns="risk").values.tolist() == expected_pdf.values.tolist()
    )

    def log_loss(risk):
        succeeded = scored_pdf.total - scored_pdf.failed
        return -(scored_pdf.failed * np.log(risk) + succeeded * np.log1p(-risk)).sum()

    assert scored_pdf.risk.between(0, 1, inclusive="neither").all()
    assert log_loss(scored_pdf.risk) < 0.97 * log_loss(
        notices_pdf[~is_holdout].failed.mean()
    )


def test_risk_depends_on_training_duplicates_but_not_holdout_labels(spark):
    training_lines = [
        notice(
            at(60 * (n % 5)),
            n,
            ok=n % 4 > n % 2,
            provinceCode=str(n % 2),
            chargefee=n % 7,
        )
        for n in range(200)
    ]

    def predict_risks(holdout_ok, num_duplicates):
        holdout_lines = [
            notice(SPLIT, ok=holdout_ok, provinceCode=code)
            for code in ("0", "1", "unseen")
        ]
        notices_df = create_notices_df(
            spark, training_lines + training_lines[:1] * num_duplicates + holdout_lines
        )
        return [
            row[1]
            for row in to_sorted_rows(
                predict_failure_risk(notices_df, SPLIT).select("province", "risk")
            )
        ]

    baseline = predict_risks(holdout_ok=True, num_duplicates=0)
    assert predict_risks(holdout_ok=False, num_duplicates=0) == pytest.approx(baseline)
    assert predict_risks(holdout_ok=True, num_duplicates=500) != pytest.approx(
        baseline, rel=0.1
    )


@pytest.mark.parametrize(
    "history, risk", [([], 1 / 2), ([notice()], 1 / 3), ([notice(ok=False)], 2 / 3)]
)
def test_risk_is_smoothed_with_insufficient_training_data(spark, history, risk):
    scored_df = predict_failure_risk(
        create_notices_df(spark, [*history, notice(SPLIT)]), SPLIT
    )
    assert to_sorted_rows(scored_df) == [("100", 0, 1000.0, 1, 0, risk)]


def test_forecast_outperforms_mean_baseline_on_holdout_week(spark, large_sample_dir):
    notices_pdf = read_all_notices(large_sample_dir).dropna(subset="started_at")
    training_pdf = notices_pdf[
        notices_pdf.started_at.between(HISTORY_START, SPLIT, inclusive="left")
    ]
    baseline = training_pdf.groupby("province").size() / 336
    hours = pd.date_range(SPLIT, periods=168, freq="h").strftime("%Y%m%d%H")
    grid = pd.MultiIndex.from_product(
        [baseline.index, hours], names=["province", "hour"]
    )
    actual = notices_pdf.groupby(grid.names).size().reindex(grid, fill_value=0)

    result_pdf = estimates.hourly_volume_forecast(spark, large_sample_dir).toPandas()
    result_pdf = result_pdf.set_index(grid.names).sort_index()
    assert result_pdf.actual.to_dict() == actual.to_dict() and len(result_pdf) == len(
        grid
    )
    assert (np.isfinite(result_pdf.forecast) & (result_pdf.forecast >= 0)).all()
    assert (result_pdf.forecast - actual).abs().sum() < 0.75 * (
        actual - baseline
    ).abs().sum()


def test_forecast_has_no_leakage_from_holdout_week(spark, odd_dir):
    notices_df = Dataset(spark, odd_dir).province_notices()
    with_holdout, without_holdout = (
        to_sorted_rows(hourly_volume_forecast(input_df, HISTORY_START).drop("actual"))
        for input_df in (
            notices_df,
            notices_df.where(notices_df["started_at"] < timestamp_ntz_literal(SPLIT)),
        )
    )
    assert_same_rows(with_holdout, without_holdout)


def test_provinces_are_assigned_to_nearest_centroid(spark, data_dir):
    notices_pdf = read_all_notices(data_dir).dropna(subset="started_at")
    profiles = pd.crosstab(
        notices_pdf.province, notices_pdf.hour_of_day, normalize="index"
    )
    result_pdf = (
        estimates.province_load_clusters(spark, data_dir)
        .toPandas()
        .set_index("province")
    )
    assert (
        result_pdf.total.to_dict() == notices_pdf.groupby("province").size().to_dict()
    )
    centroids = profiles.groupby(result_pdf.cluster).mean()
    assert len(centroids) == 3
    for province, row in result_pdf.iterrows():
        distances = np.sqrt(((centroids - profiles.loc[province]) ** 2).sum(axis=1))
        assert row.distance == pytest.approx(distances[row.cluster], abs=1e-12)
        assert row.distance <= distances.min() + 1e-9
        assert row.cluster == result_pdf[result_pdf.cluster == row.cluster].index.min()


@pytest.mark.parametrize(
    "hours, clusters",
    [([0, 0, 0, 0], "aaaa"), ([0, 1, 0, 1], "abab"), ([0, 0, 1, 2], "aacd")],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    lines = [
        notice(at(60 * hour), provinceCode=name) for name, hour in zip("abcd", hours)
    ]
    result_df = province_load_clusters(create_notices_df(spark, lines)).drop("total")
    assert to_sorted_rows(result_df) == [
        (name, cluster, 0.0) for name, cluster in zip("abcd", clusters)
    ]


def reference_mixture_fit(x, num_iterations=500):
    responsibilities = np.stack([x <= x.mean(), x > x.mean()]).astype(float)
    for _ in range(num_iterations):
        effective_counts = responsibilities.sum(axis=1, keepdims=True)
        mean = (responsibilities * x).sum(axis=1, keepdims=True) / effective_counts
        variance = (responsibilities * (x - mean) ** 2).sum(
            axis=1, keepdims=True
        ) / effective_counts
        sd = np.maximum(np.sqrt(variance), MIN_LOG_SD)
        log_density = np.log(effective_counts / sd) - ((x - mean) / sd) ** 2 / 2
        responsibilities = np.exp(log_density - np.logaddexp(*log_density))
    return np.hstack([effective_counts / len(x), mean, sd])[np.argsort(mean[:, 0])]


def test_mixture_matches_reference_fit_on_all_durations(spark, data_dir):
    log_durations = np.log(
        read_all_notices(data_dir).query("duration_ms > 0").duration_ms.to_numpy(float)
    )
    rows = to_sorted_rows(estimates.duration_mixture_fit(spark, data_dir))
    assert [(row[0], row[-1]) for row in rows] == [
        ("fast", len(log_durations)),
        ("slow", len(log_durations)),
    ]
    np.testing.assert_allclose(
        [row[1:4] for row in rows], reference_mixture_fit(log_durations), atol=1e-7
    )


def test_overlapping_components_converge_in_few_passes(spark, monkeypatch):
    step_calls = []
    original_step = duration_mixture._exact_step
    monkeypatch.setattr(
        duration_mixture,
        "_exact_step",
        lambda *args: step_calls.append(args) or original_step(*args),
    )
    durations = np.exp(np.random.default_rng(4).normal(8, 0.5, 400)).round()
    notices_df = spark.createDataFrame(pd.DataFrame({"duration_ms": durations}))
    fitted_params = [
        row[1:4] for row in to_sorted_rows(fit_duration_mixture(notices_df))
    ]
    assert len(step_calls) <= 3
    assert not np.allclose(
        fitted_params, reference_mixture_fit(np.log(durations)), atol=1e-3
    )
    np.testing.assert_allclose(
        fitted_params, reference_mixture_fit(np.log(durations), 60_000), atol=1e-6
    )


def test_mixture_requires_two_distinct_positive_durations(spark):
    def fit(*durations):
        notices_df = create_notices_df(spark, [notice(ms=ms) for ms in durations])
        return to_sorted_rows(fit_duration_mixture(notices_df))

    assert fit(5000, 5000, 0, -7) == []
    close_durations = [1_000_000, 1_000_000, 1_000_001]
    expected = [
        (weight, np.log(close_durations).mean(), MIN_LOG_SD)
        for weight in (2 / 3, 1 / 3)
    ]
    np.testing.assert_allclose(
        [row[1:4] for row in fit(*close_durations)], expected, atol=1e-7
    )
