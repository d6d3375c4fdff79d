"""Tests that validate the models with brute-force search, synthetic patterns and held-out data."""

import random
from datetime import date
from math import lgamma

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count

from comeback.functions.times import utc_date
from comeback.models import forecast, fraud, late_return, segments, smoothing
from comeback.operators.retention import compute_install_flags
from comeback.queries import estimates, tables
from comeback.schema import FLAGS
from tests.builders import (
    DAY,
    HOUR,
    make_normalized_df,
    day,
    make_event,
    make_df,
    make_install,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


class TestLateReturn:
    def test_edge_case_installs_have_correct_labels_and_valid_probabilities(
        self, spark, odd_dir
    ):
        expected = (
            connect_duckdb(odd_dir).sql(estimates.LATE_RETURN_LABELS_SQL).fetchall()
        )
        scored = estimates.predict_late_return(spark, odd_dir).collect()
        assert_same_rows((row[:4] for row in scored), (row[:4] for row in expected))
        assert all(0 < row.score < 1 for row in scored)

    @pytest.mark.parametrize("tables_dir", ["medium_dir", "large_dir"])
    def test_held_out_scores_match_or_beat_baselines(self, spark, request, tables_dir):
        data_dir = request.getfixturevalue(tables_dir)
        expected_pdf = (
            connect_duckdb(data_dir).sql(estimates.LATE_RETURN_LABELS_SQL).df()
        )
        scored_pdf = estimates.predict_late_return(spark, data_dir).toPandas()
        joined_pdf = scored_pdf.merge(
            expected_pdf, on=["app_id", "device_id", "held_out", "label"]
        )
        assert len(joined_pdf) == len(scored_pdf) == len(expected_pdf)
        held_out_pdf = joined_pdf[joined_pdf.held_out]
        training_mean = joined_pdf[~joined_pdf.held_out].label.mean()
        labels = held_out_pdf.label
        assert (
            compute_roc_auc(held_out_pdf.score, labels)
            >= compute_roc_auc(held_out_pdf.early_returns, labels) - 0.01
        )
        assert ((held_out_pdf.score - labels) ** 2).mean() < (
            (training_mean - labels) ** 2
        ).mean()

    def test_held_out_events_after_first_day_do_not_leak_into_scores(
        self, spark, tmp_path
    ):
        rows = [
            make_install(0),
            make_event(HOUR),
            make_event(4 * DAY),
            make_install(0, ios_ifa="idle"),
        ]
        rows += [
            make_install(5 * DAY, ios_ifa="new"),
            make_event(6 * DAY, ios_ifa="new"),
        ]
        future_rows = [
            make_event(6 * DAY + 1, "payment", ios_ifa="new"),
            make_event(9 * DAY, ios_ifa="new"),
        ]

        def compute_scores(events, model_name):
            result_df = late_return.backtest(
                make_normalized_df(spark, events),
                day(5),
                day(6),
                str(tmp_path / model_name),
            )
            return {row.device_id: row.score for row in result_df.collect()}

        assert compute_scores(rows + future_rows, "with") == pytest.approx(
            compute_scores(rows, "without")
        )

    def test_model_trained_on_empty_data_scores_unseen_sources(self, spark, tmp_path):
        late_return.train(
            late_return.build_first_day_profiles(make_normalized_df(spark, [])),
            str(tmp_path / "model"),
        )
        unseen_profile_df = late_return.build_first_day_profiles(
            make_normalized_df(spark, [make_install(0, app_id=None)])
        )
        (row,) = late_return.score(unseen_profile_df, str(tmp_path / "model")).collect()
        assert row.score == pytest.approx(0.5)


class TestSmoothing:
    @staticmethod
    def assert_most_likely(
        counts: list[tuple[int, int]], alpha: float, beta: float
    ) -> None:
        def log_beta(a, b):
            return lgamma(a) + lgamma(b) - lgamma(a + b)

        def log_likelihood(a, b):
            return sum(log_beta(k + a, n - k + b) - log_beta(a, b) for n, k in counts)

        def build_search_grid(value):
            local_grid = value * np.geomspace(0.8, 1.25, 9)
            return np.clip([*np.geomspace(0.01, 1000, 30), *local_grid], 0.01, 1000)

        assert 0.01 <= min(alpha, beta) <= max(alpha, beta) <= 1000
        grid_max = max(
            log_likelihood(a, b)
            for a in build_search_grid(alpha)
            for b in build_search_grid(beta)
        )
        assert log_likelihood(alpha, beta) >= grid_max - 0.001

    @pytest.mark.parametrize(
        "counts",
        [
            [(5, 0)] * 20,
            [(5, 5)] * 20,
            [(1_000, 300)] * 20,
            [(9, 0), (9, 9)] * 10,
            [(1, 1), (1, 0), (10**6, 10**5), (40, 31)],
        ],
        ids=[
            "none retained",
            "all retained",
            "all alike",
            "all or nothing",
            "mixed sizes",
        ],
    )
    def test_prior_maximizes_likelihood_even_at_parameter_bounds(self, spark, counts):
        prior = smoothing.fit_beta_prior(
            make_df(spark, counts, "n long, k long"), "n", "k"
        )
        self.assert_most_likely(counts, *prior)

    @pytest.mark.parametrize("tables_dir", ["odd_dir", "medium_dir"])
    def test_smoothed_site_rates_equal_posterior_means(
        self, spark, request, tables_dir
    ):
        data_dir = request.getfixturevalue(tables_dir)
        result_df = estimates.smoothed_site_retention(spark, data_dir)
        assert_matches_sql(
            result_df.select(*result_df.columns[:4]),
            estimates.SITE_COUNTS_SQL,
            data_dir,
        )
        rows = result_df.collect()
        ((alpha, beta),) = {(row.prior_alpha, row.prior_beta) for row in rows}
        counts = [(row.install_count, row.retained_count) for row in rows]
        self.assert_most_likely(counts, alpha, beta)
        expected = [(k + alpha) / (n + alpha + beta) for n, k in counts]
        assert [row.smoothed_rate for row in rows] == pytest.approx(expected)


class TestSegments:
    @staticmethod
    def assert_good_clustering(result_df) -> None:
        result_pdf = result_df.toPandas().sort_values(list(segments.USAGE))
        points = np.log1p(result_pdf[list(segments.USAGE)].to_numpy())
        labels = result_pdf.segment.to_numpy()
        assert set(labels) == set(range(5))
        assert result_pdf.groupby(list(segments.USAGE)).segment.nunique().max() == 1
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
        baseline_sse = sum(
            ((g - g.mean(axis=0)) ** 2).sum() for g in np.array_split(points, 5)
        )
        assert ((points - centroids[labels]) ** 2).sum() <= baseline_sse

    @pytest.mark.parametrize("tables_dir", ["odd_dir", "medium_dir"])
    def test_clusters_devices_in_sample_tables(self, spark, request, tables_dir):
        data_dir = request.getfixturevalue(tables_dir)
        result_df = estimates.device_segments(spark, data_dir)
        assert_matches_sql(
            result_df.drop("segment"), estimates.DEVICE_USAGE_SQL, data_dir
        )
        self.assert_good_clustering(result_df)

    def test_uses_all_segments_when_usage_is_skewed(self, spark):
        rows = [make_event(0, ios_ifa=f"once{n}") for n in range(2_000)]
        rows += [
            make_event(0, ios_ifa=f"often{n}") for n in range(2, 40) for _ in range(n)
        ]
        self.assert_good_clustering(
            segments.segment_devices(make_normalized_df(spark, rows))
        )

    @pytest.mark.parametrize("devices", [0, 1, 7])
    def test_fewer_points_than_segments(self, spark, devices):
        events_df = make_normalized_df(
            spark, [make_event(0, ios_ifa=str(n)) for n in range(devices)]
        )
        assert [
            row.segment for row in segments.segment_devices(events_df).collect()
        ] == [0] * devices


class TestFraud:
    def test_flags_only_fraudulent_sites_with_expected_signal(self, spark):
        rng, rows = random.Random(3), []

        def add_site(
            site,
            install_count,
            idle_rate=0.2,
            retention_rate=0.4,
            install_window=30 * DAY,
            reuse_devices=False,
        ):
            for i in range(install_count):
                device_id = (
                    f"honest{i % 30}-{i // 30}" if reuse_devices else f"{site}-{i}"
                )
                fields = {"site_id": site, "ios_ifa": device_id}
                install_offset = rng.randrange(install_window)
                rows.append(make_install(install_offset, **fields))
                if (draw := rng.random()) >= idle_rate:
                    rows.append(
                        make_event(
                            install_offset
                            + (2 * DAY if draw > 1 - retention_rate else 60),
                            **fields,
                        )
                    )

        for i in range(30):
            add_site(f"honest{i}", 10 + 8 * i, retention_rate=rng.uniform(0.25, 0.55))
        add_site("unlucky", 2, idle_rate=1)
        add_site("burst", 80, install_window=HOUR)
        add_site("idle", 80, idle_rate=1)
        add_site("recycled", 80, reuse_devices=True)
        add_site("retained", 200, idle_rate=0, retention_rate=1)

        flagged = (
            fraud.score_suspicious_sites(make_normalized_df(spark, rows))
            .where("suspicious")
            .collect()
        )
        assert {row.site_id: row.main_sign for row in flagged} == {
            s: s for s in fraud.SIGNALS
        }

    def test_edge_case_rows_produce_finite_scores(self, spark, odd_dir):
        sites_pdf = estimates.suspicious_sites(spark, odd_dir).toPandas()
        assert len(sites_pdf) and np.isfinite(sites_pdf.score).all()
        assert sites_pdf.filter(like="_share").stack().between(0, 1).all()


class TestForecast:
    @pytest.mark.parametrize(
        "by", [["app_id", "network_id", "site_id"], ["network_id"]], ids=len
    )
    def test_early_forecasts_match_final_retention_rates(self, spark, large_dir, by):
        events_df = tables.events(spark, large_dir)
        cohort_keys = [*by, "install_day", "flag"]
        # Later installs would move devices between cohorts, so the actuals add only later returns.
        within_cutoff = col("d") <= date(2014, 4, 30)
        forecast_pdf = forecast.forecast_young_cohorts(
            events_df.where(within_cutoff), by
        ).toPandas()
        actuals_df = (
            compute_install_flags(events_df.where(within_cutoff | ~col("is_install")))
            .withColumn("install_day", utc_date(col("install_time")))
            .unpivot(cohort_keys[:-1], list(FLAGS), "flag", "set")
            .groupBy(*cohort_keys)
            .agg(avg("set").alias("actual"), count("*").alias("installs"))
        )
        joined_pdf = forecast_pdf.merge(
            actuals_df.toPandas(), on=cohort_keys, how="left"
        )
        assert (joined_pdf.install_count == joined_pdf.installs).all()

        def weighted_mse(rates):
            return np.average(
                (rates - joined_pdf.actual) ** 2, weights=joined_pdf.installs
            )

        assert weighted_mse(joined_pdf.forecast_rate) < 0.75 * weighted_mse(
            joined_pdf.observed_rate
        )
        for _, flag_pdf in joined_pdf.groupby("flag"):
            expected = pytest.approx(flag_pdf.actual @ flag_pdf.installs, rel=0.05)
            assert flag_pdf.forecast_rate @ flag_pdf.installs == expected
        in_interval = joined_pdf.actual.between(
            joined_pdf.low_rate - 1e-9, joined_pdf.high_rate + 1e-9
        )
        interval_width = joined_pdf.high_rate - joined_pdf.low_rate
        has_min_installs = joined_pdf.installs >= 5
        assert in_interval.mean() >= 0.9
        assert in_interval[has_min_installs & (interval_width > 0.05)].mean() >= 0.85
        # The 90% interval for a binomial proportion with n trials and p = 0.5 is 1.645 / sqrt(n) wide.
        assert (interval_width * joined_pdf.installs**0.5)[
            has_min_installs & (joined_pdf.flag == "ret_72h")
        ].mean() < 1.645
        if by == ["network_id"]:
            assert (
                interval_width[has_min_installs & (joined_pdf.flag == "ret_72h")].mean()
                < 0.4
            )

    def test_counts_all_installs_and_flags_regardless_of_lag(self, spark, odd_dir):
        events_df = tables.events(spark, odd_dir)
        arrivals_pdf = forecast.count_flag_arrivals(events_df).toPandas()
        installs_pdf = compute_install_flags(events_df).toPandas()
        for flag, flag_pdf in arrivals_pdf.groupby("flag"):
            assert flag_pdf["count"].sum() == len(installs_pdf)
            assert (
                flag_pdf["count"][flag_pdf.lag.notna()].sum()
                == installs_pdf[flag].sum()
            )

    def test_edge_case_rows_produce_ordered_rates(self, spark, odd_dir):
        rows = estimates.forecast_young_cohorts(spark, odd_dir).collect()
        assert rows
        for row in rows:
            assert (
                0
                <= row.observed_rate
                <= row.low_rate
                <= row.forecast_rate
                <= row.high_rate
                <= 1
            )


def test_convergence_failures_are_logged(spark, small_dir, monkeypatch, caplog):
    monkeypatch.setattr(late_return, "MAX_STEPS", 1)
    monkeypatch.setattr(segments, "MAX_STEPS", 0)
    estimates.predict_late_return(spark, small_dir)
    estimates.device_segments(spark, small_dir)
    assert caplog.text.count("not converged") == 2
