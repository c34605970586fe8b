"""Evaluate the models against baselines on a held-out day and check for data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from kerbside.functions.clock import time_literal
from kerbside.learning.arrival_error import (
    ErrorIntervalModel,
    build_prediction_features,
    labelled_predictions,
)
from kerbside.learning.board_ranges import CORRECTED_TIMES, board_with_ranges
from kerbside.learning.features import split_train_test_by_time
from kerbside.plans import models
from kerbside.plans.boards import board_replay
from kerbside.plans.moments import MORNING_PEAK, NOON, TRAINED_AT
from kerbside.plans.service_sql import PREDICTION_ERRORS, VANISHED_PREDICTIONS
from kerbside.plans.shared_sql import ARRIVALS, RUNS, SIGHTINGS, VISITS, local
from kerbside.sources.capture import prediction_log
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
)

TRAINING_CUTOFF_SQL = f"TIMESTAMP '{TRAINED_AT}'"
ERRORS_SQL = (
    f"({PREDICTION_ERRORS}) JOIN {VISITS} USING (visit_id) WHERE timetostation >= 1"
)


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_interval_score(
    errors: pd.Series, low: pd.Series | float, high: pd.Series | float
) -> float:
    return (
        high - low + 10 * (np.maximum(low - errors, 0) + np.maximum(errors - high, 0))
    ).mean()


def test_arrival_correction_beats_median_baseline(spark, large_capture):
    result_df = models.learn_arrival_correction(spark, large_capture)
    labels_sql = f"SELECT log_id, error_seconds FROM {ERRORS_SQL} AND last_fetch >= {TRAINING_CUTOFF_SQL}"
    assert_matches_sql(
        result_df.select("log_id", "error_seconds"), large_capture, labels_sql
    )
    ((median,),) = collect_sql_rows(
        large_capture,
        f"SELECT median(error_seconds) FROM {ERRORS_SQL} AND last_fetch < {TRAINING_CUTOFF_SQL}",
    )
    pdf = result_df.toPandas()
    mae, baseline_mae = (
        (pdf.error_seconds - predicted).abs().mean()
        for predicted in (pdf.predicted_seconds, median)
    )
    print(f"mean absolute error {mae:.2f} against {baseline_mae:.2f}")
    assert mae < baseline_mae


def test_prediction_intervals_beat_fixed_percentiles_with_about_80_percent_coverage(
    spark, large_capture
):
    percentiles_sql = f"SELECT quantile_disc(error_seconds, [0.1, 0.9]) FROM {ERRORS_SQL} AND last_fetch < {TRAINING_CUTOFF_SQL}"
    ((baseline_bounds,),) = collect_sql_rows(large_capture, percentiles_sql)
    pdf = models.learn_arrival_range(spark, large_capture).toPandas()
    errors = pdf.error_seconds
    low = pdf.low_seconds
    high = pdf.high_seconds
    loss = compute_interval_score(errors, low, high)
    baseline_loss = compute_interval_score(errors, *baseline_bounds)
    coverage = errors.between(low, high).mean()
    print(f"loss {loss:.1f} against {baseline_loss:.1f}; {coverage:.1%} held")
    assert (low <= high).all() and loss < baseline_loss and 0.7 < coverage < 0.9


def test_risk_scores_rank_vanished_visits_higher(spark, large_capture):
    result_df = models.learn_vanish_risk(spark, large_capture)
    labels_sql = f"""
        SELECT visit_id, visit_id IN (SELECT visit_id FROM ({VANISHED_PREDICTIONS})) AS vanished
        FROM {VISITS} WHERE last_fetch >= {TRAINING_CUTOFF_SQL} AND (reached OR vanished)"""
    assert_matches_sql(
        result_df.select("visit_id", "vanished"), large_capture, labels_sql
    )
    pdf = result_df.toPandas()
    print(f"area under the curve {compute_auc(pdf.vanished, pdf.risk):.3f}")
    assert pdf.risk.between(0, 1).all() and compute_auc(pdf.vanished, pdf.risk) >= 0.6


def test_link_time_model_beats_median_baseline_by_10_percent(spark, large_capture):
    result_df = models.learn_link_times(spark, large_capture)
    labels_sql = f"SELECT visit_id, run_seconds FROM {RUNS} WHERE arrival >= {TRAINING_CUTOFF_SQL}"
    assert_matches_sql(
        result_df.select("visit_id", "run_seconds"), large_capture, labels_sql
    )
    ((median,),) = collect_sql_rows(
        large_capture,
        f"SELECT median(run_seconds) FROM {RUNS} WHERE arrival < {TRAINING_CUTOFF_SQL}",
    )
    pdf = result_df.toPandas()
    mae, baseline_mae = (
        (pdf.run_seconds - predicted).abs().mean()
        for predicted in (pdf.predicted_seconds, median)
    )
    print(f"mean absolute error {mae:.2f} against {baseline_mae:.2f}")
    assert (pdf.predicted_seconds > 0).all() and mae <= 0.9 * baseline_mae


def test_features_do_not_leak_future_data(spark, capture):
    log_df = prediction_log(spark, capture).read()
    is_early = col("timestamp_fetch") <= time_literal(NOON)
    all_features_df, early_features_df = (
        build_prediction_features(df).drop("error_seconds", "settled_at")
        for df in (log_df, log_df.where(is_early))
    )
    assert_same_rows(
        collect_rows(early_features_df),
        collect_rows(all_features_df.join(log_df.where(is_early), "log_id", "semi")),
    )


@pytest.mark.parametrize(
    ("query", "guesses"),
    [
        (models.learn_arrival_range, {"low_seconds": 0.0, "high_seconds": 0.0}),
        (models.learn_vanish_risk, {"risk": 0.5}),
    ],
)
def test_model_predicts_neutral_defaults_without_training_data(
    spark, awkward_capture, query, guesses
):
    result_df = query(spark, awkward_capture, as_of=NOON - timedelta(days=30))
    assert collect_rows(result_df.select(*guesses).distinct()) == [
        tuple(guesses.values())
    ]


def test_reloaded_model_produces_same_board_intervals(spark, capture, tmp_path):
    log_df = prediction_log(spark, capture).read()
    ErrorIntervalModel.fit(
        split_train_test_by_time(labelled_predictions(log_df), TRAINED_AT)[0]
    ).save(str(tmp_path))
    board = collect_rows(
        board_with_ranges(
            log_df, MORNING_PEAK, ErrorIntervalModel.load(spark, str(tmp_path))
        )
    )
    assert_same_rows(board, collect_rows(models.board_with_ranges(spark, capture)))

    num_added_cols = len(CORRECTED_TIMES)
    assert_same_rows(
        [row[:-num_added_cols] for row in board],
        collect_rows(board_replay(spark, capture, MORNING_PEAK)),
    )
    intervals = [
        (row[-num_added_cols], row[-1]) for row in board if row[-1] is not None
    ]
    assert len(intervals) > len(board) / 2 and all(
        earliest <= latest for earliest, latest in intervals
    )


def test_board_intervals_cover_about_80_percent_of_arrivals(spark, large_capture):
    arrivals_sql = f"SELECT log_id, {local('arrival')} FROM {SIGHTINGS} JOIN {ARRIVALS} USING (visit_id)"
    arrival_by_log_id = dict(collect_sql_rows(large_capture, arrivals_sql))
    covered = [
        row.earliest_arrival <= arrival_by_log_id[row.log_id] <= row.latest_arrival
        for row in models.board_with_ranges(spark, large_capture).collect()
        if row.latest_arrival and row.log_id in arrival_by_log_id
    ]
    assert len(covered) > 300 and 0.7 < sum(covered) / len(covered) < 0.9
