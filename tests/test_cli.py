"""Tests for the CLI, running each job as it would be deployed."""

import pytest

from kerbside.cli import main
from kerbside.learning.link_times import LinkTimeModel, labelled_runs
from kerbside.model import TRACKED_LINES
from kerbside.plans import boards_sql, monitors_sql
from kerbside.sources.arrivals import open_arrivals_table, rows_from_stored, seed
from kerbside.sources.board_csv import read_board
from kerbside.sources.capture import prediction_log
from kerbside.streaming.alerts import DueAlerts
from tests.compare import assert_matches_sql, collect_sorted_values
from tests.rows import at, make_prediction, stored


@pytest.fixture
def kerbside(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout. ``@`` expands to the test's temp directory."""

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_board_command_prints_all_rows_unless_limited(spark, kerbside, tmp_path):
    rows = [
        make_prediction(linename=line, vehicleid=f"bus-{line}-{n:02}")
        for line in TRACKED_LINES
        for n in range(70)
    ]
    seed(
        open_arrivals_table(spark, f"{tmp_path}/table"),
        rows_from_stored(stored(spark, rows)),
    )
    output = kerbside("board --table @table --as-of 2024-10-25T12:00")
    assert all(output.count(row["vehicleid"]) == 1 for row in rows)
    assert (
        kerbside("board --table @table --as-of 2024-10-25T12:00 --rows 5").count("bus-")
        == 5
    )


def test_feed_command_runs_pipeline_end_to_end(
    spark, kerbside, awkward_capture, tmp_path
):
    raw_log_path = f"{awkward_capture}/raw_messages.parquet"
    kerbside(
        f"feed --raw-log {raw_log_path} --folder @feed --as-of 2024-10-27T01:05 --out @csv"
    )
    board_df = read_board(spark, f"{tmp_path}/csv/20241027T010500Z").select(
        "Bus Line", "Bus ID", "Next Stop"
    )
    expected_sql = (
        f"SELECT linename, vehicleid, stationname FROM ({boards_sql.FEED_TO_BOARD})"
    )
    assert_matches_sql(
        board_df.toDF("linename", "vehicleid", "stationname"),
        awkward_capture,
        expected_sql,
    )


def test_monitor_command_writes_due_alerts(spark, kerbside, awkward_capture, tmp_path):
    history_path = f"{awkward_capture}/prediction_log.parquet"
    kerbside(
        f"monitor due-alerts --history {history_path} --folder @alerts --checkpoint @progress --drain"
    )
    assert_matches_sql(
        DueAlerts(spark, f"{tmp_path}/alerts").read(),
        awkward_capture,
        monitors_sql.STREAM_DUE_ALERTS,
    )


def test_train_command_saves_usable_model(spark, kerbside, awkward_capture, tmp_path):
    log = prediction_log(spark, awkward_capture)
    kerbside(f"train link-times --history {log.path} --folder @model")
    predictions_df = LinkTimeModel.load(spark, f"{tmp_path}/model").predict(
        labelled_runs(log.read())
    )
    assert len(set(collect_sorted_values(predictions_df, "predicted_seconds"))) > 1


def test_query_command_writes_result_and_rejects_unsupported_as_of(
    spark, kerbside, awkward_capture, tmp_path
):
    kerbside(
        f"query board_replay --capture {awkward_capture} --as-of 2024-10-25T12:00 --out @result"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        awkward_capture,
        boards_sql.BOARD_REPLAY,
    )
    with pytest.raises(SystemExit, match="takes no --as-of"):
        kerbside(f"query headways --capture {awkward_capture} --as-of 2024-10-25T12:00")
