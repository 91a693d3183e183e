"""End-to-end tests for the CLI commands, from argument parsing to output tables."""

import pytest

from airtally.cli import main
from airtally.folders import Folder
from airtally.jobs import tables
from airtally.sinks.keyed_table import read_keyed_table
from tests.support import (
    at,
    create_embedded_database,
    notice,
    request,
    to_sorted_rows,
    write_dataset,
    write_lines,
)

LOG = [
    notice(),
    notice(order=2, ok=False, provinceCode="250"),
    request(ok=False),
    "cut {",
]


@pytest.fixture
def run(spark, tmp_path, province_file, warehouse, feed):
    """Return a CLI runner that expands LOG, DAYS, PROVINCES, TOPIC and OUTPUT into options."""
    options = {
        "LOG": [
            "--input",
            write_lines(tmp_path / "logs/log_day=2024-03-01/gw01.json", LOG),
        ],
        "DAYS": ["--first-day", "20240301", "--last-day", "20240301"],
        "PROVINCES": ["--provinces", province_file],
        "TOPIC": ["--topic-folder", feed.topic.path],
        "OUTPUT": ["--output", warehouse.path],
    }

    def run_command(command, *extra_args):
        main(
            [
                *(
                    arg
                    for token in command.split()
                    for arg in options.get(token, [token])
                ),
                *extra_args,
            ]
        )

    return run_command


@pytest.mark.parametrize(
    "words",
    [
        "",
        "failure-report LOG PROVINCES OUTPUT",
        "failure-report PROVINCES OUTPUT --day 20240301",
        "failure-report LOG PROVINCES OUTPUT --day 2024-03-01",
        "failure-report LOG PROVINCES OUTPUT --day 20240301 --top 0",
        "replay LOG",
        "rebuild-minutes LOG PROVINCES OUTPUT",
        "rebuild-counters LOG PROVINCES OUTPUT --first-day 20240301",
        "closed-hours TOPIC OUTPUT --disorder soon",
        "replay LOG TOPIC --kafka-option no-equals-sign",
        "query no_such_report --data somewhere",
    ],
)
def test_missing_or_malformed_arguments_exit_with_usage_error(run, words):
    with pytest.raises(SystemExit, match="2"):
        run(words)


def test_indicators_count_replayed_files_exactly_once(run, warehouse, capsys):
    for command in ("replay", "resend"):
        run(f"{command} LOG TOPIC")
        run("indicators TOPIC PROVINCES OUTPUT --once")
    run("show", f"{warehouse.path}/daily_totals")
    assert "|20240301|2|1000.0|1|1500|" in capsys.readouterr().out.replace(" ", "")
    run("show", f"{warehouse.path}/hourly_paid_snapshots")
    assert "|2024030112|1|1000.0|0|" in capsys.readouterr().out.replace(" ", "")


def test_failure_report_reads_jdbc_url_from_argument_file(spark, run, tmp_path):
    database = create_embedded_database(spark)
    args_path = write_lines(tmp_path / "database.args", ["--jdbc-url", database.url])
    run("failure-report LOG PROVINCES OUTPUT --day 20240301 --top 5", f"@{args_path}")
    assert to_sorted_rows(database.read(tables.FAILURE_REPORT)) == [
        ("20240301", "北京", 1, 100.0, 1)
    ]


@pytest.mark.parametrize(
    "words, table, rows",
    [
        ("load-provinces", tables.PROVINCES, 2),
        ("load-notices LOG", tables.NOTICES, 2),
        ("load-requests LOG", tables.REQUESTS, 1),
        ("rebuild-minutes LOG DAYS", tables.MINUTE_TOTALS, 2),
    ],
)
def test_load_command_populates_table(run, warehouse, words, table, rows):
    run(f"{words} PROVINCES OUTPUT")
    assert warehouse.read(table).count() == rows


@pytest.fixture
def saved_state(tmp_path):
    """Return the paths of the offsets and counters saved by a previous consumer."""
    dataset_dir = write_dataset(
        tmp_path,
        saved_offsets=[("mine", 0, 1), ("another", 0, 2)],
        opening_counters=[("20240301", "total", 40.0), ("2024030112", "江苏", 6.0)],
    )
    return (
        f"{dataset_dir}/saved_offsets.parquet",
        f"{dataset_dir}/opening_counters.parquet",
    )


def test_indicators_resume_from_saved_group_state(
    spark, run, feed, warehouse, saved_state
):
    feed.send(*LOG)
    for _ in range(2):
        run("indicators TOPIC PROVINCES OUTPUT --once --take-over mine", *saved_state)
    output = Folder(spark, warehouse.path)
    assert to_sorted_rows(read_keyed_table(output / "daily_totals")) == [
        ("20240301", 41, 0.0, 0, 0)
    ]
    assert to_sorted_rows(read_keyed_table(output / "hourly_failures")) == [
        ("2024030112", "江苏", 7)
    ]


def test_take_over_rejects_unknown_consumer_group(run, saved_state):
    with pytest.raises(ValueError, match="no position of 'nine'"):
        run("indicators TOPIC PROVINCES OUTPUT --once --take-over nine", *saved_state)


def test_rebuild_corrects_counters_of_resumed_job(
    spark, run, feed, warehouse, saved_state
):
    def read_total():
        counters_df = read_keyed_table(Folder(spark, warehouse.path) / "counters")
        return counters_df.filter("counter_field = 'total'").first().amount

    feed.send(*LOG)
    run("resume TOPIC PROVINCES OUTPUT --once --take-over mine", *saved_state)
    assert read_total() == 41
    run("rebuild-counters LOG DAYS PROVINCES OUTPUT")
    assert read_total() == 2


def test_indicators_resume_from_rebuilt_counters(spark, run, feed, warehouse):
    with pytest.raises(ValueError, match="holds no totals"):
        run("rebuild-counters LOG DAYS PROVINCES OUTPUT")
    feed.send(*LOG * 3)
    run("indicators TOPIC PROVINCES OUTPUT --once")
    run("rebuild-counters LOG DAYS PROVINCES OUTPUT")
    feed.send(notice(order=3))
    run("indicators TOPIC PROVINCES OUTPUT --once")
    output = Folder(spark, warehouse.path)
    assert to_sorted_rows(read_keyed_table(output / "daily_totals")) == [
        ("20240301", 3, 2000.0, 2, 3000)
    ]
    assert to_sorted_rows(
        read_keyed_table(output / "hourly_failures").drop("hour")
    ) == [("北京", 0), ("江苏", 1)]


def test_indicators_report_lag_and_export_state_to_new_job(
    spark, run, feed, tmp_path, capsys
):
    def get_lag_output():
        run("lag TOPIC OUTPUT")
        return capsys.readouterr().out.replace(" ", "")

    feed.send(notice(), request())
    run("indicators TOPIC PROVINCES OUTPUT --once")
    assert "|0|2|0|0|NULL|" in get_lag_output()
    feed.send(notice(order=2))
    assert "|0|2|1|" in get_lag_output()

    run("hand-over OUTPUT --group old --to", f"{tmp_path}/saved")
    state_paths = f"{tmp_path}/saved/offsets", f"{tmp_path}/saved/counters"
    run(
        f"indicators TOPIC PROVINCES --output {tmp_path}/new --once --take-over old",
        *state_paths,
    )
    new_output = Folder(spark, f"{tmp_path}/new")
    assert to_sorted_rows(read_keyed_table(new_output / "daily_totals")) == [
        ("20240301", 2, 2000.0, 2, 3000)
    ]
    assert to_sorted_rows(read_keyed_table(new_output / "positions")) == [(0, 3)]


def test_views_expose_indicators_under_dashboard_names(spark, run, feed):
    url = create_embedded_database(spark).url
    feed.send(*LOG)
    run("create-views --jdbc-url", url)
    run("indicators TOPIC PROVINCES OUTPUT --once --jdbc-url", url)
    run("failure-report LOG PROVINCES OUTPUT --day 20240301 --jdbc-url", url)

    def read_view(name, *columns):
        return to_sorted_rows(spark.read.jdbc(url, name).select(*columns))

    assert read_view("CityTopN", "city", "cuccess") == [("北京", 100.0), ("江苏", 0.0)]
    assert read_view("RealTime", "hour", "count", "money") == [
        ("2024030112", 1, 1000.0)
    ]
    report_rows = read_view("FailTopN", "time", "city", "failnumber", "failrate")
    assert report_rows == [("20240301", "北京", 1, 100.0)]


@pytest.mark.parametrize(
    "words, table",
    [
        ("quarantine TOPIC", "quarantine"),
        (
            "closed-hours TOPIC --disorder 1 --idle-timeout 60 --partitions 2",
            "open_hours",
        ),
        ("failure-ranking TOPIC PROVINCES", "failure_ranking"),
        ("merge-files PROVINCES --input {logs}", "increments"),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, run, feed, warehouse, tmp_path, words, table
):
    feed.send(*LOG)
    run(f"{words.format(logs=tmp_path / 'logs')} OUTPUT --once")
    assert spark.read.parquet(f"{warehouse.path}/{table}").count() == 1


def test_query_prints_or_writes_results(spark, run, odd_dir, warehouse, capsys):
    run("query daily_summary --data", odd_dir)
    assert "time_ms" in capsys.readouterr().out
    run("query daily_summary OUTPUT --data", odd_dir)
    assert "20240301" in {
        row.day for row in spark.read.parquet(warehouse.path).collect()
    }


def test_consumer_group_resumes_without_checkpoint(
    spark, run, feed, warehouse, tmp_path
):
    group_args = "--group", "live", str(tmp_path / "offsets")
    for checkpoint in ("first", "second"):
        feed.send(notice())
        checkpoint_args = "--checkpoint", str(tmp_path / checkpoint)
        run("indicators TOPIC PROVINCES OUTPUT --once", *group_args, *checkpoint_args)
    assert to_sorted_rows(read_keyed_table(Folder(spark, group_args[-1]))) == [
        ("live", 0, 2)
    ]
    assert (
        read_keyed_table(Folder(spark, warehouse.path) / "daily_totals").first().total
        == 2
    )


@pytest.mark.parametrize("stream", ["quarantine", "indicators PROVINCES"])
def test_reprocesses_quarantined_stream_messages(run, feed, warehouse, capsys, stream):
    feed.send(notice(), notice(serviceName=None, service="reChargeNotifyReq"), "cut {")
    run(f"{stream} TOPIC OUTPUT --once")
    run(
        "reprocess OUTPUT --field-name service=serviceName --admit",
        f"{warehouse.path}/quarantine",
    )
    assert "|notice|1|\n|rejected|1|" in capsys.readouterr().out.replace(" ", "")


def test_records_and_compacts_history(spark, run, feed, warehouse):
    feed.send(notice(), notice(ok=False))
    with pytest.raises(ValueError, match="no recorded history"):
        run("compact-history OUTPUT --cutoff 20240302")
    run("record-history TOPIC DAYS PROVINCES OUTPUT")
    run("compact-history OUTPUT --cutoff 20240302")
    history_df = read_keyed_table(Folder(spark, warehouse.path) / "success_history")
    assert to_sorted_rows(history_df) == [(at(0), "北京", 3600, 1, 2, 1, 50.0)]


def test_silence_alert_threshold_is_configurable(spark, run, feed, warehouse):
    feed.send(notice())
    feed.send("ping", sent_at=at(11))
    run("silence-alerts TOPIC PROVINCES OUTPUT --limit 10 --once")
    alerts_df = read_keyed_table(Folder(spark, warehouse.path) / "silence_alerts")
    assert to_sorted_rows(alerts_df) == [("北京", at(0), None)]
