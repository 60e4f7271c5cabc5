"""End-to-end tests that chain CLI commands as a user would. All requests and input lines are synthetic."""

import json

import pytest

from fleetlake import cli
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import Tables
from tests.support import assert_rows, body, jan, put


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command and returns its stdout. `@` expands to the test's temp directory."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command, *literal_args, exit_code=0):
        assert (
            cli.main(
                [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
                + list(literal_args)
            )
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inbox(tmp_path):
    payloads = [body(("a", 0, 1), ("a", 0, 2)), body(("b", 0, 1), ("b", 0, None))]
    received_at = "2024-01-15T12:00:00Z"
    requests = [
        {"batch_id": f"b{i}", "received_at": received_at, "body": payload}
        for i, payload in enumerate(payloads)
    ]
    put(tmp_path / "inbox/requests.json", "\n".join(map(json.dumps, requests)))
    return "@inbox --format json"


def test_pipeline_from_ingest_to_device_lookup(run, inbox):
    run(f"ingest --input {inbox} --lake @lake")
    run(f"ingest-stream --inbox {inbox} --lake @live --checkpoint @checkpoint")
    stdout = run(
        "daily --lake @lake --lake @live --summary @summary --date= --now 2024-01-16T02:00 --env Prod"
    )
    report = json.loads(stdout)
    assert (
        report["process_date"],
        report["affected_rows"],
        report["labels"]["env"],
    ) == ("2024-01-15", 1, "prod")
    assert "|a        |2024-01-15|4    |1.5    |" in run(
        "lookup --summary @summary --device a"
    )

    above_mean_sql = (
        "SELECT value FROM raw JOIN summary USING (dt, device_id) WHERE value > avg_val"
    )
    run("sql --lake @lake --summary @summary", above_mean_sql, exit_code=1)
    assert "|2.0  |" in run(
        "sql --lake @lake --summary @summary --first 2024-01-15 --last 2024-01-15",
        above_mean_sql,
    )


def test_chained_streams_from_ingest_to_summary(run, inbox):
    run(f"ingest-stream --inbox {inbox} --lake @live --checkpoint @one")
    run("columnar-copy --lake @live --output @columnar --checkpoint @two --max-files 1")
    run(
        "summary-stream --inbox @columnar/readings --summary @summary --quarantine @nameless --checkpoint @three"
    )
    assert "|a        |2024-01-15|2    |1.5    |" in run(
        "lookup --summary @summary --device a"
    )


def test_failed_day_exits_nonzero_and_can_be_repaired(run, tmp_path):
    put(
        tmp_path / "lake/raw/dt=2024-01-15/file.jsonl",
        '{"device_id":"a","value":1}\ncut short\n',
    )
    date_range_args = "--first 2024-01-15 --last 2024-01-15"
    run("daily --lake @lake --summary @summary --date 15/01/2024", exit_code=1)
    assert (
        json.loads(
            run(
                f"backfill --lake @lake --summary @summary {date_range_args}",
                exit_code=1,
            )
        )["reason"]
        == "bad lines: 1"
    )
    assert "foreign_name" in run("inspect audit --lake @lake")
    assert "|2024-01-15|1    |" in run("inspect inventory --lake @lake")
    run(
        f"quarantine-lines --lake @lake --to @repaired --quarantine @quarantine {date_range_args}"
    )
    assert json.loads(
        run(f"compact --lake @repaired --to @compact {date_range_args}")
    ) == {"dt": "2024-01-15", "lines": 1}
    assert (
        json.loads(run("catch-up --lake @compact --summary @summary"))["status"] == "ok"
    )
    run("columnar-copy --lake @lake --output @columnar --checkpoint @checkpoint")
    stdout = run(
        "daily --raw-table @columnar/readings --summary @summary --date 2024-01-15"
    )
    assert json.loads(stdout)["affected_rows"] == 1


def test_load_environment_then_quarantine_and_salvage_rejected_requests(
    spark, run, inbox, tmp_path
):
    assert (
        json.loads(run(f"load --input {inbox} --root @root --env STAGING"))["labels"][
            "env"
        ]
        == "staging"
    )
    run(f"quarantine-requests --input {inbox} --quarantine @quarantine")
    run(f"salvage --input {inbox} --lake @side --origins @origins")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("batch_id"), [("b1",)]
    )
    assert_rows(
        Lake(spark, f"{tmp_path}/side").read(jan(15)).select("device_id"), [("b",)]
    )


def test_named_query_accepts_command_line_parameters(run, small_tables):
    stdout = run(f"query filter_day --tables {small_tables} --set day=2024-01-03")
    assert "|2024-01-03|" in stdout and "|2024-01-15|" not in stdout
    for invalid_param in ("day=soon", "folder=elsewhere"):
        run(
            f"query filter_day --tables {small_tables} --set {invalid_param}",
            exit_code=1,
        )


def test_commands_on_exported_tables(spark, run, small_tables, tmp_path):
    run(f"query cleaning_loss_report --tables {small_tables} --output @report")
    records_path = f"{small_tables}/client_records.parquet"
    run(
        f"import-records --input {records_path} --lake @lake --date 2024-01-31 --quarantine @bad"
    )
    assert Lake(spark, f"{tmp_path}/lake").days() == [jan(31)]
    Tables(spark, small_tables).readings().write.parquet(f"{tmp_path}/inbox")
    run(
        "summary-stream --inbox @inbox --summary @summary --quarantine @nameless --checkpoint @one"
    )
    run(
        "range-alerts --inbox @inbox --summary @summary --before 2024-01-12 --output @alerts --checkpoint @two"
    )
    run("monitor latest-readings --inbox @inbox --output @latest --checkpoint @three")
    assert all(
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("report", "summary", "alerts", "latest")
    )


def test_sketch_and_status_model_commands_on_lake(run, small_tables, tmp_path):
    for day, devices in ((1, ["a", "b"]), (2, ["b", ""]), (3, ["c"])):
        lines = [
            json.dumps({"device_id": device, "value": value})
            for device in devices
            for value in (-999, 70)
        ]
        put(tmp_path / f"lake/raw/dt={jan(day)}/file.jsonl", "\n".join(lines))
        run(
            f"sketch --lake @lake --sketches @sketches --first {jan(day)} --last {jan(day)}"
        )
    assert (
        run("count-devices --sketches @sketches --first 2024-01-01 --last 2024-01-02")
        == "3\n"
    )
    assert (
        run("count-devices --sketches @sketches --first 2024-01-09 --last 2024-01-10")
        == "0\n"
    )
    run(f"train-status --input {small_tables}/client_records.parquet --model @model")
    stdout = run(
        "score-status --model @model --lake @lake --first 2024-01-03 --last 2024-01-03"
    )
    assert "|-999.0|2024-01-03|error " in stdout and "|70.0  |2024-01-03|ok " in stdout
