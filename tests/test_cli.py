"""End-to-end CLI tests, from landing file ingestion to reports."""

import json
import os
import signal

import pytest

from fleetgauge.cli import main
from fleetgauge.jobs.backfill import Backfill
from fleetgauge.queries import get_available_queries
from fleetgauge.streaming.ingest import Monitor
from fleetgauge.streaming.nodes import LatestState
from tests.support import assert_matches_sql, write_landing_file, values


def make_json_record(node, vram_usage):
    fields = {"instance_id": f"vLLM-Node-{node}", "timestamp": "2026-03-08T02:00:00"}
    return json.dumps(fields | {"vram_usage_percent": vram_usage})


@pytest.fixture
def folders(spark, tmp_path):
    """Write three valid files and a deliberately malformed one; return the input/output options."""
    for second, body in enumerate(
        [make_json_record(1, 96), make_json_record(2, 50), make_json_record(2, 60), "{"]
    ):
        write_landing_file(tmp_path / "landing", second, body)
    return ["--input", str(tmp_path / "landing"), "--output", str(tmp_path / "output")]


def test_reports_run_on_monitor_output(spark, folders, tmp_path, capsys):
    main(["monitor", *folders, "--once", "--checkpoint", str(tmp_path / "progress")])
    assert (tmp_path / "progress" / "commits").exists()

    main(["run", "vram_alerts", "--data", folders[-1]])
    assert "VRAM Overflow Risk on vLLM-Node-1" in capsys.readouterr().out
    main(["table", f"{folders[-1]}/quarantine"])
    assert "malformed" in capsys.readouterr().out
    save_path = str(tmp_path / "report")
    main(
        [
            "run",
            "summary_report",
            "--data",
            folders[-1],
            "--save",
            save_path,
            "--format",
            "json",
        ]
    )
    assert values(spark.read.json(save_path), "position", "avg_vram_usage") == [
        (1, 96.0),
        (2, 55.0),
    ]


def test_sigint_finishes_micro_batch_and_publishes_summary(spark, folders, monkeypatch):
    original_write = Monitor.write

    def interrupted_write(*args):
        os.kill(os.getpid(), signal.SIGINT)
        original_write(*args)

    monkeypatch.setattr(Monitor, "write", interrupted_write)
    main(["monitor", *folders])
    assert not spark.streams.active
    assert values(Monitor(spark, folders[-1]).result(), "avg_vram_usage") == [
        55.0,
        96.0,
    ]


def test_telemetry_job_streams_landing_files(spark, folders):
    main(["stream", "latest-state", *folders, "--once"])
    assert values(LatestState(spark, folders[-1]).result(), "severity") == [
        "CRITICAL",
        "Normal",
    ]


def test_empty_file_is_quarantined_once(spark, folders, tmp_path):
    write_landing_file(tmp_path / "landing", 9, "")
    for _ in range(2):
        main(["monitor", *folders, "--once"])
    assert values(Monitor(spark, folders[-1]).quarantine.read(), "reason") == [
        "empty",
        "malformed",
    ]
    main(["backfill", *folders])
    assert values(Backfill(spark, folders[-1]).quarantine(), "reason") == [
        "empty",
        "malformed",
    ]


def test_stream_result_can_be_exported(spark, folders, tmp_path):
    main(["stream", "overload-evictions", *folders, "--once"])
    main(
        [
            "result",
            "overload-evictions",
            *folders[2:],
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "saved")), "peak_vram_usage") == [
        96.0
    ]


def test_telemetry_job_streams_parsed_telemetry(spark, awkward_dir, tmp_path):
    io_args = ["--input", f"{awkward_dir}/telemetry*", "--output", str(tmp_path)]
    main(["stream", "latest-state", *io_args, "--layout", "telemetry", "--once"])
    assert_matches_sql(
        LatestState(spark, tmp_path).result(), "stream_latest_state", awkward_dir
    )


def test_parameters_are_passed_to_query(spark, awkward_dir, tmp_path):
    save_path = str(tmp_path / "rows")
    main(
        [
            "run",
            "node_history_full",
            "node= ",
            "limit=2",
            "--data",
            awkward_dir,
            "--save",
            save_path,
        ]
    )
    assert values(spark.read.parquet(save_path), "position", "instance_id") == [
        (1, " "),
        (2, " "),
    ]


def test_every_query_is_listed_and_can_be_described(capsys):
    main(["list"])
    assert set(get_available_queries()) <= set(capsys.readouterr().out.split())
    main(["describe", "node_detail_trend"])
    assert "limit=60" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("run nothing --data d", "no query 'nothing'"),
        ("run node_list limit=3 --data d", "takes no limit"),
        ("run node_history_full limit=many --data d", "many"),
        ("table nowhere", "No table"),
        ("stream first-seen --input i --output o", "needs --data"),
        (
            "stream file-ingest --input i --output o --layout telemetry",
            "reads landed files",
        ),
        ("monitor --input i --output o --refresh-every 0", "above 0"),
        ("monitor --input i --output o --database", "database.url"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, line, complaint):
    with pytest.raises(SystemExit):
        main(line.split())
    assert complaint in capsys.readouterr().err
