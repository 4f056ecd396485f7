"""The command line, from landed files to reports. All input is made up for the tests."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from eventmart import cli
from eventmart.catalog import QUERIES
from eventmart.model import FACTS, STAGING
from eventmart.quality.constraints import QualityError
from tests.support import (
    timestamp_at,
    make_fact_row,
    make_json_line,
    make_record,
    make_staging_row,
    values,
    write_export,
)


@pytest.fixture
def run(spark, warehouse, capsys):
    """Return a function that runs a CLI command against the test warehouse and returns its stdout."""

    def run_command(command: str, *args: object) -> str:
        path_option = "--data" if command == "query" else "--warehouse"
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [command, path_option, warehouse.root, *map(str, args)]
            ),
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_ingestion_to_report(spark, run, landing, tmp_path):
    folder_args = ("--landing", landing.path, "--processed", landing.processed)
    landing.deliver("a.json", [make_record(), make_record(), {}])
    assert json.loads(run("daily", *folder_args))["new_facts"] == 2
    landing.deliver("b.jsonl", f"{make_json_line()}\n{make_json_line(user_id='bob')}\n")
    assert json.loads(run("extract-lines", *folder_args))["staged_rows"] == 2
    assert json.loads(run("load-marts", "--distinct")) == {"new_facts": 1}
    assert json.loads(run("remove-duplicates")) == {"kept_facts": 2}
    assert json.loads(run("export-rejects", "--folder", tmp_path / "review")) == {
        "exported_rows": 1
    }
    assert json.loads(run("replay-rejects", "--folder", tmp_path / "review")) == {
        "missing": 1
    }
    assert max(table["folders_after"] for table in json.loads(run("compact"))) == 1

    assert "false" not in run("check", "--fail")
    report_sql = (
        "SELECT DISTINCT user_id FROM fact_user_actions JOIN dim_users USING (user_key)"
    )
    assert "bob" in run("sql", report_sql) and "bob" not in run(
        "sql", report_sql, "--version", 2
    )
    assert "compact" in run("history", "--show", 1)
    run("query", "daily_kpis", "--output", tmp_path / "report")
    assert values(spark.read.parquet(str(tmp_path / "report")), "active_users") == [2]


def test_imports_loads_and_validates_existing_tables(run, tmp_path):
    run(
        "adopt",
        "--data",
        write_export(
            tmp_path / "export",
            stg_logs=[make_staging_row()],
            fact_user_actions=[make_fact_row(1)],
        ),
    )
    [batch] = json.loads(run("load-marts", "--strict"))
    assert (batch["load_date"], batch["total_facts"]) == ("2024-03-10", 2)
    assert "false" in run("check")
    with pytest.raises(QualityError, match="user_key breaks foreign_key in 1 rows"):
        run("check", "--fail")


def test_error_replay_timestamp_recovery_and_retention_commands(run, landing, tmp_path):
    landing.deliver(
        "a.json",
        [make_record(), make_record(user_id="bob", timestamp="2024/03/11"), {}],
    )
    run(
        "daily",
        "--landing",
        landing.path,
        "--processed",
        landing.processed,
        "--errors",
        tmp_path / "errors",
    )
    assert json.loads(
        run("replay-rejects", "--folder", tmp_path / "errors", "--error-files")
    ) == {"missing": 1}
    assert json.loads(run("recover-timestamps", "--time-form", "%Y/%m/%d")) == {
        "staged": 1
    }
    assert json.loads(run("merge-locations")) == {"new_sightings": 1}
    assert json.loads(run("purge-staging"))["purged_rows"] == 0
    erasure_result = json.loads(run("erase-users", "--cutoff", "2025-01-01"))
    assert erasure_result["erased_users"] == 1 and erasure_result["remove"]


def test_backfill_and_streaming_commands(run, warehouse, landing, tmp_path):
    feed_path = Path(
        write_export(
            tmp_path / "export",
            raw_logs=[(1, "a.jsonl", timestamp_at(), make_json_line())],
        ),
        "raw_logs.parquet",
    )
    assert (
        json.loads(run("backfill", "--feed", feed_path, "--by-day"))[0]["new_facts"]
        == 1
    )
    feed_dir = landing.deliver("feed/lines.parquet", feed_path.read_bytes()).parent
    run("stream-feed", "--feed", feed_dir, "--into", "distinct_events")
    lines_dir = landing.deliver("lines/a.jsonl", make_json_line()).parent
    for target in ("marts", "hourly_actions"):
        run("stream-feed", "--feed", lines_dir, "--json-lines", "--into", target)
    assert "2024-03-10 02:00:00" in run(
        "sql", "SELECT hour_start FROM hourly_actions NATURAL JOIN distinct_events"
    )
    run(
        "stream-files",
        "--landing",
        landing.deliver("files/a.json", [make_record()]).parent,
    )
    assert (
        warehouse.read(STAGING).count(),
        warehouse.read(FACTS).count(),
        warehouse.snapshot().version,
    ) == (3, 2, 5)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.splitlines())


def test_entry_point_sets_exit_code_and_writes_logs(landing, tmp_path):
    def run_subprocess(*args):
        common_args = [
            "--master",
            "local[2]",
            "--conf",
            f"spark.checkpoint.dir={tmp_path}",
            "--log-dir",
            tmp_path / "logs",
        ]
        command = [
            sys.executable,
            "-m",
            "eventmart",
            *common_args,
            *args,
            "--warehouse",
            tmp_path / "warehouse",
        ]
        return subprocess.run(
            command,
            cwd=Path(__file__).parent.parent,
            capture_output=True,
            text=True,
            timeout=300,
        )

    landing.deliver("a.json", [make_record()])
    result = run_subprocess(
        "extract", "--landing", landing.path, "--processed", landing.processed
    )
    assert (result.returncode, json.loads(result.stdout)["staged_rows"]) == (0, 1)
    assert (
        run_subprocess("adopt", "--data", write_export(tmp_path / "export")).returncode
        == 1
    )
    assert "Extract committed" in (tmp_path / "logs/debug.log").read_text()
    assert "holds data already" in (tmp_path / "logs/error.log").read_text()
