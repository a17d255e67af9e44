"""Tests for the CLI commands, using real files and an in-process database."""

from collections import Counter

import pytest

from cabtally.cli import main
from cabtally.jobs.ledger import ledger_table
from cabtally.schemas import SUMMARY_SCHEMA
from cabtally.sources.database import get_serving_database
from tests.builders import minute, collect_rows, run, write_tables


@pytest.fixture
def database(spark):
    return get_serving_database(spark)


@pytest.fixture
def target(database, table, tmp_path):
    """Return the CLI arguments for the target database table."""
    # Dummy credentials; the in-process database accepts any login.
    (tmp_path / "login").write_text("user=APP\npassword=not:a=real%one\n")
    return [
        "--url",
        database.url,
        "--table",
        table,
        "--properties",
        str(tmp_path / "login"),
    ]


def test_quarantine_row_counts_by_reason(spark, edge_cases, tmp_path):
    quarantine_dir = str(tmp_path / "aside")
    main(["quarantine", "--source", edge_cases, "--output", quarantine_dir])
    reason_counts = {
        kind: Counter(
            row.reason
            for row in spark.read.parquet(f"{quarantine_dir}/{kind}").collect()
        )
        for kind in ("malformed", "rejected")
    }
    assert reason_counts["malformed"] == {"bad_number": 3, "too_many_fields": 1}
    assert reason_counts["rejected"] == {
        "unreadable_pickup": 3,
        "missing_duration": 3,
        "nonpositive_duration": 2,
        "duplicate_id": 2,
    }


def test_stream_processes_available_input(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", run_events=run(1, 0, 5))
    output_dir = str(tmp_path / "out")
    path_args = [
        "--data",
        data_dir,
        "--output",
        output_dir,
        "--checkpoint",
        str(tmp_path / "state"),
    ]
    main(["stream", "--job", "ledger", *path_args])
    assert collect_rows(ledger_table(spark, output_dir).read(), "id", "status") == [
        (1, "SUCCESS")
    ]


def test_queries_are_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert "\nquarterly_summary: " in capsys.readouterr().out
    main(
        [
            "query",
            "quarterly_summary",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == SUMMARY_SCHEMA.names
