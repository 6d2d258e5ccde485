"""End-to-end CLI tests, from importing a CSV history to rolling back a refresh."""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from caseledger.catalog import discover_queries
from caseledger.cli import main
from caseledger.sources.csv_files import STANDARD_CSV
from caseledger.sources.history_store import HistoryStore
from tests.builders import make_activity, write_test_tables
from tests.comparison import to_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> list[dict]:
        main(command.split())
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_adopt_refresh_and_withdraw(spark, run, tmp_path):
    header = "id_tramitacao,id_workflow_instancia,texto\n"
    for age, (name, records) in enumerate(
        [("a", "1,100,newer\n"), ("b", "1,100.0,older\n9,,old")]
    ):
        (tmp_path / f"{name}.csv").write_text(header + records)
        os.utime(tmp_path / f"{name}.csv", (0, 1000 - age))
    activities = [
        make_activity(1, texto="fresh"),
        make_activity(2, workflow=None, posted="2025-03-20"),
    ]
    tables_dir = write_test_tables(
        tmp_path / "tables", tramitacao=activities, cad_processo=[(1, 10)]
    )
    output_dir = tmp_path / "history"

    def read_notes():
        return to_sorted_rows(
            HistoryStore(spark, output_dir).read().select("id_tramitacao", "texto")
        )

    run(f"adopt --downloads {tmp_path} --output {output_dir}")
    assert read_notes() == [(1, "newer"), (9, "old")]

    scope_args = "--work-groups 10 20 --today 2025-04-09"
    counts = run(f"refresh --tables {tables_dir} {scope_args} --output {output_dir}")
    assert counts == [
        {"rows_extracted": 1, "rows_read": 3, "rows_kept": 2, "rows_removed": 1}
    ]
    assert read_notes() == [(1, "fresh"), (9, "old")]
    assert len(run(f"snapshots --output {output_dir}")) == 2
    changes = run(
        f"diff --output {output_dir} --before 1 --after 2 --save {tmp_path}/changes"
    )
    assert changes == [{"update": 1}]

    run(f"withdraw --output {output_dir} --reason trial")
    assert read_notes() == [(1, "newer"), (9, "old")]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--tables x --today 2025-01-20", "cutoff"),
        ("--database", "missing database settings"),
    ],
)
def test_invalid_config_fails_before_any_write(
    run, tmp_path, monkeypatch, options, complaint
):
    monkeypatch.delenv("CASELEDGER_DB_URL", raising=False)
    with pytest.raises(ValueError, match=complaint):
        run(f"refresh --work-groups 10 --output {tmp_path} {options}")
    assert not list(tmp_path.iterdir())


def test_expire_and_current_print_snapshot_paths(spark, run, tmp_path):
    store = HistoryStore(spark, tmp_path, delivery=STANDARD_CSV)
    for _ in range(2):
        store.replace(spark.range(3).toDF("id_tramitacao"))
    older_dir, newer_dir = sorted(tmp_path.glob("snapshot-*"))
    assert run(f"expire --output {tmp_path} --keep 1") == [{"path": str(older_dir)}]
    [current] = run(f"current --output {tmp_path}")
    assert (current["pointer"], current["csv"]) == (
        f"{tmp_path}/_CURRENT.json",
        f"{newer_dir}/csv",
    )
    assert pq.read_table(current["history"]).num_rows == 3


def test_logs_failure_with_database_url_redacted(run, tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv(
        "CASELEDGER_DB_URL", url := "jdbc:none://user:hunter22@db.example"
    )

    def raise_connection_error(*_):
        raise ConnectionError(f"cannot reach {url}")

    monkeypatch.setattr("caseledger.cli.read_source", raise_connection_error)
    with pytest.raises(ConnectionError):
        run(
            f"--log-file {tmp_path}/log refresh --tables x --work-groups 10 --output {tmp_path}"
        )
    log_text = (tmp_path / "log").read_text()
    assert "refresh failed" in log_text and "cannot reach <URL>" in log_text


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_adopt_file_normalizes_float_ids(spark, run, tmp_path):
    # The malformed IDs are synthetic.
    lines = [
        "texto;id_workflow_instancia;id_tramitacao",
        '"a\nb";100.0;1',
        "again;100;1",
        "x;;NA",
    ]
    (tmp_path / "old.csv").write_text("\n".join(lines))
    run(f"adopt --file {tmp_path}/old.csv --separator ; --output {tmp_path}/history")
    snapshot = HistoryStore(spark, tmp_path / "history").snapshots.current()
    history_df = snapshot.read("history")
    assert to_sorted_rows(history_df.select("id_workflow_instancia", "texto")) == [
        (100, "a\nb")
    ]
    assert to_sorted_rows(snapshot.read("quarantine").select("record_no", "texto")) == [
        (3, "x")
    ]
