"""Command-line interface. Failed jobs raise, so schedulers see a non-zero exit status."""

import argparse
import inspect
import json
import logging
import os
import time
from collections.abc import Sequence
from dataclasses import asdict, fields, replace
from datetime import date

from caseledger.catalog import discover_queries
from caseledger.plans.adoption import migrate_files, migrate_history_file
from caseledger.plans.refresh import backfill, refresh
from caseledger.plans.versions import difference
from caseledger.scope import DEFAULT_LAG_DAYS, DEFAULT_START_DATE, ExtractScope
from caseledger.session import build_session
from caseledger.sources.csv_files import CsvFormat, read_csv_texts
from caseledger.sources.database import (
    ENVIRONMENT_PREFIX,
    Connection,
    Database,
    ReadLimits,
)
from caseledger.sources.history_store import HistoryStore
from caseledger.sources.snapshots import POINTER_FILE, SnapshotStore
from caseledger.sources.tables import read_source

log = logging.getLogger("caseledger")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    handler = (
        logging.FileHandler(options.log_file)
        if options.log_file
        else logging.StreamHandler()
    )
    handler.setFormatter(_RedactingFormatter("%(asctime)s %(name)s: %(message)s"))
    log.addHandler(handler)
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        options.run(options)
        log.info(
            "%s finished in %.1f s", options.command, time.monotonic() - start_time
        )
    except Exception:
        log.exception(
            "%s failed after %.1f s", options.command, time.monotonic() - start_time
        )
        raise
    finally:
        log.removeHandler(handler)
        handler.close()


class _RedactingFormatter(logging.Formatter):
    """Redacts the database URL and password, which may appear in error messages."""

    def format(self, record: logging.LogRecord) -> str:
        message = super().format(record)
        for name in ("URL", "PASSWORD"):
            if secret := os.environ.get(ENVIRONMENT_PREFIX + name):
                message = message.replace(secret, f"<{name}>")
        return message


def _run_update(options: argparse.Namespace) -> None:
    scope = ExtractScope(
        tuple(options.work_groups),
        options.today,
        options.start_date,
        options.held_back_days,
    )
    if options.database:
        connection = Connection.from_environment(os.environ)
        database = Database(
            build_session(), connection, _build_settings(ReadLimits, options)
        )
        with database.copy_of(scope) as source:
            counts = options.job(_build_history_store(options), source, scope)
    else:
        source = read_source(build_session(), options.tables)
        counts = options.job(_build_history_store(options), source, scope)
    print(json.dumps(asdict(counts)))


def _run_adopt(options: argparse.Namespace) -> None:
    store = _build_history_store(options)
    csv_format = _build_settings(CsvFormat, options)
    if options.file:
        counts = migrate_history_file(options.file, store, csv_format)
    else:
        files_df = read_csv_texts(
            build_session(), options.downloads, csv_format.encoding
        )
        counts = migrate_files(files_df, store, csv_format)
    print(json.dumps(asdict(counts)))


def _run_current(options: argparse.Namespace) -> None:
    store = SnapshotStore(build_session(), options.output)
    snapshot = store.require_current()
    paths = {"pointer": f"{store.folder}/{POINTER_FILE}"}
    if "csv" in snapshot.facts:
        paths["csv"] = f"{store.folder}/{snapshot.facts['csv']}"
    for table in snapshot.tables:
        paths[table] = [f"{store.folder}/{part}" for part in snapshot.parts_of(table)]
    print(json.dumps(paths))


def _snapshots(options: argparse.Namespace) -> None:
    for snapshot in SnapshotStore(build_session(), options.output).published():
        print(json.dumps({"path": snapshot.path_of(""), **snapshot.facts}))


def _run_diff(options: argparse.Namespace) -> None:
    store = SnapshotStore(build_session(), options.output)
    before = store.numbered(options.before)
    after = store.numbered(options.after)
    with SnapshotStore(store.spark, options.save).publishing() as draft:
        draft.facts.update(before=before.name, after=after.name)
        changes_df = draft.write("difference", difference(before, after))
    print(json.dumps(dict(changes_df.groupBy("change_kind").count().collect())))


def _run_expire(options: argparse.Namespace) -> None:
    for path in SnapshotStore(build_session(), options.output).expire(options.keep):
        print(json.dumps({"path": path}))


def _run_withdraw(options: argparse.Namespace) -> None:
    current = SnapshotStore(build_session(), options.output).withdraw(options.reason)
    print(json.dumps({"current": current and current.path_of("")}))


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    option_names = ("today", "work_groups", "year", "training_end", "output")
    kwargs = {
        name: getattr(options, name) for name in option_names if getattr(options, name)
    }
    signature = inspect.signature(query)
    if "scope" in signature.parameters:
        overrides = {
            name: kwargs.pop(name)
            for name in ("today", "work_groups")
            if name in kwargs
        }
        kwargs["scope"] = replace(signature.parameters["scope"].default, **overrides)
    if unknown := kwargs.keys() - signature.parameters.keys():
        raise ValueError(
            f"{options.name} has no parameter {', '.join(sorted(unknown))}"
        )
    result_df = query(build_session(), options.tables, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _run_list(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_history_store(options: argparse.Namespace) -> HistoryStore:
    csv_format = None if options.no_csv else _build_settings(CsvFormat, options)
    return HistoryStore(build_session(), options.output, delivery=csv_format)


def _build_settings(settings_cls: type, options: argparse.Namespace):
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def _add_settings_arguments(
    parser: argparse.ArgumentParser, title: str, settings_cls: type
) -> None:
    """Add a CLI option for each field of a settings dataclass."""
    group = parser.add_argument_group(title)
    for field in fields(settings_cls):
        flag = "--" + field.name.replace("_", "-")
        group.add_argument(
            flag, type=field.type, default=field.default, help="[%(default)s]"
        )


def _build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--output", required=True, help="folder that holds the history's snapshots"
    )

    export = argparse.ArgumentParser(add_help=False, parents=[store])
    export.add_argument(
        "--no-csv", action="store_true", help="publish only the typed table"
    )
    _add_settings_arguments(export, "CSV format", CsvFormat)

    extract = argparse.ArgumentParser(add_help=False, parents=[export])
    source_group = extract.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="folder with Parquet copies of the source tables"
    )
    source_group.add_argument(
        "--database", action="store_true", help="read from CASELEDGER_DB_URL"
    )
    extract.add_argument("--work-groups", type=int, nargs="+", required=True)
    extract.add_argument(
        "--start-date", type=date.fromisoformat, default=DEFAULT_START_DATE
    )
    extract.add_argument("--today", type=date.fromisoformat, default=date.today())
    extract.add_argument("--held-back-days", type=int, default=DEFAULT_LAG_DAYS)
    _add_settings_arguments(extract, "database reads", ReadLimits)

    parser = argparse.ArgumentParser(prog="caseledger")
    parser.add_argument(
        "--log-file", help="write the run log here instead of to standard error"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser, **defaults: object
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(**defaults)
        return subparser

    add_command(
        "refresh", "merge the settled months in", extract, run=_run_update, job=refresh
    )
    add_command(
        "backfill",
        "rebuild months, dropping stale rows",
        extract,
        run=_run_update,
        job=backfill,
    )
    adopt = add_command(
        "adopt", "add the keys of a history kept as CSV", export, run=_run_adopt
    )
    source_group = adopt.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--file", help="the history as one CSV file of any size")
    source_group.add_argument("--downloads", help="folder of CSV files of any layouts")
    add_command(
        "current", "print the files that readers should use", store, run=_run_current
    )
    add_command(
        "snapshots", "list the published snapshots, newest first", store, run=_snapshots
    )
    diff = add_command(
        "diff", "publish what changed between two snapshots", store, run=_run_diff
    )
    diff.add_argument("--before", type=int, required=True, help="number of a snapshot")
    diff.add_argument("--after", type=int, required=True, help="number of a snapshot")
    diff.add_argument(
        "--save", required=True, help="folder in which to publish the difference"
    )
    expire = add_command(
        "expire", "retire old snapshots and list what to delete", store, run=_run_expire
    )
    expire.add_argument(
        "--keep", type=int, required=True, help="snapshots to keep readable"
    )
    withdraw = add_command(
        "withdraw", "fall back to the previous snapshot", store, run=_run_withdraw
    )
    withdraw.add_argument("--reason", required=True)
    add_command("list", "list the named queries", run=_run_list)
    query = add_command("query", "run a named query", run=_run_query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--tables", required=True, help="folder with the Parquet tables")
    query.add_argument(
        "--save", help="new folder for the result, which is otherwise shown"
    )
    query.add_argument(
        "--output", help="folder for what the query publishes on the way"
    )
    query.add_argument("--work-groups", type=int, nargs="+")
    query.add_argument("--today", type=date.fromisoformat)
    query.add_argument("--year", type=int)
    query.add_argument("--training-end", type=date.fromisoformat)
    return parser
