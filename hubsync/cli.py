"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hubsync.plans.audits.merging import merge_duplicates
from hubsync.plans.extract.job import (
    OnShrink,
    SnapshotShrank,
    read_snapshots,
    run_extract,
    snapshot_locations,
)
from hubsync.plans.hub.store import HubStore
from hubsync.plans.nightly.job import run_nightly
from hubsync.plans.reporting.job import publish_tables, run_reporting
from hubsync.plans.sync.bundles import write_bundles
from hubsync.plans.sync.handover import transfer_ownership
from hubsync.plans.sync.imports import Strategy
from hubsync.plans.sync.job import PHASES, ImportMode, run_sync
from hubsync.plans.sync.validation import ImportFailed, Validation
from hubsync.plans.transfer.job import import_values, run_transfer
from hubsync.plans.transfer.values import DEFAULT_START, OnConflict
from hubsync.queries import discover_queries
from hubsync.session import build_session, own_scratch
from hubsync.settings import Settings
from hubsync.sinks.files import TermsChanged, new_run_id
from hubsync.sinks.tables import Table
from hubsync.sources.database import Database
from hubsync.sources.exports import TableSource, open_export
from hubsync.sources.hub import Hub, open_hub
from hubsync.sources.learning import PROFILES, connect_learning, open_learning
from hubsync.sources.pages import open_landed_hub
from hubsync.streaming import events, learning, values
from hubsync.streaming.base import read_file_stream

MAX_DISPLAY_ROWS = 50

_HUB_READERS = {"parquet": open_hub, "json": open_landed_hub}
_STREAMING_JOBS = {
    "event-mirror": events.EventMirror,
    "daily-activity": events.DailyActivity,
    "value-transfer": values.ValueTransfer,
    "grade-outbox": learning.GradeOutbox,
    "completion-status": learning.CompletionStatus,
    "study-sessions": learning.StudySessions,
    "certificate-match": learning.CertificateMatch,
}


def _database(file: str) -> Database:
    return Database(**json.loads(Path(file).read_text(encoding="utf-8")))


def _settings(file: str) -> Settings:
    return Settings.from_dict(json.loads(Path(file).read_text(encoding="utf-8")))


def _seed(spark: SparkSession, args: argparse.Namespace) -> Hub:
    return _HUB_READERS[args.hub_format](spark, args.hub, args.settings)


def _load_hub(spark: SparkSession, args: argparse.Namespace) -> Hub:
    seed = _seed(spark, args)
    return HubStore(spark, args.store, seed).hub() if args.store else seed


def _open_learning_source(spark: SparkSession, args: argparse.Namespace) -> TableSource:
    if args.database:
        return connect_learning(
            spark, args.database, args.table_prefix, args.profile_table
        )
    return open_learning(spark, args.source)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the six snapshots of the learning system."""
    return run_extract(
        spark, _open_learning_source(spark, args), args.output, args.on_shrink
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the stored hub in step with the snapshots, and bundle what was sent."""
    seed = _seed(spark, args)
    run = run_sync(
        spark,
        args.snapshots,
        args.store,
        args.output,
        seed=seed,
        mode=args.mode,
        strategy=args.strategy,
        validation=args.validation,
        run_id=args.run_id,
        stop_after=args.stop_after,
    )
    if not args.stop_after:
        write_bundles(run, seed.settings)
        run.funnel().sort("flow", "outcome").show(MAX_DISPLAY_ROWS, truncate=False)
    return run.summary()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the reporting tables, and publish them if a database is given."""
    catalog = run_reporting(
        spark, _load_hub(spark, args), args.run_date, args.output
    ).catalog
    if args.database:
        publish_tables(catalog, args.database)
    return catalog


def _transfer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deliver national values in batches, and then merge them if a store is given."""
    folder = f"{args.output}/{args.run_id or new_run_id()}"
    run = run_transfer(
        open_export(spark, args.responses)("national_responses"),
        _load_hub(spark, args),
        folder,
        args.run_date,
        start_date=args.start_date,
        countries=args.countries,
        on_conflict=args.on_conflict,
        any_field=args.any_field,
        max_batches=args.max_batches,
    )
    if args.store and run.due().isEmpty():
        store = HubStore(spark, args.store, _seed(spark, args))
        import_values(store, run.sent(), Table(spark, f"{folder}/import_counts"))
    return run.report()


def _nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract, sync, transfer and report in one go, and compare with the night before."""
    night = run_nightly(
        _open_learning_source(spark, args),
        open_export(spark, args.responses)("national_responses"),
        _seed(spark, args),
        args.output,
        args.run_date,
        validation=args.validation,
        run_id=args.run_id,
    )
    return night.changes().sort("shrank", "kind", "name", ascending=[False, True, True])


def _handover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Hand the entities of learners who changed facility over to the new one."""
    snapshots = read_snapshots(spark, snapshot_locations(spark, args.snapshots))
    store = HubStore(spark, args.store, _seed(spark, args))
    return transfer_ownership(
        snapshots, store, Table(spark, f"{args.output}/handovers")
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the entities that share a user id, moving their enrollments and events."""
    store = HubStore(spark, args.store, _seed(spark, args))
    return merge_duplicates(store, Table(spark, f"{args.output}/changes"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files that have landed."""
    kind = _STREAMING_JOBS[args.job]
    fixed = {
        "learning": open_learning(spark, args.source or args.hub),
        "hub": _load_hub(spark, args),
    }
    job = kind(spark, args.output, **{name: fixed[name] for name in kind.needs})
    inbox = args.inbox or f"{args.output}/inbox"
    streams = (
        read_file_stream(spark, f"{inbox}/{table}", table) for table in kind.inputs
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(*streams, **trigger).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one ready-made query on an export."""
    query = discover_queries()[args.name]
    given = {
        "output_dir": args.output and f"{args.output}/files",
        "run_date": args.run_date,
    }
    taken = {
        name: given[name] for name in given.keys() & inspect.signature(query).parameters
    }
    result = query(spark, args.data, **taken)
    return (
        Table(spark, f"{args.output}/result").replace(result) if args.output else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hubsync", description="Feed the hub and report on it."
    )
    commands = parser.add_subparsers(required=True)

    def command(job, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, parents=shared
        )
        added.add_argument(
            "--output", required=job is not _query, help="the job's own folder"
        )
        added.set_defaults(run=job)
        return added

    hub, store, dated, named, origin, responses, checked = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    hub.add_argument("--hub", required=True, help="export or landed pages of the hub")
    hub.add_argument("--hub-format", choices=_HUB_READERS, default="parquet")
    hub.add_argument(
        "--settings", type=_settings, help="JSON file with the installation's ids"
    )
    store.add_argument(
        "--store", help="folder with the imports made since the hub was exported"
    )
    dated.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    named.add_argument("--run-id", help="name of the run; an unfinished one is resumed")
    database = {"type": _database, "help": "JSON file with the JDBC url and options"}
    source = origin.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="export of the learning system")
    source.add_argument("--database", **database)
    origin.add_argument("--table-prefix", default="mdl_")
    origin.add_argument("--profile-table", default=PROFILES.database)
    responses.add_argument(
        "--responses", required=True, help="export with the national responses"
    )
    checked.add_argument(
        "--validation", choices=list(Validation), default=Validation.FAIL_FAST
    )

    extract = command(_extract, origin)
    extract.add_argument("--on-shrink", choices=list(OnShrink), default=OnShrink.WARN)

    sync = command(_sync, hub, named, checked)
    sync.add_argument("--snapshots", required=True, help="output folder of the extract")
    sync.add_argument(
        "--store", required=True, help="folder that imports are committed to"
    )
    sync.add_argument("--mode", choices=list(ImportMode), default=ImportMode.COMMIT)
    sync.add_argument(
        "--strategy", choices=list(Strategy), default=Strategy.CREATE_AND_UPDATE
    )
    sync.add_argument("--stop-after", choices=PHASES)

    command(_report, hub, store, dated).add_argument("--database", **database)

    transfer = command(_transfer, hub, store, dated, named, responses)
    transfer.add_argument(
        "--start-date", type=date.fromisoformat, default=DEFAULT_START
    )
    transfer.add_argument("--countries", nargs="+")
    transfer.add_argument(
        "--on-conflict", choices=list(OnConflict), default=OnConflict.KEEP
    )
    transfer.add_argument(
        "--any-field", action="store_true", help="use the loose element filter"
    )
    transfer.add_argument(
        "--max-batches", type=int, help="leave the rest for the next start"
    )

    command(_nightly, origin, responses, hub, dated, named, checked)

    handover = command(_handover, hub)
    handover.add_argument(
        "--snapshots", required=True, help="output folder of the extract"
    )
    handover.add_argument(
        "--store", required=True, help="folder that new owners are committed to"
    )

    merge = command(_merge, hub)
    merge.add_argument(
        "--store", required=True, help="folder that the merge is committed to"
    )

    stream = command(_stream, hub, store)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--source", help="export of the learning system; default: that of the hub"
    )
    stream.add_argument(
        "--inbox", help="holds a folder per input table; default: OUTPUT/inbox"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = command(_query, dated)
    query.add_argument("name", choices=discover_queries())
    query.add_argument(
        "--data", required=True, help="export with the tables that the query reads"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, show the start of its report, and discard its scratch files."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hubsync").setLevel(logging.INFO)
    spark = build_session()
    with own_scratch(spark):
        try:
            args.run(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)
        except (
            FileNotFoundError,
            ImportFailed,
            SnapshotShrank,
            TermsChanged,
        ) as refusal:
            raise SystemExit(f"hubsync: {refusal}") from refusal
