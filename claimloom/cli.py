"""Claims extracts, data checks and revenue reports for laboratory billing data."""

from __future__ import annotations

import argparse
import getpass
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from claimloom import __version__
from claimloom.catalog import STREAM_JOBS, batch_jobs
from claimloom.plans.delivery import import_extract
from claimloom.plans.export import DEFAULT_SPEC, export_extract, publish_csv
from claimloom.session import build_session, tune_shuffle_partitions
from claimloom.sources.database import Database
from claimloom.sources.restarts import with_restarts
from claimloom.sources.snapshot import create_snapshot
from claimloom.storage.folders import Folder, replacing

# Secrets come from the environment, since command lines are visible to other users.
PASSWORD_ENV_VAR = "CLAIMLOOM_DB_PASSWORD"
SECRET_ENV_VAR = "CLAIMLOOM_PSEUDONYM_SECRET"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with an error status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    args.command(args)


def _export(args: argparse.Namespace) -> None:
    """publish the claims extract as CSV"""
    export = export_extract(
        _create_session(args.tables),
        _resolve_source(args),
        args.output,
        name=args.name,
        pseudonyms=args.pseudonyms or args.spec is not None,
        spec_file=args.spec or DEFAULT_SPEC,
        secret=os.environ.get(SECRET_ENV_VAR),
        sql_file=args.sql_file,
        split_by=args.split_by,
        archive=args.archive,
    )
    print(export.path)


def _land(args: argparse.Namespace) -> None:
    """copy the ten tables into a snapshot, or resume doing so"""
    source = _resolve_source(args)
    with_restarts(lambda: create_snapshot(_create_session(), source, args.output))


def _import(args: argparse.Namespace) -> None:
    """load delivered extract files into a typed table and a quarantine"""
    import_extract(_create_session(), args.files, args.output)


def _run(args: argparse.Namespace) -> None:
    """run a job and store its result as <output>/<job>.parquet or .csv"""
    job = batch_jobs()[args.job]
    spark = _create_session(args.tables)
    source = _resolve_source(args)
    options = _parse_job_options(job, args.set)
    target = Folder(spark, args.output) / f"{args.job}.{args.format}"

    def attempt() -> None:
        rows = job(spark, source, **options)
        if args.format == "csv":
            publish_csv(rows, target, args.archive)
        else:
            with replacing(target, args.archive) as draft:
                rows.write.parquet(draft.path)

    with_restarts(attempt)
    print(target.path)


def _stream(args: argparse.Namespace) -> None:
    """keep a table current from the files that arrive in <inbox>/<table name>"""
    kind = STREAM_JOBS[args.job]
    options = _parse_job_options(kind, args.set)
    if "source" in inspect.signature(kind).parameters:
        options["source"] = _resolve_source(args)
    job = kind(_create_session(), location=args.output, **options)
    job.watch(
        args.inbox, every=args.every, files_per_batch=args.files_per_batch
    ).awaitTermination()


def _jobs(_: argparse.Namespace) -> None:
    """list the jobs that `run` takes"""
    for name, job in batch_jobs().items():
        purpose = inspect.getdoc(job).split("\n\n")[0].replace("\n", " ")
        print(f"{name}: {purpose}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *, reads: bool = True, writes: bool = True
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(command=run)
        if reads:
            source = sub.add_mutually_exclusive_group()
            source.add_argument(
                "--tables", help="folder with the billing tables as Parquet"
            )
            source.add_argument(
                "--settings", help="JSON file with the database's settings"
            )
        if writes:
            sub.add_argument("--output", required=True, help="folder to write to")
        return sub

    export = command(_export)
    export.add_argument("--name", help="name of the extract, cut at its first dot")
    export.add_argument(
        "--pseudonyms", action="store_true", help="invent client and provider names"
    )
    export.add_argument("--spec", help="JSON file with the columns to invent names for")
    export.add_argument(
        "--sql-file", help="query to publish instead; a database runs it itself"
    )
    export.add_argument(
        "--split-by", help="integer column by which to fetch that in parallel"
    )
    command(_land)
    command(_import, reads=False).add_argument(
        "files", help="folder with the CSV files"
    )
    run = command(_run)
    run.add_argument(
        "job", choices=batch_jobs(), metavar="job", help="one of those in `jobs`"
    )
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream = command(_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--every", help="as in '1 minute'; without it, stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    for sub in (export, run):
        sub.add_argument(
            "--archive", help="folder outside --output for the result it replaces"
        )
    for sub in (run, stream):
        sub.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    command(_jobs, reads=False, writes=False)
    return parser


def _create_session(tables: str | None = None) -> SparkSession:
    """The session, with shuffles sized for a job that reads the folder `tables` whole."""
    spark = SparkSession.getActiveSession() or build_session()
    if tables:
        tune_shuffle_partitions(spark, Folder(spark, tables).size())
    return spark


def _resolve_source(args: argparse.Namespace) -> str | Database:
    if args.tables:
        return args.tables
    if not args.settings:
        raise SystemExit("give either --tables or --settings")
    password = os.environ.get(PASSWORD_ENV_VAR) or getpass.getpass(
        "Database password: "
    )
    return Database.from_file(args.settings, password)


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """A job's keyword options from texts like 'cutoff=2024-04-01', typed like their defaults."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}
    parsers = {date: date.fromisoformat, int: int, float: float}
    options = {"secret": os.environ.get(SECRET_ENV_VAR)} if "secret" in defaults else {}
    settable = [name for name in defaults if name != "secret"]
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in settable:
            known = ", ".join(settable) or "none"
            raise SystemExit(f"unknown option {name!r}; the job takes: {known}")
        try:
            options[name] = parsers.get(type(defaults[name]), str)(text)
        except ValueError:
            raise SystemExit(
                f"{name} takes a value like {defaults[name]}, not {text!r}"
            ) from None
    return options
