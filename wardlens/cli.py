"""Command-line interface. See ``python -m wardlens --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.audit import jobs as audit_jobs
from wardlens.columns import STAY_ID_COL
from wardlens.functions.literals import create_literal_df
from wardlens.maintenance import jobs as maintenance_jobs
from wardlens.mining import jobs as mining_jobs
from wardlens.models import jobs as model_jobs
from wardlens.plans import jobs as profile_jobs
from wardlens.plans import publish, steps
from wardlens.plans.lookup import look_up_stays
from wardlens.reports import jobs as report_jobs
from wardlens.session import get_session
from wardlens.sources import jobs as import_jobs
from wardlens.sources.database import Database
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.schemas import InputError
from wardlens.streaming.admissions import AdmissionFlags
from wardlens.streaming.alerts import FlagAlerts
from wardlens.streaming.daily_counts import DailyFlagCounts
from wardlens.streaming.feeds import read_feed
from wardlens.streaming.ingest import DiagnosisIngest
from wardlens.streaming.profiles import LiveCorrections, LiveProfile
from wardlens.studies import jobs as study_jobs

PASSWORD_ENV_VAR = "WARDLENS_DB_PASSWORD"

_JOB_MODULES = (
    profile_jobs,
    steps,
    import_jobs,
    audit_jobs,
    maintenance_jobs,
    report_jobs,
    study_jobs,
    mining_jobs,
    model_jobs,
)
_DIAGNOSIS_STREAMS = {
    "ingest": DiagnosisIngest,
    "profile": LiveProfile,
    "alerts": FlagAlerts,
    "daily": DailyFlagCounts,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a data directory, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the job's parameters as CLI options, inferring their types from the defaults.

    Keyword-only parameters hold secrets and are excluded because CLI arguments are visible in the process list.
    """
    parameters = [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind != p.KEYWORD_ONLY
    ][2:]
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        type_kwargs = (
            {"nargs": "*"}
            if isinstance(default, tuple)
            else {"type": str if default is None else type(default)}
        )
        parser.add_argument(
            option, default=default, help="default: %(default)s", **type_kwargs
        )
    parser.add_argument(
        "data_dir",
        help="folder with patient.parquet, diagnosis.parquet and further tables",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet into this new folder",
    )
    parser.set_defaults(
        action=lambda spark, given: job(
            spark,
            given.data_dir,
            **{p.name: getattr(given, p.name) for p in parameters},
        )
    )


def _from_database(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    database = Database(
        given.url,
        given.user,
        os.environ.get(PASSWORD_ENV_VAR, ""),
        given.schema,
        given.connections,
    )
    return publish.build_in_database(spark, database)


def _from_csv(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return publish.build_from_csv(
        spark, given.patient_files, given.diagnosis_files, given.output_dir
    )


def _look_up(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    requests = [
        {"request": request_id, STAY_ID_COL: stay_id}
        for request_id, stay_id in enumerate(given.stays, start=1)
    ]
    return look_up_stays(
        create_literal_df(spark, requests, f"request int, {STAY_ID_COL} bigint"),
        given.snapshot_dir,
        "request",
    )


def _follow_feeds(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if given.stream == "admissions":
        job, tables = AdmissionFlags(spark, given.output_dir), ["patient", "diagnosis"]
    elif given.data_dir is None:
        raise InputError(f"the stream {given.stream} needs --data-dir")
    elif given.stream == "corrections":
        job, tables = LiveCorrections(
            *read_inputs(spark, given.data_dir), given.output_dir
        ), ["diagnosis_change"]
    else:
        patient = read_table(spark, given.data_dir, "patient")
        job, tables = _DIAGNOSIS_STREAMS[given.stream](patient, given.output_dir), [
            "diagnosis"
        ]
        if given.reload_patients:
            job.reload_patients()
    feeds = [read_feed(spark, f"{given.feed_dir}/{table}", table) for table in tables]
    job.start(*feeds, every=given.every).awaitTermination()
    return job.read()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardlens", description="Comorbidity profiling of hospital records."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave out under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print that many rows of the result",
    )
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    job_subparsers = subparsers.add_parser(
        "run", help="run a job on a data folder"
    ).add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        _add_job_options(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    schema_parser = subparsers.add_parser(
        "schema", help="build the snapshot in a catalog schema"
    )
    schema_parser.add_argument("schema", nargs="?", default="public")
    schema_parser.set_defaults(
        action=lambda spark, given: publish.build_in_schema(spark, given.schema)
    )

    database_parser = subparsers.add_parser(
        "database", help=f"build the snapshot in a database; set {PASSWORD_ENV_VAR}"
    )
    database_parser.add_argument("url", help="JDBC address")
    database_parser.add_argument("--user", required=True)
    database_parser.add_argument("--schema", default="public")
    database_parser.add_argument("--connections", type=int, default=8)
    database_parser.set_defaults(action=_from_database)

    csv_parser = subparsers.add_parser(
        "csv", help="import CSV files and build the snapshot from them"
    )
    for argument in ("patient_files", "diagnosis_files", "output_dir"):
        csv_parser.add_argument(argument)
    csv_parser.set_defaults(action=_from_csv)

    lookup_parser = subparsers.add_parser(
        "lookup", help="read the indicators of some stays from a stored snapshot"
    )
    lookup_parser.add_argument(
        "snapshot_dir", help="the --output-dir of comorbidity_profile"
    )
    lookup_parser.add_argument("stays", nargs="+", type=int, metavar="stay_id")
    lookup_parser.set_defaults(action=_look_up)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from feeds of Parquet files"
    )
    stream_parser.add_argument(
        "stream", choices=[*_DIAGNOSIS_STREAMS, "corrections", "admissions"]
    )
    stream_parser.add_argument(
        "feed_dir",
        help="holds the landing folders diagnosis, diagnosis_change or patient",
    )
    stream_parser.add_argument(
        "output_dir", help="the job's tables and progress; give it again to resume"
    )
    stream_parser.add_argument(
        "--data-dir",
        help="data folder with the static tables; all but admissions need it",
    )
    stream_parser.add_argument(
        "--reload-patients",
        action="store_true",
        help=f"for {', '.join(_DIAGNOSIS_STREAMS)}",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '15 minutes'; by default stop when caught up",
    )
    stream_parser.set_defaults(action=_follow_feeds)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Rows are printed only on request to keep patient data out of retained logs."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    spark = spark or get_session(args.cores)
    try:
        result = args.action(spark, args)
    except InputError as error:
        parser.exit(1, f"wardlens: {error}\n")
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{result.count()} rows")
