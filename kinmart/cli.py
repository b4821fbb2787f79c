"""Command-line interface for ``python -m kinmart``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinmart.models import buyers, gender, matching, recommendations
from kinmart.plans import (
    aliases,
    audits,
    brands,
    cleansing,
    corrections,
    estimates,
    extracts,
    identity,
    incremental,
    lineage,
    marketing,
    mart,
    reconciliation,
    repairs,
    steps,
    wifi,
)
from kinmart.plans.defaults import SEED
from kinmart.plans.exchange import import_legacy_registry, publish_to_database
from kinmart.session import build_session
from kinmart.sources.database import Database
from kinmart.sources.mart import IDENTITY_TABLES, Mart
from kinmart.sources.schemas import RULE_TABLES
from kinmart.sources.staging import Staging, open_staging
from kinmart.streaming import customers as customer_streams
from kinmart.streaming import receipts as receipt_streams
from kinmart.streaming import wifi as wifi_streams

_JOB_MODULES = (
    *(mart, incremental, corrections, reconciliation, lineage, aliases),
    *(
        cleansing,
        brands,
        identity,
        audits,
        repairs,
        marketing,
        wifi,
        estimates,
        extracts,
        steps,
    ),
    *(
        buyers,
        gender,
        matching,
        recommendations,
        customer_streams,
        receipt_streams,
        wifi_streams,
    ),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--source", required=True, help="folder of staging tables, or a JDBC URL"
    )
    input_parser.add_argument(
        "--rules", help="folder of rule tables, if the source has none"
    )
    input_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file with the database user, password and so on",
    )
    input_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="day for ages; default today",
    )

    parser = argparse.ArgumentParser(
        prog="kinmart", description="Build and examine the customer mart."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[input_parser], help="rebuild and publish the whole mart"
    )
    refresh_parser.add_argument(
        "--destination", required=True, help="folder of the mart and its registry"
    )
    refresh_parser.add_argument(
        "--run-id", help="name of this run; repeat it to resume after a stop"
    )
    refresh_parser.add_argument(
        "--seed", type=int, default=SEED, help="seed of a trial's samples"
    )
    refresh_parser.add_argument(
        "--schema", default="mart", help="database schema to publish to"
    )
    mode_group = refresh_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--trial",
        action="store_true",
        help="rehearse on samples, apart from production",
    )
    mode_group.add_argument(
        "--publish-to", metavar="JDBC_URL", help="also copy the mart to this database"
    )
    refresh_parser.set_defaults(command=_refresh)

    summaries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    ]
    run_parser = subparsers.add_parser(
        "run",
        parents=[input_parser],
        help="run one job",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, show the first rows",
    )
    run_parser.add_argument(
        "--mart", help="folder of a mart whose registry to use instead of the source's"
    )
    run_parser.add_argument(
        "--destination", help="folder for the tables of a job that stores some"
    )
    run_parser.set_defaults(command=_run)

    purchases_parser = subparsers.add_parser(
        "purchases", help="copy one period of the published transaction fact"
    )
    purchases_parser.add_argument("--mart", required=True, help="folder of the mart")
    purchases_parser.add_argument("--since", type=date.fromisoformat, help="first day")
    purchases_parser.add_argument(
        "--until", type=date.fromisoformat, help="day after the last"
    )
    purchases_parser.add_argument(
        "--output", required=True, help="new folder for the rows as Parquet"
    )
    purchases_parser.set_defaults(command=_purchases)

    import_parser = subparsers.add_parser(
        "import-registry", help="take over a registry kept in JSON files"
    )
    import_parser.add_argument(
        "--files", required=True, help="JSON file, or folder of them"
    )
    import_parser.add_argument(
        "--destination", required=True, help="folder of the mart"
    )
    import_parser.set_defaults(command=_import_registry)
    return parser


def _create_database(
    spark: SparkSession, url: str, options: argparse.Namespace
) -> Database:
    return Database(
        spark,
        url,
        (
            json.loads(options.jdbc_properties.read_text())
            if options.jdbc_properties
            else {}
        ),
    )


def _create_staging(spark: SparkSession, options: argparse.Namespace) -> Staging:
    if options.source.startswith("jdbc:"):
        staging = _create_database(spark, options.source, options).staging()
    else:
        staging = open_staging(spark, options.source)
    if options.rules:
        rules = open_staging(spark, options.rules)
        staging = staging.replacing({name: rules[name] for name in RULE_TABLES})
    return staging


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    refresh_kwargs = {
        name: getattr(options, name)
        for name in ("destination", "as_of", "run_id", "trial", "seed")
    }
    mart.mart_refresh(spark, _create_staging(spark, options), **refresh_kwargs).show(
        truncate=False
    )
    if options.publish_to:
        database = _create_database(spark, options.publish_to, options)
        publish_to_database(Mart(spark, options.destination), database, options.schema)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    staging = _create_staging(spark, options)
    if options.mart:
        staging = staging.replacing(
            {
                name: Mart(spark, options.mart).table(name).read()
                for name in IDENTITY_TABLES
            }
        )
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(options, name)
        for name in ("as_of", "destination")
        if name in job_params
    }
    result_df = job(spark, staging, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _purchases(spark: SparkSession, options: argparse.Namespace) -> None:
    Mart(spark, options.mart).transactions(options.since, options.until).write.parquet(
        options.output
    )


def _import_registry(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        f"{import_legacy_registry(spark, options.files, options.destination).count()} ids are registered"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process's command-line arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kinmart").setLevel(logging.INFO)
    options.command(build_session(), options)
