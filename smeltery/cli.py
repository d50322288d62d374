"""Command-line interface with one subcommand per task, for use with a scheduler or ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from smeltery import plans
from smeltery.environment import Environment
from smeltery.operators.maintenance import (
    RETENTION,
    compact,
    describe_commits,
    expire_versions,
)
from smeltery.operators.policies import attach_policy
from smeltery.plans.access.sql import create_table_as, query_as
from smeltery.plans.bronze.dimensions import refresh_bronze_dimensions
from smeltery.plans.bronze.orders import ingest_order_extract
from smeltery.plans.bronze.raw_import import import_raw_tables
from smeltery.plans.gold.daily_revenue import refresh_gold
from smeltery.plans.gold.order_sales import refresh_daily_sales
from smeltery.plans.nightly import run_nightly
from smeltery.plans.silver.refresh import refresh_silver
from smeltery.plans.taxi.zone_fares import refresh_zone_fares
from smeltery.session import build_session
from smeltery.sources.files import FORMATS
from smeltery.sources.raw import read_raw
from smeltery.sources.table import UnknownVersionError
from smeltery.sources.versions import ConcurrentWriteError, SchemaError
from smeltery.streaming.ingest import ingest_order_lines
from smeltery.streaming.jobs import STREAM_JOBS, run_stream

# Registers a subcommand. Its handler receives the environment, plus the remaining options as keyword arguments.
AddCommand = Callable[[str, Callable[..., object]], argparse.ArgumentParser]

DATA_DIR_HELP = "folder with the source tables as <name>.parquet"
AS_OF_HELP = "read a table at a version number or an ISO time, which is UTC unless it names a zone"
MAX_PRINTED_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv`` by default) and run the selected command."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    handler = options.pop("action")
    root = options.pop("root")
    try:
        handler(Environment(build_session(), root), **options)
    except (ConcurrentWriteError, SchemaError, UnknownVersionError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's help text is the first line of its handler's docstring."""
    parser = argparse.ArgumentParser(
        prog="smeltery", description="Bronze, Silver and Gold data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., object]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.add_argument("root", help="root folder of the environment")
        command.set_defaults(action=handler)
        return command

    _add_job_commands(add_command)
    _add_table_commands(add_command)
    _add_query_commands(add_command)
    return parser


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``smeltery.plans`` whose first parameters are ``spark, data_dir``, keyed by name."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return {
        name: queries[name]
        for name in sorted(queries)
        if queries[name].__module__.startswith(plans.__name__)
    }


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_job_commands(add_command: AddCommand) -> None:
    raw_import = add_command("import", import_raw_tables)
    raw_import.add_argument("data_dir", help=DATA_DIR_HELP)
    raw_import.add_argument(
        "--all-customers",
        action="store_true",
        help="also those that no order line refers to",
    )

    nightly = add_command("nightly", run_nightly)

    bronze_lines = add_command("bronze-lines", ingest_order_lines)
    bronze_lines.add_argument(
        "--files-per-batch", type=int, help="commit after this many files"
    )
    for job in (nightly, bronze_lines):
        job.add_argument(
            "--allow-new-columns",
            action="store_true",
            help="let order line files add columns to Bronze",
        )
    add_command("bronze-dimensions", refresh_bronze_dimensions)

    silver = add_command("silver", refresh_silver)
    silver.add_argument(
        "--full",
        action="store_true",
        help="merge all Bronze lines again, not only the new ones",
    )

    gold = add_command("gold", refresh_gold)
    for job in (nightly, gold):
        job.add_argument(
            "--changed-dates-only",
            action="store_true",
            help="recompute only the affected dates of Gold",
        )

    orders = add_command("orders", _load_orders)
    orders.add_argument("path", help="file or folder of the extract")
    orders.add_argument(
        "--format",
        dest="source_format",
        choices=FORMATS,
        help="by default told from the suffix",
    )

    stream = add_command("stream", run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("folder", help="where the stream's files arrive")
    stream.add_argument(
        "--format", dest="source_format", choices=FORMATS, default="parquet"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="commit after this many files"
    )

    add_command("taxi", _refresh_taxi).add_argument("data_dir", help=DATA_DIR_HELP)


def _add_table_commands(add_command: AddCommand) -> None:
    def add_table_command(
        name: str, handler: Callable[..., object]
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler)
        command.add_argument("table")
        return command

    add_table_command("history", _print_history).add_argument(
        "--last", type=int, help="only this many; by default all"
    )
    add_table_command("restore", _restore).add_argument("version", type=int)
    add_table_command("compact", _compact)

    expire = add_table_command("expire", _expire)
    expire.add_argument(
        "--days",
        type=int,
        default=RETENTION.days,
        help="how long versions stay readable",
    )

    tag = add_table_command("tag", _tag)
    tag.add_argument("column")
    tag.add_argument("tag", metavar="NAME[=VALUE]")

    policy = add_table_command("policy", _attach_policy)
    policy.add_argument("column")
    policy.add_argument("kind", choices=["filter", "mask"])
    policy.add_argument(
        "sql", help="an expression over the columns and the array reader_groups"
    )


def _add_query_commands(add_command: AddCommand) -> None:
    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    sql.add_argument("--groups", nargs="*", default=[], help="groups of the reader")
    sql.add_argument(
        "--as-of",
        nargs="*",
        default=[],
        type=_table_state,
        metavar="TABLE=WHEN",
        help=AS_OF_HELP,
    )
    sql.add_argument(
        "--into", metavar="TABLE", help="create or replace this table with the result"
    )

    queries = available_queries()
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--output", help="new folder for the whole result as Parquet")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(function)}"
        for name, function in queries.items()
    )


def _load_orders(env: Environment, path: str, source_format: str | None) -> None:
    """Append an extract of order headers to Bronze and refresh the daily sales."""
    ingest_order_extract(env.table("bronze_orders"), path, source_format)
    refresh_daily_sales(env)


def _refresh_taxi(env: Environment, data_dir: str) -> None:
    """Refresh the taxi trips table and the fares per pickup zone."""
    refresh_zone_fares(env, read_raw(env.spark, data_dir, "taxi_trips"))


def _print_history(env: Environment, table: str, last: int | None) -> None:
    """Print a table's version history, newest first."""
    commits = describe_commits(env.table(table))
    commits.orderBy("version_no", ascending=False).show(
        last or commits.count(), truncate=False
    )


def _restore(env: Environment, table: str, version: int) -> None:
    """Restore an earlier version of a table as a new commit."""
    env.table(table).restore(version)


def _compact(env: Environment, table: str) -> None:
    """Compact a table's small files into larger ones."""
    compact(env.table(table))


def _expire(env: Environment, table: str, days: int) -> None:
    """Expire a table's old versions and list the files that are no longer needed."""
    expire_versions(env.table(table), timedelta(days=days))


def _tag(env: Environment, table: str, column: str, tag: str) -> None:
    """Tag a column so that the tag's access policies apply to it."""
    name, _, value = tag.partition("=")
    env.table(table).tag(column, {name: value})


def _attach_policy(
    env: Environment, table: str, column: str, kind: str, sql: str
) -> None:
    """Attach a SQL row filter or column mask to a table column."""
    attach_policy(env.table(table), column, kind, sql)


def _table_state(text: str) -> tuple[str, int | datetime]:
    table, as_of = text.split("=")
    if as_of.isdigit():
        return table, int(as_of)
    timestamp = datetime.fromisoformat(as_of)
    return table, timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _run_sql(
    env: Environment,
    statement: str,
    groups: Sequence[str],
    as_of: Sequence[tuple],
    into: str | None,
) -> None:
    """Run a SELECT statement with access policies enforced."""
    if into:
        create_table_as(env, into, statement, groups, as_of=dict(as_of))
    else:
        query_as(env, statement, groups, as_of=dict(as_of)).show(
            MAX_PRINTED_ROWS, truncate=False
        )


def _run_query(env: Environment, name: str, output: str | None) -> None:
    """Run a check, report or model on an environment, or any query on a directory of source tables."""
    result = available_queries()[name](env.spark, env.root)
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_PRINTED_ROWS, truncate=False)
