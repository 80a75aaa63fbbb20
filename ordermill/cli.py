"""CLI for running the batch job, queries and streaming jobs, and for managing their output."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.catalog import QUERIES
from ordermill.incremental.order_table import OrderTable
from ordermill.plans.compare import compare_runs
from ordermill.plans.etl import BAD_RECORD_POLICIES, register_result_tables, run_etl
from ordermill.plans.sales import SALES_SOURCES
from ordermill.plans.star import FACT_SOURCES
from ordermill.session import build_session
from ordermill.sinks.csv import write_csv
from ordermill.sinks.tables import write_jdbc, write_parquet
from ordermill.sources.folder import read_sources
from ordermill.sources.schemas import SourceError
from ordermill.streaming.changes import (
    HourlyActivity,
    OrderStatusCounts,
    OverdueShipments,
)
from ordermill.streaming.job import read_parquet_stream
from ordermill.streaming.reviews import ReviewMatcher, union_order_review_events
from ordermill.streaming.star import (
    CustomerDimension,
    FactAppender,
    MonthlyRevenue,
    appended_fact,
)

WRITERS = {"parquet": write_parquet, "csv": write_csv}
INCREMENTAL_TABLES = {"fact": appended_fact, "orders": OrderTable}

# Job name -> (job class, streaming sources, static sources).
STREAMS = {
    "fact_append": (FactAppender, ["order_items"], FACT_SOURCES),
    "monthly_revenue": (MonthlyRevenue, ["order_items"], SALES_SOURCES),
    "dim_customers": (CustomerDimension, ["customers"], ()),
    "order_status_counts": (OrderStatusCounts, ["order_changes"], ()),
    "change_windows": (HourlyActivity, ["order_changes"], ()),
    "overdue_shipments": (OverdueShipments, ["order_changes"], ()),
    "orders_reviews_join": (ReviewMatcher, ["order_headers", "order_reviews"], ()),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except SourceError as error:
        print(f"ordermill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Order analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    etl = commands.add_parser("etl", help="run the whole batch job on nine CSV exports")
    etl.add_argument("input", help="folder that holds the exports")
    etl.add_argument(
        "output", help="folder for the tables, the CSV files and the report"
    )
    etl.add_argument(
        "--database", default="ordermill", help="catalog database for the tables"
    )
    etl.add_argument(
        "--jdbc-url", help="also replace the tables in this external database"
    )
    etl.add_argument(
        "--infer-types", action="store_true", help="detect further numeric columns"
    )
    etl.add_argument("--bad-records", choices=BAD_RECORD_POLICIES, default="quarantine")
    etl.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="also accept 'DD/MM/YYYY' or the like",
    )
    etl.set_defaults(command=_etl)

    sql = commands.add_parser(
        "sql", help="query the eight tables that a run has stored"
    )
    sql.add_argument("results", help="output folder of the run")
    sql.add_argument("statement")
    sql.set_defaults(command=_sql)

    diff = commands.add_parser(
        "diff", help="list what differs between the results of two runs"
    )
    diff.add_argument("before", help="output folder of one run")
    diff.add_argument("after", help="output folder of the other")
    diff.set_defaults(command=_diff)

    compact = commands.add_parser(
        "compact", help="merge the small files of a growing table"
    )
    compact.add_argument("table", choices=INCREMENTAL_TABLES)
    compact.add_argument(
        "location", help="folder of the job that feeds it, which must be stopped"
    )
    compact.set_defaults(command=_compact)

    commands.add_parser("list", help="list the queries").set_defaults(command=_list)

    run = commands.add_parser("run", help="run one query")
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from 'list'"
    )
    run.add_argument("input", help="folder that holds the exports, as Parquet or CSV")
    run.set_defaults(command=_run)
    for command in (run, sql, diff):
        command.add_argument(
            "--output", help="replace this folder with the result, not showing it"
        )
        command.add_argument("--format", choices=WRITERS, default="parquet")

    stream = commands.add_parser(
        "stream", help="keep a table up to date from arriving files"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "input", help="folder of exports; new files arrive in <name>.parquet/"
    )
    stream.add_argument("location", help="folder for the job's checkpoint and tables")
    stream.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or the like"
    )
    stream.set_defaults(command=_stream)
    return parser


def _etl(arguments: argparse.Namespace) -> None:
    output = run_etl(
        _get_session(),
        arguments.input,
        arguments.output,
        arguments.database,
        arguments.infer_types,
        bad_records=arguments.bad_records,
        date_formats=arguments.date_format,
    )
    if arguments.jdbc_url:
        write_jdbc(output.tables, arguments.jdbc_url)
    output.report.drop("value").show(100, truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{query.__doc__}")


def _run(arguments: argparse.Namespace) -> None:
    _write_or_show(QUERIES[arguments.query](_get_session(), arguments.input), arguments)


def _sql(arguments: argparse.Namespace) -> None:
    register_result_tables(_get_session(), arguments.results)
    _write_or_show(_get_session().sql(arguments.statement), arguments)


def _diff(arguments: argparse.Namespace) -> None:
    _write_or_show(
        compare_runs(_get_session(), arguments.before, arguments.after), arguments
    )


def _compact(arguments: argparse.Namespace) -> None:
    INCREMENTAL_TABLES[arguments.table](_get_session(), arguments.location).compact()


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        WRITERS[arguments.format](result, arguments.output)
    else:
        result.show(truncate=40)


def _stream(arguments: argparse.Namespace) -> None:
    spark = _get_session()
    job_class, streaming_tables, static_tables = STREAMS[arguments.job]

    def read_source_stream(name: str) -> DataFrame:
        input_path = f"{arguments.input}/{name}.parquet"
        return read_parquet_stream(
            spark, input_path, spark.read.parquet(input_path).schema
        )

    sources = read_sources(spark, arguments.input, *{*streaming_tables, *static_tables})
    job = job_class(spark, arguments.location, *([sources] if static_tables else []))
    streams = [read_source_stream(name) for name in streaming_tables]
    stream = (
        union_order_review_events(*streams)
        if job_class is ReviewMatcher
        else streams[0]
    )
    job.start(stream, arguments.every).awaitTermination()
    job.result().show(truncate=40)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
