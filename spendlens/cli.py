"""Publish, maintain and analyse advertising performance tables."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.plans import incremental, ingest, retention, stages, star_schema
from spendlens.plans.refresh import refresh
from spendlens.queries import discover_queries
from spendlens.schema import BRONZE_SCHEMA
from spendlens.session import build_session
from spendlens.sources import exports
from spendlens.sources.records import combine_into_bronze, read_records
from spendlens.sources.synthetic import synthetic_ads
from spendlens.sources.warehouse import Warehouse
from spendlens.streaming import writers


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.database, args.table_format)


def _build_waste_rule(args: argparse.Namespace) -> WasteRule:
    return WasteRule(args.ctr_below, args.spend_above)


def _parse_input_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return exports.PARSERS[args.input_format](exports.read_lines(spark, *args.input))


def _load_bronze_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    deliveries = [read_records(spark, path, args.input_format) for path in args.input]
    return combine_into_bronze(deliveries, args.run_time)


def _generate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """write made-up records to try the other commands on"""
    synthetic_ads(spark, args.rows, args.seed).write.parquet(args.output)
    return {"rows": args.rows}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """replace bronze, silver and the four reports"""
    warehouse = _build_warehouse(spark, args)
    options = {
        "rule": _build_waste_rule(args),
        "by_date": args.by_date,
        "resume": args.resume,
    }
    if args.input_format in exports.PARSERS:
        lines = _parse_input_lines(spark, args)
        return ingest.refresh_from_lines(warehouse, lines, args.run_time, **options)
    return refresh(
        warehouse, _load_bronze_records(spark, args), args.run_time, **options
    )


def _bronze(spark: SparkSession, args: argparse.Namespace) -> dict:
    """replace only the bronze table"""
    warehouse = _build_warehouse(spark, args)
    if args.input_format in exports.PARSERS:
        return ingest.ingest_lines(
            warehouse, _parse_input_lines(spark, args), args.run_time
        )
    return stages.publish_bronze(
        warehouse, _load_bronze_records(spark, args), args.run_time
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> dict:
    """replace only the silver table, from stored bronze"""
    warehouse = _build_warehouse(spark, args)
    bronze = warehouse.read(stages.BRONZE)
    return stages.publish_silver(
        warehouse, bronze, args.run_time, _build_waste_rule(args), args.by_date
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> dict:
    """replace only the four reports, from stored silver"""
    return stages.publish_reports(_build_warehouse(spark, args), args.run_time)


def _merge(spark: SparkSession, args: argparse.Namespace) -> dict:
    """merge a pull into silver and the four reports"""
    warehouse = _build_warehouse(spark, args)
    pull = _load_bronze_records(spark, args)
    days = incremental.merge_pull_and_reports(
        warehouse, pull, args.run_time, _build_waste_rule(args)
    )
    return {"days_rewritten": len(days)}


def _backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """rebuild a pull's days of silver and of the reports from that pull alone"""
    warehouse = _build_warehouse(spark, args)
    pull = _load_bronze_records(spark, args)
    days = incremental.backfill_days_and_reports(
        warehouse, pull, args.run_time, _build_waste_rule(args)
    )
    return {"days_rewritten": len(days)}


def _expire(spark: SparkSession, args: argparse.Namespace) -> dict:
    """keep all tables to a rolling window, moving older records to the archive"""
    warehouse = _build_warehouse(spark, args)
    today = args.run_time.astimezone(UTC).date()
    return retention.apply_retention(warehouse, today, args.run_time, args.window_days)


def _star(spark: SparkSession, args: argparse.Namespace) -> dict:
    """publish stored silver as a fact table and three dimensions"""
    return star_schema.publish_star_schema(_build_warehouse(spark, args))


def _recover(spark: SparkSession, args: argparse.Namespace) -> dict:
    """read the quarantined lines whose values are merely in another notation"""
    return ingest.recover_quarantined(_build_warehouse(spark, args))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """keep a live table current from the Parquet files that arrive in a folder"""
    warehouse = _build_warehouse(spark, args)
    rule = _build_waste_rule(args)
    schema = exports.LINE_SCHEMA if args.table == "bronze" else BRONZE_SCHEMA
    rows = spark.readStream.schema(schema).parquet(args.input)
    match args.table:
        case "bronze":
            writer = writers.bronze_writer(
                rows, warehouse, exports.PARSERS[args.line_format]
            )
        case "silver":
            writer = writers.silver_writer(rows, warehouse, rule)
        case "trend":
            writer = writers.trend_writer(rows, warehouse)
        case "alerts":
            writer = writers.alerts_writer(rows, warehouse, rule)
        case _:
            writer = writers.monitor_writer(rows, warehouse)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a ready-made query over a folder of deliveries"""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("--root", required=True, help="folder that holds the tables")
    tables.add_argument("--database", default="ads")
    tables.add_argument(
        "--table-format", default="parquet", choices=["parquet", "orc", "delta"]
    )
    tables.add_argument(
        "--run-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO 8601; default: now",
    )

    rule = argparse.ArgumentParser(add_help=False)
    rule.add_argument("--ctr-below", type=float, default=DEFAULT_RULE.ctr_below)
    rule.add_argument("--spend-above", type=float, default=DEFAULT_RULE.spend_above)

    layout = argparse.ArgumentParser(add_help=False)
    layout.add_argument(
        "--by-date",
        action="store_true",
        help="store silver by day, as merge and backfill need",
    )

    def source(*text_formats: str) -> argparse.ArgumentParser:
        options = argparse.ArgumentParser(add_help=False)
        options.add_argument(
            "--input", required=True, nargs="+", help="files or folders"
        )
        options.add_argument(
            "--input-format",
            default="parquet",
            choices=["parquet", "orc", *text_formats],
        )
        return options

    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    generate = command(_generate)
    generate.add_argument(
        "--output", required=True, help="new folder for the Parquet files"
    )
    generate.add_argument("--rows", type=int, default=500)
    generate.add_argument("--seed", type=int, default=42)

    command(_refresh, source(*exports.PARSERS), tables, rule, layout).add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that this --run-time has finished",
    )
    command(_bronze, source(*exports.PARSERS), tables)
    command(_silver, tables, rule, layout)
    command(_gold, tables)
    command(_merge, source(), tables, rule)
    command(_backfill, source(), tables, rule)
    command(_expire, tables).add_argument("--window-days", type=int, default=90)
    command(_star, tables)
    command(_recover, tables)

    stream = command(_stream, tables, rule)
    stream.add_argument(
        "table", choices=["bronze", "silver", "trend", "alerts", "monitor"]
    )
    stream.add_argument(
        "--input", required=True, help="export lines for bronze, else bronze rows"
    )
    stream.add_argument("--line-format", default="json", choices=exports.PARSERS)
    stream.add_argument(
        "--every", help='such as "10 minutes"; default: catch up once and stop'
    )

    query = command(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of deliveries")
    query.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its row counts as JSON. A failure ends with a non-zero status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    counts = args.run(build_session(), args)
    if counts:
        print(json.dumps(counts))
