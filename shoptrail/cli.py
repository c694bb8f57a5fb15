"""Command-line interface: ``python -m shoptrail <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from shoptrail.config import ConfigError, LoadConfig, read_config
from shoptrail.jobs import exports, load, maintenance, monthly, star
from shoptrail.operators.differences import row_differences
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.rules import get_configured_sites
from shoptrail.quality.logs import quarantine_logs
from shoptrail.registry import QUERIES
from shoptrail.schemas import (
    ACTIVITY_SCHEMA,
    CATEGORY_UPDATE_SCHEMA,
    LOG_RECORD_SCHEMA,
    SchemaError,
)
from shoptrail.session import start_session
from shoptrail.sinks.files import overwrite_month_partitions
from shoptrail.sources.files import read_validated_parquet, read_logs
from shoptrail.streaming import activity, devices, items
from shoptrail.streaming.runner import stream_parquet

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Maps each streaming table to its input schema and the function that starts its query.
STREAMING_TABLES = {
    "hourly-counts": (LOG_RECORD_SCHEMA, devices.start_hourly_counts),
    "device-profiles": (LOG_RECORD_SCHEMA, devices.start_device_profiles),
    "device-sessions": (LOG_RECORD_SCHEMA, devices.start_device_sessions),
    "cart-conversions": (ACTIVITY_SCHEMA, items.start_cart_conversions),
    "trending-items": (ACTIVITY_SCHEMA, items.start_trending_items),
}

_OPTIONS = {
    "--config": {
        "help": "JSON config; default: the *config.json shipped with spark-submit --files"
    },
    "--month": {
        "type": int,
        "help": "month folder such as 201906; default: the config's",
    },
    "month": {"type": int, "help": "month folder such as 201906"},
    "months": {
        "type": int,
        "nargs": "*",
        "help": "month folders; default: the config's, or all",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day to keep, such as 2019-04-01",
    },
    "--files": {"type": int, "help": "number of files to write"},
    "--interval": {
        "help": "keep running with this trigger, such as '5 minutes'; default: stop when caught up"
    },
    "--files-per-batch": {"type": int, "help": "most input files in one batch"},
    "--output": {
        "help": "new Parquet folder for the result; default: print the first rows"
    },
    "live_table": {"choices": STREAMING_TABLES},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command in its own Spark session."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    spark = start_session(f"shoptrail {arguments.command}", arguments.master)
    logging.basicConfig(
        format=f"%(asctime)s %(levelname)s <{spark.sparkContext.applicationId}> %(message)s"
    )
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        arguments.run(spark, arguments)
        log.info("%s has finished", arguments.command)
    except (ConfigError, SchemaError) as error:
        parser.exit(2, f"error: {error}\n")
    finally:
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a handler taking the session and arguments."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Load and analyse web-shop tracking logs."
    )
    parser.add_argument(
        "--master", help="Spark master; default: the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS.get(option, {"help": "path"}))
        subparser.set_defaults(run=handler)

    add_command("load", _load, "--config", "--month")
    add_command("backfill", _backfill, "--config")
    add_command("replace-month", _replace_month, "month", "--config")
    add_command("merge-months", _merge_months, "months", "--config")
    add_command(
        "stream-load",
        _stream_load,
        "checkpoint",
        "--config",
        "--interval",
        "--files-per-batch",
    )
    add_command(
        "stream",
        _stream,
        "live_table",
        "source",
        "folder",
        "--interval",
        "--files-per-batch",
    )
    add_command("file-logs", _partition_logs, "source", "target")
    add_command("quarantine", _quarantine, "folder", "--config")
    add_command(
        "snapshot-products", _snapshot_products, "target", "--config", "--files"
    )
    add_command("export-csv", _export_csv, "source", "target", "--files")
    add_command("compact", _compact, "source", "target", "--files")
    add_command("upsert-categories", _upsert_categories, "table", "edits")
    add_command("refile", _recategorize, "table", "--config")
    add_command("expire", _expire, "table", "totals", "cutoff")
    add_command("load-star", _load_star, "source", "folder")
    add_command("compare", _compare, "expected", "actual", "--output")
    add_command("query", _query, "query", "data_dir", "--output")
    return parser


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Transform logs into activity rows and append them to the configured targets."""
    config = _load_config(spark, arguments)
    load.run_load(
        spark,
        config if arguments.month is None else replace(config, month=arguments.month),
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Load all incomplete months into month partitions of the target; safe to restart."""
    monthly.backfill(spark, _load_config(spark, arguments))


def _replace_month(spark: SparkSession, arguments: Arguments) -> None:
    """Reload one month, overwriting its partition in the target."""
    monthly.replace_month(spark, _load_config(spark, arguments), arguments.month)


def _merge_months(spark: SparkSession, arguments: Arguments) -> None:
    """Append only the activity rows that are missing from the target directory."""
    monthly.merge_months(
        spark, _load_config(spark, arguments), arguments.months or None
    )


def _stream_load(spark: SparkSession, arguments: Arguments) -> None:
    """Load log files as they arrive, writing each row exactly once."""
    config = _load_config(spark, arguments)
    activity.start_activity_load(
        stream_parquet(
            spark, config.log_path, LOG_RECORD_SCHEMA, arguments.files_per_batch
        ),
        load.configured_rules(spark, config),
        lambda: load.configured_categories(spark, config),
        config.folder_only_target(),
        arguments.checkpoint,
        arguments.interval,
    ).awaitTermination()


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally update a streaming table from incoming log or activity files."""
    schema, start_query = STREAMING_TABLES[arguments.live_table]
    stream_df = stream_parquet(
        spark, arguments.source, schema, arguments.files_per_batch
    )
    start_query(stream_df, arguments.folder, arguments.interval).awaitTermination()


def _partition_logs(spark: SparkSession, arguments: Arguments) -> None:
    """Partition raw logs by month, overwriting the months present in the input."""
    overwrite_month_partitions(read_logs(spark, arguments.source), arguments.target)


def _quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Split the configured logs into valid rows and quarantined rows with a rejection reason."""
    config = _load_config(spark, arguments)
    sites = broadcast_if_small(
        get_configured_sites(load.site_formats_table(spark, config.site_lists))
    )
    quarantine_logs(
        read_logs(spark, config.log_path, config.month), sites, arguments.folder
    )


def _snapshot_products(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite a Parquet snapshot with one row per product event in the configured logs."""
    config = _load_config(spark, arguments)
    logs = read_logs(spark, config.log_path, config.month)
    exports.snapshot_product_events(
        logs, load.configured_rules(spark, config), arguments.target, arguments.files
    )


def _export_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Export an activity table as CSV; --files 1 merges the part files into a single file."""
    activity_df = read_validated_parquet(spark, arguments.source, ACTIVITY_SCHEMA)
    exports.export_activity_csv(activity_df, arguments.target, arguments.files)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite an activity table without exact duplicates; the target may be the same as the source."""
    maintenance.compact_activity(
        spark, arguments.source, arguments.target, arguments.files
    )


def _upsert_categories(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert category updates into a stored category table."""
    maintenance.upsert_categories(
        arguments.table,
        read_validated_parquet(spark, arguments.edits, CATEGORY_UPDATE_SCHEMA),
    )


def _recategorize(spark: SparkSession, arguments: Arguments) -> None:
    """Recategorize a stored activity table using the configured categories."""
    maintenance.recategorize_stored_activity(
        arguments.table,
        load.configured_categories(spark, _load_config(spark, arguments)),
    )


def _expire(spark: SparkSession, arguments: Arguments) -> None:
    """Replace activity rows before the cutoff date with daily totals that contain no user ids."""
    maintenance.expire_activity(
        spark, arguments.table, arguments.totals, arguments.cutoff
    )


def _load_star(spark: SparkSession, arguments: Arguments) -> None:
    """Append activity rows to a star schema with user and item category dimensions."""
    star.append_to_star_schema(
        read_validated_parquet(spark, arguments.source, ACTIVITY_SCHEMA),
        arguments.folder,
    )


def _compare(spark: SparkSession, arguments: Arguments) -> None:
    """List the rows that appear in only one of two stored tables."""
    diff_df = row_differences(
        spark.read.parquet(arguments.expected), spark.read.parquet(arguments.actual)
    )
    _write_or_show(diff_df, arguments.output)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a data quality check, report, model or sandboxed job on a data directory."""
    _write_or_show(
        QUERIES[arguments.query](spark, arguments.data_dir), arguments.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _load_config(spark: SparkSession, arguments: Arguments) -> LoadConfig:
    if arguments.config:
        return read_config(spark, arguments.config)
    config_files = list(Path(SparkFiles.getRootDirectory()).glob("*config.json"))
    if len(config_files) != 1:
        raise ConfigError(
            "give --config, or ship exactly one *config.json with spark-submit --files"
        )
    return read_config(spark, f"file:{config_files[0]}")
