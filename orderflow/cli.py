"""Retail order analytics on Spark. Exits with status 1 if a check fails or a job is rejected."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import SparkRuntimeException

from orderflow import commands
from orderflow.quality.models import QualityError
from orderflow.reports.revenue import EXCLUSIONS
from orderflow.session import build_session
from orderflow.sources.exports import ExportError
from orderflow.sources.warehouse import Warehouse, WarehouseError
from orderflow.streaming.runner import Pace

log = logging.getLogger(__name__)


def year_and_month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


_COMMANDS = (
    commands.build,
    commands.run_month,
    commands.deleted_orders,
    commands.flagged_lines,
    commands.inspect_deliveries,
    commands.load_deliveries,
    commands.load_lines_strictly,
    commands.catch_up,
    commands.file_by_order,
    commands.history,
    commands.refresh,
    commands.backfill,
    commands.report,
    commands.check,
    commands.compact,
    commands.stream_landing,
    commands.stream_orders,
    commands.stream_unique_events,
    commands.stream_lines,
    commands.stream_revenue,
    commands.stream_fact,
    commands.stream_feed_health,
    commands.stream_alerts,
    commands.query,
    commands.list_queries,
)

# argparse settings, keyed by command parameter name.
_OPTIONS = {
    "warehouse": {"help": "folder of the stored tables"},
    "source": {"help": "folder with order_events, order_items, products and stores"},
    "landing": {"help": "folder with one subfolder of CSV files per feed"},
    "events": {"help": "folder of Parquet files with change events"},
    "items": {"help": "folder of Parquet files with order lines"},
    "csv": {"action": "store_true", "help": "the sources are CSV, not Parquet"},
    "buckets": {
        "type": int,
        "help": "number of buckets, fixed by the first run (default: %(default)s)",
    },
    "orders": {"nargs": "+", "metavar": "ORDER_ID"},
    "month": {
        "type": year_and_month,
        "metavar": "YYYY-MM",
        "help": "month in which the orders were created",
    },
    "status": {"help": "current status of the counted orders (default: %(default)s)"},
    "replace": {"action": "store_true", "help": "replace tables that exist"},
    "exclude": {
        "nargs": "+",
        "choices": EXCLUSIONS,
        "help": "kinds of lines to leave out",
    },
    "name": {"help": "one of list-queries"},
    "output": {
        "help": "new folder for the result as Parquet; without it all rows are printed"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)

    command = options.pop("command")
    parameters = inspect.signature(command).parameters
    if "spark" in parameters:
        options["spark"] = build_session()
    if "warehouse" in parameters:
        options["warehouse"] = Warehouse(build_session(), options["warehouse"])
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    try:
        command(**options)
    except (
        ExportError,
        QualityError,
        WarehouseError,
        FileNotFoundError,
        SparkRuntimeException,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "pace":
            parser.add_argument(
                "--interval",
                help="run without end, e.g. '1 minute'; otherwise stop when drained",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files that one batch takes",
            )
        elif name != "spark":
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name}",
                required=required,
                default=parameter.default,
                **_OPTIONS[name],
            )
