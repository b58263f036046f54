"""The commands' arguments and help texts."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tillbook.cli import commands
from tillbook.events.selection import DELETION_MARKER
from tillbook.plans.audit import INCOMPLETE_CHOICES, KEEP
from tillbook.plans.derived import DERIVED_TABLES
from tillbook.plans.runs import LAYERS
from tillbook.plans.upkeep import TARGET_FILE_BYTES
from tillbook.registry import all_queries
from tillbook.sources.declarations import FILES_PER_BATCH
from tillbook.warehouse.catalog import DEFAULT_SCHEMA, CATALOG_OBJECTS


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse a command line; the result's ``command`` is the function that carries it out."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.command is commands.run
        and arguments.only != "report"
        and not arguments.events
    ):
        parser.error("run needs --events unless it is --only report")
    return arguments


def month(text: str) -> date:
    """The first day of a month written as YYYY-MM."""
    return date.fromisoformat(f"{text}-01")


def label(text: str) -> tuple[str, str]:
    """A label written as KEY=VALUE."""
    key, value = text.split("=", 1)
    return key, value


def object_label(text: str) -> tuple[str, str, str]:
    """A label of one schema or table, written as OBJECT:KEY=VALUE."""
    name, rest = text.split(":", 1)
    if name not in CATALOG_OBJECTS:
        raise ValueError(f"{name} is not among {CATALOG_OBJECTS}")
    return name, *label(rest)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook",
        description="Purchase analytics by traffic medium.",
        epilog="@FILE stands for the arguments in a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        text = function.__doc__
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=function)
        for add_arguments in shared:
            add_arguments(subparser)
        return subparser

    setup = command(commands.setup, _warehouse)
    one_object = f"OBJECT:KEY=VALUE for one of {', '.join(CATALOG_OBJECTS)}"
    setup.add_argument(
        "--label-on", type=object_label, action="append", help=one_object
    )

    history = command(commands.import_history, _warehouse, _incomplete)
    history.add_argument(
        "path", help="Parquet files with the columns of the facts table"
    )
    history.add_argument(
        "--replace", action="store_true", help="discard the stored facts"
    )

    run = command(commands.run, _warehouse, _load)
    _events(run, required=False)
    run.add_argument("--only", choices=LAYERS, help="run one layer instead of both")
    extent = run.add_mutually_exclusive_group()
    extent.add_argument(
        "--full-refresh", action="store_true", help="replace all stored facts"
    )
    extent.add_argument(
        "--lookback-days", type=int, help="also reload days before the latest"
    )

    build = command(commands.build, _warehouse, _events, _load)
    build.add_argument(
        "--export", required=True, help="folder for the report's CSV files"
    )

    backfill = command(commands.backfill, _warehouse, _events, _load)
    backfill.add_argument(
        "first", type=date.fromisoformat, help="first day, as YYYY-MM-DD"
    )
    backfill.add_argument("last", type=date.fromisoformat, help="last day, included")

    command(commands.append, _warehouse, _events, _load, _batch)

    upsert = command(commands.upsert, _warehouse, _load, _batch)
    upsert.add_argument("path", help="Parquet files of restated events")

    record = command(commands.record_versions, _warehouse, _marker)
    record.add_argument("path", help="Parquet files of restated events")

    feed = command(commands.ingest_feed, _warehouse, _load, _batch)
    feed.add_argument("path", help="files with one JSON event per line")

    refresh = command(commands.refresh_report, _warehouse)
    refresh.add_argument("months", nargs="+", type=month, help="months, as YYYY-MM")

    derive = command(commands.derive, _warehouse, _events)
    derive.add_argument("table", choices=DERIVED_TABLES)

    command(commands.update_profiles, _warehouse, _events, _marker)

    erase = command(commands.erase, _warehouse)
    erase.add_argument("path", help="Parquet files of erasure requests")

    compact = command(commands.compact, _warehouse)
    compact.add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20, help="target size"
    )

    command(commands.validate, _warehouse, _events, _marker)

    command(commands.export, _warehouse, _export)

    earlier = command(commands.export_as_of, _warehouse, _export)
    earlier.add_argument(
        "instant", type=datetime.fromisoformat, help="ISO time, by default UTC"
    )

    stream = command(commands.stream, _warehouse)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("path", help="folder in which the input files arrive")
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    query = command(commands.query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see list-queries"
    )
    query.add_argument("data_dir", help="folder of input tables")
    query.add_argument("--output", help="new folder for the whole result as Parquet")

    command(commands.list_queries)
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="their schema in the catalog"
    )
    parser.add_argument(
        "--label", type=label, action="append", help="KEY=VALUE for new tables"
    )


def _events(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--events", required=required, help="Parquet files or shards of raw events"
    )
    parser.add_argument("--first-shard", help="read no shard folder before this suffix")
    parser.add_argument("--last-shard", help="read no shard folder after this suffix")


def _export(parser: ArgumentParser) -> None:
    parser.add_argument("layer", choices=LAYERS)
    parser.add_argument("folder", help="a new folder, or that of an earlier export")


def _marker(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--marker", default=DELETION_MARKER, help="text that marks deleted rows"
    )


def _load(parser: ArgumentParser) -> None:
    _marker(parser)
    parser.add_argument(
        "--strict", action="store_true", help="refuse a batch with any issue"
    )
    _incomplete(parser)


def _incomplete(parser: ArgumentParser) -> None:
    text = "what to do about facts without a date or a user"
    parser.add_argument(
        "--incomplete", choices=INCOMPLETE_CHOICES, default=KEEP, help=text
    )


def _batch(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-id", required=True, help="name under which a retry does nothing"
    )
