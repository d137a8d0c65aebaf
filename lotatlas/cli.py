"""Run the auction jobs and queries on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotatlas.operators.catalog import DEFAULT_CATEGORIES
from lotatlas.operators.geocoding import MONTHLY_BUDGET
from lotatlas.operators.search import Search
from lotatlas.plans.catalog.ingest import RUN_REPORTS, ingest_catalog, single_run
from lotatlas.plans.catalog.queries import list_provinces, lot_key_conflicts
from lotatlas.plans.details.ingest import DetailRun, ingest_details
from lotatlas.plans.details.replay import replay_weekly_detail_runs
from lotatlas.plans.listings.queries import crawl_frontier, ingest_listings
from lotatlas.plans.results import publish
from lotatlas.plans.search.queries import load_map_dashboard, search_lots
from lotatlas.plans.store.editions import list_editions, restore_edition
from lotatlas.plans.store.ingest import (
    bucket_store,
    export_snapshot,
    ingest_full,
    publish_map_changes,
    resolve_resumed_run,
    upgrade_store,
)
from lotatlas.plans.store.queries import store_stats
from lotatlas.registry import all_queries
from lotatlas.session import build_session
from lotatlas.sources.pages import SiteLayout
from lotatlas.sources.publication import Publication
from lotatlas.sources.snapshot import ExportLayout
from lotatlas.sources.store import Store

Options = argparse.Namespace
# Exit code returned when two ids share the same lot_id.
KEY_CONFLICT_EXIT_CODE = 3


def _show(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=60)


def _output_result(df: DataFrame, options: Options) -> None:
    _show(
        publish(df, options.output, options.command) if options.output else df, options
    )


def _show_stats(spark: SparkSession, options: Options) -> None:
    _show(store_stats(spark, options.store).orderBy("metric", "position"), options)


def _get_run_time(options: Options) -> datetime:
    return options.run_at or options.now


def _select_runs(spark: SparkSession, options: Options) -> DataFrame | None:
    if options.run_id is None:
        return None
    categories = options.categories or DEFAULT_CATEGORIES
    return single_run(
        spark,
        options.run_id,
        _get_run_time(options),
        categories,
        options.provinces,
        options.max_pages,
    )


def _build_detail_run(options: Options) -> DetailRun:
    return DetailRun(
        _get_run_time(options), options.budget, options.all, not options.no_geocode
    )


def provinces(spark: SparkSession, options: Options) -> None:
    """List the provinces that a catalog run can be limited to."""
    provinces_df = list_provinces(spark, options.data)
    _show(provinces_df.orderBy("position"), options)
    print(f"{provinces_df.count()} provinces")


def catalog(spark: SparkSession, options: Options) -> int:
    """Merge the landed pages of catalog runs into the lots table."""
    ingest_catalog(spark, options.data, options.store, _select_runs(spark, options))
    store = Store(spark, options.store)
    _show(store.read(RUN_REPORTS).orderBy("run_id", ascending=False), options)
    _show_stats(spark, options)
    return 0 if store.mark("catalog")["merged"] else KEY_CONFLICT_EXIT_CODE


def check_keys(spark: SparkSession, options: Options) -> int:
    """Fail if merging the catalog feed would give two ids the same lot_id."""
    conflicts_df = lot_key_conflicts(spark, options.data)
    _show(conflicts_df, options)
    return 0 if conflicts_df.isEmpty() else KEY_CONFLICT_EXIT_CODE


def detail(spark: SparkSession, options: Options) -> None:
    """Ingest missing lot detail documents and geocode them within the budget."""
    ingest_details(spark, options.data, options.store, _build_detail_run(options))
    _show_stats(spark, options)


def replay(spark: SparkSession, options: Options) -> None:
    """Backfill by replaying weekly detail runs from the archives."""
    schedule = {
        "first_run": options.first_run,
        "weeks": options.weeks,
        "budget": options.budget,
    }
    _show(
        replay_weekly_detail_runs(spark, options.data, options.store, **schedule),
        options,
    )


def export(spark: SparkSession, options: Options) -> None:
    """Export a store's lots and details as the snapshot used by the map."""
    _show(
        export_snapshot(
            spark, options.store, options.output, ExportLayout(options.buckets)
        ),
        options,
    )


def recover(spark: SparkSession, options: Options) -> None:
    """Complete an interrupted export replacement without rewriting the data."""
    edition = Publication(spark, options.data).recover()
    print(
        f"{options.data} holds the edition {edition.name}"
        if edition
        else f"{options.data} has no editions"
    )


def editions(spark: SparkSession, options: Options) -> None:
    """List the retained editions of an export, newest first."""
    _show(
        list_editions(spark, options.data).orderBy("edition", ascending=False), options
    )


def restore(spark: SparkSession, options: Options) -> None:
    """Roll an export back to an earlier edition and list the changed points. Rerun to resume if interrupted."""
    _output_result(
        restore_edition(
            spark, options.data, options.edition, ExportLayout(options.buckets)
        ),
        options,
    )


def republish(spark: SparkSession, options: Options) -> None:
    """Refresh the store, replace the map files and list the changed points. Rerun to resume if interrupted."""
    detail_run = DetailRun(_get_run_time(options), options.budget, refresh_all=True)
    if options.run_at is None:
        detail_run = resolve_resumed_run(Store(spark, options.store), detail_run, "map")
    _show(
        publish_map_changes(
            spark, options.data, options.store, options.output, detail_run
        ),
        options,
    )


def bucket(spark: SparkSession, options: Options) -> None:
    """Bucket a store's lots and details by lot_id so that they can be joined without a shuffle."""
    _show(bucket_store(spark, options.data, options.store, options.buckets), options)


def full(spark: SparkSession, options: Options) -> None:
    """Run catalog, detail and export as one job. Rerun to resume if interrupted."""
    runs_df = _select_runs(spark, options)
    detail_run = _build_detail_run(options)
    if options.run_at is None:
        detail_run = resolve_resumed_run(
            Store(spark, options.store), detail_run, "full"
        )
    stats_df = ingest_full(
        spark, options.data, options.store, options.output, detail_run, runs_df
    )
    _show(stats_df.orderBy("metric", "label"), options)


def upgrade(spark: SparkSession, options: Options) -> None:
    """Migrate a store written by an older release to the current schemas."""
    upgrade_store(spark, options.store)
    _show_stats(spark, options)


def listings(spark: SparkSession, options: Options) -> None:
    """Merge the listings from crawled detail pages into the store."""
    print(
        f"{ingest_listings(spark, options.data, options.store, options.layout).count()} listings"
    )


def frontier(spark: SparkSession, options: Options) -> None:
    """Write the links that the crawler should fetch next."""
    _show(crawl_frontier(spark, options.data, options.output, options.layout), options)


def dashboard(spark: SparkSession, options: Options) -> None:
    """Write the map's initial points and filter lists."""
    load_map_dashboard(spark, options.data, options.output)


def search(spark: SparkSession, options: Options) -> None:
    """Search geocoded lots by title keywords, price and seller location. Without filters, return all of them."""
    criteria = Search(
        options.keywords,
        options.min_price,
        options.max_price,
        options.province,
        options.city,
    )
    _output_result(search_lots(spark, options.data, criteria, options.limit), options)
    print(f"{search_lots(spark, options.data, criteria).count()} matches")


def run(spark: SparkSession, options: Options) -> None:
    """Run any query, report or stream by name."""
    query = all_queries()[options.name]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    kwargs = {
        name: _coerce_to_default_type(defaults.get(name), value)
        for name, value in options.set
    }
    _output_result(query(spark, options.data, **kwargs), options)


def _coerce_to_default_type(default: object, value: object) -> object:
    """Coerce a JSON value to the type of `default`. For a dataclass, override only the given fields."""
    if is_dataclass(default):
        return replace(
            default,
            **{
                name: _coerce_to_default_type(getattr(default, name), override)
                for name, override in value.items()
            },
        )
    if isinstance(default, datetime):
        return _utc_time(value)
    return date.fromisoformat(value) if isinstance(default, date) else value


def _names(text: str) -> list[str]:
    return text.split(",")


def _setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to plain text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _layout(text: str) -> SiteLayout:
    return SiteLayout(**json.loads(text))


_ARGUMENTS = {
    "--data": {
        "required": True,
        "help": "a folder of <table>.parquet, a store or a snapshot",
    },
    "--store": {
        "required": True,
        "help": "the store's folder; a new one starts from the tables in --data",
    },
    "--output": {"help": "the folder to write the result to"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: 50)",
    },
    "--run-at": {
        "type": _utc_time,
        "help": "the run's time in UTC (default: now); no time is ever run twice",
    },
    "--run-id": {
        "type": int,
        "help": "merge only this run, with the options below (default: all of catalog_runs)",
    },
    "--categories": {
        "type": _names,
        "help": f"comma-separated (default: {','.join(DEFAULT_CATEGORIES)})",
    },
    "--provinces": {
        "type": _names,
        "default": (),
        "help": "comma-separated ids or parts of names (default: all)",
    },
    "--max-pages": {
        "type": int,
        "default": 0,
        "help": "pages to read per province (default: all)",
    },
    "--all": {
        "action": "store_true",
        "help": "store the documents of all lots again, not only the missing ones",
    },
    "--budget": {
        "type": int,
        "default": MONTHLY_BUDGET,
        "help": "geocoder hits per month (default: %(default)s)",
    },
    "--no-geocode": {
        "action": "store_true",
        "help": "store documents without coordinates",
    },
    "--first-run": {
        "type": _utc_time,
        "required": True,
        "help": "the time of the first run in UTC",
    },
    "--weeks": {
        "type": int,
        "default": 13,
        "help": "how many runs to replay (default: 13)",
    },
    "--layout": {
        "type": _layout,
        "default": "{}",
        "help": "JSON with the domain, selectors, labels or URL pattern",
    },
    "--buckets": {
        "type": int,
        "help": "how many buckets of lot_id to write (default: by size)",
    },
    "--edition": {
        "required": True,
        "help": "the name of an edition, as the command `editions` lists it",
    },
    "--keywords": {
        "nargs": "*",
        "default": (),
        "help": "the title must contain one of these",
    },
    "--min-price": {"type": int, "help": "in rupiah, inclusive"},
    "--max-price": {"type": int, "help": "in rupiah, inclusive"},
    "--province": {"help": "the seller's, exactly as in the filter list"},
    "--city": {"help": "the seller's, exactly as in the filter list"},
    "--limit": {"type": int, "help": "keep only so many of the cheapest"},
    "--set": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
}
_CATALOG_FLAGS = "--run-id --categories --provinces --max-pages"
_DETAIL_FLAGS = "--all --budget --no-geocode"
_COMMANDS: dict[Callable[[SparkSession, Options], int | None], str] = {
    provinces: "--data",
    catalog: f"--data --store --run-at {_CATALOG_FLAGS}",
    check_keys: "--data",
    detail: f"--data --store --run-at {_DETAIL_FLAGS}",
    replay: "--data --store --first-run --weeks --budget",
    export: "--store --output --buckets",
    recover: "--data",
    editions: "--data",
    restore: "--data --edition --buckets --output",
    republish: "--data --store --output --run-at --budget",
    bucket: "--data --store --buckets",
    full: f"--data --store --output --run-at {_CATALOG_FLAGS} {_DETAIL_FLAGS}",
    upgrade: "--store",
    listings: "--data --store --layout",
    frontier: "--data --output --layout",
    dashboard: "--data --output",
    search: "--data --output --keywords --min-price --max-price --province --city --limit",
    run: "--data --output --set",
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands. `run --help` lists every query with its summary."""
    parser = argparse.ArgumentParser(prog="lotatlas", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, flags in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(handler=handler, now=_utc_time("now"))
        for flag in (*flags.split(), "--rows"):
            subparser.add_argument(flag, **_ARGUMENTS[flag])
    run_parser = subparsers.choices["run"]
    queries = all_queries()
    run_parser.add_argument("name", choices=queries, metavar="NAME")
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    run_parser.epilog = "names:\n" + "\n".join(
        f"  {name}: {_get_doc_summary(query)}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    has_run_filters = any(
        getattr(options, name, None)
        for name in ("categories", "provinces", "max_pages")
    )
    if has_run_filters and options.run_id is None:
        parser.error(
            "--categories, --provinces and --max-pages describe one run and need its --run-id"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lotatlas").setLevel(logging.INFO)
    return (
        options.handler(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
        or 0
    )
