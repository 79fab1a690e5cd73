"""The command line: one subcommand per job. Spark's own settings come from ``spark-submit``."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from yardledger.events import stations
from yardledger.events.stations import STATION_OUTBOX, OffPeriod
from yardledger.functions.times import to_utc, utc_now
from yardledger.models import MODELS, QUANTS, SYNCED_MODELS, Model
from yardledger.plans.catalog import all_queries
from yardledger.plans.inputs import Inputs
from yardledger.runtime import build_session
from yardledger.schemas import (
    ARRIVAL_REQUESTS,
    CORE_TABLES,
    NOTICE_REQUESTS,
    PICKINGS,
    STATION_FEED_DDL,
    STATION_LOGS,
    TableSpec,
)
from yardledger.sinks.database import Database
from yardledger.sinks.outbox import (
    Endpoint,
    HttpSender,
    drain_outbox,
    get_latest_attempts,
)
from yardledger.sinks.pickings import WritePolicy, write_back
from yardledger.sinks.warehouse import Warehouse
from yardledger.sources.extract_files import ExtractFiles
from yardledger.sources.landing import Landing, parquet_stream
from yardledger.sources.remote import Domain, RemoteErp
from yardledger.streaming import ingest, monitors, notifications, truck_sessions, visits
from yardledger.sync.jobs import FULL_RUN_JOBS, JOBS, LiveSync, Sync
from yardledger.transport import XmlRpcTransport

# Read secrets from environment variables to keep them out of process lists and job history.
ERP_KEY_ENV_VAR = "YARDLEDGER_ERP_KEY"
DATABASE_PASSWORD_ENV_VAR = "YARDLEDGER_DATABASE_PASSWORD"

# Maps each stream name to its start function and landing sources.
_STREAMS = {
    "arrivals": (ingest.start_arrivals, [ARRIVAL_REQUESTS]),
    "notices": (ingest.start_notices, [NOTICE_REQUESTS]),
    "relay": (ingest.start_relay, [NOTICE_REQUESTS]),
    "inventory": (ingest.start_inventory, [QUANTS]),
    "stations": (notifications.start_station_feed, [STATION_LOGS]),
    "first-completions": (
        notifications.start_first_completions,
        [NOTICE_REQUESTS, STATION_LOGS],
    ),
    "hourly-arrivals": (monitors.start_hourly_arrivals, [ARRIVAL_REQUESTS]),
    "error-rates": (monitors.start_error_rates, [ARRIVAL_REQUESTS, NOTICE_REQUESTS]),
    "visit-pairs": (visits.start_visit_pairs, [ARRIVAL_REQUESTS, STATION_LOGS]),
    "overdue": (visits.start_overdue_alerts, [ARRIVAL_REQUESTS, STATION_LOGS]),
    "sessions": (truck_sessions.start_truck_sessions, [ARRIVAL_REQUESTS]),
}
_OUTBOXES = {
    spec.name: spec
    for spec in (STATION_OUTBOX, ingest.RELAY_OUTBOX, notifications.COMPLETION_OUTBOX)
}
_SYNCED_MODELS_BY_TABLE = {model.table.name: model for model in SYNCED_MODELS}
_ADOPTABLE_TABLES = {
    spec.name: spec for spec in (*(m.table for m in SYNCED_MODELS), PICKINGS)
}
_QUERY_DATES = ("run_time", "last_sync", "training_cutoff", "traffic_cutoff")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yardledger").setLevel(logging.INFO)
    return options.command(options) or 0


def _init(options: Namespace) -> None:
    """Create any missing core tables."""
    warehouse = _open_warehouse(options)
    for name, path in options.adopt:
        warehouse.table(_resolve_choice(_ADOPTABLE_TABLES, name)).ensure(path)
    print("Created empty:", ", ".join(warehouse.ensure(*CORE_TABLES)) or "nothing")


def _inspect(options: Namespace) -> None:
    """Show the fields and two sample records of each given model in the live ERP."""
    erp = RemoteErp(build_session(), _transport(options))
    for model in options.models:
        print(model)
        for result in (erp.describe(model), erp.search_read(model, limit=2)):
            result.show(10_000, truncate=False)


def _load_files(options: Namespace) -> None:
    """Load new JSON lines files from one folder per ERP model."""
    ExtractFiles(_open_warehouse(options)).load(options.input, MODELS)


def _sync(options: Namespace) -> int:
    """Merge ERP records into the warehouse."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark
    filters = {
        _resolve_choice(_SYNCED_MODELS_BY_TABLE, name): text
        for name, text in options.where
    }
    if options.erp:
        erp = RemoteErp(spark, _transport(options), options.connections)
        domains = {model: _parse_domain(text) for model, text in filters.items()}
        sync = LiveSync(erp, warehouse, options.run_time, domains, options.strict)
    else:
        source = (
            Landing(spark, options.input) if options.input else ExtractFiles(warehouse)
        )
        sync = Sync(source, warehouse, options.run_time, filters, options.strict)
    results = sync.attempt(*(FULL_RUN_JOBS if options.job == "all" else [options.job]))
    for result in results:
        print(result.job, result.status_code, result.message)
    return int(any(result.status_code != 200 for result in results))


def _run_stream(options: Namespace) -> None:
    """Run a stream, resuming from its checkpoint."""
    warehouse = _open_warehouse(options)
    landing = Landing(warehouse.spark, options.input, options.spread)
    start, inputs = _STREAMS[options.name]
    if options.name == "inventory":
        start = partial(start, locations=landing)
    if options.name == "notices" and options.erp:
        policy = replace(ingest.NOTICE_WRITE_POLICY, writers=options.connections)
        start = partial(
            ingest.start_live_notices, transport=_transport(options), policy=policy
        )
    if options.name == "stations":
        periods = [
            OffPeriod(station, *map(_parse_time, bounds))
            for station, *bounds in options.off
        ]
        start = partial(
            start,
            off_periods=periods,
            endpoint=options.url and _build_endpoint(options),
        )

    def read_stream(source: TableSpec | Model) -> DataFrame:
        if source is not STATION_LOGS or not options.feed:
            return landing.stream(source)
        read = partial(parquet_stream, warehouse.spark, ddl=STATION_FEED_DDL)
        return stations.union_feeds(
            {station: read(path) for station, path in options.feed}
        )

    start(
        *map(read_stream, inputs), warehouse=warehouse, interval=options.interval
    ).awaitTermination()


def _switch_feed(options: Namespace) -> None:
    """Enable or disable a station feed, even while its stream is running."""
    warehouse = _open_warehouse(options)
    if options.state == "on":
        stations.enable_feed(warehouse, options.station)
    else:
        stations.disable_feed(
            warehouse, OffPeriod(options.station, options.start, options.end)
        )


def _deliver(options: Namespace) -> None:
    """Post an outbox's undelivered messages to an endpoint."""
    warehouse = _open_warehouse(options)
    outbox = _OUTBOXES[options.outbox]
    attempts = drain_outbox(
        warehouse, outbox, _build_endpoint(options), options.max_attempts
    )
    if outbox is STATION_OUTBOX:
        stations.log_errors(warehouse, attempts, utc_now())
    results = get_latest_attempts(attempts, outbox)
    delivered, total = results.selectExpr("count_if(delivered)", "count(*)").first()
    print(f"{delivered} of {total} delivered")


def _write_back(options: Namespace) -> int:
    """Mark the completed pickings done in the live ERP."""
    warehouse = _open_warehouse(options)
    completed = Inputs(
        warehouse.spark, options.input, warehouse=warehouse
    ).completed_pickings
    policy = WritePolicy(writers=options.connections)
    results = write_back(warehouse, completed, _transport(options), policy)
    written, total = results.selectExpr("count_if(written)", "count(*)").first()
    print(f"{written} of {total} written")
    return int(written < total)


def _publish(options: Namespace) -> None:
    """Upsert a synced table into a relational database."""
    warehouse = _open_warehouse(options)
    spec = _SYNCED_MODELS_BY_TABLE[options.table].table
    credentials = {}
    if options.user:
        credentials = {
            "user": options.user,
            "password": _read_secret(DATABASE_PASSWORD_ENV_VAR),
        }
    database = Database(warehouse.spark, options.url, credentials, options.connections)
    print(
        database.publish(spec, warehouse.read(spec).filter(options.where)),
        "rows upserted",
    )


def _run_query(options: Namespace) -> None:
    """Run a predefined query against a landing directory, warehouse tables or both."""
    if not (options.input or options.warehouse):
        raise SystemExit("Give --input, --warehouse or both.")
    spark = build_session()
    warehouse = options.warehouse and _open_warehouse(options)
    dates = {name: getattr(options, name) for name in _QUERY_DATES}
    inputs = Inputs(
        spark, options.input or options.warehouse, warehouse=warehouse, **dates
    )
    result = _resolve_choice(all_queries(), options.name)(spark, inputs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list_queries(options: Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("yardledger", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = {
        "--input": "the folder in which inputs land",
        "--warehouse": "the table folder",
    }
    erp_kwargs = {
        "nargs": 3,
        "metavar": ("URL", "DATABASE", "USER"),
        "help": f"needs ${ERP_KEY_ENV_VAR}",
    }

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *path_flags: str
    ) -> ArgumentParser:
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_flag in path_flags:
            subparser.add_argument(path_flag, required=True, help=path_help[path_flag])
        return subparser

    init = add_command("init", _init, "--warehouse")
    _add_repeatable_option(
        init, "--adopt", ("TABLE", "PATH"), "start a table from existing Parquet data"
    )

    inspect = add_command("inspect", _inspect)
    inspect.add_argument("models", nargs="+", metavar="MODEL")
    inspect.add_argument("--erp", required=True, **erp_kwargs)

    add_command("load-files", _load_files, "--input", "--warehouse")

    sync = add_command("sync", _sync, "--warehouse")
    sync.add_argument("job", choices=[*JOBS, "all"])
    source = sync.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help=path_help["--input"])
    source.add_argument(
        "--loaded-files", action="store_true", help="read what load-files loaded"
    )
    source.add_argument("--erp", **erp_kwargs)
    sync.add_argument("--run-time", type=_parse_time, default=utc_now(), help="in UTC")
    sync.add_argument("--strict", action="store_true", help="fail on a bad row")
    filter_help = (
        "replace a table's default filter: SQL, or with --erp the ERP's own, as JSON"
    )
    _add_repeatable_option(sync, "--where", ("TABLE", "CONDITION"), filter_help)

    stream = add_command("stream", _run_stream, "--input", "--warehouse")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--interval", help="keep running, such as every '30 seconds'")
    stream.add_argument(
        "--spread", action="store_true", help="shuffle batches of few files first"
    )
    stream.add_argument(
        "--erp", **erp_kwargs | {"help": "notices only: write to the live ERP"}
    )
    stream.add_argument("--url", help="stations only: also deliver to this URL")
    _add_repeatable_option(
        stream, "--off", ("STATION", "START", "END"), "stations only: switch a feed off"
    )
    _add_repeatable_option(
        stream, "--feed", ("STATION", "PATH"), "a station's own log, for station_logs"
    )

    switch = add_command("switch", _switch_feed, "--warehouse")
    switch.add_argument("station")
    switch.add_argument("state", choices=["off", "on"])
    switch.add_argument(
        "--start", type=_parse_time, help="off only for rows logged from then on"
    )
    switch.add_argument(
        "--end", type=_parse_time, help="off only for rows logged before then"
    )

    deliver = add_command("deliver", _deliver, "--warehouse")
    deliver.add_argument("outbox", choices=_OUTBOXES)
    deliver.add_argument("--url", required=True, help="the URL to post to")
    deliver.add_argument(
        "--max-attempts", type=int, default=1, help="per message, over all runs"
    )

    write = add_command("write-back", _write_back, "--input", "--warehouse")
    write.add_argument("--erp", required=True, **erp_kwargs)

    publish = add_command("publish", _publish, "--warehouse")
    publish.add_argument("table", choices=_SYNCED_MODELS_BY_TABLE)
    publish.add_argument("--url", required=True, help="the database's JDBC address")
    publish.add_argument("--user", help=f"needs ${DATABASE_PASSWORD_ENV_VAR}")
    publish.add_argument("--where", default="true", help="publish only these rows")

    query = add_command("query", _run_query)
    query.add_argument("name")
    for path_flag, help_text in path_help.items():
        query.add_argument(path_flag, help=help_text)
    for name in _QUERY_DATES:
        flag = f"--{name.replace('_', '-')}"
        default = getattr(Inputs, name)
        arg_type = _parse_time if isinstance(default, datetime) else date.fromisoformat
        query.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )
    query.add_argument(
        "--output", help="a new folder for the result; without it, show a few rows"
    )

    add_command("queries", _list_queries)
    for subparser in (sync, stream, deliver, write, publish):
        subparser.add_argument(
            "--connections", type=int, default=8, help="the most to an outside system"
        )
    return parser


def _add_repeatable_option(
    parser: ArgumentParser, flag: str, parts: tuple[str, ...], text: str
) -> None:
    parser.add_argument(
        flag, action="append", default=[], nargs=len(parts), metavar=parts, help=text
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _parse_time(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _parse_domain(text: str) -> Domain:
    if not text.lstrip().startswith("["):
        example = '[["write_date", ">=", "2024-06-24"]]'
        raise SystemExit(f"With --erp, a filter is a JSON list such as '{example}'.")
    return json.loads(text)


def _build_endpoint(options: Namespace) -> Endpoint:
    return Endpoint(HttpSender(options.url), options.connections)


def _transport(options: Namespace) -> XmlRpcTransport:
    return XmlRpcTransport(*options.erp, api_key=_read_secret(ERP_KEY_ENV_VAR))


def _read_secret(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"Set {env_var} first.")
    return os.environ[env_var]


def _resolve_choice[T](choices: dict[str, T], name: str) -> T:
    if name not in choices:
        raise SystemExit(f"Unknown name {name}; choose from {', '.join(choices)}.")
    return choices[name]
