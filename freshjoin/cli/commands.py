"""CLI command handlers. Each resolves its tables and delegates to a job."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date, timedelta
from fractions import Fraction

from freshjoin.cli.arguments import (
    CATALOG,
    EVENTS,
    FILES_PER_BATCH,
    MODEL,
    ONCE,
    OUTPUT,
    RUN_AT,
    SEED,
    SOURCE,
    TABLE_NAME,
    TARGET,
    URL,
    WAREHOUSE,
    WRITES,
    Argument,
    Command,
    make_argument,
)
from freshjoin.cli.places import Places
from freshjoin.cli.reports import REPORTS, ReportInputs
from freshjoin.models import CHAIN, SHOP
from freshjoin.plans import (
    analytics,
    capture,
    checked_load,
    edits,
    joined,
    live_sync,
    order_sync,
    samples,
    seed,
    subtrees,
    view_maintenance,
)
from freshjoin.plans.change_queue import StoredQueue
from freshjoin.plans.in_catalog import CHAIN_TABLES, CatalogChain
from freshjoin.plans.strict_target import ValidatingSink
from freshjoin.reports import checks
from freshjoin.runtime import list_stale_artifacts
from freshjoin.sources.catalog import CatalogDatabase
from freshjoin.sources.database import ROWS_PER_BATCH
from freshjoin.sources.database_schema import DatabaseSchema
from freshjoin.sources.parquet import ParquetFolder, ParquetTable
from freshjoin.streaming import intake, maintenance
from freshjoin.streaming.runner import AVAILABLE_NOW, LISTEN_INTERVAL, SYNC_INTERVAL
from freshjoin.warehouse import Warehouse

COMMANDS: dict[Command, tuple[Argument, ...]] = {}

_SOURCE_ARGUMENTS = (WAREHOUSE, SOURCE, TABLE_NAME)
_STORED_TABLES = {
    "analytics": Warehouse.analytics,
    "view": Warehouse.view,
    "queue": Warehouse.queue,
    "shop": lambda warehouse: warehouse.replica(SHOP),
    "chain": lambda warehouse: warehouse.replica(CHAIN),
    "shop-landing": lambda warehouse: warehouse.landing(SHOP),
    "chain-landing": lambda warehouse: warehouse.landing(CHAIN),
    "acknowledgements": Warehouse.acknowledgements,
    "applied-writes": lambda warehouse: warehouse.live_sync_progress().applied,
    "refused-lines": Warehouse.refused_lines,
    "refused-writes": Warehouse.refused_writes,
    "sales-by-city": Warehouse.sales_by_city,
    "sales-by-hour": Warehouse.sales_by_hour,
    "event-rates": Warehouse.event_rates,
}


def register_command(*arguments: Argument) -> Callable[[Command], Command]:
    """Register the decorated function as a CLI command that takes `arguments`."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


@register_command(
    *_SOURCE_ARGUMENTS,
    RUN_AT,
    make_argument(
        "--target", "JDBC URL or catalog:NAME to append to (default: the warehouse)"
    ),
    make_argument("--cursor", "start from this time instead of the saved cursor"),
    make_argument("--lookback-hours", type=float, default=0),
    make_argument(
        "--strict",
        "quarantine lines with nulls or out-of-range values",
        action="store_true",
    ),
    make_argument("--keep-running", "sync every 30 seconds", action="store_true"),
)
def sync(resolver: Places, args: Namespace) -> object:
    """Append the order lines that changed since the saved cursor."""
    target = resolver.appended_lines()
    state = resolver.warehouse.sync_state()
    if args.strict:
        target = ValidatingSink(target, resolver.warehouse.refused_lines())
    if args.cursor:
        state.set_cursor(args.cursor)
    job_args = (resolver.source(SHOP), target, state)
    lookback = timedelta(hours=args.lookback_hours)
    if args.keep_running:
        return maintenance.poll_orders(
            *job_args, resolver.warehouse.checkpoint("poll"), lookback
        )
    return order_sync.sync_orders(*job_args, args.run_at, lookback)


@register_command(URL, WAREHOUSE, TABLE_NAME, TARGET, RUN_AT)
def sync_live(resolver: Places, args: Namespace) -> object:
    """Sync a consistent snapshot of a live database using its write log."""
    warehouse = resolver.warehouse
    tables = (
        warehouse.replica(SHOP),
        resolver.target(SHOP),
        warehouse.live_sync_progress(),
    )
    return live_sync.sync_live(resolver.database(args.url), *tables, args.run_at)


@register_command(
    make_argument("start", type=date.fromisoformat),
    make_argument("end", type=date.fromisoformat),
    *_SOURCE_ARGUMENTS,
    RUN_AT,
)
def backfill(resolver: Places, args: Namespace) -> object:
    """Backfill the lines of orders placed from START (inclusive) to END (exclusive)."""
    table = resolver.warehouse.analytics()
    return analytics.backfill(
        resolver.source(SHOP), table, args.start, args.end, args.run_at
    )


@register_command(MODEL, *_SOURCE_ARGUMENTS, TARGET, RUN_AT)
def rebuild(resolver: Places, args: Namespace) -> object:
    """Run a full refresh of a model's wide table."""
    return joined.rebuild(
        resolver.source(resolver.model), resolver.target(resolver.model), args.run_at
    )


@register_command(MODEL, *_SOURCE_ARGUMENTS, TARGET, RUN_AT)
def repair(resolver: Places, args: Namespace) -> object:
    """Rewrite only those rows of a wide table that differ from the sources."""
    return joined.repair_drift(
        resolver.source(resolver.model), resolver.target(resolver.model), args.run_at
    )


@register_command(
    *_SOURCE_ARGUMENTS,
    TARGET,
    EVENTS,
    RUN_AT,
    make_argument("--batch-size", type=int, default=view_maintenance.DRAIN_BATCH_SIZE),
)
def drain(resolver: Places, args: Namespace) -> object:
    """Process the pending change events, then exit."""
    job_args = (resolver.source(CHAIN), resolver.target(CHAIN), resolver.queue())
    return view_maintenance.drain(*job_args, args.run_at, args.batch_size)


@register_command(*_SOURCE_ARGUMENTS, TARGET, EVENTS, ONCE, FILES_PER_BATCH)
def listen(resolver: Places, args: Namespace) -> object:
    """Process change events as they arrive."""
    queue = resolver.queue()
    checkpoint = resolver.warehouse.checkpoint
    job_args = (resolver.source(CHAIN), resolver.target(CHAIN), queue)
    interval = AVAILABLE_NOW if args.once else LISTEN_INTERVAL
    if isinstance(queue, StoredQueue):
        return maintenance.watch_queue(*job_args, checkpoint("watch_queue"), interval)
    if isinstance(queue.events, ParquetTable):
        events = queue.events.stream(args.files_per_batch)
        return maintenance.process_event_stream(
            events, *job_args, checkpoint("listen"), interval
        )
    if args.once:
        return view_maintenance.drain(*job_args, args.run_at)
    return maintenance.poll_queue(*job_args, checkpoint("poll_queue"))


@register_command(MODEL, WRITES, *_SOURCE_ARGUMENTS, TARGET, ONCE, FILES_PER_BATCH)
def follow(resolver: Places, args: Namespace) -> object:
    """Stream changes from a write log into a model's tables and its wide table."""
    model = resolver.model
    return maintenance.apply_write_stream(
        resolver.writes(model).stream(args.files_per_batch),
        resolver.source(model),
        resolver.warehouse.replica(model),
        resolver.target(model),
        resolver.warehouse.checkpoint(f"follow_{model.name}"),
        AVAILABLE_NOW if args.once else SYNC_INTERVAL,
    )


@register_command(MODEL, WRITES, WAREHOUSE, ONCE, FILES_PER_BATCH)
def land(resolver: Places, args: Namespace) -> object:
    """Stream a write log into one landing directory per table, without duplicates."""
    model = resolver.model
    warehouse = resolver.warehouse
    return intake.land_writes(
        resolver.writes(model).stream(args.files_per_batch),
        warehouse.landing(model),
        warehouse.checkpoint(f"land_{model.name}"),
        AVAILABLE_NOW if args.once else SYNC_INTERVAL,
    )


@register_command(
    MODEL,
    make_argument("source", "the tables, named as for --source"),
    WAREHOUSE,
    TABLE_NAME,
)
def copy(resolver: Places, _args: Namespace) -> object:
    """Overwrite the warehouse's replica of a model's tables."""
    return resolver.warehouse.replica(resolver.model).load(
        resolver.source(resolver.model).read()
    )


@register_command(WRITES, WAREHOUSE)
def load_checked(resolver: Places, _args: Namespace) -> object:
    """Apply writes to the warehouse's chain and queue their events; quarantine invalid writes."""
    warehouse = resolver.warehouse
    writes = resolver.writes(CHAIN).read()
    outputs = (warehouse.refused_writes(), warehouse.queue())
    validation_results = checked_load.validate_and_load(
        warehouse.replica(CHAIN), writes, *outputs
    )
    return validation_results.groupBy("verdict").count()


@register_command(WRITES, WAREHOUSE, TARGET, TABLE_NAME, RUN_AT)
def ingest(resolver: Places, args: Namespace) -> object:
    """Ingest raw chain writes into the view: validate, apply, queue events and drain the queue."""
    warehouse = resolver.warehouse
    job_args = (warehouse.replica(CHAIN), resolver.target(CHAIN), warehouse.queue())
    writes = resolver.writes(CHAIN).read()
    return view_maintenance.ingest(
        *job_args, warehouse.refused_writes(), writes, args.run_at
    )


@register_command(WRITES, WAREHOUSE, RUN_AT)
def insert_subtrees(resolver: Places, args: Namespace) -> object:
    """Apply a write log's inserts to the warehouse's chain with new ids, and queue their events."""
    chain = resolver.warehouse.replica(CHAIN)
    queue = resolver.warehouse.queue()
    return subtrees.insert_subtrees(
        chain, resolver.writes(CHAIN).read(), queue, args.run_at
    )


@register_command(
    WRITES,
    WAREHOUSE,
    RUN_AT,
    make_argument("--catalog", "edit this database's chain instead"),
)
def update_texts(resolver: Places, args: Namespace) -> object:
    """Apply a write log's text updates to existing chain rows, and queue their events."""
    warehouse = resolver.warehouse
    writes = resolver.writes(CHAIN).read()
    if args.catalog:
        return CatalogChain(resolver.spark, args.catalog).update_texts(
            writes, args.run_at
        )
    return edits.update_texts(
        warehouse.replica(CHAIN), writes, args.run_at, warehouse.queue()
    )


@register_command(WRITES, WAREHOUSE)
def capture_writes(resolver: Places, _args: Namespace) -> object:
    """Queue an event for each insert and update in a chain write log."""
    return capture.capture_writes(
        CHAIN, resolver.writes(CHAIN).read(), resolver.warehouse.queue()
    )


@register_command(
    make_argument("old", "the earlier snapshot, named as for --source"),
    *_SOURCE_ARGUMENTS,
)
def capture_snapshots(resolver: Places, args: Namespace) -> object:
    """Queue an event for each chain row inserted or updated since an earlier snapshot."""
    previous = resolver.store(args.old).tables(CHAIN)
    current = resolver.source(CHAIN)
    return capture.capture_snapshots(
        CHAIN, previous.read(), current.read(), resolver.warehouse.queue()
    )


@register_command(*_SOURCE_ARGUMENTS)
def capture_gaps(resolver: Places, _args: Namespace) -> object:
    """Queue an event for each chain row whose latest change was not captured."""
    return capture.capture_missing_events(
        CHAIN, resolver.source(CHAIN).read(), resolver.warehouse.queue()
    )


@register_command(*_SOURCE_ARGUMENTS, TARGET, EVENTS)
def status(resolver: Places, _args: Namespace) -> object:
    """Count the rows of the chain tables, the view and the queue."""
    return view_maintenance.status(
        resolver.source(CHAIN), resolver.target(CHAIN), resolver.queue()
    )


@register_command(MODEL, *_SOURCE_ARGUMENTS, OUTPUT)
def check(resolver: Places, args: Namespace) -> None:
    """Count a model's unique key, not-null and foreign key violations. Fail if any are found."""
    violations = checks.find_constraint_violations(
        resolver.model, resolver.source(resolver.model).read()
    )
    if args.output:
        violations.write.parquet(args.output)
        violations = resolver.spark.read.parquet(args.output)
    counts = (
        violations.groupBy("table_name", "column_name", "problem").count().collect()
    )
    if counts:
        raise SystemExit(
            "\n".join("{}.{}: {} ({})".format(*row) for row in sorted(counts))
        )


@register_command(
    make_argument("name", choices=list(REPORTS)),
    *_SOURCE_ARGUMENTS,
    TARGET,
    EVENTS,
    RUN_AT,
    OUTPUT,
)
def report(resolver: Places, args: Namespace) -> object:
    """Show the first rows of a report, or write the full report as Parquet."""
    report_df = REPORTS[args.name](ReportInputs(resolver, args.run_at))
    return report_df.write.parquet(args.output) if args.output else report_df


@register_command(make_argument("table", choices=list(_STORED_TABLES)), WAREHOUSE)
def compact(resolver: Places, args: Namespace) -> object:
    """Compact a stored table by merging its accumulated changes to speed up reads."""
    return _STORED_TABLES[args.table](resolver.warehouse).compact()


@register_command(
    WAREHOUSE,
    make_argument("--days", "longer than any run lasts", type=float, default=30),
)
def list_unused(resolver: Places, args: Namespace) -> object:
    """List superseded parts and shared-directory artifacts older than DAYS. Deletes nothing."""
    stale_artifacts = list_stale_artifacts(resolver.spark, timedelta(days=args.days))
    return "\n".join(resolver.warehouse.unused_folders() + stale_artifacts)


@register_command(
    WAREHOUSE, RUN_AT, SEED, make_argument("--rows", type=int, default=seed.SHOP_ROWS)
)
def seed_shop(resolver: Places, args: Namespace) -> object:
    """Add synthetic customers, products, orders and items to the warehouse's shop tables."""
    shop = resolver.warehouse.replica(SHOP)
    dimensions = seed.seed_dimensions(
        shop, args.run_at, args.seed, args.rows, args.rows
    )
    return dimensions | seed.seed_orders(shop, args.run_at, args.seed, args.rows)


@register_command(
    WAREHOUSE,
    RUN_AT,
    make_argument("--roots", type=int, default=seed.CHAIN_ROOTS),
    make_argument("--children-per-root", type=int, default=seed.CHILDREN_PER_ROOT),
)
def seed_chain(resolver: Places, args: Namespace) -> object:
    """Add synthetic parent and child rows to the warehouse's chain, and queue their events."""
    tables = (resolver.warehouse.replica(CHAIN), resolver.warehouse.queue())
    return seed.seed_chain(*tables, args.run_at, args.roots, args.children_per_root)


@register_command(
    make_argument("folder", "new folder for the five tables"),
    *_SOURCE_ARGUMENTS,
    SEED,
    make_argument(
        "--share",
        "of the roots (default: 1/10)",
        type=Fraction,
        default=Fraction(1, 10),
    ),
)
def sample_chain(resolver: Places, args: Namespace) -> None:
    """Write a random sample of the chain's root rows with all their descendants."""
    frames = resolver.source(CHAIN).read()
    target = ParquetFolder(resolver.spark, args.folder)
    samples.sample_whole_subtrees(CHAIN, frames, args.share, args.seed, target)


@register_command(
    CATALOG,
    make_argument("location", "folder for the database's tables"),
    make_argument(
        "--editable-chain",
        "let jobs change the chain and its queue",
        action="store_true",
    ),
)
def create_tables(resolver: Places, args: Namespace) -> object:
    """Create a catalog database with all tables and views, skipping those that already exist."""
    database = CatalogDatabase(resolver.spark, args.database)
    database.create_tables(
        args.location, editable=CHAIN_TABLES if args.editable_chain else ()
    )
    database.create_current_lines()
    return database.describe()


@register_command(CATALOG)
def drop_tables(resolver: Places, args: Namespace) -> object:
    """Drop the shop tables and the analytics table of a catalog database."""
    database = CatalogDatabase(resolver.spark, args.database)
    database.drop_tables(SHOP)
    return database.describe()


@register_command(
    MODEL,
    URL,
    *_SOURCE_ARGUMENTS,
    make_argument("--batch-size", type=int, default=ROWS_PER_BATCH),
)
def load_database(resolver: Places, args: Namespace) -> object:
    """Bulk-load a model's tables into a relational database, skipping existing rows."""
    frames = resolver.source(resolver.model).read()
    return resolver.database(args.url).load(resolver.model, frames, args.batch_size)


@register_command(MODEL, URL, TABLE_NAME)
def create_in_database(resolver: Places, args: Namespace) -> object:
    """Create a model's missing tables in a relational database, with keys and defaults."""
    schema = DatabaseSchema(resolver.database(args.url), resolver.model)
    schema.create()
    return schema.describe()


@register_command(MODEL, URL, TABLE_NAME)
def drop_in_database(resolver: Places, args: Namespace) -> None:
    """Drop a model's tables from a relational database, child tables first."""
    DatabaseSchema(resolver.database(args.url), resolver.model).drop()
