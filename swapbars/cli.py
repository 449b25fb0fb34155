"""The command line: ``python -m swapbars <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars import queries, schemas
from swapbars.operators.blocks import block_range
from swapbars.plans import (
    backfill,
    calculation,
    extraction,
    fetching,
    from_files,
    full_run,
    ingestion,
    pool_index,
    result_folder,
    tracing,
    verification,
)
from swapbars.plans.stores import FIRST_DAY, BarSpec, Stores
from swapbars.session import build_session
from swapbars.sources import bar_files, csv_files, swap_files
from swapbars.sources.node import HttpTransport, Node
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming.feeds import MAX_BYTES_PER_BATCH, read_feed
from swapbars.streaming.recording import BatchRecorder
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.stores import stream_bars

log = logging.getLogger(__name__)

NODE_URL_ENV_VAR = "SWAPBARS_NODE_URL"


def fetch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add what it lacks to a folder of input tables, from the node whose URL is in SWAPBARS_NODE_URL."""
    if NODE_URL_ENV_VAR not in os.environ:
        raise SystemExit(f"set {NODE_URL_ENV_VAR} to the URL of a JSON-RPC node")
    spark = warehouse.spark
    node = Node(HttpTransport(os.environ[NODE_URL_ENV_VAR]), args.connections)
    own_protocols = args.protocols and csv_files.read_csv(
        spark, args.protocols, schemas.PROTOCOLS_SCHEMA
    )
    fetching.build_warehouse(
        node,
        warehouse.folder,
        factories=csv_files.read_factories(spark, args.factories),
        pairs=csv_files.read_pairs(spark, args.pairs),
        protocols=own_protocols or fetching.create_mainnet_protocols(spark),
        blocks=node.block_range(args.start, args.end, args.time_zone),
        stable_tokens=args.stable,
        blocks_per_request=args.blocks_per_request,
    )


def run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Find the requested pools, store their swaps of a period, and update their bars."""
    full_run.run(
        warehouse,
        factories_csv=args.factories,
        pairs_csv=args.pairs,
        start=args.start,
        end=args.end,
        time_zone=args.time_zone,
        spec=_spec(args),
        output_folder=args.output,
        clip=args.clip,
    )


def publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run all stages into one flat folder of CSV files, named by labels and symbols, and update the files it has."""
    update = result_folder.update_folder(
        warehouse,
        factories_csv=args.factories,
        pairs_csv=args.pairs,
        start=args.start,
        end=args.end,
        time_zone=args.time_zone,
        interval=args.interval,
        folder=args.to,
    )
    for name, n_rows in update.unwritable.toLocalIterator():
        log.warning("left out %d rows, as no file can be named %r", n_rows, name)


def search(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Only find the requested pools and replace the pool index."""
    requested = pool_index.with_request_files(warehouse, args.factories, args.pairs)
    pool_index.build_pool_index(requested, Stores(warehouse.spark, args.output))
    if args.misses:
        pool_index.write_missed_lookups(requested, args.misses)


def trace(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write how far each requested pair gets in a run, and the lookups that find no pool."""
    tracing.trace_requests(
        warehouse,
        factories_csv=args.factories,
        pairs_csv=args.pairs,
        start=args.start,
        end=args.end,
        time_zone=args.time_zone,
        folder=args.to,
    )


def extract(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Only store the swaps of a period, for all pools or for those in a pool index file."""
    pools = args.index and csv_files.read_pool_index(warehouse.spark, args.index)
    stores = Stores(warehouse.spark, args.output)
    extraction.extract_swaps(
        warehouse, stores, args.start, args.end, args.time_zone, pools
    )


def calculate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Only bring the bars up to date with everything in the swap store."""
    update = calculation.rebuild_bars if args.rebuild else calculation.refresh_bars
    update(warehouse, Stores(warehouse.spark, args.output), _spec(args))


def convert(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Make bars from the stored_swaps table, from exported swap files, or from older ones with their pool index."""
    spark = warehouse.spark
    stores = Stores(warehouse.spark, args.output)
    if not args.swap_files:
        calculation.calculate_bars(warehouse, stores, _spec(args))
    elif swap_files.is_exported(spark, args.swap_files):
        from_files.convert_exported_files(
            warehouse, stores, args.swap_files, _spec(args)
        )
    elif args.index:
        index = csv_files.read_pool_index(spark, args.index)
        from_files.convert_labelled_files(
            warehouse, stores, args.swap_files, index, _spec(args)
        )
    else:
        raise SystemExit(
            "swap files that are named by labels need --index, which says what series each holds"
        )


def extend(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the bars of the swap store into a folder of existing bar CSV files, keeping their history."""
    swaps = Stores(warehouse.spark, args.output).dated_swaps(warehouse)
    files = bar_files.BarFolder(warehouse.spark, args.bar_files)
    from_files.append_to_bar_files(
        warehouse, files, warehouse.as_trades(swaps), args.interval
    )


def ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Make swaps and bars from the node_replies table, marking the bars that failed requests may have left short."""
    ingestion.ingest_node_replies(
        warehouse, Stores(warehouse.spark, args.output), args.interval
    )


def verify(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the rows of archive_bars that don't match archive_swaps, with their right values."""
    differing, _ = verification.verify_bars(
        warehouse, *map(warehouse.table, ("archive_bars", "archive_swaps"))
    )
    differing.write.parquet(args.to)


def fill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill the swaps and bars of all pools over a long period; run it again to resume."""
    period = block_range(
        warehouse.table("chain_blocks"), args.start, args.end, args.time_zone
    )
    ranges = period.split(args.blocks_per_step)
    backfill.backfill(
        warehouse, Stores(warehouse.spark, args.output), _spec(args), ranges
    )


def follow(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep swaps and bars current from the log files that arrive in a folder."""
    spec = _spec(args)
    logs = read_feed(
        warehouse.spark, args.feed, schemas.CHAIN_LOGS_SCHEMA, args.max_bytes_per_batch
    )
    schedule = Schedule(
        f"{args.output}/checkpoints/{spec.folder}", args.every, args.until_caught_up
    )
    recorder = BatchRecorder(stores := Stores(warehouse.spark, args.output))
    stream_bars(
        logs, warehouse, stores, spec, schedule, args.lateness, recorder
    ).awaitTermination()
    recorder.wait()
    log.info("all batches so far: %s", dict(recorder.summary().collect()))


def export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the pool index, the swaps and the bars of an output folder as CSV files."""
    stores = Stores(warehouse.spark, args.output)
    spec = _spec(args)
    csv_files.write_pool_index(stores.pool_index.read(), f"{args.to}/pool_index")
    if args.series:
        dex, (token0, token1) = args.series[0], sorted(map(str.lower, args.series[1:]))
        is_wanted = (
            (F.col("dex") == dex)
            & (F.col("token0") == token0)
            & (F.col("token1") == token1)
        )
        swaps = stores.swaps_of(warehouse.all_pools().filter(is_wanted), warehouse)
    else:
        is_wanted = F.lit(True)
        swaps = stores.dated_swaps(warehouse)
    swap_files.write_swap_files(warehouse.with_pools(swaps), f"{args.to}/swaps")
    layout = "priced" if args.priced else "volumes"
    bar_files.write_pair_files(
        stores.bars(spec).read().filter(is_wanted), f"{args.to}/bars", layout
    )


def query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a ready-made query, and write its result as Parquet or show its first rows."""
    result = discover_queries()[args.name](warehouse.spark, warehouse.folder)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of a session and a table folder in ``swapbars.queries``, by name."""
    found = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    modules = (importlib.import_module(info.name) for info in found)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    output, requests, period, length, index = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument("--output", required=True, help="folder of the stores")
    requests.add_argument("--factories", required=True, help="factory catalog, CSV")
    requests.add_argument("--pairs", required=True, help="requested token pairs, CSV")
    period.add_argument("--start", required=True, help="such as '2026-03-02 00:00'")
    period.add_argument("--end", required=True)
    period.add_argument(
        "--time-zone",
        default="UTC",
        help="of --start and --end, such as Asia/Shanghai or UTC+8",
    )
    length.add_argument(
        "--interval", default="5min", help="length of a bar, such as 5min, 1H or 1D"
    )
    kind = argparse.ArgumentParser(add_help=False, parents=[length])
    kind.add_argument(
        "--origin",
        default=BarSpec.origin,
        help=f"a UTC time at which a bar starts, or {FIRST_DAY}",
    )
    kind.add_argument(
        "--priced",
        action="store_true",
        help="candles with a mean price instead of gap-free volume bars",
    )
    index.add_argument("--index", help="pool index, CSV")

    parser = argparse.ArgumentParser(
        "swapbars",
        description="Time bars from the swap logs of decentralised exchanges.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__,
            parents=shared,
            help=action.__doc__,
            description=action.__doc__,
        )
        command.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        command.set_defaults(action=action)
        return command

    command = add(fetch, requests, period)
    command.add_argument(
        "--protocols",
        help="CSV of dex, layout and swap topic; by default the main network's",
    )
    command.add_argument(
        "--stable",
        nargs="*",
        default=[],
        metavar="ADDRESS",
        help="tokens worth one dollar",
    )
    command.add_argument(
        "--connections", type=int, default=8, help="tasks that call the node at once"
    )
    command.add_argument(
        "--blocks-per-request", type=int, default=fetching.BLOCKS_PER_REQUEST
    )
    command = add(run, requests, period, kind, output)
    command.add_argument(
        "--clip", action="store_true", help="take no swap from --end on"
    )
    add(publish, requests, period, length).add_argument(
        "--to", required=True, help="new or existing folder of files"
    )
    add(search, requests, output).add_argument(
        "--misses", help="new folder for the lookups that find no pool"
    )
    add(trace, requests, period).add_argument(
        "--to", required=True, help="new folder for the files"
    )
    add(extract, period, index, output)
    add(calculate, kind, output).add_argument(
        "--rebuild", action="store_true", help="also remake unchanged buckets"
    )
    add(convert, kind, index, output).add_argument(
        "--swap-files", help="swap CSV files, as a folder or a pattern"
    )
    add(extend, length, output).add_argument(
        "--bar-files", required=True, help="folder of bar CSV files"
    )
    add(ingest, length, output)
    add(verify).add_argument("--to", required=True, help="new folder for the result")
    add(fill, period, kind, output).add_argument(
        "--blocks-per-step", type=int, default=200_000
    )
    command = add(follow, kind, output)
    command.add_argument(
        "--feed", required=True, help="folder in which Parquet files of logs appear"
    )
    command.add_argument("--every", default="1 minute", help="time between batches")
    command.add_argument(
        "--lateness",
        default="10min",
        help="how long a bucket stays in the state after its end",
    )
    command.add_argument("--max-bytes-per-batch", type=int, default=MAX_BYTES_PER_BATCH)
    command.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once all present files are processed",
    )
    command = add(export, kind, output)
    command.add_argument("--to", required=True, help="new folder for the files")
    command.add_argument(
        "--series",
        nargs=3,
        metavar=("DEX", "TOKEN", "TOKEN"),
        help="only this one's swaps and bars",
    )
    command = add(query)
    command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("--to", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("swapbars").setLevel(logging.INFO)
    args.action(Warehouse(spark or build_session(), args.tables), args)


def _spec(args: argparse.Namespace) -> BarSpec:
    return replace(
        BarSpec.priced(args.interval) if args.priced else BarSpec(args.interval),
        origin=args.origin,
    )
