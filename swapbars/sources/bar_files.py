"""Readers and writers for bar CSV files, whose first column is the digest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapbars import filesystem
from swapbars.functions import columns, times
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.ordered import OrderedGroups, Sum
from swapbars.scale.scratch import stage
from swapbars.schemas import PAIR_KEY
from swapbars.sources import part_files
from swapbars.sources.csv_files import (
    csv_line,
    csv_writer,
    limit_listing_parallelism,
    read_csv,
)

PUBLISHED_SCHEMA = (
    "digest STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, symbol0 STRING, symbol1 STRING, "
    "volume0 DOUBLE, volume1 DOUBLE, dex STRING, token0 STRING, token1 STRING, bar_no BIGINT"
)

# The two per-pair layouts. Each maps its columns, in file order, to the header names that existing readers expect.
PAIR_FILE_HEADERS = {
    "volumes": {
        "digest": "transactionHashHash",
        "start_ts": "starttime",
        "end_ts": "endtime",
        "symbol0": "symbol0",
        "symbol1": "symbol1",
        "volume0": "volume0",
        "volume1": "volume1",
    },
    "priced": {
        "digest": "transactionHashHash",
        "start_ts": "starttime",
        "end_ts": "endtime",
        "symbol0": "token0",
        "symbol1": "token1",
        "volume1": "volume",
        "mean_price": "price",
    },
}
# A file that contains bars of both layouts has the union of their columns.
_MIXED_HEADER = {**PAIR_FILE_HEADERS["volumes"], "volume": "volume", "price": "price"}

FILE_KEY = ("symbol0", "symbol1", "interval_seconds")


def publish_bars(bars: DataFrame, path: str) -> None:
    """Write the bars of all pairs as one dataset. Each pair's bars are contiguous, sorted by dex and start time."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("dex", "start_ts")
    numbered_df = bars.withColumn(
        "bar_no", F.row_number().over(pair_window)
    ).sortWithinPartitions(*PAIR_KEY, "dex", "start_ts")
    column_names = [field.split()[0] for field in PUBLISHED_SCHEMA.split(", ")]
    csv_writer(numbered_df.select(*column_names)).save(path)


def read_published_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by ``publish_bars``."""
    return read_csv(spark, path, PUBLISHED_SCHEMA)


def write_pair_files(
    bars: DataFrame, path: str, layout: str = "volumes", folder_per_pair: bool = True
) -> None:
    """Write bars by pair in a ``PAIR_FILE_HEADERS`` layout. Folder names use addresses, as symbols are not unique."""
    header = PAIR_FILE_HEADERS[layout]
    partition_columns = ["pair"] if folder_per_pair else []
    keyed_df = bars.withColumn("pair", F.concat_ws("-", *PAIR_KEY))
    sorted_df = keyed_df.repartition("pair").sortWithinPartitions(
        "pair", "dex", "start_ts"
    )
    csv_writer(
        sorted_df.select(*partition_columns, *header).toDF(
            *partition_columns, *header.values()
        )
    ).partitionBy(*partition_columns).save(path)


def read_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Read per-pair files into one DataFrame, detecting each file's layout from its header."""
    return _parse_bar_records(_read_raw_records(spark, path)).selectExpr(
        *list(_MIXED_HEADER)[:6],
        "coalesce(volume1, volume) AS volume1",
        "price AS mean_price",
    )


def with_file_key(bars: DataFrame) -> DataFrame:
    """Add the ``FILE_KEY`` of a ``BarFolder``. Null symbols become empty, as the files cannot distinguish the two."""
    interval_seconds = F.expr(times.seconds_between("start_ts", "end_ts"))
    return bars.fillna("", ["symbol0", "symbol1"]).withColumn(
        "interval_seconds", interval_seconds
    )


@dataclass(frozen=True)
class BarFolder:
    """A versioned folder of bar files of any layout. Each file holds one symbol pair and interval, across all dexes.

    Files are immutable. A rewrite goes to a new ``version=N`` folder that becomes visible only once it is committed.
    For each symbol pair and interval, only the files of the latest version are read.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the bars of the current files with their ``FILE_KEY`` and a 1-based ``bar_no`` per key."""
        version_expr = (
            r"regexp_extract(file_path, r'/version=([0-9]+)/file=[^/]*/[^/]*\z', 1)"
        )
        parsed_df = _parse_bar_records(stage(self._records()))
        versioned_df = with_file_key(parsed_df).withColumn(
            "version", F.expr(f"coalesce(try_cast({version_expr} AS INT), 0)")
        )
        committed_df = stage(
            versioned_df.filter(F.col("version").isin(0, *self._versions("/_SUCCESS")))
        )
        latest_versions_df = committed_df.groupBy(*FILE_KEY).agg(
            F.max("version").alias("version")
        )
        current_df = join_group_aggregates(
            committed_df, latest_versions_df, [*FILE_KEY, "version"], "left_semi"
        )
        file_groups = OrderedGroups.of(
            current_df, FILE_KEY, ["path_length", "file_path", "place"]
        )
        return file_groups.fold(bar_no=Sum("1")).rows.select(
            *_MIXED_HEADER, "interval_seconds", "bar_no"
        )

    def write(self, bars: DataFrame) -> None:
        """Write bars with the schema of ``read`` as a new version of their files. Large files are split into parts."""
        # The symbols are only for readability. The hash keeps names unique whatever characters the symbols contain.
        sanitized_symbols = [
            f"left(regexp_replace({symbol}, '[^A-Za-z0-9]', '_'), 24)"
            for symbol in FILE_KEY[:2]
        ]
        key_hash = f"md5(to_json(struct({', '.join(FILE_KEY)})))"
        keyed_df = bars.withColumn(
            "file",
            F.expr(
                f"concat_ws('-', {', '.join(sanitized_symbols)}, interval_seconds, {key_hash})"
            ),
        )
        path = f"{self.path}/version={max(self._versions(), default=0) + 1}"
        if part_files.is_mounted(self.spark, path):
            text_columns = {
                "header": F.lit(",".join(_MIXED_HEADER.values())),
                "text": csv_line(_MIXED_HEADER),
            }
            part_files.write(
                keyed_df.withColumns(text_columns), path, "file", ["bar_no"]
            )
            return
        sorted_df = keyed_df.repartitionByRange("file", "bar_no").sortWithinPartitions(
            "file", "bar_no"
        )
        writer = csv_writer(
            sorted_df.select("file", *_MIXED_HEADER).toDF(
                "file", *_MIXED_HEADER.values()
            )
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy("file").save(path)

    def _records(self) -> DataFrame:
        folders = [self.path] if filesystem.exists(self.spark, self.path) else []
        if folders and part_files.is_mounted(self.spark, self.path):
            files_df = part_files.list_files(self.spark, self.path).filter(
                "endswith(file_path, '.csv')"
            )
            field_exprs = (
                f"nullif(get(cells, {index}), '') AS {name}"
                for index, name in enumerate(_MIXED_HEADER)
            )
            return part_files.read_records(files_df).selectExpr(
                *field_exprs, "file_path", "place"
            )
        with limit_listing_parallelism(self.spark):
            return _read_raw_records(
                self.spark, folders, recursiveFileLookup="true", pathGlobFilter="*.csv"
            )

    def _versions(self, marker: str = "") -> list[int]:
        paths = filesystem.glob(self.spark, f"{self.path}/version=*{marker}")
        return [int(path.removesuffix(marker).rpartition("=")[2]) for path in paths]


def _read_raw_records(
    spark: SparkSession, path: str | list[str], **options: str
) -> DataFrame:
    """Read header and bar records as strings, with ``file_path`` and a ``place`` that increases within each file."""
    schema = ", ".join(f"{name} STRING" for name in _MIXED_HEADER)
    records_df = read_csv(spark, path, schema, header=False, **options).withColumn(
        "file_path", F.col("_metadata.file_path")
    )
    # Multiline CSV is not splittable, so each file is read sequentially by a single task.
    return records_df.withColumn("place", F.monotonically_increasing_id())


def _parse_bar_records(records_df: DataFrame) -> DataFrame:
    """Drop header rows and parse the remaining raw records into bars with the columns of both layouts."""
    is_header = f"digest <=> '{_MIXED_HEADER['digest']}'"
    layouts_df = (
        records_df.filter(is_header)
        .groupBy("file_path")
        .agg(F.expr("bool_or(volume1 = 'price') AS is_priced"))
    )
    sortable_df = records_df.withColumn("path_length", F.length("file_path"))
    numeric_exprs = {
        "volume0": "if(is_priced, NULL, volume0)",
        "volume1": "if(is_priced, NULL, volume1)",
        "volume": "if(is_priced, volume0, volume)",
        "price": "if(is_priced, volume1, price)",
    }
    return join_group_aggregates(
        sortable_df.filter(f"NOT {is_header}"), layouts_df, ["file_path"]
    ).withColumns(
        columns(
            **{name: times.parse_utc(name) for name in ("start_ts", "end_ts")},
            **{
                name: f"try_cast({expr} AS DOUBLE)"
                for name, expr in numeric_exprs.items()
            },
        )
    )
