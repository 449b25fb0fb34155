"""CSV I/O in the dialect of spreadsheets and DataFrame libraries: a header row, doubled quotes and UTC timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from swapbars import schemas
from swapbars.functions import addresses, columns
from swapbars.session import temporary_defaults

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

# Maps the columns of a pool index file to the header names that existing readers expect.
POOL_INDEX_HEADER = {
    "dex": "dex",
    "factory_address": "factory_address",
    "token_a": "tokenA",
    "token_a_name": "tokenAname",
    "token_b": "tokenB",
    "token_b_name": "tokenBname",
    "pool_address": "pool_address",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for the dialect. Like any Spark writer, it fails by default if the path exists."""
    return df.write.format("csv").options(header=True, **_DIALECT)


def csv_line(column_names: Iterable[str]) -> Column:
    """Serialize the columns to the record that ``csv_writer`` would write, without the line terminator."""
    return F.to_csv(F.struct(*column_names), _DIALECT)


def read_csv(
    spark: SparkSession, path: str, schema: str, header: bool = True, **options: str
) -> DataFrame:
    """Read CSV columns by position, ignoring header names. Fields may span lines; empty fields are null."""
    return (
        spark.read.schema(schema)
        .options(header=header, multiLine=True, **_DIALECT, **options)
        .csv(path)
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing tasks for datasets with many folders. By default, Spark starts one task per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def read_factories(spark: SparkSession, path: str) -> DataFrame:
    """Read a factory catalog: dex, factory address, ABI as JSON, and lookup function."""
    return read_csv(spark, path, schemas.FACTORIES_SCHEMA)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the requested token pairs: two token addresses followed by their labels."""
    return read_csv(spark, path, schemas.TOKEN_PAIRS_SCHEMA)


def write_pool_index(index_df: DataFrame, path: str) -> None:
    """Write a pool index as CSV."""
    csv_writer(
        index_df.select(*POOL_INDEX_HEADER).toDF(*POOL_INDEX_HEADER.values())
    ).save(path)


def read_pool_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a pool index file, normalizing addresses and dropping rows without a pool address."""
    schema = ", ".join(f"{name} STRING" for name in POOL_INDEX_HEADER.values())
    address_exprs = {
        name: addresses.normalize_address(name)
        for name in ("factory_address", "token_a", "token_b")
    }
    index_df = read_csv(spark, path, schema).toDF(*POOL_INDEX_HEADER)
    return index_df.withColumns(
        columns(
            **address_exprs,
            pool_address=addresses.normalize_nonzero_address("pool_address"),
        )
    ).filter("pool_address IS NOT NULL")
