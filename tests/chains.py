"""Builders for small test chains. All addresses, hashes, names and amounts are synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swapbars.schemas import INPUT_TABLE_SCHEMAS
from swapbars.sources.warehouse import Warehouse

GENESIS = datetime(2026, 3, 2)
BLOCK_SECONDS = 12
TOPICS = {"v2": "0x" + "22" * 32, "v3": "0x" + "33" * 32, "indexed": "0x" + "44" * 32}
GET_PAIR = "factory_contract.functions.getPair(tokenA, tokenB).call()"


def get_pool(fee: int) -> str:
    return f"factory_contract.functions.getPool(tokenA, tokenB, {fee}).call()"


def abi(*names: str) -> str:
    return (
        "["
        + ", ".join(
            f'{{"name": "{name}", "type": "function", "inputs": []}}' for name in names
        )
        + "]"
    )


def address(number: int) -> str:
    return f"0x{number:040x}"


def tx(number: int) -> str:
    return f"{number:064x}"


def payload(*words: int) -> str:
    return "0x" + "".join(f"{word % 2**256:064x}" for word in words)


def at(seconds: int) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after the genesis block."""
    return GENESIS + timedelta(seconds=seconds)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def bar_digest(*transactions: int) -> str:
    return sha256(sha256("".join(map(tx, transactions))))


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    utc_records = [
        {
            k: v.replace(tzinfo=UTC) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(utc_records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, interpreting timestamps as UTC."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


COIN = address(0xA)
GEM = address(0xB)
DOLLAR = address(0xD)
V2_POOL = address(0xA1)
V3_POOL = address(0xA2)
V3_DEAR_POOL = address(0xA3)
V2_FACTORY = address(0xF2)
V3_FACTORY = address(0xF3)


class ChainBuilder:
    """Builds input tables, seeded with no swaps, one COIN/DOLLAR pool on DEX ``two`` and two on DEX ``three``."""

    def __init__(self, blocks: int = 1000) -> None:
        self.rows: dict[str, list] = {name: [] for name in INPUT_TABLE_SCHEMAS}
        self.rows["protocols"] = [
            ("two", "v2", TOPICS["v2"]),
            ("three", "v3", TOPICS["v3"]),
        ]
        self.rows["tokens"] = [
            (COIN, "COIN", 0, False),
            (GEM, "GEM", 0, False),
            (DOLLAR, "DOLLAR", 0, True),
        ]
        self.rows["chain_blocks"] = [
            (number, at(number * BLOCK_SECONDS)) for number in range(blocks)
        ]
        self.rows["token_pairs"] = [(DOLLAR, COIN, "DOLLAR", "COIN")]
        for pool, dex, fee in (
            (V2_POOL, "two", None),
            (V3_POOL, "three", 500),
            (V3_DEAR_POOL, "three", 3000),
        ):
            factory = V3_FACTORY if fee else V2_FACTORY
            self.add_pool(pool, dex, COIN, DOLLAR, fee)
            self.rows["factories"].append(
                (
                    dex,
                    factory,
                    abi("getPair", "getPool"),
                    get_pool(fee) if fee else GET_PAIR,
                )
            )
            self.rows["pool_registry"].append((factory, COIN, DOLLAR, fee, pool))

    def add_pool(
        self, pool: str, dex: str, token0: str, token1: str, fee: int | None = None
    ) -> None:
        self.rows["pool_contracts"].append((pool, dex, token0, token1, fee))

    def log(
        self,
        pool: str,
        topic: str,
        data: str | None,
        block: int | None,
        trader: int = 1,
        **fields,
    ) -> dict:
        """Add a raw log. The log index and transaction number auto-increment from 1 unless specified."""
        log_index = len(self.rows["chain_logs"]) + 1
        row = {
            "tx_hash": "0x" + tx(fields.pop("transaction", log_index)),
            "log_index": log_index,
            "block_number": block,
            "address": pool,
            "topics": [topic, "0x" + tx(0x5E), "0x" + tx(trader)],
            "data": data,
            "seen_at": at((block or 0) * BLOCK_SECONDS + 1),
            **fields,
        }
        self.rows["chain_logs"].append(row)
        return row

    def swap(
        self,
        block: int | None,
        amount0: int,
        amount1: int,
        pool: str = V3_POOL,
        tick: int = 0,
        **fields,
    ) -> dict:
        """Add a v3 swap log. Positive amounts are inflows to the pool."""
        return self.log(
            pool,
            TOPICS["v3"],
            payload(amount0, amount1, 2**96, 1000, tick),
            block,
            **fields,
        )

    def stored(
        self,
        seconds: int | None,
        amount0: object,
        amount1: object,
        pool: str = V3_POOL,
        **fields,
    ) -> None:
        """Add a stored v3 swap. The row ID auto-increments from 1 and is also used as the transaction number."""
        row_id = len(self.rows["stored_swaps"]) + 1
        amounts = {
            name: None if v is None else str(v)
            for name, v in (("amount0", amount0), ("amount1", amount1))
        }
        block_ts = None if seconds is None else at(seconds)
        row = {
            "row_id": row_id,
            "pool_address": pool,
            "tx_hash": tx(row_id),
            "block_ts": block_ts,
            **amounts,
            **fields,
        }
        self.rows["stored_swaps"].append(row)

    def save(self, spark: SparkSession, folder: Path) -> Warehouse:
        tables_dir = folder / "tables"
        tables_dir.mkdir(parents=True)
        for name, rows in self.rows.items():
            pq.write_table(
                arrow_table(INPUT_TABLE_SCHEMAS[name], rows),
                tables_dir / f"{name}.parquet",
            )
        return Warehouse(spark, str(tables_dir))
