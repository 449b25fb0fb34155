"""Storage for fetched input tables that later fetches can update incrementally."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars import schemas
from swapbars.functions import aliased_exprs, columns
from swapbars.operators.blocks import BLOCK_BAND
from swapbars.scale.scratch import stage_and_measure
from swapbars.sources.tables import AppendOnlyTable, SnapshotTable

_METADATA_COLUMNS = {
    "reply_id": "BIGINT",
    "content_hash": "BIGINT",
    "replaces": "BIGINT",
    "is_echo": "BOOLEAN",
}
_PARTITIONS = {
    "block_band": BLOCK_BAND,
    "kind": "if(is_echo, 'echo', nvl2(replaces, 'revision', 'first'))",
}


@dataclass(frozen=True)
class ReplyTable(AppendOnlyTable):
    """Node replies per key, partitioned by block band. The highest ``reply_id`` wins regardless of arrival order.

    Each row is stored once. A later duplicate records only its key and id (``is_echo``), while a changed row is
    stored as a revision that references the row it replaces. Revisions are rare, so predicate pushdown still applies.

    Attributes:
        content: The columns compared to detect changes between replies.
        shown: SQL predicate for the rows that ``read`` returns.
    """

    _: KW_ONLY
    content: Sequence[str]
    shown: str = "true"

    def read(self, **wanted: Collection[object]) -> DataFrame:
        """Return the current row for each key."""
        df = super().read(**wanted, kind=["first", "revision"])
        if self.folders(kind=["revision"]):
            superseded_df = (
                super()
                .read(kind=["revision"])
                .selectExpr(*self.keys, "replaces AS reply_id")
            )
            df = df.join(superseded_df, [*self.keys, "reply_id"], "left_anti")
        return df.filter(self.shown).select(
            *(name for name in self.columns if name not in _METADATA_COLUMNS)
        )

    def add(self, df: DataFrame) -> DataFrame:
        """Upsert rows that have unique keys and a ``reply_id``, and return the staged input.

        Only matching and null block bands are scanned for comparison, or all bands if any input row has no block.
        """
        hashed_df = df.withColumn(
            "content_hash",
            F.xxhash64(F.to_json(F.struct(*self.content), {"timeZone": "UTC"})),
        )
        metrics_expr = (
            f"struct(collect_set({BLOCK_BAND}), count_if(block_number IS NULL))"
        )
        df, (bands, n_without_block) = stage_and_measure(hashed_df, metrics_expr)
        existing_df = super().read(
            **{} if n_without_block else {"block_band": [*bands, None]}
        )
        latest_df = existing_df.groupBy(*self.keys).agg(
            *aliased_exprs(
                latest_id="max(reply_id)",
                latest_hash="max_by(content_hash, reply_id)",
                replaces="max(if(is_echo, NULL, reply_id))",
            )
        )
        updates_df = df.join(latest_df, list(self.keys), "left").filter(
            "latest_id IS NULL OR reply_id > latest_id"
        )
        null_if_duplicate = {
            name: f"if(is_echo, NULL, {name})"
            for name in self.content
            if name != "block_number"
        }
        self.append(
            updates_df.withColumn(
                "is_echo", F.expr("content_hash <=> latest_hash")
            ).withColumns(columns(**null_if_duplicate))
        )
        return df


def open_fetched_table(
    spark: SparkSession, folder: str, table_name: str
) -> ReplyTable | SnapshotTable:
    """Open one of the tables in ``INPUT_TABLE_SCHEMAS`` from a fetch output folder.

    Logs also have ``topic0`` and are sorted by it and by address, so a scan for specific pools skips the others.
    """
    path = f"{folder}/{table_name}.parquet"
    schema = schemas.INPUT_TABLE_SCHEMAS[table_name]
    metadata_schema = ", ".join(
        f"{column} {data_type}" for column, data_type in _METADATA_COLUMNS.items()
    )
    if table_name == "chain_logs":
        schema = f"{schema}, topic0 STRING"
        keys = schemas.LOG_KEY
        order = ("topic0", "address", "block_number")
        table_options = {"content": ("block_number", "address", "topics", "data")}
    elif table_name == "chain_blocks":
        keys = order = ("block_number",)
        table_options = {"content": ("block_ts",), "shown": "block_ts IS NOT NULL"}
    else:
        return SnapshotTable(spark, path, schema)
    return ReplyTable(
        spark,
        path,
        f"{schema}, {metadata_schema}",
        keys,
        partitions=_PARTITIONS,
        order=order,
        **table_options,
    )
