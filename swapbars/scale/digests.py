"""SHA-256 digests of each group's ordered transaction hashes, for groups of any size.

Non-skewed groups are collected, sorted and hashed in the same aggregation as their other measures.
Skewed groups are never collected into a list. They are range-partitioned, sorted and packed into chunks in
parallel, and the chunks are then hashed incrementally in constant memory. Only that last step is sequential,
because SHA-256 itself is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.scale.crowding import SkewProfile, profile_skew
from swapbars.session import MAX_LIST_ROWS


def sha256(expr: str) -> str:
    """Return SQL for the SHA-256 of a string expression, as lowercase hex."""
    return f"sha2({expr}, 256)"


def ordered_concat_sql(
    expr: str, order_by: str, separator: str = "", where: str = "true"
) -> str:
    """Return a SQL aggregate that concatenates ``expr`` by ascending ``order_by``. Group size must be bounded."""
    entries = f"collect_list(if({where}, named_struct('place', {order_by}, 'text', {expr}), NULL))"
    return f"array_join(sort_array({entries}).text, '{separator}')"


def aggregate_with_digest(
    trades: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    skew_profile: SkewProfile | None = None,
) -> DataFrame:
    """Aggregate trades into ``measures`` and ``inner_digest``, the hash of ``tx_hash`` ordered by ``position``.

    Pass a ``skew_profile`` computed on the same keys to avoid an extra scan of the trades.
    """
    skewed_groups = (
        skew_profile
        or profile_skew(trades, keys, MAX_LIST_ROWS.of(trades.sparkSession))
    ).crowd
    concat_sql = ordered_concat_sql(
        "tx_hash",
        "position",
        where=f"NOT {skewed_groups.condition}" if skewed_groups else "true",
    )
    aggregated = trades.groupBy(*keys).agg(
        *measures, F.expr(sha256(concat_sql)).alias("inner_digest")
    )
    if skewed_groups is None:
        return aggregated

    group_key = F.to_json(F.struct(*keys)).alias("_group")
    tx_hashes = trades.filter(skewed_groups.condition).select(
        group_key, "position", "tx_hash"
    )
    skewed_digests = (
        tx_hashes.repartitionByRange(skewed_groups.partitions, "_group", "position")
        .sortWithinPartitions("_group", "position")
        .mapInArrow(_pack_chunks, tx_hashes.schema)
        .repartition("_group")
        .sortWithinPartitions("_group", "position")
        .mapInArrow(_hash_chunks, "_group STRING, _streamed STRING")
    )
    joined = aggregated.withColumn("_group", group_key).join(
        skewed_digests, "_group", "left"
    )
    return joined.withColumn(
        "inner_digest", F.coalesce("_streamed", "inner_digest")
    ).drop("_group", "_streamed")


def _pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each group in a sorted batch to its first row, with the group's hashes concatenated in ``tx_hash``."""
    for batch in batches:
        offsets = pa.array(
            [0, *pc.run_end_encode(batch["_group"]).run_ends.to_pylist()], pa.int32()
        )
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["tx_hash"]), "")
        yield batch.take(offsets[:-1]).set_column(2, batch.schema.field(2), chunks)


def _hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each group's chunks. The input must be sorted by group and position."""
    chunks = (
        row
        for batch in batches
        for row in zip(batch["_group"].to_pylist(), batch["tx_hash"])
    )
    for group, rows in groupby(chunks, key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, chunk in rows:
            digest.update(chunk.as_buffer())
        yield pa.record_batch({"_group": [group], "_streamed": [digest.hexdigest()]})
