"""Deduplicate and merge saved bars whose source swaps are no longer available.

Saved bars identify tokens by symbol and use one of two schemas: ``volume0`` and ``volume1``, or the legacy
``volume`` (of token1) and ``price``. Versions are ordered by ``run_no``, then ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, times
from swapbars.scale.digests import ordered_concat_sql, sha256
from swapbars.scale.joins import join_null_safe
from swapbars.scale.ordered import first_per_group
from swapbars.scale.scratch import stage

MARKET_BUCKET_KEY = ("start_ts", "end_ts", "symbol0", "symbol1")
DEX_BUCKET_KEY = (*MARKET_BUCKET_KEY, "dex")


def unify_layouts(bars: DataFrame) -> DataFrame:
    """Coalesce the legacy ``volume`` column into ``volume1``."""
    return bars.withColumn("volume1", F.coalesce("volume1", "volume")).drop("volume")


def get_latest_versions(bars: DataFrame) -> DataFrame:
    """Return the latest row for each dex, symbol pair and bucket."""
    return first_per_group(bars, DEX_BUCKET_KEY, [F.desc("run_no"), F.desc("row_id")])


def deduplicate_by_digest(bars: DataFrame) -> DataFrame:
    """Apply the legacy deduplication rule: keep the earliest row per digest, symbol pair and interval.

    Empty bars share a digest and so collapse into one row, and a revised bucket keeps both of its versions.
    """
    bars_with_length = bars.withColumn(
        "_length", F.expr(times.seconds_between("start_ts", "end_ts"))
    )
    dedup_key = ["digest", "symbol0", "symbol1", "_length"]
    return first_per_group(bars_with_length, dedup_key, ["run_no", "row_id"]).drop(
        "_length"
    )


def with_stale_flag(bars: DataFrame) -> DataFrame:
    """Add ``stale``, which is true if a later row exists for the same dex, symbol pair and bucket."""
    versions = bars.groupBy(*DEX_BUCKET_KEY).agg(
        *aliased_exprs(_latest="max(struct(run_no, row_id))", _count="count(*)")
    )
    revised_buckets = stage(versions.filter("_count > 1").drop("_count"))
    joined_df = join_null_safe(bars, revised_buckets, DEX_BUCKET_KEY, "left")
    return joined_df.withColumn(
        "stale", F.expr("coalesce(row_id != _latest.row_id, false)")
    ).drop("_latest")


def merge_across_dexes(bars: DataFrame) -> DataFrame:
    """Merge each dex's latest bar into one bar per symbol pair and bucket. Bars with a null symbol are dropped."""
    latest_bars = get_latest_versions(
        unify_layouts(bars).dropna(subset=["symbol0", "symbol1"])
    )
    return latest_bars.groupBy(*MARKET_BUCKET_KEY).agg(
        *aliased_exprs(
            n_bars="count(*)",
            volume0="coalesce(sum(volume0), 0)",
            volume1="coalesce(sum(volume1), 0)",
            digest=sha256(ordered_concat_sql("digest", "dex")),
        )
    )
