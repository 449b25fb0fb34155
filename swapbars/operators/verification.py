"""Reconcile stored bars of any interval and alignment against the swaps in their buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.operators import bars
from swapbars.operators.pools import with_token_fields
from swapbars.scale.digests import sha256
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.scratch import stage
from swapbars.schemas import SERIES_KEY

RELATIVE_TOLERANCE = 1e-9

_BUCKET_KEY = ["start_ts", "end_ts", *SERIES_KEY]


def compare_bars_to_swaps(
    stored_bars: DataFrame, swaps: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Recompute ``n_swaps``, volumes and digest for each stored bar, and flag whether its digest and volumes match.

    Swaps must have a timestamp, a position and volumes. A volume whose token lacks decimals is null and not compared.
    """
    recomputed = bars.summarize(
        _join_swaps_to_buckets(swaps, stored_bars),
        _BUCKET_KEY,
        (*bars.VOLUME_MEASURES, "digest"),
    )
    renamed = stored_bars.withColumnsRenamed(
        {name: f"saved_{name}" for name in ("digest", "volume0", "volume1")}
    )
    comparison = with_token_fields(
        renamed.join(recomputed, _BUCKET_KEY, "left"), tokens, "decimals"
    ).withColumns(
        columns(
            n_swaps="coalesce(n_trades, 0)",
            digest=f"""coalesce(digest, {sha256(sha256("''"))})""",
            **{
                f"volume{i}": f"if(decimals{i} IS NULL, NULL, coalesce(volume{i}, 0))"
                for i in "01"
            },
        )
    )
    tolerance_checks = [
        f"(volume{i} IS NULL OR (abs(saved_volume{i} - volume{i}) <= {RELATIVE_TOLERANCE}D * volume{i}) IS TRUE)"
        for i in "01"
    ]
    match_flags = aliased_exprs(
        digest_ok="saved_digest <=> digest", volumes_ok=" AND ".join(tolerance_checks)
    )
    return comparison.select(
        "bar_id",
        *SERIES_KEY,
        "start_ts",
        "end_ts",
        "n_swaps",
        "volume0",
        "volume1",
        "digest",
        *match_flags,
    )


def _join_swaps_to_buckets(swaps: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Join each swap to every distinct bucket that contains it, using an equi-join on time bins.

    A bucket's bin size is its duration in seconds rounded up to a power of two, so it overlaps one or two bins.
    Each swap probes one bin for every bin size that its series uses.
    """
    bin_size_sql = f"bigint(pow(2, ceil(log2(greatest({times.seconds_between('start_ts', 'end_ts')}, 1)))))"
    bins_sql = "sequence(floor(unix_seconds(start_ts) / cell_size), floor(unix_seconds(end_ts) / cell_size))"
    buckets = (
        stored_bars.filter("start_ts < end_ts")
        .select(*_BUCKET_KEY)
        .distinct()
        .withColumn("cell_size", F.expr(bin_size_sql))
    )
    binned_buckets = stage(buckets.withColumn("cell", F.explode(F.expr(bins_sql))))
    return (
        swaps.join(
            prepare_lookup_table(
                binned_buckets.select(*SERIES_KEY, "cell_size").distinct()
            ),
            list(SERIES_KEY),
        )
        .withColumn("cell", F.expr("floor(unix_seconds(block_ts) / cell_size)"))
        .join(binned_buckets, ["cell", "cell_size", *SERIES_KEY])
        .filter("start_ts <= block_ts AND block_ts < end_ts")
    )
