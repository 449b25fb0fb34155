"""Reconcile stored bars against stored swaps without modifying either store."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from swapbars.operators import trades
from swapbars.operators.verification import compare_bars_to_swaps
from swapbars.scale.scratch import stage_and_measure
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_IS_MISMATCH = "NOT (digest_ok AND volumes_ok)"


@dataclass(frozen=True)
class VerificationReport:
    """Counts of checked bars, mismatched bars and bars with a volume that could not be compared."""

    bars_checked: int
    bars_differing: int
    bars_without_decimals: int


def verify_bars(
    warehouse: Warehouse, bars: DataFrame, swaps: DataFrame
) -> tuple[DataFrame, VerificationReport]:
    """Return the mismatched bars with their expected values, and a summary report.

    ``bars`` and ``swaps`` use the schemas of the ``archive_bars`` and ``archive_swaps`` tables.
    """
    normalized_swaps = trades.normalize_stored_swaps(
        swaps, warehouse.known_pools(with_tokens=True)
    )
    swaps_with_volumes = trades.with_volumes(
        trades.with_flows(trades.coerce_amounts(normalized_swaps))
    )
    comparison_df, counts = stage_and_measure(
        compare_bars_to_swaps(bars, swaps_with_volumes, warehouse.table("tokens")),
        f"array(count(*), count_if({_IS_MISMATCH}), count_if(volume0 IS NULL OR volume1 IS NULL))",
    )
    report = VerificationReport(*counts)
    log.info("%s", report)
    return comparison_df.filter(_IS_MISMATCH), report
