"""Validation of the two manually maintained inputs: the factory catalog and the list of requested pairs.

Both validators preserve every row. They add ``reject_reason`` (null for valid rows) and ``record``
(the original row), so that callers can quarantine invalid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import addresses, aliased_exprs, columns, json_text
from swapbars.operators.rejects import accepted, to_json_sql
from swapbars.scale.joins import join_group_aggregates
from swapbars.schemas import PAIR_KEY

# Allowlist of lookup calls, mapped to their method and fee tier.
# Catalog values are only compared with these strings, never executed.
LOOKUP_CALLS = {
    "factory_contract.functions.getPair(tokenA, tokenB).call()": ("getPair", None),
    "factory_contract.functions.getPool(tokenA, tokenB, 500).call()": ("getPool", 500),
    "factory_contract.functions.getPool(tokenA, tokenB, 3000).call()": (
        "getPool",
        3000,
    ),
    "factory_contract.functions.getPool(tokenA, tokenB, 10000).call()": (
        "getPool",
        10000,
    ),
}


def validate_factories(factories: DataFrame) -> DataFrame:
    """Validate catalog rows and parse them into lookup rules: ``dex``, ``factory_address``, ``method`` and ``fee``."""
    when_clauses = " ".join(
        f"WHEN '{call}' THEN named_struct('method', '{method}', 'fee', int({fee or 'NULL'}))"
        for call, (method, fee) in LOOKUP_CALLS.items()
    )
    parsed = factories.select(
        *aliased_exprs(
            dex="nullif(dex, '')",
            factory_address=addresses.normalize_address("factory_address"),
            lookup=f"CASE get_function {when_clauses} END",
            abi=json_text.parse_json_strict(
                "factory_abi", "ARRAY<STRUCT<name: STRING>>"
            ),
            record=to_json_sql(factories.columns),
        )
    )
    rules = parsed.withColumns(
        columns(
            method="lookup.method",
            fee="lookup.fee",
            n_abi_entries="if(forall(abi, entry -> entry IS NOT NULL), array_size(abi), NULL)",
        )
    )
    reject_reason_sql = """CASE WHEN dex IS NULL THEN 'no_dex'
                     WHEN factory_address IS NULL THEN 'bad_address'
                     WHEN method IS NULL THEN 'bad_call'
                     WHEN n_abi_entries IS NULL OR array_contains(abi.name, method) IS NOT TRUE THEN 'bad_abi'
                END"""
    return rules.withColumn("reject_reason", F.expr(reject_reason_sql)).drop(
        "lookup", "abi"
    )


def validate_pairs(pairs: DataFrame) -> DataFrame:
    """Validate and normalize pairs. ``token_a``/``token_b`` keep input order; ``token0``/``token1`` use pool order."""
    normalized = pairs.select(
        *aliased_exprs(
            token_a=addresses.normalize_address("token_a"),
            token_b=addresses.normalize_address("token_b"),
            token_a_name="nullif(token_a_name, '')",
            token_b_name="nullif(token_b_name, '')",
            record=to_json_sql(pairs.columns),
        )
    )
    return normalized.withColumns(
        columns(
            token0="CASE WHEN token_a <= token_b THEN token_a WHEN token_a > token_b THEN token_b END",
            token1="CASE WHEN token_a <= token_b THEN token_b WHEN token_a > token_b THEN token_a END",
            reject_reason="CASE WHEN token_a IS NULL THEN 'bad_token_a' WHEN token_b IS NULL THEN 'bad_token_b' END",
        )
    )


def with_request_counts(validated_pairs: DataFrame) -> DataFrame:
    """Add ``n_requests``, the number of valid rows that request the same pair in either token order."""
    counts = (
        accepted(validated_pairs)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_requests"))
    )
    return join_group_aggregates(validated_pairs, counts, PAIR_KEY, "left")
