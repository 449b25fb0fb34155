"""Tests for decoding synthetic logs. The corrupt payloads are intentional test data."""

from __future__ import annotations

import random

import pytest

from swapbars.layouts import (
    BUILT_IN_LAYOUTS,
    V3,
    TokenFlow,
    SwapLayout,
    PayloadWord,
    get_word_column_types,
)
from swapbars.queries import swaps
from tests.chains import (
    COIN,
    DOLLAR,
    TOPICS,
    V2_POOL,
    V3_POOL,
    ChainBuilder,
    address,
    payload,
    tx,
)
from tests.comparing import to_dicts, to_sorted_tuples

UNSIGNED = [
    0,
    1,
    2**63 - 1,
    2**63,
    2**64 - 1,
    2**64,
    10**38 - 1,
    10**38,
    2**127,
    16**40,
    2**255 - 1,
]


def test_payload_integers_round_trip(spark, tmp_path):
    rng, chain = random.Random(3), ChainBuilder()
    magnitudes = UNSIGNED + [rng.getrandbits(rng.randint(1, 255)) for _ in range(200)]
    signed_values = [*magnitudes, *(-value for value in magnitudes), -(2**255)]
    v3_payloads = [
        (value, -1, 2**160 - 1, 2**128 - 1, rng.choice([0, -1, 2**23 - 1, -(2**23)]))
        for value in signed_values
    ]
    v2_payloads = [(value, 0, 2**256 - 1, 2**255) for value in magnitudes]
    for words in v3_payloads:
        chain.log(V3_POOL, TOPICS["v3"], "0x" + payload(*words)[2:].upper(), block=1)
    for words in v2_payloads:
        chain.log(
            V2_POOL.upper().replace("X", "x"),
            TOPICS["v2"],
            payload(*words, 7) + "ff",
            block=1,
        )

    decoded_rows = to_dicts(
        chain.save(spark, tmp_path).log_swaps().orderBy("log_index")
    )
    layouts = {layout.name: layout for layout in BUILT_IN_LAYOUTS}
    actual = [
        [str(row[word.name]) for word in layouts[row["layout"]].words]
        for row in decoded_rows
    ]
    assert actual == [list(map(str, words)) for words in v3_payloads + v2_payloads]


def test_swap_logs_decode_or_get_first_applicable_reject_reason(spark, tmp_path):
    chain = ChainBuilder()
    valid_payload = payload(1, 2, 3, 4, 5)
    chain.add_pool(address(0xA9), "mystery", COIN, DOLLAR)
    v2 = (V2_POOL, TOPICS["v2"])
    v3 = (V3_POOL, TOPICS["v3"])
    cases = [
        (chain.log(*v3, valid_payload, 0), None),
        (chain.log(*v3, valid_payload + "00" * 100_000, 5000), None),
        (chain.log(*v3, valid_payload, 1, topics=[TOPICS["v3"]]), None),
        (chain.log(*v3, None, None), "bad_payload"),
        (chain.log(*v3, valid_payload + "0", 1), "bad_payload"),
        (chain.log(*v3, valid_payload + "00" * 100_000 + "zz", 1), "bad_payload"),
        (chain.log(*v3, valid_payload + "é", 1), "bad_payload"),
        (chain.log(*v3, valid_payload[2:], 1), "bad_payload"),
        (chain.log(*v3, "0x", 1), "short_payload"),
        (chain.log(*v3, valid_payload[:-2], 1), "short_payload"),
        (chain.log(*v3, payload(1, 2, 2**160, 4, 5), None), "out_of_range"),
        (chain.log(*v3, payload(1, 2, 3, 2**128, 5), 1), "out_of_range"),
        (chain.log(*v3, payload(1, 2, 3, 4, 2**23), 1), "out_of_range"),
        (chain.log(*v3, payload(1, 2, 3, 4, -(2**23) - 1), 1), "out_of_range"),
        (chain.log(*v3, payload(1, 2, 3, 4, 2**63), 1), "out_of_range"),
        (
            chain.log(*v2, valid_payload, None, topics=[TOPICS["v2"], "0x" + tx(1)]),
            "missing_topics",
        ),
        (chain.log(*v2, valid_payload, None), "no_block"),
        (
            chain.log(address(0xA9), TOPICS["v2"], valid_payload, 1, topics=None),
            "unknown_dex",
        ),
    ]
    chain.log(V3_POOL, TOPICS["v2"], valid_payload, 1)
    chain.log(*v3, valid_payload, 1, topics=[])
    chain.log(address(0xEE), TOPICS["v3"], valid_payload, 1)
    chain.rows["chain_logs"] *= 2

    warehouse = chain.save(spark, tmp_path)
    actual = to_sorted_tuples(
        warehouse.decoded_logs(warehouse.all_pools()), "log_index", "reject_reason"
    )
    assert actual == [(log["log_index"], reason) for log, reason in cases]


def test_volume_uses_gross_amounts_and_side_uses_exact_net_amounts(spark, tmp_path):
    chain = ChainBuilder()
    chain.rows["tokens"] = [(COIN, "COIN", 2, False), (DOLLAR, "DOLLAR", 0, True)]
    for words in (
        (100, 8, 300, 2),
        (10**40 + 1, 0, 10**40, 5),
        (100, 5, 100, 0),
        (0, 0, 0, 0),
    ):
        chain.log(V2_POOL, TOPICS["v2"], payload(*words), block=1)
    assert to_sorted_tuples(
        chain.save(spark, tmp_path).log_trades(),
        "log_index",
        "volume0",
        "volume1",
        "price",
        "side",
    ) == [
        (1, 4.0, 10.0, 2.5, "buy"),
        (2, pytest.approx(2e38), 5.0, pytest.approx(2.5e-38, abs=0), "sell"),
        (3, 2.0, 5.0, 2.5, None),
        (4, 0.0, 0.0, None, None),
    ]


def test_custom_layout_applies_its_validation_and_volume_rules(spark, tmp_path):
    chain, pool = ChainBuilder(), address(0xA7)
    chain.rows["protocols"].append(("numbered", "indexed", TOPICS["indexed"]))
    chain.add_pool(pool, "numbered", COIN, DOLLAR)
    for words in (
        (0, 3, 1, 30),
        (1, 50, 0, 4),
        (1, 9, 1, 9),
        (0, 9, 2, 9),
        (2**200, 9, 1, 9),
        (0, 9, 1),
    ):
        chain.log(pool, TOPICS["indexed"], payload(*words), block=1)
    bars_df = swaps.custom_protocol_bars(spark, chain.save(spark, tmp_path).folder)
    assert to_sorted_tuples(bars_df, "layout", "n_trades", "volume0", "volume1") == [
        ("indexed", 2, 7.0, 80.0)
    ]


def test_rejects_layouts_with_conflicting_word_types():
    with pytest.raises(ValueError, match="tick"):
        get_word_column_types(
            [
                V3,
                SwapLayout(
                    "other",
                    (PayloadWord("tick"),),
                    (TokenFlow("tick"), TokenFlow("tick")),
                ),
            ]
        )
