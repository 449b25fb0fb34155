"""Edge-case tests for scalar helper functions."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from swapbars.functions import addresses, json_text, payloads, times
from tests.chains import frame, payload
from tests.comparing import to_sorted_tuples


def apply(spark, expression: str, cases: dict) -> dict:
    df = frame(spark, "text STRING", [(text,) for text in cases])
    return dict(to_sorted_tuples(df.selectExpr("text", f"{expression} AS result")))


@pytest.mark.parametrize(
    ("interval", "seconds"),
    {
        "5min": 300,
        "1T": 60,
        "1H": 3600,
        "h": 3600,
        "1D": 86400,
        "1h30min": 5400,
        "30 seconds": 30,
        7: 7,
    }.items(),
)
def test_converts_interval_to_seconds(interval, seconds):
    assert times.interval_seconds(interval) == seconds


@pytest.mark.parametrize(
    "interval", ["1M", "1 month", "0min", "", "5", "-5min", "1.5h", 0]
)
def test_rejects_invalid_intervals(interval):
    with pytest.raises(ValueError):
        times.interval_seconds(interval)


def test_time_zone_argument_applies_only_to_naive_timestamps():
    midnight = int(datetime(2026, 3, 2, tzinfo=UTC).timestamp())
    assert times.to_epoch_seconds("2026-03-02") == midnight
    assert times.to_epoch_seconds("2026-03-02 08:00", "UTC+8") == midnight
    assert times.to_epoch_seconds(datetime(2026, 3, 2, 8), "Asia/Shanghai") == midnight
    assert times.to_epoch_seconds("2026-03-01 20:30", "-03:30") == midnight
    assert times.to_epoch_seconds("2026-03-02 00:00+00:00", "Asia/Shanghai") == midnight


def test_buckets_and_dates_use_utc_before_and_after_epoch(spark):
    timestamp_expr = times.parse_utc("text")
    buckets = {
        "2026-03-02 00:05:00": datetime(2026, 3, 2, 0, 5),
        "2026-03-02 00:04:59": datetime(2026, 3, 2),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 55),
    }
    assert apply(spark, times.bucket_start(timestamp_expr, 300), buckets) == buckets
    dates = {
        "2026-03-02 00:00:00": date(2026, 3, 2),
        "1969-12-31 23:59:59": date(1969, 12, 31),
    }
    assert apply(spark, times.utc_date(timestamp_expr), dates) == dates


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2026-02-30 00:00:00",
        "2026-03-02 24:00:00",
        "2026-03-02 00:00:60",
        "2026-3-2 00:00:00",
        "2026-03-02",
        "",
    ]
    # 02:30 on this date falls in the DST gap of the test session's time zone.
    cases = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-02 00:00:00\n": None,
        **dict.fromkeys(invalid),
    }
    assert apply(spark, times.parse_utc("text"), cases) == cases


def test_normalizes_nonzero_addresses(spark):
    valid = "0x" + "ab" * 20
    invalid = [
        valid[:-1],
        valid + "a",
        valid[2:],
        valid + "\n",
        "\t" + valid,
        valid.replace("a", "g"),
        "",
        "  ",
        None,
    ]
    cases = {
        valid: valid,
        f" {valid.upper()}  ": valid,
        addresses.ZERO_ADDRESS: None,
        **dict.fromkeys(invalid),
    }
    assert apply(spark, addresses.normalize_nonzero_address("text"), cases) == cases


def test_parses_hex_quantities(spark):
    cases = {
        "0x0": 0,
        "0x1F": 31,
        "0x" + "0" * 30 + "a": 10,
        "0x7" + "f" * 15: 2**63 - 1,
    }
    cases |= dict.fromkeys(
        ["0x", "12", "0xg", "0x-1", "0x1\n", "0x8" + "0" * 15, "0x1" + "0" * 16, None]
    )
    assert apply(spark, payloads.quantity("text"), cases) == cases


def test_decodes_abi_strings(spark):
    cases = {
        payload(32, 5) + "Göld".encode().hex().ljust(64, "0"): "Göld",
        payload(32, 2) + b" a".hex(): " a",
        payload(32, 0): "",
        payload(32, 3) + "6162": None,
        payload(32, 2) + "c328": None,
        payload(64, 1) + "61": None,
        payload(32, 2**255): None,
        payload(32): None,
        "0x": None,
    }
    assert (
        apply(spark, payloads.decode_string(payloads.to_bytes("text")), cases) == cases
    )


def test_parse_json_strict_returns_null_for_malformed_input(spark):
    # Synthetic, deliberately malformed JSON.
    truncated = ['{"a": 1', '{"a": 1, "b": [1,', ""]
    trailing_content = ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}}']
    extra_members = [
        '{"a": 1},"id":1',
        '{"a": 1},"value":{"a": 2}',
        '{"a": 1},"whole":true}',
        '{"a": 1}]',
    ]
    malformed = [
        *truncated,
        *trailing_content,
        *extra_members,
        "{'a': 1}",
        '[{"a": 1}]',
        "<p>",
    ]
    cases = {
        '{"a": 1}': 1,
        ' {"b": {"c": []},\n "a": 2} ': 2,
        **dict.fromkeys([*malformed, None]),
    }
    assert (
        apply(
            spark, json_text.parse_json_strict("text", "STRUCT<a: INT>") + ".a", cases
        )
        == cases
    )
