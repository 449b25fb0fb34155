"""Test wide integer arithmetic against Python integers at limb boundaries and on random values."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import product

import pytest

from swapbars.functions import aliased_exprs, wide_ints
from swapbars.functions.wide_ints import Limbs
from tests.chains import frame
from tests.comparing import to_dicts, to_sorted_tuples

EDGE_CASES = [
    0,
    1,
    2**53 + 1,
    2**63,
    10**26 - 1,
    10**26,
    10**38 - 1,
    10**38,
    10**52 - 1,
    10**52,
    2**256 - 1,
    10**78 - 1,
]
SIGNED_EDGE_CASES = sorted({sign * value for value in EDGE_CASES for sign in (1, -1)})


def random_integers(count: int) -> list[int]:
    rng = random.Random(7)
    return [
        rng.choice((1, -1)) * rng.randrange(10 ** rng.randint(1, 78))
        for _ in range(count)
    ]


def test_add_subtract_and_compare(spark):
    values = random_integers(600)
    pairs = [
        *product(SIGNED_EDGE_CASES, repeat=2),
        *zip(values, values[1:]),
        *((v, v - 1) for v in values),
    ]
    df = frame(spark, "a STRING, b STRING", [(str(a), str(b)) for a, b in pairs])
    result_columns = aliased_exprs(
        total=wide_ints.add("a", "b"),
        difference=wide_ints.subtract("a", "b"),
        order=wide_ints.compare("a", "b"),
    )
    for row in to_dicts(df.select("*", *result_columns)):
        a, b = int(row["a"]), int(row["b"])
        assert (row["total"], row["difference"], row["order"]) == (
            str(a + b),
            str(a - b),
            (a > b) - (a < b),
        )


def test_compare_handles_leading_zeros_and_negative_zero(spark):
    values = [
        "0",
        "-0",
        "000",
        "007",
        "7",
        "-007",
        "-7",
        "0" * 50 + "9007199254740993",
        "9007199254740992",
    ]
    df = frame(spark, "a STRING, b STRING", list(product(values, repeat=2)))
    for a, b, order in to_sorted_tuples(
        df.selectExpr("a", "b", f"{wide_ints.compare('a', 'b')} AS order")
    ):
        assert order == (int(a) > int(b)) - (int(a) < int(b)), (a, b)


def test_sums_are_exact_beyond_256_bits_and_with_cancellation(spark):
    groups = {
        "random": random_integers(500),
        "overflowing": [2**256 - 1] * 300,
        "negative": [-(10**78 - 1)] * 300,
        "cancelling": [10**60, 1 - 10**60, -1],
        "borrowing": [10**52, -1],
    }
    df = frame(
        spark,
        "name STRING, value STRING",
        [(name, str(v)) for name, values in groups.items() for v in values],
    )
    sums_df = df.groupBy("name").agg(
        *aliased_exprs(total=Limbs.parse("value").each("sum({})".format).packed())
    )
    formatted_df = sums_df.select(
        "name", *aliased_exprs(total=Limbs.of("total").text())
    )
    assert dict(to_sorted_tuples(formatted_df)) == {
        name: str(sum(values)) for name, values in groups.items()
    }


def test_normalized_limb_structs_sort_in_numeric_order(spark):
    pairs = list(product(SIGNED_EDGE_CASES, repeat=2))
    df = frame(spark, "a STRING, b STRING", [(str(a), str(b)) for a, b in pairs])
    keyed_df = df.select(
        "*", *aliased_exprs(key=(Limbs.parse("a") - Limbs.parse("b")).settled())
    )
    assert [
        int(row.a) - int(row.b) for row in keyed_df.orderBy("key").collect()
    ] == sorted(a - b for a, b in pairs)


def test_scaled_sort_key_orders_amounts_beyond_double_precision(spark):
    amounts = [
        (0, 18),
        (5, 255),
        (10**18, 18),
        (10**30 + 1, 30),
        (10**18 + 1, 18),
        (2, 0),
        (10, 0),
        (2**256 - 1, 6),
    ]
    assert amounts == sorted(
        amounts, key=lambda amount: Fraction(amount[0], 10 ** amount[1])
    )
    df = frame(
        spark,
        "digits STRING, decimals INT",
        [(str(raw), decimals) for raw, decimals in amounts[::-1]],
    )
    keyed_df = df.select(
        "*", *aliased_exprs(key=wide_ints.scaled_sort_key("digits", "decimals"))
    )
    assert [
        (int(row.digits), row.decimals) for row in keyed_df.orderBy("key").collect()
    ] == amounts


@pytest.mark.parametrize(
    ("check", "yes", "no"),
    [
        (
            wide_ints.is_integer,
            ["0", "-0", "007", "9" * 78, "-" + "9" * 78],
            [
                "",
                "-",
                "+1",
                " 1",
                "1\n",
                "1.5",
                "3.1E+16",
                "0x1",
                "n/a",
                "١٢",
                "9" * 79,
            ],
        ),
        (
            wide_ints.is_wide,
            [str(10**38), str(-(10**38))],
            ["0", "9" * 38, "-" + "9" * 38, "0" * 40 + "1"],
        ),
    ],
)
def test_integer_string_predicates(spark, check, yes, no):
    df = frame(spark, "cell STRING", [(value,) for value in yes + no])
    assert to_sorted_tuples(df.filter(check("cell"))) == sorted(
        (value,) for value in yes
    )
