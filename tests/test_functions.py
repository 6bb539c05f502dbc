"""Tests for casts, hashing and date arithmetic. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, settings
from vaultmart.functions import casts, periods
from vaultmart.functions.hashing import hash_key

CASES = {
    casts.to_int: {
        "7": 7,
        " 7 ": 7,
        "+007": 7,
        "1.9": 1,
        "-1.9": -1,
        "-0": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 50 + "5": 5,
        **dict.fromkeys(
            ["2147483648", "", " ", "-", "1.", ".5", "1e3", "\t7", "7\n", "٣", "7L"]
        ),
    },
    casts.to_bigint: {
        "0042": 42,
        "42.0": 42,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    },
    casts.to_period: {
        "2013-05": 201305,
        "201305": 201305,
        " 2013-05-01": 20130501,
        "-12": 12,
        **dict.fromkeys(["2013/05", "x-y", "-", ""]),
    },
    casts.to_money: {
        "10.555": Decimal("10.56"),
        "-10.555": Decimal("-10.56"),
        " 3 ": Decimal("3.00"),
        "0." + "4" * 60: Decimal("0.44"),
        "9" * 18 + ".994": Decimal("9" * 18 + ".99"),
        **dict.fromkeys(["9" * 18 + ".995", "1" * 22, "1,50", "1e2", "1.", "NaN", ""]),
    },
    casts.to_time: {
        "2020-02-29": datetime(2020, 2, 29),
        " 2013-12-31 23:59:59 ": datetime(2013, 12, 31, 23, 59, 59),
        "2019-03-10 02:30:00.5": datetime(2019, 3, 10, 2, 30, 0, 500000),
        **dict.fromkeys(
            ["2019-02-29", "0000-01-01", "2019", "2019-3-1", "01.03.2019", ""]
        ),
        **dict.fromkeys(
            f"2019-03-01{suffix}" for suffix in ["T10:00:00", " 24:00:00", " 23:59:60"]
        ),
        **dict.fromkeys(
            f"2019-03-01 10:00:00{suffix}"
            for suffix in ["Z", ".", ".1234567", "+03:00"]
        ),
    },
    casts.millis_to_time: {
        "1364774400999": datetime(2013, 4, 1),
        " +1364774400999.9 ": datetime(2013, 4, 1),
        "1388520000000": datetime(2013, 12, 31, 20),
        "1552185000000": datetime(2019, 3, 10, 2, 30),
        "-1": datetime(1970, 1, 1),
        **dict.fromkeys(["1.5e12", "9" * 30, "soon", ""]),
    },
    casts.to_label: {
        " tv ": "TV",
        "связь": "СВЯЗЬ",
        "\ta": "\tA",
        "": None,
        "  ": None,
    },
}


def apply_cast(spark, cast, texts) -> dict:
    df = create_df(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(df.select("text", cast(col("text"))).collect())


def generate_mutations(texts, count=4000) -> set[str]:
    """Return the input strings plus variants with one or two random character edits."""
    rng = random.Random(0)
    mutations = set(texts)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.choice([1, 2])):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice([*"00123456789  +-.:eTZ\t\n٣", ""])
            text = text[:position] + replacement + text[position + rng.choice([0, 1]) :]
        mutations.add(text)
    return mutations


def parse_decimal(text: str) -> Decimal | None:
    return Decimal(text) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("cast", CASES)
def test_casts_return_value_or_null_regardless_of_ansi_mode(spark, cast, ansi):
    expected = {**CASES[cast], None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_cast(spark, cast, expected) == expected


def test_numeric_parsing_matches_python(spark):
    texts = generate_mutations(
        ["5", "120", "-33.75", "2147483647", "1546300800999", "100.00", "0.005"]
    )
    integers, amounts, timestamps = (
        apply_cast(spark, cast, texts)
        for cast in (casts.to_int, casts.to_money, casts.millis_to_time)
    )
    for text in texts:
        expected_int = expected_amount = expected_timestamp = None
        if (number := parse_decimal(text)) is not None:
            expected_int = int(number) if -(2**31) <= int(number) < 2**31 else None
            expected_amount = number.quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=40)
            )
            if abs(number) < 10**14:
                expected_timestamp = datetime(1970, 1, 1) + timedelta(
                    seconds=int(number / 1000)
                )
        assert (integers[text], amounts[text], timestamps[text]) == (
            expected_int,
            expected_amount,
            expected_timestamp,
        ), repr(text)


def test_timestamp_parsing_matches_python(spark):
    def parse_timestamp(text: str) -> datetime | None:
        if re.fullmatch(
            r" *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)? *", text, re.ASCII
        ):
            try:
                return datetime.fromisoformat(text.strip())
            except ValueError:
                pass
        return None

    texts = generate_mutations(
        ["2020-02-28", "2019-12-31 23:59:59", "2013-10-10 10:10:10.12345"]
    )
    assert apply_cast(spark, casts.to_time, texts) == {
        text: parse_timestamp(text) for text in texts
    }


@pytest.mark.parametrize(
    ("cast", "texts"),
    [
        (casts.TIME, ["2019-01-01", "2020-12-31 23:59:59.999"]),
        (casts.EPOCH_MILLIS, ["1546300800000", "1609459199999"]),
    ],
)
def test_year_prefilter_has_no_false_negatives(spark, cast, texts):
    texts = generate_mutations(texts)
    timestamps = apply_cast(spark, cast.convert, texts)
    passes_prefilter = apply_cast(
        spark, lambda column: cast.may_lie_in(column, 2019, 2020), texts
    )
    assert all(
        passes_prefilter[text]
        for text, ts in timestamps.items()
        if ts and 2019 <= ts.year <= 2020
    )
    assert not all(passes_prefilter[text] for text, ts in timestamps.items() if ts)


def test_hash_key_distinguishes_nulls_sentinels_and_field_boundaries(spark):
    values = [None, "", "-", "a", "b", "ab", "1:a", "a1:b", "a||b", "я"]
    pairs_df = create_df(
        spark, {"a": "string", "b": "string"}, [(a, b) for a in values for b in values]
    )
    hashes = {row[0] for row in pairs_df.select(hash_key("a", "b")).collect()}
    assert None not in hashes
    assert len(hashes) == len(values) ** 2


@pytest.mark.parametrize(
    "load_date",
    [
        "2019-01-01",
        "2019-01-01T00:00:00+03:00",
        date(2019, 1, 1),
        datetime(2019, 1, 1, tzinfo=timezone(timedelta(hours=3))),
    ],
)
def test_load_date_utc_offset_is_ignored(load_date):
    assert periods.wall_clock(load_date) == datetime(2019, 1, 1)


def test_hour_start_preserves_hour_in_session_dst_gap(spark):
    def truncate_to_hour(column):
        return periods.hour_start(casts.to_time(column))

    dst_gap_time = "2019-03-10 02:30:00"
    assert apply_cast(spark, truncate_to_hour, [dst_gap_time]) == {
        dst_gap_time: datetime(2019, 3, 10, 2)
    }
