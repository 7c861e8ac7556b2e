"""Tests for parsing JSON values into typed trip fields. The malformed values are synthetic."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from curbcast.functions.conversions import parse_field, extract_json_fields
from curbcast.operators.curate import flatten_trips
from curbcast.schemas import TRIP_FIELDS
from curbcast.session import create_literal_df
from tests.samples import make_edge_case_datasets, make_df, make_staged_rows, make_trip

CASES = {
    "fare_amount": {
        "12": Decimal("12.00"),
        '"3.40"': Decimal("3.40"),
        "1.005": Decimal("1.01"),
        "-2.675": Decimal("-2.68"),
        "0.00499999999999999999999999999999999999999999": Decimal("0.00"),
        "4.9999999999999999999e-3": Decimal("0.00"),
        '"5E-3"': Decimal("0.01"),
        "2.345000000000000e+01": Decimal("23.45"),
        "123456789012345678.125": Decimal("123456789012345678.13"),
        "999999999999999999.994": Decimal("999999999999999999.99"),
        "0e50": Decimal("0.00"),
        '"1e-999999999"': Decimal("0.00"),
        **dict.fromkeys(
            [
                "999999999999999999.995",
                "1e30",
                "1e400",
                '"1e999999999"',
                '"NaN"',
                '"Infinity"',
            ]
        ),
        **dict.fromkeys(['"12,40"', '""', '" 1"', '"1\\n"', '"1d"', '"٣"']),
        **dict.fromkeys(["true", "null", "[1]", '{"fare_amount": 1}']),
    },
    "passenger_count": {
        "1.0": 1,
        "1.5": 2,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        '"2"': 2,
        "1e2": 100,
        "9223372036854775807": 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(
            ["9223372036854775807.5", "-9223372036854775809", '"unknown"', "false"]
        ),
    },
    "tpep_pickup_datetime": {
        '"2025-03-09 02:15:00.000"': datetime(2025, 3, 9, 2, 15),
        '"2024-11-03T01:15:00"': datetime(2024, 11, 3, 1, 15),
        '"2024-12-31 23:59:59.9999999"': datetime(2024, 12, 31, 23, 59, 59, 999999),
        **dict.fromkeys(
            [
                '"2024-11-31 10:15:00"',
                '"2024-11-03"',
                '"2024-11-03 08:15"',
                '"2024-11-03 24:00:00"',
            ]
        ),
        **dict.fromkeys(
            ['"2024-11-03T08:15:00Z"', '"2024-1-3 08:15:00"', '"pending"', "1730621700"]
        ),
    },
    "store_and_fwd_flag": {
        **dict.fromkeys(['"Y"', '"y"', "true", '"TRUE"'], True),
        **dict.fromkeys(['"N"', '"n"', "false", '"False"'], False),
        **dict.fromkeys(['"yes"', '"t"', "1", '" Y"', '"?"']),
    },
}


def convert_values(spark, key, values):
    (field,) = [field for field in TRIP_FIELDS if field.key == key]
    documents = [
        {
            "value": value,
            "data": f'{{"note": "\\"{key}\\": 7", "log": {{"{key}": 8}}, "{key}" : {value} }}',
        }
        for value in values
    ]
    extracted_df = create_literal_df(
        spark, documents, "value string, data string"
    ).select("*", extract_json_fields([field]))
    return dict(extracted_df.select("value", parse_field(field)).collect())


@pytest.mark.parametrize("key", CASES)
def test_json_literals_convert_to_expected_values(spark, key):
    assert convert_values(spark, key, CASES[key]) == CASES[key]


def test_rounding_near_ties_matches_decimal_half_up(spark):
    rng = np.random.default_rng(0)
    literals = [
        f"{sign}{rng.integers(10**digits)}.{rng.integers(100):02d}{tail}{exponent}"
        for digits in range(18)
        for sign in ("", "-")
        for tail in ("", "5", "4" + "9" * 25, "5" + "0" * 25 + "1", "9" * 20)
        for exponent in ("", "e0", "E-1")
    ]
    expected = {
        literal: Decimal(literal).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for literal in literals
    }
    assert convert_values(spark, "fare_amount", literals) == expected


def test_keys_are_case_sensitive_and_malformed_records_are_dropped(spark):
    valid = '"tpep_pickup_datetime": "2024-10-01 08:00:00", "passenger_count": 1, "trip_distance": 1, "total_amount": 1'
    documents = [
        f'{{{valid}, "airport_fee": 5}}',
        f'{{"airport_fee": 5, {valid}, "Airport_fee": 2}}',
        "no JSON",
        "[]",
    ]
    raw = [
        {"data": data, "file_name": "a_2024-10.parquet", "file_row_number": n}
        for n, data in enumerate(documents)
    ]
    flattened_df = flatten_trips(make_df(spark, "raw_trips", raw))
    assert dict(flattened_df.select("file_row_number", "airport_fee").collect()) == {
        0: None,
        1: Decimal(2),
    }


@pytest.fixture
def staged(spark):
    extras = [
        make_trip(datetime(2025, 1, 1), extra=value, store_and_fwd_flag="?")
        for value in (1e17 + 16, 1e-9, -math.inf)
    ]
    rows = make_edge_case_datasets()["staged_trips"] + make_staged_rows(
        "x_2025-01.parquet", datetime(2025, 2, 1), extras
    )
    return make_df(spark, "staged_trips", rows)


def test_only_documents_with_high_precision_numbers_are_rewritten_before_parsing(
    spark, capsys
):
    literals = ["1.50", "0.00499999999999999999", "-4.9999999999999999999e-3"]
    documents = [{"data": f'{{"fare_amount"\n:\t{literal}}}'} for literal in literals]
    extracted_df = create_literal_df(spark, documents, "data string").select(
        extract_json_fields(TRIP_FIELDS)
    )
    assert [row.fare_amount for row in extracted_df.collect()] == ["1.5", *literals[1:]]
    extracted_df.explain()
    assert "CASE WHEN RLIKE(data" in capsys.readouterr().out
