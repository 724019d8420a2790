"""Test conversions on known examples, and against the reference implementation on generated text."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dishlake.functions import conversions, csv, text, times
from dishlake.operators.normalize import convert_columns
from dishlake.sources.tables import create_literal_df
from tests.sequential import cells
from tests.sequential.cells import InvalidValue
from tests.sequential.lines import split_cells
from tests.support import records

EXAMPLES = {
    "string": {
        " a  b\t": "a  b",
        "\ufeff\u00a0\u3000": None,
        None: None,
        "NULL": "NULL",
    },
    "number": {
        "£1,234.50": 1234.5,
        "1.2.3": 1.2,
        "12-34": 12,
        "(5.00)": 5,
        "1e3": 13,
        "12,50": 1250,
        "-£3": -3,
        ".5": 0.5,
        "19.": 19,
        **dict.fromkeys(["--5", "-", "abc", "１２", "", None]),
    },
    "boolean": {
        "ON": True,
        "True": True,
        " 1": True,
        "yes": False,
        "1.0": False,
        None: False,
    },
    "date": {
        "03/04/2024": datetime(2024, 3, 4),
        "3/4/2024 7:05": datetime(2024, 3, 4, 7, 5),
        "2024-03-15T10:00:00+02:00": datetime(2024, 3, 15, 8),
        "2024-03-15 23:30-00:45": datetime(2024, 3, 16, 0, 15),
        "2024-03-15T10:00:00.123999Z": datetime(2024, 3, 15, 10, 0, 0, 123000),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["15/03/2024", "12:30", "2023-02-29", "2024-03-15 24:00", "2024-3-5"]
        ),
        **dict.fromkeys(
            ["2024-03-15Z", "2024-03-15T10:00+25:00", "2024-03-15\x85", "0000-01-01"]
        ),
    },
    "parseBoolean": {"1": True, "true": False, "1.0": False, "": False},
    "existsOrDefault": {"": "unknown", "x": "x"},
    "timeToMinutes": {
        "5.5": 6,
        "5.4 min": 5,
        "00:05:29": 5,
        "00:05:30": 6,
        "05:30": 330,
        "1: +059 : 7s": 119,
        "ab:cd": 0,
        "1e2": 100,
        "-0": 0,
        "": None,
        **dict.fromkeys(
            ["00:60", "0:0:100", "1:2:3:4", "0:-1", "-1", "-0.2", "n/a"], InvalidValue
        ),
    },
    "parseDate": {
        "03/04/2024 10:00:00": datetime(2024, 4, 3, 10),
        "03/04/2024 10:00": datetime(2024, 3, 4, 10),
        "31/02/2024\t 9:00:00": datetime(2024, 3, 2, 9),
        " ": None,
        **dict.fromkeys(
            ["01/13/2024 10:00:00", "0/1/2024 1:00:00", "1/1/2024 1:00:60"],
            InvalidValue,
        ),
    },
    "deliveryType": {
        "PickUp": "PICKUP",
        "collection": "COLLECTION",
        "pick up": "UNKNOWN",
    },
    "deliveryPlatform1OrderStatus": {
        "Canceled": "REJECTED_CUSTOMER",
        "cancelled": "REJECTED",
    },
    "deliveryPlatform2AcceptStatus": {
        "On": "accepted",
        "Off": "Off",
        "1": "100%",
        "0.285": "28%",
        "-0.125": "-12%",
        "85%": "8500%",
        "1e19": "1000000000000000000000%",
        "": "unknown",
    },
    "noSuchTransform": {" Kept ": "Kept", None: ""},
}

FRAGMENTS = [
    *'0159:./-+eT Z,"x\u00a0',
    "12",
    "31",
    "60",
    "2024",
    "2024-02-",
    "1/2/2025 ",
    "10:3",
    ":07",
]
GENERATED_CELLS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join), min_size=150
)
FEW_LARGE_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def converted(spark, name: str, texts: list) -> list:
    conversion = conversions.TYPES.get(name) or conversions.get_transform(name)
    df = create_literal_df(spark, [(cell,) for cell in texts], "cell string")
    results = records(convert_columns(df, {"cell": conversion}))
    return [
        InvalidValue if row.get("cell_is_error") else row["cell"] for row in results
    ]


@pytest.mark.parametrize("name", EXAMPLES)
def test_conversion_matches_known_examples(spark, name):
    examples = EXAMPLES[name]
    assert dict(zip(examples, converted(spark, name, list(examples)))) == examples


@pytest.mark.parametrize("name", ["number", "date", "timeToMinutes", "parseDate"])
@FEW_LARGE_EXAMPLES
@given(texts=GENERATED_CELLS)
def test_conversion_matches_reference_on_generated_text(spark, name, texts):
    entry = {"type" if name in conversions.TYPES else "transform": name}
    expected = {cell: cells.convert(cells.trim(cell), entry) for cell in texts}
    assert dict(zip(texts, converted(spark, name, texts))) == expected


def test_whitespace_matches_unicode_separators():
    assert sorted(text.WHITESPACE) == sorted(cells.WHITESPACE)


def test_enum_normalization_uses_first_matching_value(spark):
    df = create_literal_df(spark, [("PICKUP",), ("drone",), ("",)], "cell string")
    normalized_col = text.normalize_enum_value(col("cell"), ["Pickup", "pickup"]).alias(
        "spelt"
    )
    assert [row["spelt"] for row in records(df.select(normalized_col))] == [
        "Pickup",
        "drone",
        "",
    ]


def test_with_time_of_day_replaces_time_and_rolls_over(spark):
    base_timestamp = datetime(2024, 3, 9, 11, 11)
    expected = {
        "8:05": datetime(2024, 3, 9, 8, 5),
        "25:70": datetime(2024, 3, 10, 2, 10),
        "": base_timestamp,
        "18:35:00": None,
        "7pm": None,
    }
    df = create_literal_df(
        spark,
        [(base_timestamp, time_text) for time_text in expected],
        "day timestamp_ntz, time string",
    )
    result_df = df.select(
        "time", times.with_time_of_day(col("day"), col("time")).alias("joined")
    )
    assert {row["time"]: row["joined"] for row in records(result_df)} == expected


def test_csv_split_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    lines += ['"' + 'a""b,' * 50_000 + '",end', ' "a" , b\u00a0']
    df = create_literal_df(spark, [(line,) for line in lines], "line string")
    results = records(df.select(csv.split_headers(col("line")).alias("cells")))
    assert [row["cells"] for row in results] == [split_cells(line) for line in lines]
