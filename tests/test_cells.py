"""Tests for missing values, cell classification, type inference and declared types."""

import io
import random
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from millrace.feeds.feed import Feed
from millrace.frames import local_frame
from millrace.functions import cells
from millrace.functions.sql import literal
from millrace.operators.declared import DeclaredLoad
from millrace.operators.inference import infer_types, with_inferred_types
from millrace.operators.missing import null_missing
from millrace.uploads.audits import DECLARABLE_TYPES
from tests import awkward
from tests.plain import basics
from tests.support import assert_same_rows

CELL_KINDS = {
    "integer": cells.INTEGER,
    "float": cells.FLOAT,
    "boolean": cells.BOOLEAN,
    "text": cells.TEXT,
}


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(1)
    fragments = [
        "0",
        "1",
        "922337203685477580",
        "7",
        "8",
        ".",
        "e",
        "E",
        "+",
        "-",
        " ",
        "inf",
        "INITY",
        "true",
        "d",
        "\n",
    ]
    random_cells = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(6000)
    }
    timestamps = [
        f"{date_part} {time_part}"
        for date_part in awkward.DATES
        for time_part in ("23:59:59", "24:00:00", "00:60:00", "1:00:00")
    ]
    return sorted(
        random_cells
        | {
            *awkward.INTEGERS,
            *awkward.FLOATS,
            *awkward.TEXT_VALUES,
            *awkward.DATES,
            *timestamps,
        }
    )


def test_cell_classification_and_castability_match_reference(spark, samples):
    df = local_frame(spark, zip(samples), "cell string")
    result_df = df.selectExpr(
        "cell",
        cells.cell_class("cell"),
        *(cells.is_convertible("cell", data_type) for data_type in DECLARABLE_TYPES),
    )
    expected = [
        (
            cell,
            CELL_KINDS[basics.kind(cell)],
            *(basics.is_castable(cell, data_type) for data_type in DECLARABLE_TYPES),
        )
        for cell in samples
    ]
    assert_same_rows(result_df, expected)


def test_numbers_convert_to_nearest_double(spark, samples):
    numbers = [cell for cell in samples if basics.is_number(cell)]
    assert_same_rows(
        with_inferred_types(local_frame(spark, zip(numbers), "cell string")),
        zip(map(float, numbers)),
    )


def test_literals_round_trip_through_sql_parser(spark):
    texts = ["it's", "\\", "\\%", "${env:HOME}", "a\nb", "\0", "ñ"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_missing_tokens_match_exactly_and_support_column_overrides(spark):
    df = local_frame(
        spark,
        [(1, "NA", "NA"), (2, "?", "?"), (3, " NA", "")],
        "id int, `a.1` string, b string",
    )
    assert_same_rows(
        null_missing(df, by_column={"b": ["?"]}),
        [(1, None, "NA"), (2, "?", None), (3, " NA", None)],
    )
    with pytest.raises(ValueError, match="no text columns"):
        null_missing(df, by_column={"id": ["0"]})


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_single_outlier_determines_inferred_type_regardless_of_partitioning(
    spark, n_partitions
):
    df = spark.range(5000, numPartitions=n_partitions).selectExpr(
        "string(id) AS whole",
        "IF(id = 4999, '0.5', string(id)) AS fraction",
        "IF(id = 4999, 'true', string(id)) AS mixed",
        "IF(id = 4999, 'true', NULL) AS sparse",
        "string(NULL) AS void",
    )
    assert list(infer_types(df).values()) == [
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
    ]


def test_typed_rows_match_pandas_read_csv(spark):
    body = (
        b"i,code,f,b,day,gappy,edge,suffix,word,i,,t\n"
        b'1,01001,1.5,True,2020-01-02,NA,inf,1d,yes,3,4,"say ""hi"",\nok"\n'
        b"\n"
        b"2,01003,2e3,false,2020-01-03,7,-inf,2f,no,5,6\n"
    )
    pandas_df = pd.read_csv(io.BytesIO(body))
    spark_df = Feed(
        local_frame(spark, [("a.csv", body)], "object_key string, body binary")
    ).typed_rows()
    assert spark_df.columns == list(pandas_df.columns)
    assert_same_rows(
        spark_df,
        pandas_df.astype(object).where(pandas_df.notna(), None).itertuples(index=False),
    )
    assert dict(spark_df.dtypes)["gappy"] == "bigint"


class TestDeclaredLoad:
    TYPES = {"code": "string", "day": "date", "at": "timestamp", "fee": "decimal(5,2)"}
    GOOD = ("007", "2024-02-29", "2024-03-10 02:30:00", "1.005")
    BAD = ("NA", "2023-02-29", "noon", "")
    CONVERTED = (
        "007",
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
        Decimal("1.01"),
    )

    def load(self, spark, *rows):
        return DeclaredLoad(
            local_frame(spark, rows, "code string, day string, at string, fee string"),
            self.TYPES,
        )

    def test_invalid_row_is_flagged_and_quarantined_unchanged(self, spark):
        declared_load = self.load(spark, self.GOOD, self.BAD)
        assert_same_rows(
            declared_load.all_rows(),
            [(*self.CONVERTED, None), (None, None, None, None, "day")],
        )
        assert_same_rows(declared_load.refused(), [(*self.BAD, "day")])

    def test_strict_mode_raises_on_invalid_value_but_allows_missing_values(self, spark):
        assert_same_rows(
            self.load(spark, self.GOOD, ("", "NA", None, "null")).strict(),
            [self.CONVERTED, (None,) * 4],
        )
        with pytest.raises(
            PySparkException, match="day is declared as date but holds: 2023-02-29"
        ):
            self.load(spark, self.BAD).strict().collect()

    def test_rejects_unknown_type(self, spark):
        with pytest.raises(ValueError, match="cannot be converted"):
            DeclaredLoad(local_frame(spark, [], "a string"), {"a": "money"}).all_rows()
