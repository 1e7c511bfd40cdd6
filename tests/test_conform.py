"""Tests for conforming DataFrames to a target schema."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.comparing import assert_rows_equal
from tests.shop import make_df
from tillhouse.operators.conform import SchemaMismatchError, conform, conform_or_fail
from tillhouse.schemas import PRODUCT_SCHEMA


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("source", "target", "fitting", "misfits"),
    [
        (
            "string",
            "int",
            {"2": 2, "2.00": 2, "-0": 0, None: None},
            ["2.5", "", " 2", "2\n", "1e1", "2147483648"],
        ),
        (
            "string",
            "decimal(4,2)",
            {"1.5": Decimal("1.5"), "1.2500": Decimal("1.25")},
            ["1.005", "100", "1."],
        ),
        ("double", "int", {2.0: 2}, [2.7, 3e9, float("inf")]),
        ("double", "decimal(18,2)", {19.99: Decimal("19.99")}, [19.999]),
        ("bigint", "int", {7: 7}, [2**31]),
        ("bigint", "double", {2**53: 2.0**53}, [2**53 + 1]),
        ("bigint", "string", {-7: "-7"}, []),
    ],
)
def test_accepts_only_lossless_casts(
    spark, configure, ansi, source, target, fitting, misfits
):
    configure({"spark.sql.ansi.enabled": ansi})
    df = make_df(spark, [(value,) for value in [*fitting, *misfits]], f"v {source}")
    accepted_df, rejected_df = conform(df, StructType.fromDDL(f"v {target}"))

    assert accepted_df.dtypes == [("v", target)]
    assert_rows_equal(accepted_df, [(value,) for value in fitting.values()])
    assert_rows_equal(
        rejected_df, [(value, f"v does not fit {target}") for value in misfits]
    )


@pytest.mark.parametrize(
    "columns",
    ["product_id product_name", "product_id product_name product_category x", "a b c"],
)
def test_missing_or_extra_columns_raise_schema_mismatch(spark, columns):
    df = make_df(spark, [], ", ".join(f"{name} string" for name in columns.split()))
    with pytest.raises(SchemaMismatchError):
        conform(df, PRODUCT_SCHEMA)


def test_widens_types_normalizes_column_case_and_rounds_to_cents(spark):
    df = make_df(spark, [(19.99, 1), (None, None)], "PRICE float, ID int")
    conformed_df = conform_or_fail(
        df, StructType.fromDDL("id bigint, price decimal(18,2)")
    )

    assert conformed_df.dtypes == [("id", "bigint"), ("price", "decimal(18,2)")]
    assert_rows_equal(conformed_df, [(1, Decimal("19.99")), (None, None)])
