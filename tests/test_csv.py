"""Tests for strict CSV parsing, type inference, seeding and lossless export. Malformed lines are synthetic."""

import csv
import itertools
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from tests.comparing import assert_rows_equal
from tests.plans import max_partition_rows
from tests.shop import PRODUCT_ROWS, make_df
from tillhouse.schemas import CSV_LINE_SCHEMA, PRODUCT_COLUMNS, PRODUCT_SCHEMA, PRODUCTS
from tillhouse.session import materialize
from tillhouse.sources import csv_lines
from tillhouse.sources.csv_export import export_csv, read_export
from tillhouse.sources.csv_lines import (
    infer_column_types,
    get_loaded_records,
    parse_lines,
    read_records,
    scan_csv,
)


def make_lines_df(spark, lines):
    return make_df(spark, [("f.csv", line) for line in lines], CSV_LINE_SCHEMA)


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_loads_line_if_and_only_if_well_formed(spark):
    def get_encodings(value):
        return ['"' + value.replace('"', '""') + '"'] + (
            [] if set(value) & set('",') else [value]
        )

    fields = [
        (encoded, value or None)
        for value in all_texts('a ",', 5)
        for encoded in get_encodings(value)
    ]
    fields = [field for field in fields if len(field[0]) <= 5]
    valid_lines = {
        f"{a},{b}": (x, y)
        for (a, x), (b, y) in itertools.product(fields, fields)
        if len(a + b) <= 5
    }

    parsed_df = parse_lines(
        make_lines_df(spark, all_texts('a ",', 6)),
        StructType.fromDDL("x string, y string"),
    )
    loaded_df = parsed_df.filter("status = 'loaded'").select("csv_text", "record.*")
    assert_rows_equal(
        loaded_df, [(line, *values) for line, values in valid_lines.items()]
    )


def test_every_line_is_loaded_skipped_or_rejected_with_a_reason(spark):
    outcomes = {
        "id,amount": ("skipped", None),
        "": ("skipped", None),
        '"2.0",18': ("loaded", None),
        ",": ("loaded", None),
        '1,"18': ("rejected", "broken quoting"),
        '1,1"8': ("rejected", "broken quoting"),
        "1,12,50": ("rejected", "3 fields, expected 2"),
        " ": ("rejected", "1 fields, expected 2"),
        "2.5,1": ("rejected", "id does not fit int"),
        "2147483648,1": ("rejected", "id does not fit int"),
        "1, 1": ("rejected", "amount does not fit decimal(18,2)"),
        "1,9999999999999999.995": ("rejected", "amount does not fit decimal(18,2)"),
    }
    parsed_df = parse_lines(
        make_lines_df(spark, outcomes),
        StructType.fromDDL("id int, amount decimal(18,2)"),
    )
    assert_rows_equal(
        parsed_df.select("csv_text", "status", "reason"),
        [(line, *outcome) for line, outcome in outcomes.items()],
    )


def test_amounts_round_to_cents_half_away_from_zero(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 60: "1.00",
        "0" * 60 + "18": "18.00",
    }
    parsed_df = parse_lines(
        make_lines_df(spark, amounts), StructType.fromDDL("amount decimal(18,2)")
    )
    assert_rows_equal(
        get_loaded_records(parsed_df),
        [(Decimal(rounded),) for rounded in amounts.values()],
    )


def test_long_field_with_escaped_quotes_is_not_truncated(spark):
    name = 'a "b", ' * 100_000
    line = '1,"' + name.replace('"', '""') + '",c'
    assert_rows_equal(
        get_loaded_records(parse_lines(make_lines_df(spark, [line]), PRODUCT_SCHEMA)),
        [(1, name, "c")],
    )


def test_types_are_inferred_from_every_value(spark):
    lines_df = make_lines_df(
        spark,
        [
            "a,b,c,d,e",
            "1,18,2020-01-01,,1",
            '"-2",18.0,3,"",9223372036854775808',
            "x,y",
        ],
    )
    assert_rows_equal(
        infer_column_types(lines_df, "abcde").drop("file_name"),
        [
            ("a", "bigint", 2, 0),
            ("b", "double", 2, 0),
            ("c", "string", 2, 0),
            ("d", None, 0, 2),
            ("e", "double", 2, 0),
        ],
    )


def test_scan_without_schema_reads_column_names_from_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,day,price,note\n1,2020-01-01,150.0,\n", encoding="utf-8-sig"
    )
    (tmp_path / "b.csv").write_text(
        '"id","day","price","note"\n"2","2020-01-10","75",""\n'
    )
    df = scan_csv(spark, str(tmp_path))

    assert df.dtypes == [
        ("id", "bigint"),
        ("day", "string"),
        ("price", "double"),
        ("note", "string"),
    ]
    assert_rows_equal(
        df, [(1, "2020-01-01", 150.0, None), (2, "2020-01-10", 75.0, None)]
    )


def test_scan_fails_on_invalid_record_and_reports_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "product_id,product_name,product_category\nsoon,Cap,Hats\n"
    )
    with pytest.raises(Exception, match="a.csv: product_id does not fit bigint"):
        scan_csv(spark, str(tmp_path), PRODUCT_SCHEMA).collect()


def test_export_round_trips_special_characters(spark, warehouse):
    texts = [None, *all_texts('a ",\\\n\r#\0é', 3), "\ufeffa", "x" * 100_000]
    schema = StructType.fromDDL("first string, no bigint, last string")
    rows = [(text, i, text) for i, text in enumerate(texts)] + [(None, None, None)]
    export_dir = export_csv(warehouse, "export", make_df(spark, rows, schema))
    assert_rows_equal(read_export(spark, export_dir, schema), rows)


def test_export_overwrites_previous_output_with_standard_csv_files(shop, warehouse):
    export_csv(warehouse, "export", shop.read(PRODUCTS).limit(1))
    export_dir = export_csv(
        warehouse, "export", shop.read(PRODUCTS).coalesce(1), rows_per_file=2
    )

    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in Path(urlparse(export_dir).path).glob("*.csv")
    ]
    assert [records[0] for records in files] == [PRODUCT_COLUMNS] * 3
    assert (
        sorted(
            (int(product_id), *rest)
            for records in files
            for product_id, *rest in records[1:]
        )
        == PRODUCT_ROWS
    )


def test_read_export_fails_on_schema_mismatch(spark, shop, warehouse):
    export_dir = export_csv(warehouse, "export", shop.read(PRODUCTS))
    reordered_schema = StructType.fromDDL(
        "product_id bigint, product_category string, product_name string"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, export_dir, reordered_schema).collect()


def test_reassembles_multiline_records_without_shuffling_single_line_records(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.shuffle.partitions": "1"}
    )
    multiline = [
        '1,"a\nb"',
        '2,"a\r\n\n""b""\nc"',
        '"3\n\n4","a\n5,b\nc"',
        '6,"' + "several blocks\n" * 2_000 + '"',
    ]
    records = [
        multiline[i // 1_000] if i % 1_000 == 500 else f"{i},plain"
        for i in range(4_000)
    ]
    malformed = ['1,"open', "2,plain"]
    (tmp_path / "sound.csv").write_bytes("\n".join(["id,note", *records]).encode())
    (tmp_path / "damaged.csv").write_text("\n".join(malformed))

    df = read_records(spark, str(tmp_path), ["id", "note"])
    assert_rows_equal(
        df,
        [("sound.csv", text) for text in records]
        + [("damaged.csv", text) for text in malformed],
    )
    assert max_partition_rows(df) < len(records) / 2


def test_reassembles_two_line_records_from_small_distributed_index(
    spark, configure, tmp_path, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    records = [f"{i},plain" if i % 5 else '1,"a\r\nb"' for i in range(4_000)] + [
        "",
        ",",
        ",",
    ]
    (tmp_path / "50% a+b.csv").write_bytes("\r\n".join(["id,note", *records]).encode())
    (tmp_path / "empty.csv").touch()
    materialized_dfs = []
    monkeypatch.setattr(
        csv_lines,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    assert_rows_equal(
        read_records(spark, str(tmp_path), ["id", "note"]),
        [("50% a+b.csv", text) for text in records],
    )
    assert sum(df.count() for df in materialized_dfs) < len(records) / 2
    assert max_partition_rows(materialized_dfs[0]) < materialized_dfs[0].count() / 2


def test_reassembles_records_when_input_splits_change_between_scans(
    spark, configure, tmp_path, monkeypatch
):
    records = [f"{i},plain" if i % 3 else f'{i},"a\nb\n\nc"' for i in range(60)]
    (tmp_path / "a.csv").write_text("\n".join(records))

    def materialize_and_change_split_size(df):
        materialized_df = materialize(df)
        configure({"spark.sql.files.maxPartitionBytes": "256"})
        return materialized_df

    monkeypatch.setattr(csv_lines, "materialize", materialize_and_change_split_size)
    assert_rows_equal(
        read_records(spark, str(tmp_path), ["id", "note"]),
        [("a.csv", text) for text in records],
    )
