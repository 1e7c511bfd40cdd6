"""Generate synthetic versions of all shop tables, filled mostly with edge-case values."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.shop import FEED_START, make_arrow_table, make_change
from tillhouse.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS, TABLE_SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1

VALID_DATES = [
    *(
        "0001-01-01",
        "1582-10-10",
        "2019-11-30",
        "2019-12-10",
        "2019-12-31",
        "2020-01-01",
    ),
    *("2020-01-10", "2020-01-15", "2020-01-20", "2020-02-29", "9999-12-31"),
]
INVALID_DATES = [
    *(
        None,
        "",
        " ",
        "2018",
        "undated",
        "__HIVE_DEFAULT_PARTITION__",
        "2020-01-01' --",
        "a/b=c",
    ),
    *(
        "2020-1-1",
        "2020-01-01 ",
        " 2020-01-01",
        "2020-01-01T09:30",
        "2019-12-08 09:30",
        "+2020-01-01",
    ),
    *(
        "2019-02-29",
        "2019-12-32",
        "2020-13-01",
        "0000-01-01",
        "٢٠٢٠-01-01",
        "2020-01-01\t",
    ),
    *("20200101", "20200230", "00000101", "29/02/2020", "31/04/2020", "1/1/2020"),
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "Mug",
        "mug",
        " Mug ",
        "MUG\t",
        "Décor",
        "Décor",
        "DÉCOR",
        "ALL",
        "NULL",
        "\\N",
    ),
    *(
        '12" pan, deep',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "#1",
        "～",
        "😀",
        "long " * 2_000,
    ),
]
PRODUCT_IDS = [None, LOWEST, -65, -1, 0, 1, 1, 2, 3, 63, 64, 65, 1_000, HIGHEST]
AMOUNTS = [
    None,
    "0",
    "-0.50",
    "0.10",
    "0.20",
    "19.99",
    "19.99",
    "-19.99",
    "9999999999999999.99",
]
QUANTITIES = [None, -(2**31), -1, 0, 1, 1, 2, 2**31 - 1]

INTEGER_FIELDS = ["", '""', "1", "2", '"3"', "2.0", "-0", "007"]
AMOUNT_FIELDS = ["", "18", "18.0", '"18.50"', "1.005", "-1.005", "0.004"]
# Deliberately malformed CSV fields.
BAD_FIELDS = [
    *(
        "2.5",
        "1e3",
        "+1",
        " 1",
        "1 ",
        "1.",
        ".5",
        "-",
        "tbd",
        '"12,50"',
        "12,50",
        "１",
        '"1',
        '1"',
        '"1"x',
    ),
    *("2147483648", str(HIGHEST + 1), "9999999999999999.995", "9" * 50),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write an edge-case version of every table to ``output_dir`` and return the directory path."""
    choice = random.Random(seed).choice

    def make_date():
        return choice(choice([VALID_DATES, VALID_DATES, ["2020-01-01"], INVALID_DATES]))

    def make_product():
        return (
            choice([*PRODUCT_IDS, *range(4, 24)]),
            choice(TEXTS),
            choice(TEXTS[:-1]),
        )

    def make_purchase():
        ids = (
            choice([None, LOWEST, HIGHEST, *range(150)]),
            make_date(),
            choice([None, LOWEST, HIGHEST, *range(6)]),
        )
        return (
            *ids,
            choice([*PRODUCT_IDS, 4, 5, 6]),
            choice(AMOUNTS),
            choice(QUANTITIES),
            choice(AMOUNTS),
        )

    def add_duplicates(rows):
        return rows + [choice(rows) for _ in range(len(rows) // 5)]

    def quote(text):
        return (
            '"'
            + (text or "").replace('"', '""').replace("\r", "").replace("\n", "")
            + '"'
        )

    def make_csv_lines(columns, make_fields):
        def make_line():
            values = make_fields()
            bad_index = choice(range(len(values)))
            malformed = [
                *values[:bad_index],
                choice(BAD_FIELDS),
                *values[bad_index + 1 :],
            ]
            return ",".join(
                choice(
                    [values] * 6
                    + [malformed] * 3
                    + [values[:-1], [*values, ""], [], columns]
                )
            )

        file_names = ["a.csv", "b c.csv", "d=e%20.csv", "007", "ü.csv"]
        return [
            ("header only.csv", ",".join(columns)),
            *((choice(file_names), make_line()) for _ in range(300)),
        ]

    def make_purchase_fields():
        ints = [choice(INTEGER_FIELDS) for _ in range(4)]
        amounts = [choice(AMOUNT_FIELDS) for _ in range(2)]
        return [
            ints[0],
            choice([make_date() or "", quote(make_date())]),
            ints[1],
            ints[2],
            amounts[0],
            ints[3],
            amounts[1],
        ]

    def make_product_fields():
        return [
            choice([*INTEGER_FIELDS, *map(str, range(4, 200))]),
            quote(choice(TEXTS)),
            choice(["", "Mug", " a\\"]),
        ]

    purchases = add_duplicates([make_purchase() for _ in range(400)])
    products = add_duplicates([make_product() for _ in range(30)])
    operations = ["insert", "insert", "update", "delete", "DELETE"]
    tables = {
        "purchases": purchases,
        "products": products,
        "stg_products": products[8:] + [make_product() for _ in range(10)],
        "stg_purchases": add_duplicates(purchases[:40]),
        "products_sales": add_duplicates(
            [
                (*row, *choice([(None, None), make_product()[1:]]))
                for row in purchases[:300]
            ]
        ),
        "purchase_changes": add_duplicates(
            [
                make_change(
                    i - 50,
                    choice(operations),
                    make_purchase(),
                    choice(range(-120, 3_000, 30)),
                )
                for i in range(200)
            ]
        ),
        "purchases_csv": make_csv_lines(PURCHASE_COLUMNS, make_purchase_fields),
        "products_csv": make_csv_lines(PRODUCT_COLUMNS, make_product_fields),
        "run_requests": [
            (i, FEED_START + timedelta(hours=choice([0, 1])), make_date())
            for i in range(25)
        ],
    }
    return _write(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty version of every table to ``output_dir`` and return the directory path."""
    return _write(output_dir, dict.fromkeys(TABLE_SCHEMAS, []))


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
