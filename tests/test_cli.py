"""End-to-end CLI tests, from CSV seeding to warehouse maintenance."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.shop import (
    FIRST,
    EXPECTED_FULL_MART,
    PRODUCT_ROWS,
    PURCHASE_ROWS,
    SECOND,
    THIRD,
    make_arrow_table,
    make_change,
    read_category_mart,
    make_purchase,
)
from tillhouse import Warehouse
from tillhouse.cli import main, reports
from tillhouse.plans.marts import rebuild_mart
from tillhouse.plans.merges import PURCHASE_REPLICA
from tillhouse.plans.run_log import RUN_LOG, recorded
from tillhouse.queries import analytics, quality, reloads
from tillhouse.queries.copies import open_scratch_warehouse
from tillhouse.schemas import (
    CATEGORY_MART,
    CHANGE_SCHEMA,
    HISTORY,
    PRODUCTS,
    PURCHASES,
    STAGED_PRODUCTS,
    STAGED_PURCHASES,
    TABLE_SCHEMAS,
)


@pytest.fixture
def tillhouse(spark, warehouse):
    return lambda *args: main(
        ["--warehouse", warehouse.database, *map(str, args)], spark
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> list[str]:
    """Seed a catalog database from CSV via the CLI and return the ``--source`` arguments for it."""
    seed_dir = tmp_path_factory.mktemp("shop")
    database = f"shop_{uuid.uuid4().hex}"
    for table, rows in ((PRODUCTS, PRODUCT_ROWS), (PURCHASES, PURCHASE_ROWS)):
        path = seed_dir / f"{table}.csv"
        path.write_text(
            "\n".join(
                ",".join(map(str, row))
                for row in [TABLE_SCHEMAS[table].fieldNames(), *rows]
            )
        )
        main(
            [
                "--warehouse",
                database,
                "--location",
                str(seed_dir / "tables"),
                "seed",
                table,
                str(path),
            ],
            spark,
        )
    assert_rows_equal(Warehouse(spark, database).read(PURCHASES), PURCHASE_ROWS)
    return ["--source", f"catalog:{database}"]


def test_load_and_maintenance_commands(tillhouse, source, warehouse, capsys):
    tillhouse("run", FIRST, *source)
    assert read_category_mart(warehouse) == {"T-Shirt": 375, "Shoes": 300}

    tillhouse("refresh-mart")
    tillhouse("backfill", FIRST, THIRD, *source)
    tillhouse("archive", SECOND)
    tillhouse("delete", SECOND)
    assert read_category_mart(warehouse) == {"T-Shirt": 800, "Shoes": 800}

    tillhouse("catch-up", FIRST, THIRD, *source)
    assert "1240.00" in capsys.readouterr().out
    tillhouse("clean-staging")
    assert warehouse.read(STAGED_PURCHASES).isEmpty()
    assert read_category_mart(warehouse) == EXPECTED_FULL_MART


def test_daily_job_is_idempotent_when_run_as_separate_steps(
    tillhouse, source, warehouse
):
    for _ in range(2):
        tillhouse("stage-products", *source)
        tillhouse("stage-purchases", FIRST, *source)
        tillhouse("delete", FIRST)
        tillhouse("append-staged")
        tillhouse("rebuild-mart")
        assert read_category_mart(warehouse) == {"T-Shirt": 375, "Shoes": 300}


def test_repair_dates_flag_loads_purchases_with_non_iso_dates(
    spark, tillhouse, shop, warehouse
):
    shop.purchases += [
        make_purchase(11, "2020-1-1"),
        make_purchase(12, "01/01/2020"),
        make_purchase(13, "2020-13-01"),
    ]
    source_warehouse = Warehouse.scratch(spark)
    for table in (PRODUCTS, PURCHASES):
        source_warehouse.append(table, shop.read(table))

    tillhouse(
        "run",
        FIRST,
        "--source",
        f"catalog:{source_warehouse.database}",
        "--repair-dates",
    )
    assert read_category_mart(warehouse) == {"T-Shirt": 395, "Shoes": 300}


def test_transfer_sql_export_and_drop_commands(
    tillhouse, source, warehouse, tmp_path, capsys
):
    script = tmp_path / "report.sql"
    script.write_text(
        "CREATE TABLE report USING parquet AS SELECT :run_date AS day, count(*) AS n FROM shoes;"
    )
    query = "SELECT * FROM {products} WHERE product_category = :kind"
    tillhouse("transfer", query, "shoes", "--value", "kind", "Shoes", *source)
    tillhouse("sql", FIRST, script)
    tillhouse("export", "report")
    tillhouse("drop", "shoes")

    assert_rows_equal(warehouse.read("report"), [(FIRST, 2)])
    assert capsys.readouterr().out.strip().endswith("/export_report")
    assert warehouse.tables() == ["export_report", RUN_LOG, "report"]


def test_streams_process_landing_directory_and_terminate(
    tillhouse, source, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table([make_change(1, "insert", make_purchase(11))], CHANGE_SCHEMA),
        landing_dir / "changes.parquet",
    )
    tillhouse("copy-purchases", *source)
    tillhouse("stream-replica", landing_dir, "--checkpoint", tmp_path / "replica")
    tillhouse("fold-changes")
    tillhouse(
        "stream-history", landing_dir, "--checkpoint", tmp_path / "history", *source
    )

    assert warehouse.read(PURCHASE_REPLICA).count() == 11
    assert warehouse.read(HISTORY).count() == 1


def test_invalid_date_exits_before_writing_to_warehouse(tillhouse, warehouse):
    with pytest.raises(SystemExit) as exc_info:
        tillhouse("run", "2020-13-01", "--source", "anywhere")
    assert exc_info.value.code == 2
    assert warehouse.tables() == []


def test_run_log_records_job_status_and_skips_read_only_commands(
    tillhouse, source, warehouse
):
    tillhouse("run", FIRST, *source)
    tillhouse("show", CATEGORY_MART)
    with pytest.raises(LookupError):
        tillhouse("run", SECOND, "--source", "catalog:default")

    runs = collect_rows(
        warehouse.read(RUN_LOG)
        .orderBy("started_at")
        .select("job", "arguments", "status", "error")
    )
    assert [
        (job, json.loads(arguments)["date"], *outcome)
        for job, arguments, *outcome in runs
    ] == [
        ("run", FIRST, "succeeded", None),
        ("run", SECOND, "failed", "LookupError"),
    ]


def test_job_is_logged_as_running_until_completion(warehouse):
    with recorded(warehouse, "compact", {}):
        assert_rows_equal(
            warehouse.read(RUN_LOG).select("status", "ended_at"), [("running", None)]
        )
    assert_rows_equal(
        warehouse.read(RUN_LOG).selectExpr("status", "ended_at >= started_at"),
        [("succeeded", True)],
    )


@pytest.fixture(scope="module")
def stocked(spark, small_dir) -> Warehouse:
    _, warehouse = open_scratch_warehouse(spark, small_dir, STAGED_PRODUCTS, HISTORY)
    rebuild_mart(warehouse)
    return warehouse


REPORT_SQL = {
    "reconcile": quality.DATE_RECONCILIATION_SQL,
    "backfill-preview": reloads.BACKFILL_EFFECT_SQL,
    "lateness": quality.CHANGE_LATENESS_SQL,
    "unknown-products": quality.UNKNOWN_PRODUCTS_SQL,
    "catalog-changes": quality.SNAPSHOT_CHANGES_SQL,
    "restatement": analytics.RESTATEMENT_SQL,
    "product-identity": analytics.IDENTITY_GROUPS_SQL,
}


@pytest.mark.parametrize(
    "report", list(reports.commands), ids=lambda report: report.name
)
def test_report_can_be_written_to_table(spark, stocked, small_dir, report):
    args_by_name = {
        "first": ["2019-12-01"],
        "last": [THIRD],
        "as_of": [THIRD],
        "table": [HISTORY],
        "--source": ["--source", small_dir],
    }
    report_args = [
        token
        for argument in report.arguments
        for token in args_by_name.get(argument.name, [])
    ]
    main(
        [
            "--warehouse",
            stocked.database,
            "report",
            report.name,
            *report_args,
            "--into",
            "result",
        ],
        spark,
    )

    assert not stocked.read("result").isEmpty()
    if report.name in REPORT_SQL:
        assert_matches_sql(stocked.read("result"), REPORT_SQL[report.name], small_dir)
