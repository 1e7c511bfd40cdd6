"""DuckDB SQL fragments shared by the query modules."""

from tillhouse.schemas import PURCHASE_COLUMNS, SALE_COLUMNS

PURCHASE_SELECT_LIST = ", ".join(PURCHASE_COLUMNS)
SALE_SELECT_LIST = ", ".join(SALE_COLUMNS)

REVENUE = "sum(total_revenue)::DECIMAL(28,2)"
REVENUE_OR_ZERO = "coalesce(sum(total_revenue), 0)::DECIMAL(28,2)"


def valid_date_sql(column: str = "purchase_date") -> str:
    """Build a predicate that checks for a valid YYYY-MM-DD date. It never evaluates to null."""
    return f"""coalesce(regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {column} >= '0001' AND try_cast({column} AS DATE) IS NOT NULL, false)"""


def date_range_sql(start_date: str, end_date: str) -> str:
    """Build a subquery with one ``purchase_date`` key per day in the inclusive range."""
    return f"""(SELECT strftime(moment, '%Y-%m-%d') AS purchase_date
        FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) AS series(moment))"""


def enriched_purchases_sql(
    purchases: str = "purchases", products: str = "products"
) -> str:
    """Build a subquery that enriches purchases with product names and categories."""
    return f"(SELECT {SALE_SELECT_LIST} FROM {purchases} LEFT JOIN {products} USING (product_id))"


def history_after_load_sql(
    dates_sql: str, purchases: str = "purchases", products: str = "products"
) -> str:
    """Build a subquery for the history after loading the dates in ``dates_sql`` (a list of literals or a subquery)."""
    return f"""(
        SELECT * FROM products_sales WHERE purchase_date IS NULL OR purchase_date NOT IN ({dates_sql})
        UNION ALL SELECT * FROM {enriched_purchases_sql(purchases, products)} WHERE purchase_date IN ({dates_sql}))"""


def category_mart_sql(sales: str) -> str:
    """Build the category mart query, which sums the revenue in ``sales`` by product category."""
    return f"SELECT product_category, {REVENUE} AS total_revenue_category FROM {sales} GROUP BY ALL"


INSERTS = "(SELECT DISTINCT * FROM purchase_changes WHERE change_kind = 'insert')"

LATEST_CHANGES = """(SELECT * FROM purchase_changes WHERE purchase_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY change_id DESC) = 1)"""

MERGED_PURCHASES = f"""(
    SELECT {PURCHASE_SELECT_LIST} FROM purchases ANTI JOIN purchase_changes USING (purchase_id)
    UNION ALL SELECT {PURCHASE_SELECT_LIST} FROM {LATEST_CHANGES} WHERE change_kind <> 'delete')"""


def csv_fields_sql(csv_table: str, columns: list[str]) -> str:
    """Build a subquery of unquoted CSV fields (null if empty) with ``skipped`` and ``well_formed`` flags per line."""
    record_pattern = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(columns))
    select_list = ", ".join(
        f"""nullif(CASE WHEN starts_with(raw.{name}, '"') THEN replace(raw.{name}[2:-2], '""', '"')
            ELSE raw.{name} END, '') AS {name}"""
        for name in columns
    )
    return f"""(
        SELECT file_name, csv_text IN ('', '{",".join(columns)}') AS skipped,
               regexp_full_match(csv_text, '{record_pattern}') AS well_formed, {select_list}
        FROM (SELECT *, regexp_extract(csv_text, '^{record_pattern}$', {columns}) AS raw FROM {csv_table}))"""


def csv_records_sql(
    csv_table: str, columns: list[str], numeric_types: dict[str, str]
) -> str:
    """Build a subquery of typed CSV values with ``skipped`` and ``loaded`` flags per line."""
    load_conditions = ["NOT skipped", "well_formed"]
    select_exprs = []
    for name in columns:
        value_expr = name
        if sql_type := numeric_types.get(name):
            fraction_pattern = "[0-9]" if sql_type.startswith("DECIMAL") else "0"
            value_expr = rf"""CASE WHEN regexp_full_match({name}, '-?[0-9]+(\.{fraction_pattern}+)?')
                THEN try_cast({name} AS {sql_type}) END"""
            load_conditions.append(f"({name} IS NULL OR {value_expr} IS NOT NULL)")
        select_exprs.append(f"{value_expr} AS {name}")
    return f"""(SELECT file_name, skipped, {" AND ".join(load_conditions)} AS loaded, {", ".join(select_exprs)}
        FROM {csv_fields_sql(csv_table, columns)})"""


PURCHASE_RECORDS = csv_records_sql(
    "purchases_csv",
    PURCHASE_COLUMNS,
    {
        "purchase_id": "BIGINT",
        "user_id": "BIGINT",
        "product_id": "BIGINT",
        "unit_price": "DECIMAL(18,2)",
        "quantity": "INTEGER",
        "total_revenue": "DECIMAL(18,2)",
    },
)
PRODUCT_RECORDS = csv_records_sql(
    "products_csv",
    ["product_id", "product_name", "product_category"],
    {"product_id": "BIGINT"},
)
SEEDED_PURCHASES = (
    f"(SELECT {PURCHASE_SELECT_LIST} FROM {PURCHASE_RECORDS} WHERE loaded)"
)
SEEDED_PRODUCTS = f"(SELECT product_id, product_name, product_category FROM {PRODUCT_RECORDS} WHERE loaded)"
