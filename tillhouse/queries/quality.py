"""Data quality checks and audits for the source tables and sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_date
from tillhouse.operators.compare import diff_rows
from tillhouse.operators.sales import enrich
from tillhouse.plans.validation import validate_source_purchases
from tillhouse.quality.catalog import (
    measure_join_fanout,
    diff_snapshots,
    find_unknown_products,
)
from tillhouse.quality.changes import measure_lateness
from tillhouse.quality.profile import profile
from tillhouse.quality.purchases import find_duplicate_ids, find_unloadable_dates
from tillhouse.quality.reconcile import reconcile_dates, volume_outliers
from tillhouse.queries.copies import RUN_DATE, open_scratch_warehouse
from tillhouse.queries.sql_parts import (
    PURCHASE_SELECT_LIST,
    REVENUE,
    date_range_sql,
    enriched_purchases_sql,
    valid_date_sql,
)
from tillhouse.schemas import (
    HISTORY,
    PRODUCTS,
    PURCHASE_CHANGES,
    PURCHASES,
    SALE_COLUMNS,
    STAGED_PRODUCTS,
)
from tillhouse.sources import ParquetFolder


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the history and a full reload through the run date."""
    source = ParquetFolder(spark, data_dir)
    eligible_purchases = source.read(PURCHASES).filter(
        is_valid_date() & (F.col("purchase_date") <= RUN_DATE)
    )
    return diff_rows(
        source.read(HISTORY), enrich(eligible_purchases, source.read(PRODUCTS))
    )


HISTORY_DIFF_SQL = f"""
WITH expected AS (FROM {enriched_purchases_sql()} WHERE {valid_date_sql()} AND purchase_date <= '{RUN_DATE}')
SELECT *, count(*) AS copies FROM (
    SELECT *, 'missing' AS diff FROM (FROM expected EXCEPT ALL FROM products_sales)
    UNION ALL SELECT *, 'unexpected' FROM (FROM products_sales EXCEPT ALL FROM expected)
)
GROUP BY ALL
"""


def reconcile_history_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue between the source and history, reporting a status per date."""
    source = ParquetFolder(spark, data_dir)
    return reconcile_dates(
        source.read(HISTORY), source.read(PURCHASES), source.read(PRODUCTS)
    )


DATE_RECONCILIATION_SQL = f"""
SELECT purchase_date,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'expected') AS expected_rows,
       (sum(total_revenue) FILTER (side = 'expected'))::DECIMAL(28,2) AS expected_revenue,
       count(*) FILTER (side = 'history') AS history_rows,
       (sum(total_revenue) FILTER (side = 'history'))::DECIMAL(28,2) AS history_revenue,
       CASE WHEN NOT {valid_date_sql()} THEN 'unloadable'
            WHEN history_rows = 0 THEN 'not_loaded'
            WHEN source_rows = 0 THEN 'source_empty'
            WHEN history_rows = expected_rows AND history_revenue IS NOT DISTINCT FROM expected_revenue THEN 'ok'
            ELSE 'differs' END AS verdict
FROM (
    SELECT 'source' AS side, purchase_date, total_revenue FROM purchases
    UNION ALL SELECT 'expected', purchase_date, total_revenue FROM {enriched_purchases_sql()}
    UNION ALL SELECT 'history', purchase_date, total_revenue FROM products_sales
)
GROUP BY purchase_date
"""


def daily_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag volume outliers by comparing each day's row count with the median of the previous seven days."""
    return volume_outliers(
        ParquetFolder(spark, data_dir).read(HISTORY), "2019-11-08", RUN_DATE
    )


DAILY_VOLUMES_SQL = f"""
WITH counts AS (
    SELECT days.purchase_date, count(sales.purchase_date) AS row_count
    FROM {date_range_sql("2019-11-01", RUN_DATE)} days
    LEFT JOIN products_sales sales ON sales.purchase_date = days.purchase_date
    GROUP BY ALL
), compared AS (
    SELECT *, (median(row_count) OVER (ORDER BY purchase_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT
              AS usual_count
    FROM counts
)
SELECT *, CASE WHEN row_count < usual_count / 2 THEN 'low' WHEN row_count > usual_count * 2 THEN 'high'
               ELSE 'normal' END AS verdict
FROM compared WHERE purchase_date >= '2019-11-08'
"""


def validate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source purchases into valid and invalid rows and return failure counts per rule."""
    return validate_source_purchases(*open_scratch_warehouse(spark, data_dir))


RULE_FAILURES_SQL = f"""
WITH checked AS (
    SELECT purchase_id IS NULL AS missing_id,
           count(purchase_id) OVER (PARTITION BY purchase_id) > 1 AS repeated_id,
           NOT {valid_date_sql()} AS bad_date,
           NOT EXISTS (FROM products WHERE products.product_id = purchases.product_id) AS unknown_product,
           coalesce(quantity, 0) = 0 AS bad_quantity,
           unit_price IS NULL OR total_revenue IS NULL AS missing_amount,
           coalesce(total_revenue <> unit_price::DECIMAL(38,2) * quantity, false) AS revenue_mismatch
    FROM purchases
), counted AS (
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM checked)
)
SELECT rule_name, failed_rows, checked_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE failed_rows)
"""


def repair_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed date strings that loads skip, with their revenue and normalised dates."""
    return find_unloadable_dates(ParquetFolder(spark, data_dir).read(PURCHASES))


UNLOADABLE_DATES_SQL = f"""
WITH texts AS (
    SELECT purchase_date, trim(purchase_date, ' ') AS text, count(*) AS row_count, {REVENUE} AS revenue
    FROM purchases WHERE NOT {valid_date_sql()} GROUP BY purchase_date
), parts AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '[0-9]{{8}}') THEN [text[1:4], text[5:6], text[7:8]]
        WHEN regexp_full_match(text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN [text[7:10], text[4:5], text[1:2]]
        WHEN regexp_full_match(text, '(?s)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?')
            THEN regexp_extract_all(text, '[0-9]+')[1:3]
        END::INTEGER[] AS ymd
    FROM texts
)
SELECT purchase_date, try(make_date(nullif(ymd[1], 0), ymd[2], ymd[3]))::VARCHAR AS repaired_date,
       row_count, revenue
FROM parts
"""


def repeated_purchase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchase IDs and classify them as exact copies or conflicts."""
    return find_duplicate_ids(ParquetFolder(spark, data_dir).read(PURCHASES))


DUPLICATE_IDS_SQL = f"""
SELECT purchase_id, count(*) AS row_count, count(DISTINCT ({PURCHASE_SELECT_LIST})) AS distinct_rows,
       count(DISTINCT [purchase_date]) AS distinct_dates, if(distinct_rows = 1, 'copy', 'conflict') AS finding
FROM purchases WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING count(*) > 1
"""


def change_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days after the purchase date inserts, updates and deletes arrive."""
    source = ParquetFolder(spark, data_dir)
    return measure_lateness(source.read(PURCHASE_CHANGES), source.read(PURCHASES))


CHANGE_LATENESS_SQL = f"""
WITH ordered AS (
    SELECT change_id, change_kind, changed_at, purchase_id,
           if(change_kind = 'delete', NULL, purchase_date) AS new_date,
           lag(new_date) OVER commits AS old_date, row_number() OVER commits AS number
    FROM (SELECT DISTINCT * FROM purchase_changes) WINDOW commits AS (PARTITION BY purchase_id ORDER BY change_id)
), touched AS (
    SELECT change_id, change_kind, changed_at, new_date AS purchase_date FROM ordered
    UNION ALL SELECT change_id, change_kind, changed_at, old_date FROM ordered WHERE purchase_id IS NOT NULL
    UNION ALL SELECT change_id, change_kind, changed_at, purchase_date
    FROM ordered JOIN (SELECT DISTINCT purchase_id, purchase_date FROM purchases) USING (purchase_id) WHERE number = 1
), delays AS (
    SELECT change_id, change_kind,
           greatest(max(make_timestamp(epoch_us(changed_at))::DATE - try_cast(purchase_date AS DATE)), 0) AS delay
    FROM touched WHERE {valid_date_sql()} GROUP BY ALL
)
SELECT change_kind, delay::INTEGER AS days_late, count(*) AS changes, any_value(share) AS share_within
FROM (SELECT *, cume_dist() OVER (PARTITION BY change_kind ORDER BY delay) AS share FROM delays)
GROUP BY change_kind, delay
"""


def unknown_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchased product IDs that are missing from the catalog, with their revenue."""
    source = ParquetFolder(spark, data_dir)
    return find_unknown_products(
        source.read(PURCHASES), source.read(PRODUCTS), source.read(STAGED_PRODUCTS)
    )


UNKNOWN_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS row_count, {REVENUE} AS revenue,
       coalesce(product_id IN (SELECT product_id FROM stg_products), false) AS was_listed
FROM purchases ANTI JOIN products USING (product_id) GROUP BY product_id
"""


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs with the extra rows and revenue their join fan-out adds to the history."""
    source = ParquetFolder(spark, data_dir)
    return measure_join_fanout(source.read(PURCHASES), source.read(PRODUCTS))


JOIN_FANOUT_SQL = """
WITH repeated AS (
    SELECT product_id, count(*) AS product_rows, count(DISTINCT [product_name, product_category]) AS variants
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
)
SELECT repeated.*, count(purchases.product_id) AS purchase_rows,
       purchase_rows * (product_rows - 1) AS extra_rows,
       (coalesce(sum(total_revenue), 0) * (product_rows - 1))::DECIMAL(28,2) AS extra_revenue
FROM repeated LEFT JOIN purchases ON purchases.product_id = repeated.product_id
GROUP BY repeated.product_id, product_rows, variants
"""


def product_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the product catalog since the last staged snapshot."""
    source = ParquetFolder(spark, data_dir)
    return diff_snapshots(source.read(STAGED_PRODUCTS), source.read(PRODUCTS))


_VALUE_SETS_SQL = """SELECT product_id, list_sort(list(DISTINCT [product_name])) AS names,
    list_sort(list(DISTINCT [product_category])) AS categories"""
SNAPSHOT_CHANGES_SQL = f"""
SELECT product_id,
       CASE WHEN earlier.names IS NULL THEN 'added' WHEN later.names IS NULL THEN 'removed'
            WHEN earlier.categories = later.categories THEN 'renamed'
            WHEN earlier.names = later.names THEN 'recategorised' ELSE 'both' END AS change_type
FROM ({_VALUE_SETS_SQL} FROM stg_products GROUP BY product_id) earlier
FULL JOIN ({_VALUE_SETS_SQL} FROM products GROUP BY product_id) later USING (product_id)
WHERE product_id IS NOT NULL
  AND (earlier.names IS DISTINCT FROM later.names OR earlier.categories IS DISTINCT FROM later.categories)
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum of each history column."""
    return profile(ParquetFolder(spark, data_dir).read(HISTORY))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count,
               min({name})::VARCHAR AS min_text, max({name})::VARCHAR AS max_text
        FROM products_sales"""
    for name in SALE_COLUMNS
)
