"""CSV exports that round-trip losslessly.

Files use UTF-8 and RFC 4180 quoting, and each has a header. Null is an empty field and the empty string is ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage import Warehouse

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    warehouse: Warehouse, table: str, df: DataFrame, rows_per_file: int = 1_000_000
) -> str:
    """Write ``df`` to ``table`` in CSV format and return the table's location.

    A previous export with the same name stays intact until the new one is complete. To export to another location,
    open a warehouse there; files not managed by the catalog are never overwritten. Values may contain line breaks,
    so the files are not splittable: ``rows_per_file`` keeps each one small.
    """
    warehouse.replace(
        table,
        df,
        "csv",
        {**_CSV_OPTIONS, **_WRITE_OPTIONS, "maxRecordsPerFile": str(rows_per_file)},
    )
    return warehouse.location(table)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files in the export format. A header or value that does not match ``schema`` fails the job."""
    # With the default nullValue, Spark also reads "" as null. Use a sentinel that matches no value to prevent that.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
