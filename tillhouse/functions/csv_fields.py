"""Strict RFC 4180 parsing of a single CSV line.

Spark's CSV reader repairs stray and unclosed quotes heuristically. A loader that quarantines malformed
records needs to detect them instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field without trimming it. An empty field, quoted or not, becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
