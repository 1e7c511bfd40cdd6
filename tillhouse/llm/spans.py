"""Spans of text: finding them by pattern, listing and redacting them. Only built-in functions are used.

A span is a row of ``doc``, ``kind``, ``start`` and ``end``, in code points from 0 and with the end excluded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import keyed_texts
from tillhouse.operators.frames import with_column_no_pushdown


def find_spans(
    texts: DataFrame, patterns: Mapping[str, str], context: int = 0
) -> DataFrame:
    """The leftmost non-overlapping matches in keyed ``texts`` of each kind's pattern, which must not match nothing.

    A span comes with its ``value`` and up to ``context`` code points ``before`` and ``after`` it, as far as the next
    match of its kind. Its place is the sum of the matches and gaps before it, so a text is never searched anew
    from its start.
    """
    matches = F.concat(
        *(
            _extract_matches(kind, pattern, context)
            for kind, pattern in patterns.items()
        )
    )
    in_order = Window.partitionBy("doc", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select("doc", F.inline(matches))
        .distinct()
        .select(
            "*", end.alias("end"), F.lead("gap_start").over(in_order).alias("after")
        )
        .filter(F.col("value").isNotNull())
        .select(
            "doc",
            "kind",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            "value",
            "before",
            "after",
        )
    )


def _extract_matches(kind: str, pattern: str, context: int) -> Column:
    """Each match with the gap before it, and the last gap with a null value."""

    def described(part: Column, number: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            number.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.left(part["gap"], F.lit(context)).alias("gap_start"),
            F.right(part["gap"], F.lit(context)).alias("before"),
            part["value"].alias("value"),
        )

    gaps = F.split("text", pattern)
    values = F.regexp_extract_all("text", F.lit(pattern), 0)
    parts = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    return F.when(
        F.col("text").rlike(pattern), F.transform(parts, described)
    ).otherwise(F.array())


def with_clusters(spans: DataFrame) -> DataFrame:
    """Add ``cluster``, a number that the spans of a document share if a chain of overlaps connects them."""
    in_order = Window.partitionBy("doc").orderBy("start", "end", "kind")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn(
        "cluster", F.when(F.col("start") < reached, 0).otherwise(1)
    )
    return opens.withColumn("cluster", F.sum("cluster").over(in_order))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, with ``<kind>`` in place of each span. Overlapping spans become one."""
    merged = (
        with_clusters(spans)
        .groupBy("doc", "cluster")
        .agg(F.min(F.struct("start", "kind")).alias("first"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("first.*", "end"))).alias("spans"))
    )

    # With four bytes to a code point, a part is cut out without counting from the start of the text.
    def tag_and_gap(span: Column, number: Column) -> Column:
        until = F.coalesce(F.get("spans", number + 1)["start"] * 4, F.length("wide"))
        gap = F.col("wide").substr(
            (span["end"] * 4 + 1).cast("int"), (until - span["end"] * 4).cast("int")
        )
        return F.decode(
            F.concat(F.encode(F.format_string("<%s>", span["kind"]), "UTF-32"), gap),
            "UTF-32",
        )

    found = F.col("spans").isNotNull()
    rows = keyed_texts(docs).join(merged, "doc", "left")
    rows = with_column_no_pushdown(
        rows, "wide", F.when(found, F.encode("text", "UTF-32"))
    )
    opening = F.left("text", F.col("spans")[0]["start"].cast("int"))
    redacted = F.concat(opening, F.array_join(F.transform("spans", tag_and_gap), ""))
    return rows.select(
        "doc_id", F.when(found, redacted).otherwise(F.col("text")).alias("text")
    )


def span_report(
    docs: DataFrame, spans: DataFrame, base_kinds: Sequence[str]
) -> DataFrame:
    """For every row ``doc_id``, ``n_<kind>`` for each base kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` by start, with commas between; at one start, base kinds come first and in
    their order. ``base_sha256`` is the digest of that list without the other kinds.
    """
    rank = F.coalesce(
        *(F.when(F.col("kind") == kind, n) for n, kind in enumerate(base_kinds)),
        F.lit(len(base_kinds)),
    )
    entry = F.struct(
        "start",
        rank.alias("rank"),
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )
    lists = spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    entries = F.coalesce("entries", F.array())

    def count_of(number: int) -> Column:
        return F.size(F.filter(entries, lambda span: span["rank"] == number)).cast(
            "long"
        )

    base = F.filter(entries, lambda span: span["rank"] < len(base_kinds))
    return (
        keyed_texts(docs)
        .join(lists, "doc", "left")
        .select(
            "doc_id",
            *(
                count_of(number).alias(f"n_{kind}")
                for number, kind in enumerate(base_kinds)
            ),
            F.sha2(F.array_join(base["label"], ","), 256).alias("base_sha256"),
            F.array_join(entries["label"], ",").alias("spans"),
        )
    )
