"""Secret scanning that links the parts of a credential. Only built-in functions are used.

A credential is an identifier, a secret and an endpoint. *Strong* parts are recognisable alone and are always
reported. *Weak* ones, such as a user name, a short password or a URL, are everywhere in harmless text. They are
reported only if an interval join finds a complementary part near them in the same scope.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id_from_key, keyed_texts
from tillhouse.llm.spans import find_spans
from tillhouse.session import materialize

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START = r"(?<![a-z])"
_SETTING_VALUE_PATTERN = r"""[^\s"',;&<>]+"""
_MIN_ASSIGNED_LENGTH = 6

STRONG_PATTERNS = {
    "assign": rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
WEAK_PATTERNS = {
    "login": (
        rf"(?i:{_NAME_START}(?:user(?:_?name|[_ ]?id)?|uid|login|(?:client|app|account|key)[_-]?s?id){_ASSIGNMENT_PATTERN}{_SETTING_VALUE_PATTERN})"
        r"|ASIA[A-Z0-9]{16}(?![A-Z0-9])"
        r"|(?<=://)[^\s:/@]{1,64}(?=:[^\s/@]{1,128}@)"
    ),
    "passphrase": (
        rf"(?i:{_NAME_START}(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|token|auth|key){_ASSIGNMENT_PATTERN}{_SETTING_VALUE_PATTERN})"
        r"|(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{1,128}(?=@)"
    ),
    "blob": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}",
    "endpoint": (
        rf"(?i:{_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_SETTING_VALUE_PATTERN})"
        r"|(?<=[/@])(?<=://|://[^\s/@]{1,193}@)[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]++)?+(?![^\s/@]{0,193}@)"
    ),
}
# A blank line, a section heading or a line of dashes ends a scope.
_SCOPE_END = r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\]|---)"
# Every part holds a match of this, so most prose is passed over after one search.
_PREFILTER_PATTERN = r"[:=]|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"

# A blob is a random-looking token without a name. Next to a URL that is common, so it needs an identifier.
_ROLES = {
    "access": "identifier",
    "login": "identifier",
    "assign": "secret",
    "passphrase": "secret",
    "hex": "token",
    "blob": "token",
    "endpoint": "endpoint",
}
_COMPLEMENTARY_ROLES = [
    ("identifier", "secret"),
    ("identifier", "token"),
    ("endpoint", "secret"),
]


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """One row per secret or linked part: ``doc``, ``doc_id``, ``kind``, ``role``, ``scope``, ``start`` and ``end``.

    Parts are linked if at most ``reach`` code points lie between them. A weak part that a strong one covers is not
    reported again. Null and empty texts have no rows, a repeated row has its spans once, and spans of different
    kinds may overlap. ``spans.redact`` removes them from the texts.
    """
    parts = materialize(_find_credential_parts(docs))
    weak = parts.filter(~F.col("kind").isin(*STRONG_PATTERNS))
    part, other = F.col("part"), F.col("other")

    # Cells of the text turn the interval join into an equi-join. A cell holds at most ``reach`` parts of each kind.
    pairs = _explode_to_bins(weak, "part", reach, margin=reach + 1).join(
        _explode_to_bins(parts, "other", reach), ["doc", "cell"]
    )
    gap = F.greatest(other["start"] - part["end"], part["start"] - other["end"])
    roles = F.concat_ws(" ", F.sort_array(F.array(part["role"], other["role"])))
    complementary = roles.isin(
        *(" ".join(sorted(pair)) for pair in _COMPLEMENTARY_ROLES)
    )
    links = complementary & gap.between(0, reach) & (part["scope"] == other["scope"])
    covers = (
        other["kind"].isin(*STRONG_PATTERNS)
        & (other["start"] <= part["start"])
        & (other["end"] >= part["end"])
    )
    linked = (
        pairs.filter(links | covers)
        .groupBy("doc", "part")
        .agg((F.bool_or(links) & ~F.bool_or(covers)).alias("reported"))
        .filter("reported")
        .select("doc", "part.*")
    )
    found = parts.filter(F.col("kind").isin(*STRONG_PATTERNS)).unionByName(linked)
    return found.select(
        "doc",
        doc_id_from_key("doc").alias("doc_id"),
        "kind",
        "role",
        "scope",
        "start",
        "end",
    )


def _find_credential_parts(docs: DataFrame) -> DataFrame:
    """All strong and weak parts with their roles and scopes. Their values are left behind, and never stored."""
    texts = keyed_texts(docs).filter(F.col("text").rlike(_PREFILTER_PATTERN))
    kind, value = F.col("kind"), F.col("value")
    valid = (
        F.when(
            kind == "assign",
            F.length(F.regexp_extract(value, STRONG_PATTERNS["assign"], 2))
            >= _MIN_ASSIGNED_LENGTH,
        )
        .when(
            kind == "blob",
            value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]"),
        )
        .otherwise(kind != "scope_end")
    )
    scope = F.count_if(kind == "scope_end").over(
        Window.partitionBy("doc").orderBy("start")
    )
    role = F.create_map(*(F.lit(name) for pair in _ROLES.items() for name in pair))[
        kind
    ]
    return (
        find_spans(texts, {**STRONG_PATTERNS, **WEAK_PATTERNS, "scope_end": _SCOPE_END})
        .withColumn("scope", scope)
        .filter(valid)
        .select("doc", "kind", role.alias("role"), "scope", "start", "end")
    )


def _explode_to_bins(
    parts: DataFrame, name: str, width: int, margin: int = 0
) -> DataFrame:
    """Each part, as a struct, once for every cell that it touches when it is widened by ``margin``."""

    def cell(place: Column) -> Column:
        return F.floor(place / max(width, 1))

    cells = F.sequence(cell(F.col("start") - margin), cell(F.col("end") - 1 + margin))
    described = F.struct("kind", "role", "scope", "start", "end")
    return parts.select("doc", F.explode(cells).alias("cell"), described.alias(name))
