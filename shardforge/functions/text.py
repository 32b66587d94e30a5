"""Serialization and tokenization expressions, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options of the stored source text: compact JSON, nulls omitted, timestamps in
# UTC with all microseconds.
SOURCE_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}

# A token is a maximal run of Unicode letters and digits of the lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def to_source(col: Column | str, keep_nulls: bool = False) -> Column:
    """A struct as its stored source text (compact JSON in schema order)."""
    c = F.col(col) if isinstance(col, str) else col
    opts = dict(SOURCE_JSON_OPTIONS)
    if keep_nulls:
        opts["ignoreNullFields"] = "false"
    return F.to_json(c, opts)


def from_source(col: Column | str, schema) -> Column:
    """Parse stored source text back into a struct of ``schema``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "timeZone": "UTC"})


def tokens(col: Column | str) -> Column:
    """Tokens of a text value; null stays null and text without tokens gives []."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def utf8_length(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c).cast("long")


def value_text(col: Column) -> Column:
    """A typed value written as a term: numbers in decimal, booleans as true/false, strings as given."""
    return col.cast("string")
