"""Dotted field paths with ``*`` wildcards, and leaving fields out of documents.

A pattern is split on dots and each segment is a glob (``*`` matches any run
of characters inside one name). A pattern excludes every field whose path it
matches, with everything under it. A trailing ``.*`` segment excludes the
parent itself as well, so ``tags.*`` removes ``tags``. Patterns naming no
existing field are ignored.
"""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _segments(pattern: str) -> list[str]:
    segs = pattern.split(".")
    while len(segs) > 1 and segs[-1] == "*":
        segs.pop()
    return segs


def path_excluded(path: tuple[str, ...] | list[str], patterns: list[str] | tuple[str, ...]) -> bool:
    """True when ``path`` or one of its parents matches a pattern."""
    for pattern in patterns or ():
        segs = _segments(pattern)
        if len(segs) <= len(path) and all(fnmatch.fnmatchcase(p, s) for p, s in zip(path, segs)):
            return True
    return False


def key_exclusion_regex(parent: tuple[str, ...], patterns: list[str] | tuple[str, ...]) -> str | None:
    """A regex on member names directly under ``parent`` that the patterns exclude."""
    alts = []
    for pattern in patterns or ():
        segs = _segments(pattern)
        if len(segs) == len(parent) + 1 and all(
            fnmatch.fnmatchcase(p, s) for p, s in zip(parent, segs[:-1])
        ):
            alts.append(fnmatch.translate(segs[-1]).replace(r"\Z", "$"))
    if not alts:
        return None
    return "^(?:" + "|".join(f"(?:{a})" for a in alts) + ")$"


def _exclude_col(col: Column, dtype: T.DataType, path: tuple[str, ...], patterns) -> Column | None:
    """``col`` without excluded members, or None when ``col`` itself is excluded."""
    if path and path_excluded(path, patterns):
        return None
    if isinstance(dtype, T.StructType):
        kept = []
        changed = False
        for f in dtype.fields:
            sub = _exclude_col(col[f.name], f.dataType, path + (f.name,), patterns)
            if sub is None:
                changed = True
                continue
            kept.append(sub.alias(f.name))
        if not changed and all(
            not _touches(path + (f.name,), f.dataType, patterns) for f in dtype.fields
        ):
            return col
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*kept)) if kept else F.when(
            col.isNull(), F.lit(None)
        ).otherwise(F.struct())
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        if not _touches(path, dtype, patterns):
            return col
        return F.transform(col, lambda e: _exclude_col(e, dtype.elementType, path, patterns))
    if isinstance(dtype, T.MapType) and isinstance(dtype.keyType, T.StringType):
        rx = key_exclusion_regex(path, patterns)
        if rx is None:
            return col
        return F.map_filter(col, lambda k, v: ~k.rlike(rx))
    return col


def _touches(path: tuple[str, ...], dtype: T.DataType, patterns) -> bool:
    """Whether any pattern reaches inside the value at ``path``."""
    if path and path_excluded(path, patterns):
        return True
    if isinstance(dtype, T.StructType):
        return any(_touches(path + (f.name,), f.dataType, patterns) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _touches(path, dtype.elementType, patterns) if isinstance(dtype.elementType, T.StructType) else False
    if isinstance(dtype, T.MapType):
        return key_exclusion_regex(path, patterns) is not None
    return False


def exclude_fields(col: Column, dtype: T.DataType, patterns: list[str] | tuple[str, ...]) -> Column:
    """The struct ``col`` (of type ``dtype``) without the fields the patterns name."""
    out = _exclude_col(col, dtype, (), list(patterns or ()))
    return F.lit(None).cast(dtype) if out is None else out


def field_exclude(df: DataFrame, patterns: list[str] | tuple[str, ...], doc_col: str = "doc") -> DataFrame:
    """Leave the named fields out of the ``doc`` struct of every row; other columns are unchanged."""
    dtype = df.schema[doc_col].dataType
    return df.withColumn(doc_col, exclude_fields(F.col(doc_col), dtype, patterns))


def safe_regex_literal(text: str) -> str:
    return re.escape(text)
