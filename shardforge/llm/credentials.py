"""Secret scans with multipart credential linking.

Strong patterns are reported wherever they stand. Weak candidates (an account name, a short
secret, an endpoint) are reported only when complementary parts of one credential stand in the
same scope, found by an interval join over positions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.llm.shared import struct, table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ACCOUNT = re.compile(r"""(?:user(?:name)?|login|(?:client|account|access_?key)_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A)
ENDPOINT = re.compile(r"""(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", re.I | re.A)
KINDS = ("assign", "access", "hex", "account", "short", "endpoint")
SCOPE = 200

Span = tuple[int, int, int]  # start, number of the kind, end


def _near(span: Span, others: list[Span]) -> bool:
    """Whether one of ``others`` (sorted, disjoint) lies within a scope's reach of ``span``."""
    low = bisect_left(others, span[0] - SCOPE, key=lambda x: x[2])
    return low < bisect_right(others, span[2] + SCOPE, key=lambda x: x[0])


def find_spans(text: str) -> list[Span]:
    """All reported spans of a text, by start and kind."""
    assigned = [(m.start(), 0 if len(m[2]) >= 12 else 4, m.end()) for m in ASSIGN.finditer(text)]
    strong = [s for s in assigned if s[1] == 0]
    access = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    digits = [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 16]
    found = strong + access + digits
    accounts = [(m.start(), 3, m.end()) for m in ACCOUNT.finditer(text)]
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    found += [s for s in accounts if _near(s, assigned)]
    found += [s for s in assigned if s[1] == 4 and (_near(s, accounts) or _near(s, access))]
    found += [s for s in endpoints if _near(s, assigned) and (_near(s, accounts) or _near(s, access))]
    return sorted(found)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@F.pandas_udf(struct(n_assign="long", n_access="long", n_hex="long", base="string", spans="string"))
def scan_secrets(texts: pd.Series) -> pd.DataFrame:
    """Counts of the strong kinds, their spans, and all spans as kind:start:end in code points; null is empty."""
    rows = []
    for text in texts:
        spans = find_spans(text or "")
        base = [s for s in spans if s[1] < 3]
        rows.append((*(sum(s[1] == kind for s in base) for kind in range(3)), _written(base), _written(spans)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the strong spans, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", scan_secrets("text").alias("s"))
    return found.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", F.sha2(F.col("s.base").cast("binary"), 256).alias("base_sha256"), "s.spans")
