"""Document numbers, ids and one-row-per-key selection.

Numbering documents densely per shard (``doc_no`` = 0..count-1) must not put
a whole shard in one task: with routing, one shard may hold a large share of
all documents. Each shard is therefore split into ``buckets`` cells, by hash
or by ranges of an ordering column, and ``repartitionById`` maps every cell
to exactly one task. Rows are numbered inside their cell, in a wanted order by
a window or else as they come, and a small table of per-cell counts (shards x buckets rows, independent of the
data size) supplies each cell's offset within its shard. The same offsets
give running byte totals for segment planning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on shards x buckets: the per-cell offset table is broadcast.
MAX_CELLS = 2_000_000


def default_buckets(df: DataFrame, num_groups: int) -> int:
    """Cells per shard so that all shards together use about one shuffle's width of tasks."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, math.ceil(width / max(1, num_groups)))


def spread(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    *,
    buckets: int | None = None,
    hash_cols: list[str | Column] | None = None,
    range_col: str | None = None,
) -> tuple[DataFrame, int]:
    """Place rows into (group, bucket) cells, one cell per task.

    With ``range_col`` the buckets are consecutive value ranges of that column
    within each group (approximate quantiles), so an order on it runs across
    buckets; otherwise buckets are a hash of ``hash_cols``.
    """
    b = buckets or default_buckets(df, num_groups)
    if num_groups * b > MAX_CELLS:
        b = max(1, MAX_CELLS // num_groups)
    g = F.col(group_col)
    if b == 1:
        cells = df.withColumn("_bucket", F.lit(0))
    elif range_col is not None:
        qs = [i / b for i in range(1, b)]
        bounds = df.groupBy(group_col).agg(F.percentile_approx(range_col, qs, 10000).alias("_bounds"))
        cells = df.join(F.broadcast(bounds), group_col, "left").withColumn(
            "_bucket",
            F.coalesce(F.size(F.filter("_bounds", lambda x: x < F.col(range_col))), F.lit(0)),
        ).drop("_bounds")
    else:
        cols = hash_cols or [c for c in df.columns]
        cells = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(b)))
    cells = cells.withColumn("_cell", (g.cast("long") * b + F.col("_bucket")).cast("int"))
    return cells.repartitionById(num_groups * b, F.col("_cell")), b


def number_rows(
    cells: DataFrame,
    group_col: str,
    order_cols: list[str | Column],
    *,
    pos_col: str = "doc_no",
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Dense 0-based position per group, plus running totals of earlier rows.

    ``cells`` comes from :func:`spread`. For each entry of ``running`` a column
    ``name`` holds the sum of that value over the earlier rows of the group.
    Without ``order_cols`` the rows of a cell are numbered as they arrive: nothing
    is sorted or held in memory, however large the cell, but another run may
    number them differently.
    """
    running = running or {}
    if running and not order_cols:
        raise ValueError("running totals need an order")
    w = Window.partitionBy("_cell").orderBy(*order_cols)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # A cell is a whole partition, and the lower 33 bits of these ids count the rows of a partition.
    arrival = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    local = cells.withColumn("_lpos", F.row_number().over(w) - 1 if order_cols else arrival)
    for name, value in running.items():
        local = local.withColumn(f"_l_{name}", F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long"))
    totals = cells.groupBy("_cell", group_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).cast("long").alias(f"_t_{k}") for k, v in running.items()]
    )
    ow = Window.partitionBy(group_col).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_cell",
        F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_o_pos"),
        *[F.coalesce(F.sum(f"_t_{k}").over(ow), F.lit(0)).alias(f"_o_{k}") for k in running],
    )
    out = local.join(F.broadcast(offsets), "_cell", "left")
    out = out.withColumn(pos_col, (F.col("_o_pos") + F.col("_lpos")).cast("long"))
    for name in running:
        out = out.withColumn(name, (F.col(f"_o_{name}") + F.col(f"_l_{name}")).cast("long"))
    drop = ["_lpos", "_o_pos", "_bucket"] + [f"_l_{k}" for k in running] + [f"_o_{k}" for k in running]
    return out.drop(*drop)


def assign_doc_numbers(
    df: DataFrame,
    num_shards: int,
    *,
    order_cols: list[str] | None = None,
    buckets: int | None = None,
    running: dict[str, Column] | None = None,
    hash_cols: list[str | Column] | None = None,
) -> DataFrame:
    """``doc_no`` numbering each shard's documents 0..count-1, spread over many tasks.

    The order inside a shard is by ``order_cols`` within each cell (default
    ``_key`` then ``_source``); cells follow each other. Every task holds one
    cell of one shard, which is also the layout the writer wants.
    """
    order_cols = order_cols or ["_key", "_source"]
    hash_cols = hash_cols or list(order_cols)
    cells, _ = spread(df, "shard", num_shards, buckets=buckets, hash_cols=hash_cols)
    return number_rows(cells, "shard", order_cols, running=running)


def doc_id_assign(df: DataFrame, id_mode: str = "key") -> DataFrame:
    """``_id`` from the key (``key`` mode) or from the position (``auto`` mode: ``<shard>-<doc_no>``)."""
    if id_mode == "key":
        return df.withColumn("_id", F.col("_key"))
    if id_mode == "auto":
        return df.withColumn("_id", F.concat_ws("-", F.col("shard").cast("string"), F.col("doc_no").cast("string")))
    raise ValueError(f"id_mode must be 'key' or 'auto', got {id_mode!r}")


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    *,
    keep_null_keys: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (nulls lowest, structs compared field by field).

    This is an aggregate, not a window: partial aggregation collapses a hot
    key inside each map task before the shuffle, so a key holding a large
    share of the rows costs no more than any other.
    """
    cols = df.columns
    order_struct = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in cols])
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    keyed = df.filter(~null_key) if keep_null_keys else df.filter(~null_key)
    best = keyed.groupBy(*keys).agg(F.max_by(payload, order_struct).alias("_best")).select("_best.*")
    if keep_null_keys:
        return best.unionByName(df.filter(null_key).dropDuplicates())
    return best


def unique_by_id(df: DataFrame, key_col: str, order: list[Column | str]) -> DataFrame:
    """Keep one row per non-null key (greatest ``order``); rows with a null key are kept, repeats once."""
    return latest_per_key(df, [key_col], order, keep_null_keys=True)
