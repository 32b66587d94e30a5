"""Sharded index snapshots: write, commit, restore, publish, verify.

Layout under a destination root::

    <dest>/manifests/snapshot_<index>.json      written last; its presence is the commit
    <dest>/manifests/revision_<n>_<index>.json  manifest after the n-th repair; the last one counts
    <dest>/manifests/withdrawn_<index>.json     present once a snapshot may no longer be read
    <dest>/indices/<index>/<build_id>/
        docs/shard=<k>/segment=<s>/*.parquet    doc_no, _id, _key, _type, _version, _source,
                                                _bytes, _hash, values (typed doc values)
        postings/shard=<k>/*.parquet            _type, doc_no, field, term, tf, positions
        norms/shard=<k>/*.parquet               _type, doc_no, field, length
        rejects/*.parquet                       rows refused by validation
        versions/*.parquet                      feed builds: each key's current row, deletes included
        files/*.parquet                         every data file above with its size, shard, segment and contents
        repairs/<repair_id>/...                 the same tables for shards that were rebuilt later

A series of indexes is written in one pass under ``<dest>/indices/<series>/<build_id>``, where each table has
a folder ``index_name=<index>`` per index; every index has a manifest of its own.

Every build writes under a fresh ``build_id`` and is invisible until its
manifest is renamed into place, so a stopped build leaves nothing readable
and never disturbs other snapshots. The manifest holds the options, mappings
and one row per shard; the file list is the ``files`` table beside it. The
driver handles only the manifest, never documents or their statistics per file.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.operators.numbering import doc_id_assign, number_rows, spread
from shardforge.operators.postings import all_postings, field_norms
from shardforge.operators.layout import flush_segments, merge_plan, segment_sizes
from shardforge.plans import storage
from shardforge.functions.text import from_source, to_source
from shardforge.sources.templates import Mapping

FORMAT_VERSION = 1
SERIES = ("index_name",)
COMPRESSION = "zstd"


def bloom_filter(column: str) -> dict[str, str]:
    """Parquet options for a bloom filter on ``column``, sized by the values that a file holds."""
    return {f"parquet.bloom.filter.enabled#{column}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


class BuildFailed(RuntimeError):
    """A build refused to publish (rejected rows in fail mode, or a failed check)."""


class SnapshotMissing(FileNotFoundError):
    """No committed snapshot of that name exists at the destination."""


@dataclass(frozen=True)
class BuildOptions:
    num_shards: int
    id_mode: str = "key"
    routing_field: str | None = None
    exclude: tuple[str, ...] = ()
    bulk_size: int = 10000
    flush_bytes: int | None = None
    max_segment_bytes: int | None = None
    on_error: str = "fail"
    settings: dict = field(default_factory=dict, hash=False, compare=False)
    tasks_per_shard: int | None = None
    unique_keys: bool = False

    @property
    def texts_last(self) -> bool:
        """Whether documents can be numbered without their texts, which are then made once each is in its shard."""
        return self.unique_keys and self.id_mode == "key" and not self.flush_bytes

    def check(self) -> None:
        if self.num_shards is None or self.num_shards < 1:
            raise ValueError(f"shard count must be at least 1, got {self.num_shards}")
        if self.id_mode not in ("key", "auto"):
            raise ValueError(f"id_mode must be 'key' or 'auto', got {self.id_mode!r}")
        if self.on_error not in ("fail", "quarantine"):
            raise ValueError(f"on_error must be 'fail' or 'quarantine', got {self.on_error!r}")
        declared = self.settings.get("number_of_shards") if self.settings else None
        if declared is not None and int(declared) != self.num_shards and self.settings.get("_strict_shards"):
            raise ValueError("settings contradict the shard count")


def manifest_path(dest: str, index: str) -> str:
    return f"{dest.rstrip('/')}/manifests/snapshot_{index}.json"


def revision_path(dest: str, index: str, revision: int) -> str:
    return f"{dest.rstrip('/')}/manifests/revision_{revision}_{index}.json"


def withdrawal_path(dest: str, index: str) -> str:
    return f"{dest.rstrip('/')}/manifests/withdrawn_{index}.json"


def build_root(dest: str, index: str, build_id: str) -> str:
    return f"{dest.rstrip('/')}/indices/{index}/{build_id}"


def new_build_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


# ------------------------------------------------------------------ documents

def doc_values(doc: Column, doc_schema: T.StructType, mapping: Mapping) -> Column:
    """Typed columns of the fields flagged ``doc_values``, nested like the document."""

    def build(parent: tuple[str, ...], node: Column, schema: T.StructType) -> Column | None:
        parts = []
        for name in mapping.children(parent):
            path = parent + (name,)
            if name not in schema.names:
                continue
            sub_t = schema[name].dataType
            if mapping.is_object(path):
                if isinstance(sub_t, T.StructType):
                    inner = build(path, node[name], sub_t)
                    if inner is not None:
                        parts.append(F.when(node[name].isNotNull(), inner).alias(name))
                continue
            spec = mapping.field(".".join(path))
            if not spec.doc_values:
                continue
            target = spec.spark_type
            if isinstance(sub_t, T.ArrayType):
                target = T.ArrayType(target)
            parts.append(node[name].cast(target).alias(name))
        return F.struct(*parts) if parts else None

    out = build((), doc, doc_schema)
    return out if out is not None else F.struct(F.lit(None).cast("boolean").alias("_none"))


def stored_documents(
    df: DataFrame,
    mapping: Mapping,
    *,
    doc_type: str,
    source_col: str | None = "_source",
    doc_col: str = "doc",
    version_col: str | None = None,
    order_col: str | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Shape typed, placed documents into the writer's input columns.

    ``order_col`` and ``size_col`` become the ``_order`` and ``_bytes`` of :func:`write_snapshot`.
    Without ``source_col`` the typed document stays as ``doc``, and the writer makes text and doc values of it.
    """
    doc_schema = df.schema[doc_col].dataType
    version = F.col(version_col).cast("long") if version_col else F.lit(None).cast("long")
    return df.select(
        F.lit(doc_type).alias("_type"),
        F.col("_key").cast("string").alias("_key"),
        F.col("shard").cast("int").alias("shard"),
        version.alias("_version"),
        *([F.col(source_col).alias("_source"), doc_values(F.col(doc_col), doc_schema, mapping).alias("values")] if source_col else [F.col(doc_col).alias("doc")]),
        *[F.col(c).alias(name) for c, name in ((order_col, "_order"), (size_col, "_bytes")) if c],
        *[c for c in SERIES if c in df.columns],
    )


# --------------------------------------------------------------------- writer

@dataclass
class Staged:
    """A build whose data is written but not committed."""

    dest: str
    index: str
    build_id: str
    manifest: dict


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_bytes``, the size that a document counts with: that of its text unless given."""
    size = F.col("_bytes") if "_bytes" in docs.columns else F.octet_length("_source")
    return docs.withColumn("_bytes", size.cast("long"))


def with_texts(docs: DataFrame, mapping: Mapping) -> DataFrame:
    """Typed documents ``doc`` replaced by their stored text and doc values."""
    values = doc_values(F.col("doc"), docs.schema["doc"].dataType, mapping)
    return with_size(docs.withColumns({"_source": to_source("doc"), "values": values}).drop("doc"))


def number_documents(docs: DataFrame, opts: BuildOptions) -> DataFrame:
    """Documents numbered 0, 1, ... per shard and cut into segments, spread over many tasks per shard.

    The order within a shard is that of the column ``_order`` if there is one. Else it is fixed by a hash where
    segments or ids follow from it, and free otherwise, so that no task has to sort its documents.
    With ``flush_bytes``, a segment begins when the bytes before a document pass a multiple of it; with
    ``max_segment_bytes``, adjacent segments are then merged up to that size. With ``unique_keys``, tasks share
    a shard by key alone, so documents can be counted without assembling their texts.
    """
    if "doc" not in docs.columns:
        docs = with_size(docs)
    order = ["_order"] if "_order" in docs.columns else ["_type", "_key", "_source"]
    range_col = order[0] if len(order) == 1 else None
    if range_col or opts.flush_bytes:
        # Ranges, sizes and numbers each take a pass over the documents, so they must not be computed each time.
        docs = storage.stored(docs)
    cells, _ = spread(docs, "shard", opts.num_shards, buckets=opts.tasks_per_shard, hash_cols=["_type", "_key"] if opts.unique_keys else order, range_col=range_col)
    running = {"_before": F.col("_bytes")} if opts.flush_bytes else None
    ordered = range_col or opts.flush_bytes or opts.id_mode == "auto"
    numbered = number_rows(cells, "shard", order if ordered else [], running=running)
    if not opts.flush_bytes:
        return numbered.withColumn("segment", F.lit(0).cast("long"))
    flushed = flush_segments(numbered, opts.flush_bytes)
    if not opts.max_segment_bytes:
        return flushed
    # Documents are read twice, for the sizes and for the merged numbers, so they must not be computed twice.
    flushed = storage.stored(flushed)
    plan = merge_plan(segment_sizes(flushed), opts.max_segment_bytes, opts.num_shards)
    return flushed.join(plan, ["shard", "segment"]).drop("segment").withColumnRenamed("merged", "segment")


def write_snapshot(
    docs: DataFrame,
    dest: str,
    index: str,
    mappings: dict[str, Mapping],
    doc_schemas: dict[str, T.StructType],
    opts: BuildOptions,
    *,
    rejects: DataFrame | None = None,
    versions: DataFrame | None = None,
    commit: bool = True,
    extra: dict | None = None,
) -> "Snapshot | Staged":
    """Write one snapshot: documents per shard, postings, norms, rejects, then the manifest.

    ``docs`` has the columns of :func:`stored_documents` (several document
    types may be unioned). It may also have ``_order``, a number that orders the
    documents of a shard, and ``_bytes``, the size that a document counts with
    (default: that of its stored text). Where ``opts.texts_last`` holds, documents
    of a single type may come as ``doc`` alone, which takes less to move than their
    text and doc values. Nothing is visible until the manifest is committed.
    """
    opts.check()
    spark = docs.sparkSession
    mpath = manifest_path(dest, index)
    if storage.exists(spark, mpath):
        raise FileExistsError(f"snapshot {index!r} already exists at {dest}")
    if rejects is not None and opts.on_error == "fail" and not rejects.isEmpty():
        raise BuildFailed(f"build of {index!r} has rejected rows and runs in fail mode")
    build_id = new_build_id()
    root = build_root(dest, index, build_id)

    schemas = write_tables(number_documents(docs, opts), root, mappings, doc_schemas, opts.id_mode, rejects=rejects, versions=versions)
    files = _list_files(spark, root, schemas).withColumn("index_name", F.lit(index))
    manifest = {**_base_manifest(index, build_id, mappings, doc_schemas, opts), **(extra or {}), **_contents(files, [index], schemas, opts.num_shards)[index]}
    staged = Staged(dest, index, build_id, manifest)
    if not commit:
        return staged
    return commit_snapshot(spark, staged)


def write_tables(numbered: DataFrame, root: str, mappings: dict[str, Mapping], doc_schemas: dict[str, T.StructType], id_mode: str,
                 *, rejects: DataFrame | None = None, versions: DataFrame | None = None) -> dict[str, T.StructType]:
    """Write numbered documents with their postings and norms, and the other tables, under ``root``; return their schemas.

    A column ``index_name`` splits every table into a folder per index.
    """
    spark, series = numbered.sparkSession, [c for c in SERIES if c in numbered.columns]
    if "doc" in numbered.columns:
        (mapping,) = mappings.values()
        numbered = with_texts(numbered, mapping)
    out = doc_id_assign(numbered, id_mode).select(
        "doc_no", "_id", "_key", "_type", "_version", "_source", "_bytes",
        F.xxhash64("_id", "_source").alias("_hash"), "values", *series, "shard", F.col("segment").cast("long"),
    )
    storage.write_folders(out, f"{root}/docs", [*series, "shard", "segment"], compression=COMPRESSION, **bloom_filter("_id"))

    stored = spark.read.schema(out.schema).parquet(f"{root}/docs")
    index_parts = []
    norm_parts = []
    for doc_type, mapping in mappings.items():
        schema = doc_schemas[doc_type]
        carry = [*series, "_type", "shard", "doc_no"]
        typed = stored.filter(F.col("_type") == doc_type).select(*carry, from_source("_source", schema).alias("doc"))
        index_parts.append(all_postings(typed, mapping, carry))
        norm_parts.append(field_norms(typed, mapping, carry))
    postings, norms = _union(index_parts), _union(norm_parts)
    storage.write_folders(postings, f"{root}/postings", [*series, "shard"], compression=COMPRESSION, **bloom_filter("term"))
    storage.write_folders(norms, f"{root}/norms", [*series, "shard"], compression=COMPRESSION)
    schemas = {"docs": out.schema, "postings": postings.schema, "norms": norms.schema}
    for name, table in (("rejects", rejects), ("versions", versions)):
        if table is not None:
            table.write.option("compression", COMPRESSION).partitionBy(*series).parquet(f"{root}/{name}")
            schemas[name] = table.schema
    return schemas


def _base_manifest(index: str, build_id: str, mappings: dict[str, Mapping], doc_schemas: dict[str, T.StructType], opts: BuildOptions) -> dict:
    """The manifest's part that is known before any data is written."""
    return {
        "format_version": FORMAT_VERSION,
        "index": index,
        "doc_types": sorted(mappings),
        "doc_type": next(iter(mappings)) if len(mappings) == 1 else None,
        "build_id": build_id,
        "num_shards": opts.num_shards,
        "routing_field": opts.routing_field,
        "id_mode": opts.id_mode,
        "exclude": list(opts.exclude),
        "bulk_size": opts.bulk_size,
        "flush_bytes": opts.flush_bytes,
        "max_segment_bytes": opts.max_segment_bytes,
        "on_error": opts.on_error,
        "settings": opts.settings,
        "mappings": {t: m.to_json() for t, m in mappings.items()},
        "doc_schemas": {t: s.json() for t, s in doc_schemas.items()},
        "created_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
    }


def write_series(docs: DataFrame, dest: str, series: str, mappings: dict[str, Mapping], doc_schemas: dict[str, T.StructType],
                 opts: BuildOptions, *, rejects: DataFrame | None = None, versions: DataFrame | None = None) -> list["Snapshot"]:
    """Publish one snapshot per value of the column ``index_name``, all written in one pass over ``docs``.

    Every index has ``opts.num_shards`` shards and a manifest of its own, written after all data. ``rejects`` and
    ``versions`` also have ``index_name``; an index without documents gets no snapshot. The driver holds the names
    and shard counts of the indexes, as it writes their manifests.
    """
    opts.check()
    spark, docs = docs.sparkSession, storage.stored(docs)
    names = [r["index_name"] for r in docs.select("index_name").distinct().orderBy("index_name").collect()]
    taken = [name for name in names if storage.exists(spark, manifest_path(dest, name))]
    if taken:
        raise FileExistsError(f"snapshots {taken[:5]} already exist at {dest}")
    if rejects is not None and opts.on_error == "fail" and not rejects.isEmpty():
        raise BuildFailed(f"build of {series!r} has rejected rows and runs in fail mode")
    if not names:
        return []
    build_id = new_build_id()
    root = build_root(dest, series, build_id)
    # Shards of all indexes are numbered through, so that the documents of each are counted on their own.
    places = spark.createDataFrame(list(enumerate(names)), "_place int, index_name string")
    slots = docs.join(F.broadcast(places), "index_name").withColumn("shard", F.col("_place") * opts.num_shards + F.col("shard")).drop("_place")
    numbered = number_documents(slots, replace(opts, num_shards=len(names) * opts.num_shards)).withColumn("shard", F.col("shard") % opts.num_shards)
    schemas = write_tables(numbered, root, mappings, doc_schemas, opts.id_mode, rejects=rejects, versions=versions)
    contents = _contents(_list_files(spark, root, schemas, SERIES), names, schemas, opts.num_shards)
    published = []
    for name in names:
        manifest = {**_base_manifest(name, build_id, mappings, doc_schemas, opts), "series": series, "file_list": f"files/index_name={name}", **contents[name]}
        for table, listed in manifest["tables"].items():
            listed["folder"] = f"{table}/index_name={name}"
        storage.write_text_atomic(spark, manifest_path(dest, name), json.dumps(manifest, indent=1))
        published.append(Snapshot(spark, dest, name, manifest))
    return published


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FILES_SCHEMA = "table string, path string, size long, shard int, segment long, rows long, source_bytes long, checksum decimal(38,0)"


def data_files(scans: dict[str, list[DataFrame]], build_id: str, series: tuple[str, ...] = (), text_hash: bool = False) -> DataFrame:
    """One row per data file of a build: its table, path, size, shard, segment and what it holds.

    ``scans`` are plain reads of each table's folders. Contents are counted from the written data in one pass.
    The checksum adds up the documents' stored hashes, or with ``text_hash`` hashes of the text itself.
    """
    found = []
    for name, scan in ((name, scan) for name, parts in scans.items() for scan in parts):
        docs = name == "docs"
        rows = scan.select(
            F.substring_index("_metadata.file_path", f"{build_id}/", -1).alias("path"), F.col("_metadata.file_size").alias("size"), *series,
            *[F.col(c) if c in scan.columns else F.lit(None).cast(t).alias(c) for c, t in (("shard", "int"), ("segment", "long"))],
            F.col("_bytes").alias("_b") if docs else F.lit(0).alias("_b"),
            (F.xxhash64("_id", "_source") if text_hash else F.col("_hash")).alias("_h") if docs else F.lit(0).alias("_h"),
        )
        found.append(rows.groupBy(F.lit(name).alias("table"), "path", "size", *series, "shard", "segment").agg(
            F.count("*").alias("rows"), F.sum("_b").cast("long").alias("source_bytes"), F.sum(F.col("_h").cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum")))
    return _union(found)


def _list_files(spark: SparkSession, root: str, schemas: dict[str, T.StructType], series: tuple[str, ...] = (), text_hash: bool = False) -> DataFrame:
    """Write the file list of a build beside its tables and read it back."""
    scans = {name: [spark.read.schema(schema).parquet(f"{root}/{name}")] for name, schema in schemas.items()}
    data_files(scans, root.rsplit("/", 1)[1], series, text_hash).write.partitionBy(*series).parquet(f"{root}/files")
    return spark.read.schema(FILES_SCHEMA + "".join(f", {c} string" for c in series)).parquet(f"{root}/files")


def _contents(files: DataFrame, names: list[str], schemas: dict[str, T.StructType], num_shards: int) -> dict[str, dict]:
    """Each index's part of the manifest on what its files hold; every shard 0..n-1 is listed."""
    sums = [F.sum(c).alias(c) for c in ("rows", "source_bytes", "checksum")]
    held = {(r["index_name"], r["table"], r["shard"]): r for r in files.groupBy("index_name", "table", "shard").agg(F.count("*").alias("files"), *sums).collect()}
    n_files: dict[tuple, int] = {}
    for (name, table, _), r in held.items():
        n_files[name, table] = n_files.get((name, table), 0) + r["files"]
    out = {}
    for name in names:
        shards = []
        for shard in range(num_shards):
            r = held.get((name, "docs", shard))
            rows, size, checksum = (r["rows"], r["source_bytes"], r["checksum"]) if r else (0, 0, 0)
            shards.append({"shard": shard, "doc_count": rows, "source_bytes": size, "checksum": str(checksum), "status": "ok" if rows else "empty"})
        tables = {table: {"schema": _without(schema, SERIES).jsonValue(), "files": n_files.get((name, table), 0)} for table, schema in schemas.items()}
        out[name] = {"tables": tables, "shards": shards, "doc_count": sum(s["doc_count"] for s in shards)}
    return out


def _without(schema: T.StructType, columns: tuple[str, ...]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in columns])


def commit_snapshot(spark: SparkSession, staged: Staged) -> "Snapshot":
    """Make a written build visible by renaming its manifest into place."""
    storage.write_text_atomic(spark, manifest_path(staged.dest, staged.index), json.dumps(staged.manifest, indent=1))
    return open_snapshot(spark, staged.dest, staged.index)


# -------------------------------------------------------------------- restore

@dataclass
class Snapshot:
    spark: SparkSession
    dest: str
    index: str
    manifest: dict

    @property
    def root(self) -> str:
        return build_root(self.dest, self.manifest.get("series", self.index), self.manifest["build_id"])

    @property
    def num_shards(self) -> int:
        return int(self.manifest["num_shards"])

    def mapping(self, doc_type: str | None = None) -> Mapping:
        from shardforge.sources.templates import parse_mapping

        t = doc_type or self.manifest["doc_type"] or self.manifest["doc_types"][0]
        return parse_mapping(t, self.manifest["mappings"][t])

    def doc_schema(self, doc_type: str | None = None) -> T.StructType:
        t = doc_type or self.manifest["doc_type"] or self.manifest["doc_types"][0]
        return T.StructType.fromJson(json.loads(self.manifest["doc_schemas"][t]))

    def schemas(self) -> dict[str, T.StructType]:
        return {name: T.StructType.fromJson(t["schema"]) for name, t in self.manifest["tables"].items()}

    def _scans(self, name: str, **options) -> list[DataFrame]:
        """Reads of a table's folders: the build's own, less the shards rebuilt since, then those of each repair."""
        if name not in self.manifest["tables"]:
            raise ValueError(f"snapshot {self.index!r} has no {name} table")
        listed, schema = self.manifest["tables"][name], self.schemas()[name]
        read = self.spark.read.options(**options).schema(schema)
        repairs = {int(shard): folder for shard, folder in self.manifest.get("repairs", {}).items()} if "shard" in schema.names else {}
        # An index of a series has no folder for a table without rows.
        scans = [read.parquet(f"{self.root}/{listed.get('folder', name)}")] if listed["files"] or "folder" not in listed else []
        if repairs:
            scans = [scan.where(~F.col("shard").isin(list(repairs))) for scan in scans]
        for folder in sorted(set(repairs.values())):
            scans.append(read.parquet(f"{self.root}/{folder}/{name}").where(F.col("shard").isin([s for s, f in repairs.items() if f == folder])))
        return scans

    def _table(self, name: str) -> DataFrame:
        scans = self._scans(name)
        return _union(scans) if scans else self.spark.createDataFrame([], self.schemas()[name])

    def docs(self) -> DataFrame:
        """All stored documents."""
        return self._table("docs")

    def postings(self) -> DataFrame:
        return self._table("postings")

    def norms(self) -> DataFrame:
        return self._table("norms")

    def rejects(self) -> DataFrame:
        return self._table("rejects")

    def versions(self) -> DataFrame:
        """Each key's current feed row, deletes included: what a later build merges changes with."""
        return self._table("versions")

    def files(self) -> DataFrame:
        """Every data file of the snapshot with its size, shard, segment and contents."""
        return self.spark.read.schema(FILES_SCHEMA).parquet(f"{self.root}/{self.manifest.get('file_list', 'files')}")

    def shards(self) -> DataFrame:
        """The manifest's shard rows as a table."""
        schema = "shard int, doc_count long, source_bytes long, checksum string, status string"
        return self.spark.createDataFrame(
            [(s["shard"], s["doc_count"], s["source_bytes"], s["checksum"], s["status"]) for s in self.manifest["shards"]],
            schema,
        )


def read_manifest(spark: SparkSession, dest: str, index: str) -> dict:
    """The manifest of a committed snapshot, as its last repair left it."""
    path, revision = manifest_path(dest, index), 0
    if not storage.exists(spark, path):
        raise SnapshotMissing(f"no snapshot {index!r} at {dest}")
    if storage.exists(spark, withdrawal_path(dest, index)):
        raise SnapshotMissing(f"snapshot {index!r} at {dest} was withdrawn")
    while storage.exists(spark, revision_path(dest, index, revision + 1)):
        revision += 1
        path = revision_path(dest, index, revision)
    return json.loads(storage.read_text(spark, path))


def open_snapshot(spark: SparkSession, dest: str, index: str) -> Snapshot:
    """Open a committed snapshot by destination and index name; the manifest is read first."""
    snap = Snapshot(spark, dest, index, read_manifest(spark, dest, index))
    for name, listed in snap.manifest["tables"].items():
        present = snap._table(name).inputFiles() if listed["files"] else []
        # Folders of a repaired snapshot also hold files that no longer count, so their number tells nothing.
        if len(present) < listed["files"] or "repairs" in snap.manifest:
            held = {p.rsplit(f"{snap.manifest['build_id']}/", 1)[-1] for p in present}
            missing = [r["path"] for r in snap.files().where(F.col("table") == name).select("path").toLocalIterator() if r["path"] not in held]
            if missing:
                raise FileNotFoundError(f"snapshot {index!r} lists missing files: {missing[:5]}")
    return snap


def withdraw_snapshot(snapshot: Snapshot, reason: str) -> None:
    """From now on the snapshot can neither be opened nor listed. Its files stay until the storage's owner deletes them."""
    note = {"index": snapshot.index, "build_id": snapshot.manifest["build_id"], "reason": reason, "withdrawn_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())}
    storage.write_text_atomic(snapshot.spark, withdrawal_path(snapshot.dest, snapshot.index), json.dumps(note))


def restore(spark: SparkSession, dest: str, index: str) -> DataFrame:
    return open_snapshot(spark, dest, index).docs()


def list_snapshots(spark: SparkSession, dest: str) -> DataFrame:
    """One row per committed snapshot under ``dest``: name, type, shard count, document count."""
    rows = []
    names = storage.list_names(spark, f"{dest.rstrip('/')}/manifests")
    for name in names:
        if not (name.startswith("snapshot_") and name.endswith(".json")) or name.replace("snapshot_", "withdrawn_", 1) in names:
            continue
        m = read_manifest(spark, dest, name.removeprefix("snapshot_").removesuffix(".json"))
        rows.append((m["index"], m.get("doc_type") or ",".join(m["doc_types"]), int(m["num_shards"]),
                     int(m["doc_count"]), m["build_id"]))
    return spark.createDataFrame(
        rows, "index_name string, doc_type string, num_shards int, doc_count long, build_id string"
    )


def doc_count(snap: Snapshot) -> DataFrame:
    """Stored documents counted from the data, not from the manifest."""
    return snap.docs().agg(F.count(F.lit(1)).alias("doc_count"))


# -------------------------------------------------------------------- publish

def publish_snapshot(spark: SparkSession, src_dest: str, index: str, dest: str) -> Snapshot:
    """Copy a committed snapshot to another root; its manifest appears only after every shard matched.

    Shard data is copied by distributed reads and writes. At the destination,
    each shard's document count and checksum are recomputed from the copied
    files and compared with the source manifest before the manifest is
    written. The source and other snapshots at ``dest`` are left alone.
    """
    src = open_snapshot(spark, src_dest, index)
    if storage.exists(spark, manifest_path(dest, index)):
        raise FileExistsError(f"snapshot {index!r} already exists at {dest}")
    build_id = new_build_id()
    root = build_root(dest, index, build_id)
    folders = {"docs": ["shard", "segment"], "postings": ["shard"], "norms": ["shard"]}
    for name in src.manifest["tables"]:
        storage.write_folders(src._table(name), f"{root}/{name}", folders.get(name, []), compression=COMPRESSION)
    manifest = {k: v for k, v in src.manifest.items() if k not in ("series", "file_list", "repairs", "revision")}
    manifest.update({"build_id": build_id, "published_from": src.root})
    files = _list_files(spark, root, src.schemas(), text_hash=True).withColumn("index_name", F.lit(index))
    manifest.update(_contents(files, [index], src.schemas(), src.num_shards)[index])
    expected = {s["shard"]: (s["doc_count"], s["checksum"]) for s in src.manifest["shards"]}
    got = {s["shard"]: (s["doc_count"], s["checksum"]) for s in manifest["shards"]}
    if expected != got:
        bad = sorted(k for k in expected if expected[k] != got.get(k))
        raise BuildFailed(f"published copy of {index!r} differs in shards {bad[:10]}")
    manifest["verified_shards"] = sorted(got)
    return commit_snapshot(spark, Staged(dest, index, build_id, manifest))


def shard_checks(copy: Snapshot, source: Snapshot) -> DataFrame:
    """Per shard of ``copy``: documents held and whether (_id, _source) equals the source's."""
    def per_shard(snap):
        return snap.docs().groupBy("shard").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("_id", "_source").cast("decimal(38,0)")).alias("h"),
        )
    shards = copy.spark.range(copy.num_shards).select(F.col("id").cast("int").alias("shard"))
    a = per_shard(copy).alias("a")
    b = per_shard(source).alias("b")
    j = shards.join(a, "shard", "left").join(b, "shard", "left")
    same_count = F.coalesce(F.col("a.n"), F.lit(0)) == F.coalesce(F.col("b.n"), F.lit(0))
    same_hash = F.equal_null(F.col("a.h"), F.col("b.h"))
    return j.select(
        "shard",
        F.coalesce(F.col("a.n"), F.lit(0)).cast("long").alias("doc_count"),
        (same_count & same_hash).alias("checksum_match"),
    )


# --------------------------------------------------------------------- verify

def snapshot_verify(expected: DataFrame, restored: DataFrame) -> DataFrame:
    """Multiset difference of (_key, _source) both ways: ``missing`` and ``unexpected`` rows."""
    e = expected.select("_key", "_source")
    r = restored.select("_key", "_source")
    missing = e.exceptAll(r).select("_key", F.lit("missing").alias("problem"))
    unexpected = r.exceptAll(e).select("_key", F.lit("unexpected").alias("problem"))
    return missing.unionByName(unexpected)


# --------------------------------------------------------------------- repair

def shard_problems(snapshot: Snapshot) -> DataFrame:
    """(shard, problem) of every damaged shard, found by reading all its files and comparing them with the file list.

    ``missing`` means that no document is left of a shard that had some, ``changed`` any other difference in
    documents, postings or norms. Files that can't be read count as lost.
    """
    tables = [name for name, schema in snapshot.schemas().items() if "shard" in schema.names]
    scans = {name: snapshot._scans(name, ignoreCorruptFiles=True, ignoreMissingFiles=True) for name in tables}
    facts = ("shard", "table", "size", "rows", "checksum")
    held = data_files(scans, snapshot.manifest["build_id"], text_hash=True).select("path", F.struct(*facts).alias("held"))
    listed = snapshot.files().where(F.col("table").isin(tables)).select("path", F.struct(*facts).alias("listed"))
    return (
        listed.join(held, "path", "full_outer").groupBy(F.coalesce("listed.shard", "held.shard").alias("shard"))
        .agg(
            F.bool_or(~F.equal_null(F.col("listed"), F.col("held"))).alias("damaged"),
            *[F.sum(F.when(F.col(f"{side}.table") == "docs", F.col(f"{side}.rows")).otherwise(0)).alias(f"n_{side}") for side in ("listed", "held")],
        )
        .where("damaged").select("shard", F.when(F.expr("n_held = 0 and n_listed > 0"), "missing").otherwise("changed").alias("problem"))
    )


def repair_snapshot(spark: SparkSession, dest: str, index: str, docs: DataFrame) -> dict[int, str]:
    """Rebuild the damaged shards of a snapshot from ``docs`` and return what was wrong with each.

    ``docs`` is the build's input in the columns of :func:`stored_documents`; only the rows of damaged shards are
    used. They are written beside the old files, with postings and norms, and count once a new revision of the
    manifest names them. Files of sound shards stay as they are, and nothing is deleted. If a rebuilt shard doesn't
    hold the documents that the manifest promises, the input has changed since the build and the repair fails.
    """
    snapshot = Snapshot(spark, dest, index, read_manifest(spark, dest, index))
    problems = {r["shard"]: r["problem"] for r in shard_problems(snapshot).collect()}
    if not problems:
        return problems
    old, folder = snapshot.manifest, f"repairs/{new_build_id()}"
    opts = BuildOptions(snapshot.num_shards, old["id_mode"], flush_bytes=old["flush_bytes"], max_segment_bytes=old["max_segment_bytes"])
    types, damaged = old["doc_types"], F.col("shard").isin(list(problems))
    numbered = number_documents(docs.where(damaged), opts)
    schemas = write_tables(numbered, f"{snapshot.root}/{folder}", {t: snapshot.mapping(t) for t in types}, {t: snapshot.doc_schema(t) for t in types}, opts.id_mode)
    scans = {name: [spark.read.schema(schema).parquet(f"{snapshot.root}/{folder}/{name}")] for name, schema in schemas.items()}
    files = snapshot.files().where(F.col("shard").isNull() | ~damaged).unionByName(data_files(scans, old["build_id"]))
    files.write.parquet(f"{snapshot.root}/{folder}/files")
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{snapshot.root}/{folder}/files").withColumn("index_name", F.lit(index))
    new = _contents(files, [index], snapshot.schemas(), snapshot.num_shards)[index]
    wrong = [s["shard"] for s, promised in zip(new["shards"], old["shards"]) if s != promised]
    if wrong:
        raise BuildFailed(f"the input no longer gives the documents of shards {wrong[:10]} of {index!r}")
    for name, listed in old["tables"].items():
        new["tables"][name] = {**listed, "files": new["tables"][name]["files"]}
    revision = old.get("revision", 0) + 1
    repairs = {**old.get("repairs", {}), **{str(shard): folder for shard in problems}}
    manifest = {**old, **new, "revision": revision, "repairs": repairs, "file_list": f"{folder}/files"}
    storage.write_text_atomic(spark, revision_path(dest, index, revision), json.dumps(manifest, indent=1))
    return problems
