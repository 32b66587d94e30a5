"""Index templates: registered index-name patterns with settings and mappings.

A template body is JSON with ``template`` (an index-name pattern where ``*``
stands for any run of characters), ``order`` (higher wins), ``settings`` and
``mappings``. ``mappings`` holds one object per document type with
``dynamic``, ``_all.enabled`` and ``properties``; objects nest through their
own ``properties``.

Two views are provided:

* :class:`Template` / :class:`Mapping` are small frozen driver-side objects
  built from one template row. A build needs its mapping when the plan is
  made, to turn each declared field into column expressions.
* :func:`template_fields` and :func:`latest_templates` are DataFrame jobs over
  the whole templates table.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.plans.storage import stored

# Declared field types and the Spark type a typed value takes.
FIELD_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "integer": T.IntegerType(),
    "long": T.LongType(),
    "short": T.ShortType(),
    "byte": T.ByteType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.TimestampType(),
    "binary": T.BinaryType(),
}


@dataclass(frozen=True)
class FieldSpec:
    """One declared leaf field of a mapping."""

    path: tuple[str, ...]
    type: str
    index: str | None = None
    norms: bool | None = None
    doc_values: bool | None = None

    @property
    def name(self) -> str:
        return ".".join(self.path)

    @property
    def spark_type(self) -> T.DataType:
        try:
            return FIELD_TYPES[self.type]
        except KeyError:
            raise ValueError(f"field {self.name}: unsupported type {self.type!r}") from None

    @property
    def indexed(self) -> bool:
        return self.index != "no"

    @property
    def keyword(self) -> bool:
        """Indexed as one whole term per value."""
        return self.index == "not_analyzed"

    @property
    def analyzed(self) -> bool:
        """Strings split into tokens."""
        return self.type == "string" and self.index not in ("not_analyzed", "no")

    @property
    def has_norms(self) -> bool:
        return self.analyzed and self.norms is not False


@dataclass(frozen=True)
class Mapping:
    """The mapping of one document type."""

    doc_type: str
    fields: tuple[FieldSpec, ...]
    objects: tuple[tuple[str, ...], ...] = ()
    dynamic: str | None = None
    all_enabled: bool | None = None

    @property
    def strict(self) -> bool:
        return self.dynamic == "strict"

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"mapping {self.doc_type!r} declares no field {name!r}")

    def children(self, parent: tuple[str, ...]) -> list[str]:
        """Declared member names directly under ``parent`` (root is ``()``), in mapping order."""
        out: list[str] = []
        for p in [f.path for f in self.fields] + list(self.objects):
            if len(p) == len(parent) + 1 and p[: len(parent)] == parent and p[-1] not in out:
                out.append(p[-1])
        return out

    def is_object(self, path: tuple[str, ...]) -> bool:
        return path in self.objects

    @property
    def keyword_fields(self) -> list[FieldSpec]:
        return [f for f in self.fields if f.keyword]

    @property
    def text_fields(self) -> list[FieldSpec]:
        return [f for f in self.fields if f.analyzed]

    @property
    def doc_value_fields(self) -> list[FieldSpec]:
        return [f for f in self.fields if f.doc_values]

    def to_json(self) -> dict:
        def props(parent: tuple[str, ...]) -> dict:
            out = {}
            for name in self.children(parent):
                path = parent + (name,)
                if self.is_object(path):
                    out[name] = {"properties": props(path)}
                else:
                    f = self.field(".".join(path))
                    spec: dict = {"type": f.type}
                    if f.index is not None:
                        spec["index"] = f.index
                    if f.norms is not None:
                        spec["norms"] = {"enabled": f.norms}
                    if f.doc_values is not None:
                        spec["doc_values"] = f.doc_values
                    out[name] = spec
            return out

        body: dict = {"properties": props(())}
        if self.dynamic is not None:
            body["dynamic"] = self.dynamic
        if self.all_enabled is not None:
            body["_all"] = {"enabled": self.all_enabled}
        return body

    def without(self, paths: list[str]) -> Mapping:
        """The mapping with excluded field paths removed (see ``field_exclude``)."""
        from shardforge.functions.paths import path_excluded

        keep = tuple(f for f in self.fields if not path_excluded(f.path, paths))
        objs = tuple(o for o in self.objects if not path_excluded(o, paths))
        return Mapping(self.doc_type, keep, objs, self.dynamic, self.all_enabled)


@dataclass(frozen=True)
class Template:
    name: str
    pattern: str
    order: int
    settings: dict = field(default_factory=dict, hash=False, compare=False)
    mappings: dict = field(default_factory=dict, hash=False, compare=False)

    def matches(self, index_name: str) -> bool:
        return pattern_regex(self.pattern).fullmatch(index_name) is not None

    def mapping(self, doc_type: str) -> Mapping:
        try:
            return self.mappings[doc_type]
        except KeyError:
            raise ValueError(f"template {self.name!r} declares no type {doc_type!r}") from None


def _as_bool(v) -> bool | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    return str(v).lower() == "true"


def _as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def parse_mapping(doc_type: str, body: dict) -> Mapping:
    leaves: list[FieldSpec] = []
    objects: list[tuple[str, ...]] = []

    def walk(props: dict, parent: tuple[str, ...]) -> None:
        for name, spec in (props or {}).items():
            path = parent + (name,)
            if "properties" in spec and "type" not in spec:
                objects.append(path)
                walk(spec["properties"], path)
            else:
                norms = spec.get("norms")
                leaves.append(
                    FieldSpec(
                        path,
                        spec.get("type", "object"),
                        _as_text(spec.get("index")),
                        _as_bool(norms.get("enabled")) if isinstance(norms, dict) else _as_bool(norms),
                        _as_bool(spec.get("doc_values")),
                    )
                )

    walk(body.get("properties", {}), ())
    all_spec = body.get("_all")
    return Mapping(
        doc_type,
        tuple(leaves),
        tuple(objects),
        _as_text(body.get("dynamic")),
        _as_bool(all_spec.get("enabled")) if isinstance(all_spec, dict) else None,
    )


def parse_template(name: str, body: str) -> Template:
    doc = json.loads(body)
    mappings = {t: parse_mapping(t, m) for t, m in (doc.get("mappings") or {}).items()}
    return Template(name, doc.get("template", "*"), int(doc.get("order", 0)), doc.get("settings") or {}, mappings)


def pattern_regex(pattern: str) -> re.Pattern:
    """An index-name pattern as a regular expression: ``*`` is any run of characters."""
    return re.compile(".*".join(re.escape(p) for p in pattern.split("*")), re.DOTALL)


def load_template(templates: DataFrame, name: str) -> Template:
    """The latest registration of ``name``; raises when it is absent or its body is broken."""
    rows = (
        templates.filter(F.col("template_name") == name)
        .orderBy(F.col("created_at").desc())
        .select("template_name", "body")
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError(f"no template named {name!r}")
    try:
        return parse_template(rows[0]["template_name"], rows[0]["body"])
    except (ValueError, TypeError) as exc:
        raise ValueError(f"template {name!r} has a broken body") from exc


def load_mapping(templates: DataFrame, name: str, doc_type: str) -> Mapping:
    return load_template(templates, name).mapping(doc_type)


# ---------------------------------------------------------------- table jobs

def latest_templates(templates: DataFrame) -> DataFrame:
    """One row per template name: its latest registration, kept only if the body parses.

    Adds ``v`` (the body as a variant), ``pattern`` and ``order``.
    """
    w = Window.partitionBy("template_name").orderBy(F.col("created_at").desc())
    latest = templates.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
    parsed = latest.withColumn("v", F.try_parse_json("body"))
    return (
        parsed.filter(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"))
        .withColumn("pattern", F.coalesce(F.try_variant_get("v", "$.template", "string"), F.lit("*")))
        .withColumn("order", F.coalesce(F.try_variant_get("v", "$.order", "int"), F.lit(0)))
    )


def _variant_map(col: Column) -> Column:
    return F.try_variant_get(col, "$", "map<string,variant>")


def template_fields(templates: DataFrame) -> DataFrame:
    """One row per declared leaf field of every type of every current template.

    Objects are walked through their ``properties`` level by level. The objects
    of each level are stored, so the plan stays short; the loop stops when a
    level has none left.
    """
    t = latest_templates(templates)
    types = t.select(
        "template_name",
        F.explode(_variant_map(F.variant_get("v", "$.mappings", "variant"))).alias("doc_type", "m"),
    ).select(
        "template_name",
        "doc_type",
        F.try_variant_get("m", "$.dynamic", "string").alias("dynamic"),
        F.try_variant_get("m", "$._all.enabled", "boolean").alias("all_enabled"),
        F.try_variant_get("m", "$.properties", "variant").alias("props"),
    )
    level = types.select(
        "template_name", "doc_type", "dynamic", "all_enabled",
        F.lit("").alias("prefix"),
        F.explode(_variant_map(F.col("props"))).alias("name", "spec"),
    )
    leaves = []
    while True:
        level = level.withColumn("path", F.concat("prefix", "name")).withColumn(
            "is_object",
            F.try_variant_get("spec", "$.properties", "variant").isNotNull()
            & F.try_variant_get("spec", "$.type", "string").isNull(),
        )
        leaves.append(level.filter(~F.col("is_object")))
        nested = stored(level.filter("is_object"))
        if nested.isEmpty():
            break
        level = nested.select(
            "template_name", "doc_type", "dynamic", "all_enabled",
            F.concat("path", F.lit(".")).alias("prefix"),
            F.explode(_variant_map(F.variant_get("spec", "$.properties", "variant"))).alias("name", "spec"),
        )
    out = leaves[0]
    for extra in leaves[1:]:
        out = out.unionByName(extra)
    norms = F.try_variant_get("spec", "$.norms", "variant")
    return out.select(
        "template_name",
        "doc_type",
        F.col("path").alias("field"),
        F.try_variant_get("spec", "$.type", "string").alias("type"),
        F.try_variant_get("spec", "$.index", "string").alias("index"),
        F.coalesce(
            F.try_variant_get(norms, "$.enabled", "boolean"), F.try_variant_get(norms, "$", "boolean")
        ).alias("norms"),
        F.try_variant_get("spec", "$.doc_values", "boolean").alias("doc_values"),
        "dynamic",
        "all_enabled",
    )


def pattern_matches(pattern: Column, name: Column) -> Column:
    """SQL form of :func:`pattern_regex`: the whole name matches, ``*`` is any run."""
    parts = F.split(pattern, r"\*", -1)
    regex = F.concat(
        F.lit("^"),
        F.array_join(F.transform(parts, lambda p: F.concat(F.lit(r"\Q"), p, F.lit(r"\E"))), ".*"),
        F.lit("$"),
    )
    return F.regexp_like(name, regex)


def template_resolve(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """For each build request: matching template names and the template supplying its type.

    Templates are a small dimension, so the join is a broadcast of the current
    templates (one row per name, bounded by how many templates are registered).
    """
    t = latest_templates(templates).select(
        "template_name", "pattern", "order",
        F.map_keys(_variant_map(F.variant_get("v", "$.mappings", "variant"))).alias("types"),
    )
    r = requests.select("request_id", "index_name", "doc_type", "num_shards")
    pairs = r.join(F.broadcast(t), pattern_matches(F.col("pattern"), F.col("index_name")), "left")
    agg = pairs.groupBy("request_id", "num_shards").agg(
        F.sort_array(
            F.collect_list(F.when(F.col("template_name").isNotNull(), F.struct("order", "template_name")))
        ).alias("_m"),
        F.max(
            F.when(F.array_contains("types", F.col("doc_type")), F.struct("order", "template_name"))
        ).alias("_best"),
    )
    return agg.select(
        "request_id",
        F.transform("_m", lambda s: s["template_name"]).alias("matched"),
        F.col("_best.template_name").alias("mapping_from"),
        (F.col("_best").isNotNull() & (F.col("num_shards").isNull() | (F.col("num_shards") >= 1))).alias("valid"),
    )
