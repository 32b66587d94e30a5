"""Checking documents against a mapping, and typing them.

Raw documents arrive as JSON text. Each body is parsed once into a Spark
``VARIANT`` (``try_parse_json``), which keeps every value's JSON kind. All
checks below are plain column expressions on that variant, so a whole table
is validated inside the JVM in one narrow pass, without a Python worker or a
shuffle.

Type rules for a declared leaf (a value that cannot convert exactly is a
``type_mismatch``):

* ``string``: any scalar, as its JSON text; objects and arrays do not convert.
* ``integer`` / ``long`` / ``short`` / ``byte``: a JSON integer in range, or a
  quoted integer in range. Fractions, words and booleans do not convert.
* ``double`` / ``float``: any JSON number, or a quoted number.
* ``boolean``: ``true``/``false``, or the quoted words ``"true"``/``"false"``.
* ``date``: ISO-8601 date or date-time text; no zone means UTC.
* a multi-valued field gives an array; a scalar becomes a one-element array.
* a declared object takes a JSON object; anything else is a mismatch at its path.

Missing members and JSON nulls are nulls. A repeated member keeps its last
value. Undeclared members with a non-null value are ``unknown_field`` under a
strict mapping, reported at the outermost undeclared path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.functions.paths import key_exclusion_regex, path_excluded
from shardforge.sources.templates import FieldSpec, Mapping

ERROR_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("reason", T.StringType())])
)

INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"

# Kinds of JSON value by the type that a variant holds them as.
JSON_KINDS = {
    "STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number",
    "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array",
}
NUMBERS = ("integer", "number")
_INTEGRAL = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}


def enable_last_member_wins(spark: SparkSession) -> None:
    """Parse repeated JSON members as the last one, instead of refusing the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(col: Column | str) -> Column:
    """JSON text as a variant; null when the text is null or not valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def as_object(v: Column) -> Column:
    """The members of a JSON object as a map; null for anything but an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def json_path(path: tuple[str, ...]) -> str:
    return "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in path)


def member(v: Column, path: tuple[str, ...]) -> Column:
    """The member at ``path`` as a variant (null when missing)."""
    return F.variant_get(v, json_path(path), "variant") if path else v


def is_missing(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def value_kind(x: Column) -> Column:
    """JSON kind of a variant value: string, integer, number, boolean, object, array; null for null.

    An integer is written without fraction or exponent. One that fits 64 bits is held as such, so a
    decimal of up to 18 digits was written with a fraction, even if that is zero.
    """
    written = F.regexp_replace(F.schema_of_variant(x), r"^DECIMAL\((19|[23]\d),0\)$", "BIGINT")
    return F.try_element_at(F.create_map(*[F.lit(t) for pair in JSON_KINDS.items() for t in pair]), F.regexp_extract(written, "^[A-Z]+", 0))


def _scalar(x: Column, kind: Column, text: Column, ftype: str) -> Column:
    """The value of a declared type for a JSON scalar, given its kind and text; null when it does not convert."""
    if ftype == "string":
        return F.when(kind.isin("string", "integer", "number", "boolean"), text)
    if ftype in _INTEGRAL:
        sql_type = _INTEGRAL[ftype]
        return F.when(kind == "integer", F.try_variant_get(x, "$", sql_type)).when(
            (kind == "string") & text.rlike(INTEGER_TEXT), text.try_cast(sql_type)
        )
    if ftype in ("double", "float"):
        return F.when(kind.isin("integer", "number"), F.try_variant_get(x, "$", "double")).when(
            (kind == "string") & text.rlike(NUMBER_TEXT), text.try_cast("double")
        ).cast(ftype)
    if ftype == "boolean":
        return F.when(kind == "boolean", F.try_variant_get(x, "$", "boolean")).when(
            (kind == "string") & text.isin("true", "false"), text == "true"
        )
    if ftype == "date":
        with_zone = (
            F.when(text.rlike(ISO_DATE), F.concat(text, F.lit("T00:00:00Z")))
            .when(text.rlike(ZONE_SUFFIX), text)
            .otherwise(F.concat(text, F.lit("Z")))
        )
        return F.when((kind == "string") & text.rlike(f"({ISO_DATE})|({ISO_DATETIME})"), with_zone.try_cast("timestamp"))
    if ftype == "binary":
        return F.when(kind == "string", F.try_to_binary(text, F.lit("base64")))
    raise ValueError(f"unsupported field type {ftype!r}")


def _text(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


# What stands before the next number outside strings, and that number.
NUMBER_IN_JSON = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)"""


def written_text(raw: Column, path: tuple[str, ...], leaf: T.DataType = T.StringType()) -> Column:
    """The value at ``path`` with numbers as they stand in the JSON text, so that ``1.50`` keeps its zero."""
    kind = leaf
    for name in reversed(path):
        kind = T.StructType([T.StructField(name, kind)])
    value = F.from_json(F.regexp_replace(raw, NUMBER_IN_JSON, '$1"$2"'), kind)
    for name in path:
        value = value[name]
    return value


def _known_elements(x: Column) -> Column:
    """The elements of a JSON array with their kind and text."""
    return F.transform(F.try_variant_get(x, "$", "array<variant>"), lambda e: F.struct(e.alias("x"), value_kind(e).alias("kind"), _text(e).alias("text")))


def _elements(known: Column, written: Column, ftype: str) -> Column:
    """(value, bad) structs of known elements; ``written`` has their text as it stands in the document, if any is a number."""
    text = lambda e, i: F.when(e["kind"].isin(*NUMBERS), F.get(written, i)).otherwise(e["text"]) if ftype == "string" else e["text"]
    typed = F.transform(known, lambda e, i: F.struct(e["kind"].alias("kind"), _scalar(e["x"], e["kind"], text(e, i), ftype).alias("value")))
    return F.transform(typed, lambda e: F.struct(e["value"].alias("value"), (e["kind"].isNotNull() & e["value"].isNull()).alias("bad")))


def _error(field: Column | str | None, reason: str) -> Column:
    f = F.lit(field) if isinstance(field, str) or field is None else field
    return F.struct(f.cast("string").alias("field"), F.lit(reason).alias("reason"))


def unknown_members(
    v: Column, mapping: Mapping, parent: tuple[str, ...] = (), exclude: tuple[str, ...] = ()
) -> Column:
    """Dotted paths of undeclared non-null members, at any depth under declared objects."""
    declared = mapping.children(parent)
    obj = as_object(member(v, parent))
    rx = key_exclusion_regex(parent, exclude)
    prefix = ".".join(parent) + "." if parent else ""

    def undeclared(k, x):
        cond = ~F.array_contains(F.array(*[F.lit(d) for d in declared]).cast("array<string>"), k) & ~is_missing(x)
        if rx is not None:
            cond = cond & ~k.rlike(rx)
        return cond

    here = F.transform(F.map_keys(F.map_filter(obj, undeclared)), lambda k: F.concat(F.lit(prefix), k))
    here = F.coalesce(here, F.array().cast("array<string>"))
    parts = [here]
    for name in declared:
        child = parent + (name,)
        if mapping.is_object(child) and not path_excluded(child, exclude):
            parts.append(unknown_members(v, mapping, child, exclude))
    return F.concat(*parts) if len(parts) > 1 else here


def _typed_fields(df: DataFrame, body: str, raw: str, mapping: Mapping, multi_valued, exclude) -> tuple[DataFrame, Column, list[Column]]:
    """``df`` with working columns for each declared path, the typed document and its mismatch errors.

    Every step (member, kind and text, typed value) is a column of its own that the next one reads several
    times, so each is computed once per row instead of being written out again wherever it is used.
    """
    paths = [p for p in (*mapping.objects, *(f.path for f in mapping.fields)) if not path_excluded(p, exclude)]
    number = {path: i for i, path in enumerate(paths)}
    leaves = [(i, mapping.field(".".join(path))) for path, i in number.items() if not mapping.is_object(path)]
    df = df.withColumns({f"_x{i}": member(F.col(body), path) for path, i in number.items()})
    df = df.withColumns({f"_k{i}": value_kind(F.col(f"_x{i}")) for i in number.values()})
    # Variants hold numbers by value. Where a number stands in a string field, its text is read again as written.
    texts, parts, typed, lists = {}, {}, {}, {}
    for i, spec in leaves:
        text = _text(F.col(f"_x{i}"))
        texts[f"_t{i}"] = F.when(F.col(f"_k{i}").isin(*NUMBERS), written_text(F.col(raw), spec.path)).otherwise(text) if spec.type == "string" else text
        if spec.name in multi_valued:
            texts[f"_e{i}"] = _known_elements(F.col(f"_x{i}"))
            has_number = F.exists(f"_e{i}", lambda e: e["kind"].isin(*NUMBERS))
            parts[f"_w{i}"] = F.when(has_number, written_text(F.col(raw), spec.path, T.ArrayType(T.StringType())))
    df = df.withColumns(texts).withColumns(parts) if parts else df.withColumns(texts)
    for i, spec in leaves:
        typed[f"_v{i}"] = _scalar(*(F.col(f"_{c}{i}") for c in "xkt"), spec.type)
        if spec.name in multi_valued:
            lists[f"_a{i}"] = _elements(F.col(f"_e{i}"), F.col(f"_w{i}"), spec.type)
    df = df.withColumns(typed | lists)

    errors = [F.when(F.col(f"_k{number[p]}") != "object", _error(".".join(p), "type_mismatch")) for p in mapping.objects if p in number]
    values = {}
    for i, spec in leaves:
        kind, value = F.col(f"_k{i}"), F.col(f"_v{i}")
        bad = kind.isNotNull() & value.isNull()
        if spec.name in multi_valued:
            held, bad = F.col(f"_a{i}"), F.when(kind == "array", F.exists(f"_a{i}", lambda e: e["bad"])).otherwise(bad)
            value = F.when((kind == "array") & ~bad, F.transform(held, lambda e: e["value"])).when(value.isNotNull(), F.array(value))
        values[spec.path] = value
        errors.append(F.when(bad, _error(spec.name, "type_mismatch")))

    def document(parent: tuple[str, ...]) -> Column:
        parts = []
        for name in mapping.children(parent):
            path = (*parent, name)
            if path in number:
                value = F.when(F.col(f"_k{number[path]}") == "object", document(path)) if mapping.is_object(path) else values[path]
                parts.append(value.alias(name))
        return F.struct(*parts)

    return df, document(()), errors


def validate_json(
    df: DataFrame,
    mapping: Mapping,
    *,
    raw_col: str = "_raw",
    key_col: str | None = "_key",
    op_col: str | None = None,
    multi_valued=frozenset(),
    exclude: tuple[str, ...] = (),
    strict: bool | None = None,
) -> DataFrame:
    """Add ``doc`` (typed struct) and ``_errors`` (array of field/reason) to raw JSON rows.

    Reasons are ``null_key`` (when ``key_col`` is given and null),
    ``malformed_json`` (an indexed row whose body is null, broken, or not an
    object), ``unknown_field`` (strict mappings) and ``type_mismatch``. Rows
    whose ``op_col`` is ``delete`` are checked for the key only.
    """
    strict = mapping.strict if strict is None else strict
    indexed = F.lit(True) if op_col is None else (F.col(op_col) != F.lit("delete"))
    # Valid JSON that opens with a brace is an object.
    parsed = df.withColumn("_body", parse_body(raw_col)).withColumn(
        "_object", F.coalesce(indexed & F.col("_body").isNotNull() & F.ltrim(F.col(raw_col), F.lit(" \t\r\n")).startswith("{"), F.lit(False))
    ).withColumn("_body", F.when(F.col("_object"), F.col("_body")))
    work, doc, checks = _typed_fields(parsed, "_body", raw_col, mapping, multi_valued, exclude)
    first = [F.when(F.col(key_col).isNull(), _error(None, "null_key"))] if key_col else []
    first.append(F.when(indexed & ~F.col("_object"), _error(None, "malformed_json")))
    errors = F.array_compact(F.array(*first, *checks)).cast(ERROR_TYPE)
    if strict:
        unknown = F.transform(unknown_members(F.col("_body"), mapping, (), tuple(exclude)), lambda p: _error(p, "unknown_field"))
        errors = F.concat(errors, unknown.cast(ERROR_TYPE))
    return work.select(*df.columns, F.when(F.col("_object"), doc).alias("doc"), errors.alias("_errors"))


def mismatched_paths(errors: Column) -> Column:
    """Sorted paths of the type mismatches in an error array."""
    return F.array_sort(
        F.transform(F.filter(errors, lambda e: e["reason"] == "type_mismatch"), lambda e: e["field"])
    )


def error_rows(df: DataFrame, *carry: str) -> DataFrame:
    """One row per error: the carried columns plus ``field`` and ``reason``."""
    # A plain explode would make Spark filter on the error array first, and so compute it twice.
    return df.select(*carry, F.explode_outer("_errors").alias("_e")).where("_e is not null").select(*carry, "_e.field", "_e.reason")


def typed_errors(df: DataFrame, mapping: Mapping, *, doc_col: str = "doc", exclude: tuple[str, ...] = (),
                 key_col: str | None = "_key", strict: bool | None = None) -> DataFrame:
    """Add ``_errors`` to already-typed documents (a struct column per row).

    A declared leaf whose value cannot take the declared type is a
    ``type_mismatch``; a non-null undeclared member is an ``unknown_field``
    under a strict mapping. Excluded paths are not checked.
    """
    strict = mapping.strict if strict is None else strict
    leaves = {f.path: f for f in mapping.fields}
    errors: list[Column] = []

    def walk(node: Column, t: T.StructType, parent: tuple[str, ...]) -> None:
        for f in t.fields:
            path = parent + (f.name,)
            if path_excluded(path, exclude):
                continue
            c = node[f.name]
            name = ".".join(path)
            if mapping.is_object(path):
                if isinstance(f.dataType, T.StructType):
                    walk(c, f.dataType, path)
                else:
                    errors.append(F.when(c.isNotNull(), _error(name, "type_mismatch")))
            elif path in leaves:
                target = leaves[path].spark_type
                dt = f.dataType
                if isinstance(dt, T.ArrayType) and not isinstance(dt.elementType, (T.StructType, T.MapType, T.ArrayType)):
                    bad = F.exists(c, lambda x: x.isNotNull() & x.try_cast(target).isNull())
                elif isinstance(dt, (T.StructType, T.MapType, T.ArrayType)):
                    bad = c.isNotNull()
                else:
                    bad = c.isNotNull() & c.try_cast(target).isNull()
                errors.append(F.when(bad, _error(name, "type_mismatch")))
            elif strict:
                errors.append(F.when(c.isNotNull(), _error(name, "unknown_field")))

    walk(F.col(doc_col), df.schema[doc_col].dataType, ())
    key_errors = [F.when(F.col(key_col).isNull(), _error(None, "null_key"))] if key_col else []
    all_errors = key_errors + errors
    arr = F.array_compact(F.array(*all_errors)).cast(ERROR_TYPE) if all_errors else F.array().cast(ERROR_TYPE)
    return df.withColumn("_errors", arr)
