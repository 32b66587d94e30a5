"""Builds driven by requests, text of numbers in string fields, and lookups that read only the shards they need."""

import json
import re

from shardforge.operators import lookup
from shardforge.operators.mapping import enable_last_member_wins, validate_json
from shardforge.plans import market, storage
from shardforge.sources.templates import parse_mapping

from .conftest import data_dir

ODD = data_dir("odd")


def test_numbers_in_string_fields_keep_their_text(spark):
    mapping = parse_mapping("item", {"properties": {"name": {"type": "string"}, "tags": {"type": "string"}, "seller": {"properties": {"name": {"type": "string"}}}}})
    values = ["12.0", "1.50", "1e3", "-0", "7", "true", '"1.50"', "123456789012345678901234567890", "0.10000000000000000001"]
    bodies = [f'{{"name": 1, "tags": [{v}, "x", null, {v}], "seller": {{"name": {v}}}, "name": {v}}}' for v in values] + ['{"tags": 2.0}']
    enable_last_member_wins(spark)
    rows = spark.createDataFrame([("k", body) for body in bodies], "_key string, _raw string")
    got = validate_json(rows, mapping, multi_valued={"tags"}).select("_raw", "doc", "_errors").collect()
    for value, row in zip(values, got):
        text = value.strip('"')
        assert (row["doc"]["name"], row["doc"]["seller"]["name"], row["doc"]["tags"], row["_errors"]) == (text, text, [text, "x", None, text], [])
    assert got[-1]["doc"]["tags"] == ["2.0"]


def plan(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_lookups_by_id_read_only_their_shards(spark):
    built = market.build_market(spark, ODD, storage.work_dir(spark, "t-lookup"))
    stored = {r["_id"]: r for r in built.docs().collect()}
    asked = [(i, value, "id") for i, value in enumerate([*list(stored)[:5], list(stored)[0], "nowhere", None])] + [(99, list(stored)[7], "term")]
    log = spark.createDataFrame(asked, "lookup_id long, value string, kind string")
    log.write.parquet(path := storage.work_dir(spark, "t-log"))
    wanted = spark.read.parquet(path).where("kind = 'id'")
    answers = lookup.id_lookups(built, wanted)
    assert {r["lookup_id"]: (r["hit"], r["version"], r["shard"]) for r in answers.collect()} == {
        i: (value in stored, stored[value]["_version"] if value in stored else None, stored[value]["shard"] if value in stored else None)
        for i, value, kind in asked if kind == "id"
    }
    found = lookup.get_by_id(built, wanted, ["title"], id_col="value")
    assert {r["_id"]: r["title"] for r in found.collect()} == {key: json.loads(stored[key]["_source"]).get("title") for key in list(stored)[:5]}
    for df in (answers, found):
        assert re.search(r"PartitionFilters: .*dynamicpruning", plan(df))
