"""Which fields JSON records carry, at any depth.

A record's values are visited level by level: each step replaces the values still
open by what they hold. All steps work inside the record's own row, so nothing is
shuffled before the fields are counted, and a record with a very long list costs no
other task. Levels are visited a few at a time; deeper records go through further
rounds, each on a stored table of the rows that still have open values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.functions import jsonx
from crmforge.session import written

LEVELS_PER_ROUND = 4
OPEN = "array<struct<path:string,value:variant>>"
FOUND = "array<struct<path:string,type:string>>"


def json_type(value: Column) -> Column:
    """``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    first = F.substring(F.to_json(value), 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))


def _held(entry: Column) -> Column:
    """What an object's fields or an array's elements hold, with their paths."""
    value, path = entry["value"], entry["path"]
    fields = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")), lambda field: F.struct(
        F.when(path == "", field["key"]).otherwise(F.concat(path, F.lit("."), field["key"])).alias("path"), field["value"].alias("value")))
    elements = F.transform(jsonx.variant_array(value), lambda element: F.struct(
        F.concat(path, F.lit("[]")).alias("path"), element.alias("value")))
    return F.coalesce(fields, elements, F.array().cast(OPEN))


def payload_profile(records: DataFrame) -> DataFrame:
    """Per resource, path and JSON type: how many records have such a value, and the first and last run that show it.

    A path joins names with ``.`` and marks the elements of an array with ``[]``.
    Records that are not objects are left out; a field counts once per record.
    """
    spark = records.sparkSession
    rows = records.where(json_type(F.col("item")) == "object").select(
        "run_at", "resource", F.array().cast(FOUND).alias("found"),
        F.array(F.struct(F.lit("").alias("path"), F.col("item").alias("value"))).cast(OPEN).alias("open"))
    finished = []
    while True:
        for _ in range(LEVELS_PER_ROUND):
            rows = rows.withColumn("open", F.flatten(F.transform("open", _held)))
            kinds = F.transform("open", lambda entry: F.struct(entry["path"].alias("path"), json_type(entry["value"]).alias("type")))
            rows = rows.withColumn("found", F.array_union("found", kinds))
        rows = written(spark, rows, "profiled")
        finished.append(rows.where(F.size("open") == 0).drop("open"))
        rows = rows.where(F.size("open") > 0)
        if rows.isEmpty():
            break
    every = finished[0]
    for part in finished[1:]:
        every = every.unionByName(part)
    return every.select("run_at", "resource", F.explode("found").alias("f")).groupBy("resource", "f.path", "f.type").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("run_at").alias("first_run_at"), F.max("run_at").alias("last_run_at"))
