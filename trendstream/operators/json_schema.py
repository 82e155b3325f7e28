"""Nested schema inference across all the JSON objects in a table."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    every,
    explode,
    left,
    lit,
    parse_json,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from trendstream.functions.columns import evaluate_once
from trendstream.scratch import materialize, materialize_counting

# Few messages are nested deeper than this, and only those need another pass.
_LEVELS_PER_PASS = 6
# Maps variant type prefixes to value kinds. Other non-null types are numeric and count as doubles.
_KIND_BY_TYPE_PREFIX = {
    "OBJ": "record",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "BIG": "long",
}
_SCALAR_TYPES = {"boolean": BooleanType(), "long": LongType(), "double": DoubleType()}


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the non-null values of each ``kind`` at each path in the JSON objects in ``line``.

    A path is an array of ``steps``: field names, with null for array elements. Each line is
    parsed once, and counts are partially aggregated before the shuffle.
    """
    value = evaluate_once(parse_json("line")).alias("value")
    values = lines.select(array().cast("array<string>").alias("steps"), value)
    profile = None
    while True:
        values = values.withColumn(
            "found", array().cast("array<struct<depth: int, kind: string>>")
        )
        for _ in range(_LEVELS_PER_PASS):
            values = _explode_one_level(values)
        # Append a null sentinel for values nested too deeply for this pass.
        observed_kinds = when(col("value").isNull(), col("found")).otherwise(
            array_append("found", None)
        )
        exploded = values.select("steps", explode(observed_kinds).alias("found"))
        path = F.slice("steps", 1, "found.depth").alias("steps")
        aggregated = exploded.groupBy(path, "found.kind").count()
        counts, num_pending = materialize_counting(aggregated, col("steps").isNull())
        profile = counts if profile is None else profile.union(counts)
        if not num_pending:
            return profile.filter((size("steps") > 0) & col("kind").isNotNull())
        values = materialize(
            values.filter(col("value").isNotNull()).select("steps", "value")
        )


def describe_fields(profile: DataFrame) -> DataFrame:
    """Return ``field_type`` and ``occurrences`` for each ``path``, formatted like ``a.b[].c``."""
    segments = transform(
        "steps", lambda name: coalesce(concat(lit("."), name), lit("[]"))
    )
    path = substr(array_join(segments, ""), lit(2))
    return profile.groupBy(path.alias("path")).agg(
        _common_type().alias("field_type"), F.sum("count").alias("occurrences")
    )


def infer_schema(profile: DataFrame, max_fields: int = 100_000) -> StructType:
    """Infer a schema that fits every object, with all fields nullable and sorted by name.

    Fields with incompatible types and records that are always empty become JSON strings.
    """
    fields = (
        profile.groupBy("steps").agg(_common_type()).limit(max_fields + 1).collect()
    )
    if len(fields) > max_fields:
        raise ValueError(
            f"more than {max_fields} paths: the objects seem to use data as names"
        )
    children = defaultdict(dict)
    for (*parent, step), kind in fields:
        children[tuple(parent)][step] = kind

    def build_type(path: tuple, kind: str) -> DataType:
        child_kinds = children[path]
        if kind == "array":
            return ArrayType(build_type((*path, None), child_kinds.get(None, "string")))
        if kind == "record" and (child_kinds or not path):
            members = sorted(child_kinds.items())
            return StructType(
                [StructField(n, build_type((*path, n), k)) for n, k in members]
            )
        return _SCALAR_TYPES.get(kind, StringType())

    return build_type((), "record")


def _explode_one_level(values: DataFrame) -> DataFrame:
    """Explode each ``value`` into its fields or elements, or null if it has none.

    Only the first child inherits ``found`` plus the parent's kind, which avoids double counting.
    """
    exploded = values.sparkSession.tvf.variant_explode_outer(col("parent").outer())
    parents = values.withColumnRenamed("value", "parent")
    is_leaf = col("pos").isNull()
    # schema_of_variant is cheap on leaves. For containers, the key distinguishes object from array.
    container_prefix = when(col("key").isNull(), "ARR").otherwise("OBJ")
    type_prefix = when(is_leaf, left(schema_of_variant("parent"), lit(3))).otherwise(
        container_prefix
    )
    children = parents.lateralJoin(exploded).withColumn("start", type_prefix)
    kinds = [
        when(col("start") == prefix, kind)
        for prefix, kind in _KIND_BY_TYPE_PREFIX.items()
    ]
    kind = coalesce(*kinds, when(col("start") != "VOI", "double"))
    parent_entry = struct(size("steps").alias("depth"), kind.alias("kind"))
    observed_kinds = (
        when(col("parent").isNull(), col("found"))
        .when(is_leaf | (col("pos") == 0), concat("found", array(parent_entry)))
        .otherwise(array())
    )
    steps = when(is_leaf, col("steps")).otherwise(concat("steps", array("key")))
    return children.select(steps.alias("steps"), "value", observed_kinds.alias("found"))


def _common_type() -> Column:
    """Resolve a group's type: long and double widen to double; any other mix becomes string."""
    kind = col("kind")
    return (
        when(F.min(kind) == F.max(kind), F.min(kind))
        .when(every(kind.isin("long", "double")), "double")
        .otherwise("string")
    )
