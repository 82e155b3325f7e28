"""Read and write Avro datasets, and convert them to and from JSON lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from trendstream.filesystem import FileSystem
from trendstream.functions.codecs import decode_binary_fields
from trendstream.functions.columns import evaluate_once
from trendstream.functions.json_text import (
    LOSSLESS_JSON_OPTIONS,
    is_object,
    parse_object,
)
from trendstream.operators.json_schema import profile_fields, infer_schema
from trendstream.operators.messages import drop_keep_alives
from trendstream.operators.sizing import repartition_if_small
from trendstream.scratch import cached
from trendstream.sources.datasets import get_part_paths, write_dataset
from trendstream.stores.quarantine import MALFORMED_JSON, Quarantine

# Use the class name, since the short name is registered only when the spark-avro package is added.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
CODECS = {"none": "uncompressed", "deflate": "deflate", "snappy": "snappy"}
SCHEMA_FILE = "_schema.json"


def write_avro(
    df: DataFrame,
    path: str,
    codec: str = "none",
    overwrite: bool = False,
    avro_schema: str | None = None,
) -> None:
    """Write an Avro dataset using ``avro_schema`` if given, otherwise the DataFrame's schema."""
    options = {"compression": CODECS[codec]} | (
        {"avroSchema": avro_schema} if avro_schema else {}
    )
    write_dataset(
        df, path, AVRO_FORMAT, "overwrite" if overwrite else "create", **options
    )


def read_avro(
    spark: SparkSession, path: str, parts: Sequence[int] | None = None
) -> DataFrame:
    """Read an Avro file, a directory, or only the part files whose numbers are in ``parts``.

    The result has the stored schema, with column order preserved.
    """
    if parts is None:
        return spark.read.load(path, AVRO_FORMAT)
    return spark.read.load(get_part_paths(spark, path, parts), AVRO_FORMAT)


def json_lines_to_avro(
    lines: DataFrame,
    source: str,
    schema: StructType,
    path: str,
    quarantine: Quarantine,
    codec: str = "deflate",
    overwrite: bool = False,
) -> None:
    """Write one Avro record per JSON object, dropping fields that are not in ``schema``.

    Blank lines are skipped. Other lines that are not JSON objects are quarantined under ``source``.
    """
    parsed = repartition_if_small(drop_keep_alives(lines)).withColumn(
        "record", parse_object("line", schema)
    )
    is_malformed = col("record").isNull()
    with cached(
        parsed.withColumn("line", when(is_malformed, col("line")))
    ) as cached_df:
        valid_df = cached_df.filter(~is_malformed).select(
            col("record").cast(_sanitize_avro_field_names(schema))
        )
        write_avro(valid_df.select("record.*"), path, codec, overwrite)
        quarantine.hold_lines(cached_df.filter(is_malformed), source, MALFORMED_JSON)


def infer_and_convert_to_avro(
    lines: DataFrame,
    source: str,
    path: str,
    quarantine: Quarantine,
    codec: str = "deflate",
    overwrite: bool = False,
) -> DataFrame:
    """Infer a schema from all JSON lines, convert them to Avro, and return their field profile.

    The schema is also saved in the dataset directory, with the original field names.
    """
    validated = repartition_if_small(drop_keep_alives(lines)).withColumn(
        "is_object", evaluate_once(is_object("line"))
    )
    field_profile = profile_fields(validated.filter("is_object"))
    schema = infer_schema(field_profile)
    if schema.fields:
        json_lines_to_avro(lines, source, schema, path, quarantine, codec, overwrite)
    else:
        quarantine.hold_lines(validated.filter("NOT is_object"), source, MALFORMED_JSON)
    FileSystem(lines.sparkSession, path).write_text(
        f"{path}/{SCHEMA_FILE}", schema.json()
    )
    return field_profile


def write_json_lines(records: DataFrame, path: str) -> None:
    """Export Avro records as compact JSON lines, keeping nulls and decoding bytes as ISO-8859-1."""
    decoded_record = decode_binary_fields(struct("*"), records.schema)
    write_dataset(
        records.select(to_json(decoded_record, LOSSLESS_JSON_OPTIONS)), path, "text"
    )


def _sanitize_avro_field_names(data_type: DataType) -> DataType:
    """Return ``data_type`` with field names that are valid in Avro and unique ignoring case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_sanitize_avro_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields = {}
    for field in data_type:
        name = re.sub(r"[^A-Za-z0-9_]|^(?=[0-9]|$)", "_", field.name)
        while name.lower() in fields:
            name += "_"
        fields[name.lower()] = StructField(
            name, _sanitize_avro_field_names(field.dataType)
        )
    return StructType(list(fields.values()))
