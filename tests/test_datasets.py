"""Tests for Avro, JSON Lines, part files, snapshots, file inventories and sampling."""

import json
import math
import os

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import (
    assert_rows_equal,
    at,
    configured,
    create_input_df,
    read_text,
    fetch_sql_rows,
)
from trendstream.operators.json_schema import describe_fields, profile_fields
from trendstream.operators.sampling import sample_by_key, sample_rows
from trendstream.plans.datasets.queries import sample_records
from trendstream.sources import avro, datasets
from trendstream.sources.tables import read_table
from trendstream.sources.text_files import read_delimited
from trendstream.stores.quarantine import Quarantine


def make_files(root, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return str(root)


@pytest.mark.parametrize("codec", avro.CODECS)
def test_avro_round_trip_preserves_schema_and_values(spark, tiny_dir, tmp_path, codec):
    posts_df = read_table(spark, tiny_dir, "posts")
    avro.write_avro(posts_df, str(tmp_path / "posts"), codec)
    (avro_file,) = tmp_path.glob("posts/*.avro")
    assert codec.replace("none", "null").encode() in avro_file.read_bytes()[:4000]
    loaded_df = avro.read_avro(spark, str(avro_file))
    assert loaded_df.schema == posts_df.schema
    assert_rows_equal(loaded_df, posts_df)


def test_avro_parts_are_read_by_number(spark, tmp_path):
    avro.write_avro(spark.range(0, 6, numPartitions=3), str(tmp_path / "numbers"))
    assert_rows_equal(
        avro.read_avro(spark, str(tmp_path / "numbers"), parts=[1]), [[2], [3]]
    )


def test_write_avro_requires_explicit_overwrite(spark, tmp_path):
    path = str(tmp_path / "numbers")
    avro.write_avro(spark.range(3), path)
    with pytest.raises(FileExistsError):
        avro.write_avro(spark.range(5), path)
    assert avro.read_avro(spark, path).count() == 3
    avro.write_avro(spark.range(5), path, overwrite=True)
    assert avro.read_avro(spark, path).count() == 5


def test_json_export_is_compact_and_lossless(spark, tmp_path):
    schema = "time timestamp, gone string, inner struct<all: array<binary>>"
    df = spark.createDataFrame([(at(0.000001), None, ([bytes(range(256))],))], schema)
    avro.write_avro(df, str(tmp_path / "avro"))
    avro.write_json_lines(
        avro.read_avro(spark, str(tmp_path / "avro")), str(tmp_path / "json")
    )
    line = read_text(tmp_path / "json")
    assert line.startswith('{"time":"2024-03-09T00:00:00.000001Z","gone":null,')
    assert json.loads(line)["inner"]["all"][0].encode("latin-1") == bytes(range(256))


def test_schema_inference_merges_fields_from_all_lines(spark, tmp_path):
    lines = [
        '{"n":1,"N":1.0,"mixed":{"a":true},"big":9223372036854775808,"gone":null,"none":{}}',
        '{"n":2e0,"mixed":"text","2nd-list":[[1,null],[]],"deep":[{"z":"a","b":-0}]}',
        "{cut",
        " ",
    ]
    lines_df = create_input_df(spark, "feed_lines", [{"line": line} for line in lines])
    path = tmp_path / "avro"
    quarantine = Quarantine(spark, str(tmp_path / "held"))
    field_profile = avro.infer_and_convert_to_avro(
        lines_df, "connection_id", str(path), quarantine
    )

    assert {row.path: row[1:] for row in describe_fields(field_profile).collect()} == {
        "n": ("double", 2),
        "N": ("double", 1),
        "big": ("double", 1),
        "mixed": ("string", 2),
        "mixed.a": ("boolean", 1),
        "none": ("record", 1),
        "2nd-list": ("array", 1),
        "2nd-list[]": ("array", 2),
        "2nd-list[][]": ("long", 1),
        "deep": ("array", 1),
        "deep[]": ("record", 1),
        "deep[].z": ("string", 1),
        "deep[].b": ("long", 1),
    }
    saved_schema = StructType.fromJson(
        json.loads((path / avro.SCHEMA_FILE).read_text())
    )
    assert saved_schema.names == ["2nd-list", "N", "big", "deep", "mixed", "n", "none"]
    assert_rows_equal(
        avro.read_avro(spark, str(path)).select(
            "_2nd_list", "N", "n_", "mixed", "deep"
        ),
        [
            (None, 1.0, 1.0, '{"a":true}', None),
            ([[1, None], []], None, 2.0, "text", [(0, "a")]),
        ],
    )
    assert_rows_equal(quarantine.read().select("raw"), [[b"{cut"]])


def test_part_files_are_selected_by_number_in_filename(spark, tmp_path):
    names = [
        "part-00002.txt",
        "part-m-3",
        "part-r-017[x]",
        "part-2-more",
        "part-x-4",
        "other",
    ]
    dataset_dir = make_files(tmp_path, {name: name for name in names})
    assert_rows_equal(
        datasets.read_parts(spark, dataset_dir, [2, 17], "text"),
        [("part-00002.txt", 2), ("part-2-more", 2), ("part-r-017[x]", 17)],
    )
    assert datasets.read_parts(spark, dataset_dir, file_format="text").count() == 4
    assert sorted(datasets.sample_part_numbers(spark, dataset_dir, 3)) == [2, 3, 17]
    with pytest.raises(FileNotFoundError, match="no part 4"):
        datasets.read_parts(spark, dataset_dir, [2, 4], "text")
    with pytest.raises(ValueError, match="only 3"):
        datasets.sample_part_numbers(spark, dataset_dir, 4)


def test_latest_resolves_by_newest_mtime_then_smallest_name(spark, tmp_path):
    root = make_files(
        tmp_path, {f"{name}/data": name for name in ("a/9", "b/1", "b/2", "b/3")}
    )
    (tmp_path / "empty").mkdir()
    for name, mtime in {
        "a": 1,
        "empty": 1,
        "b": 2,
        "a/9": 9,
        "b/1": 3,
        "b/2": 4,
        "b/3": 4,
    }.items():
        os.utime(tmp_path / name, (mtime, mtime))
    assert datasets.resolve_latest(spark, f"{root}/#LATEST/1") == f"{root}/b/1"
    assert_rows_equal(
        datasets.read_latest(spark, f"{root}/#LATEST{{2}}", "text"), [["b/2"]]
    )
    with pytest.raises(FileNotFoundError):
        datasets.resolve_latest(spark, f"{root}/empty/#LATEST")
    with pytest.raises(NotADirectoryError):
        datasets.resolve_latest(spark, f"{root}/#LATEST{{4}}")


def test_read_delimited_preserves_record_contents(spark, tmp_path):
    records = [" a\r\né ", "<EO", "ÿ" * 1_200_000, "<"]
    (tmp_path / "data").write_bytes("<EOR>".join([*records, "", ""]).encode("latin-1"))
    result_df = read_delimited(spark, str(tmp_path), "<EOR>", "ISO-8859-1")
    assert_rows_equal(result_df, [[record] for record in records])


def test_read_delimited_preserves_leading_bytes_matching_utf8_bom(spark, tmp_path):
    files = {"a b+%41": ["ï»¿abc", *["ï»¿d"] * 300], "only": ["ï»¿"], "plain": ["ï»"]}
    for name, records in files.items():
        (tmp_path / name).write_bytes("|".join(records).encode("latin-1"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result_df = read_delimited(spark, str(tmp_path), "|", "ISO-8859-1")
        assert_rows_equal(
            result_df, [[record] for records in files.values() for record in records]
        )


def test_profile_fields_handles_deeply_nested_json(spark):
    line = '{"a":' * 13 + '[1,"x",2.0,{}]' + "}" * 13
    field_profile = profile_fields(
        create_input_df(spark, "feed_lines", [{"line": line}] * 2)
    )
    parent_fields = [(".".join("a" * depth), "record", 2) for depth in range(1, 13)]
    deepest_path = ".".join("a" * 13)
    assert_rows_equal(
        describe_fields(field_profile),
        [
            *parent_fields,
            (deepest_path, "array", 2),
            (f"{deepest_path}[]", "string", 8),
        ],
    )


def test_inventory_skips_hidden_and_empty_files(spark, tmp_path):
    contents = {
        "top": "1",
        "a b/one": "22",
        "a b/c/two": "4444",
        "a b/_meta": "x",
        "d/empty": "",
    }
    root = make_files(tmp_path, contents | {".hidden/file": "x"})
    files_df = datasets.list_files(spark, root)
    assert_rows_equal(
        files_df.select("path", "size"), [("top", 1), ("a b/one", 2), ("a b/c/two", 4)]
    )
    assert datasets.list_files(spark, root, max_depth=1).count() == 2
    totals_df = datasets.aggregate_directory_stats(files_df, max_depth=1).drop(
        "last_modified"
    )
    assert_rows_equal(totals_df, [("", 0, 7, 3), ("a b", 1, 6, 2)])


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000)
    sample_df = sample_rows(df, 0.2, 1, ["id"])
    assert_rows_equal(sample_rows(df.repartition(3), 0.2, 1, ["id"]), sample_df)
    assert (
        sample_df.intersect(sample_rows(df, 0.2, 2, ["id"])).count()
        < sample_df.count() / 2
    )


def test_larger_key_sample_is_superset_of_smaller_sample(spark):
    df = spark.range(900).select((col("id") % 300).alias("key"))
    small_df, large_df = (sample_by_key(df, fraction, "key") for fraction in (0.1, 0.3))
    assert small_df.exceptAll(large_df).isEmpty()
    assert_rows_equal(small_df.groupBy("key").count().select("count").distinct(), [[3]])


def test_sample_records_query(spark, data_dir):
    sample = [tuple(row) for row in sample_records(spark, data_dir).collect()]
    population = fetch_sql_rows(
        data_dir, "SELECT * EXCLUDE (record_key, utf8_value) FROM records"
    )
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    for group in {row[:size] for row in population for size in (0, 1, 2)}:
        n, k = (
            sum(row[: len(group)] == group for row in rows)
            for rows in (population, sample)
        )
        assert abs(k - 0.1 * n) <= 1.5 * math.sqrt(n) + 2
