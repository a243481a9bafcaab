"""Tests for the side outputs that jobs write alongside their results. The malformed inputs are synthetic."""

import json

from ratelake.analytics.networks import map_canonical_groups, deduplicate_rosters
from ratelake.plans import loading
from ratelake.schemas import REGISTRY_HEADERS
from ratelake.sources.documents import catalog_files, list_documents
from ratelake.sources.tables import load_table
from tests.support import (
    assert_rows_equal,
    create_files_df,
    gzip_document,
    collect_rows,
)


def test_files_that_cannot_be_sharded_are_recorded_as_unreadable(spark, tmp_path):
    files = create_files_df(
        spark, '{"in_network": [ {"a": 1} ]}', '{"in_network": [{}, {}, {', "[]"
    )
    assert_rows_equal(
        loading.shard_documents(files, str(tmp_path)),
        [(1, "in_network", 0, '{"a": 1}')],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unreadable"),
        [(2, "bad_json"), (3, "root_not_object")],
    )


def test_invalid_elements_are_quarantined_with_position_and_raw_text(spark, tmp_path):
    loading.load_with_quarantine(
        create_files_df(spark, '{"in_network": [{"name": "a"}, {"name":  5}]}'),
        str(tmp_path),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(1, "in_network", 1, '{"name":  5}')],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/items").select("pos", "name"), [(0, "a")]
    )


def test_invalid_lines_are_quarantined_with_raw_text_and_error_type(spark, tmp_path):
    file_row = (
        1,
        1,
        "in_network/in_network_A.csv",
        "header\n1,2.5,A,,,,,\n1,x,A,,,,,\n1,2",
    )
    files = spark.createDataFrame(
        [file_row], ["file_id", "run_id", "file_path", "content"]
    )
    loading.import_rate_files(files, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(1, 2, "1,x,A,,,,,", "malformed"), (1, 3, "1,2", "cut")],
    )


def test_incomplete_extracts_report_missing_headers(spark, tmp_path):
    headers = list(REGISTRY_HEADERS.values())
    extracts = spark.createDataFrame(
        [(1, ",".join(headers)), (2, ",".join(headers[1:]))], ["file_id", "content"]
    )
    loading.load_registry_extracts(extracts, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/incomplete_extracts"), [(2, ["NPI"])]
    )


def test_deduplicated_rosters_and_mapping_reconstruct_all_members(spark, odd_dir):
    members = load_table(spark, odd_dir, "group_members")
    mapping = map_canonical_groups(members)
    member_columns = ["npi", "tin_type", "tin_value"]
    join_keys = ["canonical_document_id", "canonical_group_id"]
    rosters = deduplicate_rosters(members, mapping).toDF(*join_keys, *member_columns)
    assert rosters.count() < members.distinct().count()
    assert_rows_equal(
        mapping.join(rosters, join_keys).select(members.columns),
        collect_rows(members.distinct()),
    )


def test_catalog_lists_stored_files_and_flags_duplicates(spark, tmp_path):
    for name, plan in [("a", "one"), ("b", "one"), ("c", "two")]:
        (tmp_path / name).write_bytes(gzip_document({"plan_name": plan}))
    catalog = catalog_files(list_documents(spark, [str(tmp_path)]))
    assert_rows_equal(
        catalog.selectExpr("plan_name", "copy_of IS NULL"),
        [("one", True), ("one", False), ("two", True)],
    )
