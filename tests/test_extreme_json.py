"""Check that size and nesting depth never invalidate a document and malformed NPIs are preserved (synthetic data)."""

import json

from ratelake.analytics.deliveries import find_schema_violations, profile_fields
from ratelake.operators.providers import build_provider_rows, resolve_references
from ratelake.sources.documents import read_documents
from ratelake.sources.remote import fetch_responses, recorded_fetcher
from tests.support import PAYLOADS_SCHEMA, assert_rows_equal, create_files_df

DEEPLY_NESTED_ARRAY = "[" * 30_000 + "]" * 30_000
LONG_NUMBER = "1" * 5000
# Malformed NPI values: raw JSON text mapped to its minified form.
TOKENS = {
    "[1, 2.50]": "[1,2.50]",
    '{"b":1,\n "a":2, "b": "] ,\\""}': '{"b":1,"a":2,"b":"] ,\\""}',
    '{ "npi": [ [ ] ] }': '{"npi":[[]]}',
    '["x"]': '["x"]',
    LONG_NUMBER: LONG_NUMBER,
    "1e999": "1e999",
    DEEPLY_NESTED_ARRAY: DEEPLY_NESTED_ARRAY,
}
GROUPS = f'[{{"n\\u0070i": [7.0, {" , ".join(TOKENS)}, null, "[ 8 ]"], "x": [[1]]}}]'


def document(item="", entry="", unknown="0"):
    return (
        f'{{"x": {unknown}, "provider_references": [{entry}], "in_network": [{item}]}}'
    )


def test_accepts_large_and_deeply_nested_values(spark):
    items = [
        json.dumps({"description": "x" * 21_000_000, "x": {"name": 5}}),
        f'{{"x": {DEEPLY_NESTED_ARRAY}, "y": {{"name": 5}}, "description": "deep"}}',
        f'{{"x": {LONG_NUMBER}, "description": "number"}}',
        json.dumps({"k" * 60_000: {"name": 5}, "description": "k" * 2000}),
    ]
    documents = read_documents(
        create_files_df(
            spark, *map(document, items), document("{}", unknown=DEEPLY_NESTED_ARRAY)
        )
    )
    lengths = documents.items.selectExpr("file_id", "length(description)")
    assert_rows_equal(lengths, [(1, 21_000_000), (2, 4), (3, 6), (4, 2000), (5, None)])


def test_validates_and_profiles_deeply_nested_values(spark):
    files = create_files_df(
        spark,
        document(f'{{"name": {DEEPLY_NESTED_ARRAY}}}'),
        document(f'{{"x": {DEEPLY_NESTED_ARRAY[1:]}}}'),
        DEEPLY_NESTED_ARRAY,
    )
    expected = [
        (1, "$.in_network[0].name", "wrong_type"),
        (2, "$", "bad_json"),
        (3, "$", "root_not_object"),
    ]
    assert_rows_equal(
        find_schema_violations(files).select("file_id", "path", "fault"), expected
    )
    assert (
        profile_fields(
            create_files_df(spark, document(unknown="[" * 1500 + "]" * 1500))
        ).count()
        == 1502
    )


def test_preserves_raw_text_of_malformed_npis_in_remote_payloads(spark):
    payloads = spark.createDataFrame(
        [("a", 200, 1, f'{{"provider_groups": {GROUPS}}}')], PAYLOADS_SCHEMA
    )
    entries = read_documents(
        create_files_df(spark, document(entry='{"location": "a"}'))
    ).entries
    references = resolve_references(
        entries, fetch_responses(entries, recorded_fetcher(payloads)), "file_id"
    )
    assert_rows_equal(
        build_provider_rows(references, "file_id").select("npi"),
        [(npi,) for npi in ["7", *TOKENS, "[ 8 ]"]],
    )
