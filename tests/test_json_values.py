"""Check that JSON values are extracted and typed consistently regardless of VARIANT compatibility (synthetic data)."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.analytics.deliveries import find_schema_violations, profile_fields
from ratelake.sources import cutter, json_values
from tests.brute_force import (
    ITEM_SCHEMA,
    infer_json_type,
    find_type_mismatches,
    iter_nested_values,
)
from tests.support import assert_rows_equal, make_document, create_files_df
from tests.test_cutter import VALUES

IDS = f'[1, -0, 1.0, 1e0, 1e999, {2**63 - 1}, {2**63}, {-(2**63)}, "1", true, null, [1], {{"a": 1}}]'
FIELDS = f'"name": 5, "negotiated_rates[]": 5, "negotiated_rates": [7, {{"provider_references": {IDS}}}]'
UNKNOWN_FIELD_VALUES = [
    *("[" * depth + "0" + "]" * depth for depth in (0, 6, 7, 8, 50)),
    "1" * 2000,
    json.dumps({f"key {n}": n for n in range(1000)}),
    json.dumps("x" * 9_000_000),
]
ITEMS = [f'{{{FIELDS}, "x": {unknown}}}' for unknown in UNKNOWN_FIELD_VALUES]


@pytest.fixture
def no_splitting_in_python(monkeypatch):
    def fail_on_nonempty_batch(batches, **_):
        if any(len(batch) for batch in batches):
            raise RuntimeError("an ordinary element was split in Python")
        return iter(())

    monkeypatch.setattr(cutter, "split_batches", fail_on_nonempty_batch)


def test_typical_documents_skip_python_fallback(spark, no_splitting_in_python):
    files = create_files_df(spark, make_document(5))
    violations = find_schema_violations(files)
    assert (
        "EvalPython" not in violations._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(
        violations.select("path", "found"), [("$.in_network[0].billing_code", "number")]
    )
    assert_rows_equal(
        profile_fields(files).select("path", "kind"),
        list(set(iter_nested_values(make_document(5), "$"))),
    )


def test_schema_violations_are_independent_of_unknown_fields(spark):
    files = create_files_df(
        spark, f'{{"provider_references": [], "in_network": [{",".join(ITEMS)}]}}'
    )
    expected = [
        row
        for n, item in enumerate(ITEMS)
        for row in find_type_mismatches(
            json.loads(item), ITEM_SCHEMA, f"$.in_network[{n}]"
        )
    ]
    assert_rows_equal(
        find_schema_violations(files).select("path", "fault", "expected", "found"),
        expected,
    )


def test_explode_values_emits_one_row_per_value(spark):
    texts = list(ITEMS)

    @settings(deadline=None, database=None)
    @given(VALUES, st.booleans())
    def collect_examples(value, ensure_ascii):
        text = json.dumps(value, ensure_ascii=ensure_ascii)
        texts.extend([text, "[" * 8 + text + "]" * 8])

    collect_examples()
    expected = []
    for n, value in enumerate(map(json.loads, texts)):
        expected += [
            (n, "", infer_json_type(value)),
            *((n, *node) for node in iter_nested_values(value, "")),
        ]
    # Cover a duplicate key, and two keys that collide once their unpaired surrogates are replaced.
    rows = [
        *enumerate(texts),
        (-1, '{"?": 1, "?": []}'),
        (-2, '{"\\ud800": 1, "\\ud801": []}'),
    ]
    expected += [
        (n, *node)
        for n in (-1, -2)
        for node in [("", "object"), (".?", "number"), (".?", "array")]
    ]
    values = json_values.explode_values(
        spark.createDataFrame(rows, "n int, element string")
    )
    assert_rows_equal(values.selectExpr("n", "array_join(steps, '')", "kind"), expected)


def test_explode_values_handles_nulls_duplicates_and_empty_containers(spark):
    schema = "n int, element string"
    text = '[[], [{"": {}}, null], 7]'
    nodes = [
        ("", "array"),
        ("[0]", "array"),
        ("[1]", "array"),
        ("[1][0]", "object"),
        ("[1][0].", "object"),
    ]
    nodes += [("[1][1]", "null"), ("[2]", "number")]
    elements = spark.createDataFrame(
        [(1, text), (1, text), (None, "{}"), (2, None), (3, "null")], schema
    )
    values = json_values.explode_values(elements, numbered=True).selectExpr(
        "n", "array_join(steps, '')", "kind"
    )
    assert_rows_equal(
        values,
        [(1, *node) for node in nodes * 2]
        + [(None, "", "object"), (2, "", None), (3, "", "null")],
    )
    assert json_values.explode_values(spark.createDataFrame([], schema)).isEmpty()


def test_all_levels_explode_in_one_codegen_stage_regardless_of_key_count(
    spark, no_splitting_in_python
):
    text = json.dumps({f"key {n}": [n] for n in range(1000)})
    values = json_values.explode_values(
        spark.createDataFrame([(text,)], "element string").repartition(2)
    )
    assert len(values.collect()) == 2001
    plan = values._jdf.queryExecution().executedPlan().toString()
    stage_ids = re.findall(r"\*\((\d+)\) Generate variant_explode", plan)
    assert len(stage_ids) == json_values._MAX_NESTING and len(set(stage_ids)) == 1


def test_profile_fields_decompresses_each_file_once(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_cut_values = cutter.cut_values

    def cut_values_spy(window, outline):
        call_count.add(1)
        return original_cut_values(window, outline)

    monkeypatch.setattr(cutter, "cut_values", cut_values_spy)
    profile = profile_fields(
        create_files_df(spark, make_document(5), make_document(6))
    ).collect()
    assert {row.n_files for row in profile} == {2}
    assert call_count.value == 2
