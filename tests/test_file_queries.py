"""Check jobs that read gzipped documents against an in-memory reference implementation."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ratelake.queries import files, streams
from tests import brute_force
from tests.brute_force import SECTION_SCHEMAS, get_field, matches_schema, flatten_item
from tests.support import assert_rows_equal


@pytest.fixture
def delivered(data_dir):
    return brute_force.load_deliveries(data_dir)


def accepted_by_name(deliveries):
    files_by_name = defaultdict(list)
    for file in deliveries:
        if file.ok:
            files_by_name[file.file_name].append(file)
    return files_by_name


def rates_by_code(deliveries):
    grouped_rates = defaultdict(list)
    for file in deliveries:
        for rate in file.rates:
            grouped_rates[rate[2]].append((file, rate[1]))
    return grouped_rates


def test_validate_rate_files(spark, data_dir, delivered):
    assert_rows_equal(
        files.validate_rate_files(spark, data_dir),
        [(f.file_id, f.ok, f.reason) for f in delivered],
    )


def test_locate_file_faults(spark, data_dir, delivered):
    expected = [
        (f.file_id, f.file_name, *fault) for f in delivered for fault in f.faults()
    ]
    assert {(f.file_id, f.reason) for f in delivered if not f.ok} <= {
        (row[0], row[3]) for row in expected
    }
    assert_rows_equal(files.locate_file_faults(spark, data_dir), expected)


def test_profile_document_fields(spark, data_dir, delivered):
    value_counts, file_counts = Counter(), Counter()
    for f in (f for f in delivered if f.root is not None):
        name = f.root.get("reporting_entity_name")
        fields = [
            (name if isinstance(name, str) else None, *field)
            for field in brute_force.iter_nested_values(f.root, "$")
        ]
        value_counts.update(fields)
        file_counts.update(set(fields))
    schema_paths = {
        path
        for path, _ in brute_force.iter_nested_values(
            {key: [schema] for key, schema in SECTION_SCHEMAS.items()}, "$"
        )
    }
    expected = [
        (*key, n, file_counts[key], key[1] in schema_paths)
        for key, n in value_counts.items()
    ]
    assert_rows_equal(files.profile_document_fields(spark, data_dir), expected)


def test_process_rate_files(spark, data_dir, delivered):
    expected = [
        (
            f.file_id,
            f.ok,
            len(f.items),
            f.n_failed,
            len(f.references),
            len(f.providers),
            len(f.rates),
            len(f.codes),
        )
        for f in delivered
    ]
    assert_rows_equal(files.process_rate_files(spark, data_dir), expected)


def test_extract_provider_groups(spark, data_dir, delivered):
    expected = [(f.file_id, *row) for f in delivered for row in f.providers]
    assert_rows_equal(files.extract_provider_groups(spark, data_dir), expected)


def test_extract_rates_by_code(spark, data_dir, delivered):
    assert_rows_equal(
        files.extract_rates_by_code(spark, data_dir),
        [(f.file_id, *row) for f in delivered for row in f.rates],
    )


def test_export_resolved_references(spark, data_dir, delivered):
    def summarize_groups(groups):
        types = [type(npi) for group in groups for npi in get_field(group, "npi")]
        tins = "|".join(
            get_field(get_field(group, "tin"), "value", "") for group in groups
        )
        return (
            len(groups),
            types.count(int) + types.count(float),
            types.count(str),
            types.count(type(None)),
            tins,
        )

    expected = [
        (f.file_id, group_id, *summarize_groups(groups))
        for f in delivered
        for group_id, groups in f.references
    ]
    assert_rows_equal(files.export_resolved_references(spark, data_dir), expected)


def test_publish_outputs(spark, data_dir, delivered):
    provider_counts = [len(f.providers) for f in delivered if f.providers]
    expected = [
        ("in_network", code, len(rows), len({f.file_id for f, _ in rows}))
        for code, rows in rates_by_code(delivered).items()
    ]
    assert_rows_equal(
        files.publish_outputs(spark, data_dir),
        [
            *expected,
            ("provider_groups", None, sum(provider_counts), len(provider_counts)),
        ],
    )


def test_append_rates_across_runs(spark, data_dir, delivered):
    expected = []
    for code, rows in rates_by_code(delivered).items():
        quarters = {
            (f.received_at.year, (f.received_at.month - 1) // 3) for f, _ in rows
        }
        amounts = [amount for _, amount in rows]
        expected.append(
            (
                code,
                len(rows),
                len(quarters),
                len({f.file_id for f, _ in rows}),
                min(amounts),
                max(amounts),
            )
        )
    assert_rows_equal(files.append_rates_across_runs(spark, data_dir), expected)


def test_resume_stopped_run(spark, data_dir, delivered):
    expected = [
        (
            f.file_id,
            1 if f.received_at < datetime(2025, 4, 1) else 2,
            f.ok,
            len(f.providers),
            len(f.rates),
        )
        for f in delivered
    ]
    assert_rows_equal(files.resume_stopped_run(spark, data_dir), expected)


def test_upsert_redelivered_files(spark, data_dir, delivered):
    latest_files = [
        max(group, key=lambda f: (f.received_at, f.file_id))
        for group in accepted_by_name(delivered).values()
    ]
    expected = [
        (
            f.file_name,
            f.file_id,
            len(f.providers),
            len(f.rates),
            max((r[1] for r in f.rates), default=None),
        )
        for f in latest_files
    ]
    assert_rows_equal(files.upsert_redelivered_files(spark, data_dir), expected)


def test_stream_ingest_files(spark, data_dir, delivered):
    expected = []
    for name, group in accepted_by_name(delivered).items():
        versions = {f.content: f for f in group}.values()
        n_providers = sum(len(f.providers) for f in versions)
        n_rates = sum(len(f.rates) for f in versions)
        expected.append((name, len(versions), n_providers, n_rates))
    assert_rows_equal(streams.stream_ingest_files(spark, data_dir), expected)


def test_shards_are_exact_substrings_of_source(spark, data_dir, delivered):
    shards = files.shard_rate_files(spark, data_dir).collect()
    expected = {
        (f.file_id, key, pos): value
        for f in delivered
        for key, array in f.arrays().items()
        for pos, value in enumerate(array)
    }
    source_texts = {f.file_id: f.text for f in delivered}
    assert len(shards) == len(expected)
    assert {tuple(shard[:3]): json.loads(shard.element) for shard in shards} == expected
    assert all(
        shard.element in source_texts[shard.file_id]
        and shard.element == shard.element.strip()
        for shard in shards
    )


def test_quarantine_bad_elements(spark, data_dir, delivered):
    expected = []
    for f in delivered:
        for key, array in f.arrays().items():
            invalid_positions = [
                pos
                for pos, value in enumerate(array)
                if not matches_schema(value, SECTION_SCHEMAS[key])
            ]
            n_rows = sum(
                len(flatten_item(v))
                for pos, v in enumerate(array)
                if key == "in_network" and pos not in invalid_positions
            )
            if array:
                expected.append(
                    (
                        f.file_id,
                        key,
                        len(array) - len(invalid_positions),
                        len(invalid_positions),
                        min(invalid_positions, default=None),
                        n_rows,
                    )
                )
    assert_rows_equal(files.quarantine_bad_elements(spark, data_dir), expected)


def test_catalog_rate_files(spark, data_dir, delivered):
    expected = []
    for f in (f for f in delivered if f.root is not None):
        header = [
            f.root.get(key)
            for key in ("reporting_entity_name", "plan_name", "last_updated_on")
        ]
        lengths = [
            len(f.arrays()[key]) if key in f.arrays() else None
            for key in SECTION_SCHEMAS
        ]
        duplicate_of = min(
            (
                other.file_id
                for other in delivered
                if other.content == f.content and other.file_id < f.file_id
            ),
            default=None,
        )
        header_strings = [value if isinstance(value, str) else None for value in header]
        expected.append(
            (f.file_id, *header_strings, len(f.text.encode()), *lengths, duplicate_of)
        )
    assert_rows_equal(files.catalog_rate_files(spark, data_dir), expected)


def test_scan_in_network_items(spark, data_dir, delivered):
    def summarize_item(item):
        rates = get_field(item, "negotiated_rates")
        array_fields = ("negotiated_prices", "provider_references", "provider_groups")
        counts = [
            sum(len(get_field(rate, key)) for rate in rates) for key in array_fields
        ]
        return (
            *(get_field(item, key, "") for key in brute_force.ITEM_TEXT_COLUMNS),
            len(rates),
            *counts,
        )

    expected = [
        (f.file_id, pos, *summarize_item(item))
        for f in delivered
        for pos, item in enumerate(f.items)
    ]
    assert_rows_equal(files.scan_in_network_items(spark, data_dir), expected)


def test_scan_provider_references(spark, data_dir, delivered):
    def summarize_entry(entry):
        location = get_field(entry, "location", "")
        return (
            get_field(entry, "provider_group_id", 0),
            location,
            location != "",
            len(get_field(entry, "provider_groups")),
        )

    entries = {
        f.file_id: get_field(f.root, "provider_references") for f in delivered if f.ok
    }
    expected = [
        (file_id, pos, *summarize_entry(entry))
        for file_id in entries
        for pos, entry in enumerate(entries[file_id])
    ]
    assert_rows_equal(files.scan_provider_references(spark, data_dir), expected)
