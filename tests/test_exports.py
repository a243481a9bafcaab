"""Check the names and contents of exported files against a pure-Python reference implementation."""

import gzip
import json
from collections import Counter, defaultdict

import pytest

from ratelake.queries import exports
from ratelake.queries.elements_sql import FLATTEN_PROVIDER_GROUPS
from ratelake.schemas import PROVIDER_ROW_SCHEMA, RATE_ROW_SCHEMA
from tests.brute_force import (
    ITEM_TEXT_COLUMNS,
    get_field,
    flatten_item,
    encode_name_part,
    table,
)
from tests.support import assert_rows_equal, read_csv_folder


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: drop_nulls(child) for key, child in value.items() if child is not None
        }
    return list(map(drop_nulls, value)) if isinstance(value, list) else value


def test_publish_named_files_is_idempotent(spark, data_dir, db, tmp_path):
    items = table(data_dir, "in_network_items")
    entries = table(data_dir, "provider_references")
    expected = defaultdict(
        list,
        {f"{row['document_id']}/provider_groups.csv": [] for row in items + entries},
    )
    for document_id, group_id, *text_fields in db.execute(
        FLATTEN_PROVIDER_GROUPS
    ).fetchall():
        expected[f"{document_id}/provider_groups.csv"].append(
            (str(group_id), *text_fields)
        )
    for item in items:
        for group_id, amount, *text_fields in flatten_item(item):
            name = f"{item['document_id']}/in_network_{encode_name_part(text_fields[0])}.csv"
            expected[name].append((str(group_id), f"{amount:.6f}", *text_fields))

    def summarize_file(name, rows):
        max_rate = max(float(row[1]) for row in rows) if "in_network" in name else None
        return name, int(name.split("/")[0]), len(rows), max_rate

    exports.publish_named_files(spark, data_dir, str(tmp_path), "a b/%")
    listing = exports.publish_named_files(spark, data_dir, str(tmp_path), "a b/%")
    assert_rows_equal(listing, [summarize_file(*file) for file in expected.items()])
    for name, (header, *rows) in read_csv_folder(tmp_path / "a b/%").items():
        assert (
            header
            == (RATE_ROW_SCHEMA if "in_network" in name else PROVIDER_ROW_SCHEMA).names
        )
        assert Counter(map(tuple, rows)) == Counter(expected[name])


def test_write_error_fails_the_job(spark, odd_dir, tmp_path):
    (tmp_path / "bucket").write_text("a file where a folder is needed")
    with pytest.raises(Exception, match="(?i)director"):
        exports.publish_named_files(spark, odd_dir, str(tmp_path / "bucket"))


def filter_items_by_provider_ids(items, group_ids):
    for item in items:
        rates = [
            {
                "provider_references": matched_ids,
                "negotiated_prices": rate["negotiated_prices"],
            }
            for rate in get_field(item, "negotiated_rates")
            if (
                matched_ids := [
                    ref or 0
                    for ref in get_field(rate, "provider_references")
                    if (ref or 0) in group_ids
                ]
            )
            and get_field(rate, "negotiated_prices")
        ]
        if rates:
            yield drop_nulls(
                {
                    **{name: item[name] for name in ITEM_TEXT_COLUMNS},
                    "negotiated_rates": rates,
                }
            )


def test_split_documents_by_state(spark, data_dir, db, tmp_path):
    states_by_npi = defaultdict(set)
    items_by_document = defaultdict(list)
    for npi, state in db.execute(
        "SELECT npi, state FROM provider_registry WHERE state IS NOT NULL"
    ).fetchall():
        states_by_npi[npi].add(state.encode().upper().decode())
    for item in sorted(
        table(data_dir, "in_network_items"), key=lambda item: item["item_id"]
    ):
        items_by_document[item["document_id"]].append(item)
    rosters = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for document_id, group_id, npi, *tin in db.execute(
        FLATTEN_PROVIDER_GROUPS
    ).fetchall():
        for state in states_by_npi[npi]:
            rosters[document_id, state][group_id][tuple(tin)].add(npi)

    result = exports.split_documents_by_state(spark, data_dir, str(tmp_path))
    expected = []
    for (document_id, state), roster in rosters.items():
        entries = [
            {
                "provider_group_id": group_id,
                "provider_groups": [
                    {"npi": npis, "tin": {"type": tin_type, "value": tin_value}}
                    for npis, (tin_type, tin_value) in sorted(
                        (sorted(npis), tin) for tin, npis in roster[group_id].items()
                    )
                ],
            }
            for group_id in sorted(roster)
        ]
        state_items = list(
            filter_items_by_provider_ids(items_by_document[document_id], roster)
        )
        gzip_bytes = (
            tmp_path / f"{document_id}/state_{encode_name_part(state)}.json.gz"
        ).read_bytes()
        assert json.loads(gzip.decompress(gzip_bytes)) == {
            "provider_references": entries,
            "in_network": state_items,
        }
        n_npis = sum(
            len(npis) for groups in roster.values() for npis in groups.values()
        )
        n_rates = sum(len(item["negotiated_rates"]) for item in state_items)
        n_rows = sum(map(len, map(flatten_item, state_items)))
        expected.append(
            (
                document_id,
                state,
                len(entries),
                n_npis,
                len(state_items),
                n_rates,
                n_rows,
            )
        )
    assert_rows_equal(result, expected)
