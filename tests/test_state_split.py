"""Splitting by state shuffles items and provider references once and preserves their order. Test data is synthetic."""

import gzip
import json

import pytest

from ratelake.plans.publishing import split_by_state
from ratelake.schemas import ITEM_SCHEMA, WHOLE, record
from ratelake.session import default_setting
from tests.task_metrics import capture_task_metrics

ITEMS = record(
    document_id=WHOLE,
    item_id=WHOLE,
    **{field.name: field.dataType for field in ITEM_SCHEMA},
)
PROVIDER_SCHEMA = "document_id long, provider_group_id long, npi string, tin_type string, tin_value string"
PRICES = [{"negotiated_rate": 5.0}, None]


def make_rate(*group_ids, prices=PRICES):
    return {"provider_references": list(group_ids), "negotiated_prices": prices}


def item(name, *rates):
    return {"name": name, "negotiated_rates": list(rates)}


def write_and_read_items(spark, output_dir, states_by_group, items):
    providers = spark.createDataFrame(
        [(1, group, str(group), "ein", "1") for group in states_by_group],
        PROVIDER_SCHEMA,
    )
    registry = [
        (str(group), state)
        for group, states in states_by_group.items()
        for state in states
    ]
    registry = spark.createDataFrame(registry, "npi string, state string")
    rows = [
        {"document_id": document_id, "item_id": item_id, **fields}
        for document_id, item_id, fields in items
    ]
    split_by_state(
        providers,
        spark.createDataFrame(rows, ITEMS),
        registry,
        "document_id",
        str(output_dir),
    )
    documents = {
        path.name: json.loads(gzip.decompress(path.read_bytes()))
        for path in output_dir.rglob("*.json.gz")
    }
    return {name: document["in_network"] for name, document in documents.items()}


def test_references_are_shuffled_once_and_items_are_not_shuffled_per_state(
    spark, tmp_path
):
    n_items = 2000
    states = [f"S{n}" for n in range(10)]
    with default_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ), capture_task_metrics(spark) as tasks:
        actual = write_and_read_items(
            spark,
            tmp_path,
            {1: states},
            [(1, n, item("a", make_rate(1))) for n in range(n_items)],
        )
    assert actual == {
        f"state_{state}.json.gz": [item("a", make_rate(1))] * n_items
        for state in states
    }
    assert sum(task.rows_shuffled for task in tasks) < 1.5 * n_items * len(states)


@pytest.mark.parametrize(
    "setting",
    [
        ("spark.sql.autoBroadcastJoinThreshold", "-1"),
        ("spark.sql.autoBroadcastJoinThreshold", "10m"),
        ("spark.sql.requireAllClusterKeysForCoPartition", "true"),
    ],
)
def test_ordering_and_edge_cases_are_independent_of_join_strategy(
    spark, tmp_path, setting
):
    item_ids = range(-1500, 4500, 7)
    items = [
        (1, n, item(str(n), make_rate(2, 1), make_rate(2))) for n in reversed(item_ids)
    ]
    items += [
        (
            1,
            5000,
            item(
                "odd",
                None,
                make_rate(),
                make_rate(1, prices=[]),
                make_rate(1, prices=None),
                make_rate(1, None, 9, 1),
            ),
        ),
        *[(1, 5001, item("same id", make_rate(1)))] * 2,
        (1, 5002, item("no rates")),
        (1, 5003, {"name": "null rates"}),
        (1, None, item("no id", make_rate(1))),
        (None, 5004, item("no document", make_rate(1))),
    ]
    with default_setting(spark, *setting), default_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        actual = write_and_read_items(
            spark, tmp_path, {0: ["MA"], 1: ["ma", "MA", None], 2: ["NY"]}, items
        )
    # Items with the same ID share their provider references.
    edge_case_items = [
        item("odd", make_rate(1, 0, 1)),
        *[item("same id", make_rate(1, 1))] * 2,
    ]
    assert actual == {
        "state_MA.json.gz": [item(str(n), make_rate(1)) for n in item_ids]
        + edge_case_items,
        "state_NY.json.gz": [
            item(str(n), make_rate(2), make_rate(2)) for n in item_ids
        ],
    }


def test_document_without_items_is_still_written(spark, tmp_path):
    assert write_and_read_items(spark, tmp_path, {1: ["MA"]}, []) == {
        "state_MA.json.gz": []
    }
