"""Test that splitting a JSON document yields the same elements regardless of read buffer boundaries."""

import gzip
import io
import json
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.sources.cutter import cut_batches, split_document, cut_values
from tests.brute_force import infer_json_type, iter_nested_values
from tests.support import gzip_document

TEXT = st.text('[]{},:"\\ \né\U0001f600a1')
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXT
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXT, children, max_size=3),
)
ARRAYS = st.lists(VALUES, max_size=4)


def split_content(content, window_bytes=64):
    metadata = {}
    return list(split_document(io.BytesIO(content), metadata, window_bytes)), metadata


@settings(deadline=None, database=None)
@given(
    ARRAYS, ARRAYS, VALUES, st.permutations(range(3)), st.integers(1, 80), st.booleans()
)
def test_split_preserves_raw_element_text(
    references, items, unknown_value, order, window_bytes, ensure_ascii
):
    texts = {
        key: [
            json.dumps(value, ensure_ascii=ensure_ascii, indent=1) for value in values
        ]
        for key, values in (("provider_references", references), ("in_network", items))
    }
    members = [
        f'"{key}" : [ {" ,\n".join(values)} ]' for key, values in texts.items()
    ] + [f'"x":{json.dumps(unknown_value)}']
    document = " {" + ",".join(members[index] for index in order) + "}\n"
    elements, metadata = split_content(gzip_document(document), window_bytes)
    assert sorted(elements) == sorted(
        (key, pos, text) for key in texts for pos, text in enumerate(texts[key])
    )
    assert metadata == {
        "n_references": len(references),
        "n_items": len(items),
        "json_bytes": len(document.encode()),
    }


@settings(deadline=None, database=None)
@given(st.dictionaries(TEXT, VALUES, max_size=4), st.integers(1, 80))
def test_fragments_contain_each_value_exactly_once(root, window_bytes):
    counts = Counter()
    for path, _, text in split_document(
        io.BytesIO(gzip_document(root)), {}, window_bytes, cut_values
    ):
        fragment = json.loads(text)
        counts.update(
            [(path, infer_json_type(fragment)), *iter_nested_values(fragment, path)]
        )
    assert counts == Counter(iter_nested_values(root, "$"))


def test_detects_truncation_at_every_offset():
    document = '{"provider_references": [{"a": "]}"}], "in_network": [1.5e3, true]}'
    assert {
        split_content(gzip_document(document[:end]), 7)[1]["defect"]
        for end in range(len(document))
    } == {"bad_json"}
    compressed = gzip_document(document)
    assert {
        split_content(compressed[:end], 7)[1]["defect"]
        for end in range(len(compressed))
    } == {"bad_gzip"}


def test_invalid_utf8_is_bad_json():
    assert (
        split_content(gzip.compress(b'{"in_network": ["\xff"]}'))[1]["defect"]
        == "bad_json"
    )


@pytest.mark.parametrize(
    "start", ['{"in_network": [', '{"unknown": {"deep": [', '{"in_network": [{"a" 1}, ']
)
def test_memory_does_not_grow_with_document_size(start):
    compressed = gzip_document(
        start + ", ".join([json.dumps({"name": "x" * 2000})] * 10_000) + "]}"
    )
    tracemalloc.start()
    for _ in split_document(io.BytesIO(compressed), {}, 1 << 16):
        pass
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2_000_000


@pytest.mark.parametrize(
    "n_files, n_items", [(1, 200_000), (40_000, 0)], ids=["large file", "many files"]
)
def test_task_memory_is_bounded_for_large_inputs(n_files, n_items):
    document = (
        {
            "in_network": [
                {"billing_code": str(n), "rates": [{}]} for n in range(n_items)
            ]
        }
        if n_items
        else {}
    )
    input_batch = pa.record_batch(
        {
            "file_id": list(range(n_files)),
            "content": [gzip_document(document)] * n_files,
        }
    )
    n_rows = (
        sum(
            batch.num_rows
            for batch in cut_batches(iter([input_batch.slice(0, 1)]), cut_values)
        )
        * n_files
    )
    tracemalloc.start()
    try:
        assert (
            sum(
                batch.num_rows for batch in cut_batches(iter([input_batch]), cut_values)
            )
            == n_rows
            >= n_files + n_items
        )
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()
