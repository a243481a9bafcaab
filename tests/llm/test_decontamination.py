import hashlib
import re

import pytest

from ratelake.llm import decontamination, queries, queries_sql
from ratelake.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, generate_text
from tests.test_plans import get_query_plan

BENCHMARK_ITEMS = [
    (10, " ".join(generate_text(1, 120).split()[20:45]).upper()),
    (9, ", ".join(generate_text(1, 120).split()[40:70])),
    (9, ", ".join(generate_text(1, 120).split()[40:70])),
    (2, "One!"),
    (3, "ab ab ab"),
    (None, " ".join(generate_text(4, 70).split()[-10:])),
    (4, " ".join(generate_text(5, 30_000).split()[-12:])),
    (5, None),
    (6, "?!"),
    (7, " ".join(generate_text(3, 90).split()[:9]) + " other"),
]


@pytest.fixture(scope="module")
def items(table_of):
    return table_of(BENCHMARK_ITEMS, "item_id long, text string")


def test_report_matches_brute_force_and_sql(
    spark, sample_dir, sample_documents, sample_rows, sample_db
):
    expected = [
        (
            doc_id,
            n_words,
            sum(stop - start for start, stop in spans),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(spans),
        )
        for doc_id, n_words, spans, item_ids in brute_force.contamination(
            sample_documents, sample_rows("benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    sql_rows = sample_db.execute(queries_sql.CONTAMINATION_REPORT).fetchall()
    assert (
        to_multiset(queries.contamination_report(spark, sample_dir))
        == to_multiset(expected)
        == to_multiset(sql_rows)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 8000])
def test_edge_cases_with_single_and_multiple_scans(
    odd_docs, items, max_broadcast_bytes
):
    result_df = find_contamination(
        odd_docs, items, max_broadcast_bytes=max_broadcast_bytes
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.contamination(EDGE_CASE_DOCUMENTS, BENCHMARK_ITEMS)
    )


def test_drop_contaminated_leaves_clean_rows_unchanged(odd_docs, items):
    clean_rows = [
        row
        for row in odd_docs.collect()
        if not next(brute_force.contamination([row[:2]], BENCHMARK_ITEMS))[2]
    ]
    result_df = drop_contaminated(odd_docs, items)
    assert 0 < len(clean_rows) < len(EDGE_CASE_DOCUMENTS)
    assert (result_df.columns, to_multiset(result_df)) == (
        odd_docs.columns,
        to_multiset(clean_rows),
    )


def test_cut_contaminated_spans_removes_only_matched_words(table_of, items):
    docs_df = table_of(
        [
            (1, "- Keep, ONE; this\nab-ab ab. And one"),
            (2, "one"),
            (3, "Clean."),
            (4, None),
        ]
    )
    expected = [(1, "- Keep, this\nAnd "), (2, ""), (3, "Clean."), (4, None)]
    assert to_multiset(cut_contaminated_spans(docs_df, items)) == to_multiset(expected)


def test_empty_tables(odd_docs, no_docs, items):
    assert find_contamination(no_docs, items).isEmpty()
    assert to_multiset(cut_contaminated_spans(odd_docs, items.limit(0))) == to_multiset(
        odd_docs
    )


def test_scan_uses_broadcast_join_and_no_python_udfs(no_docs, items):
    plan = get_query_plan(
        decontamination._find_window_matches(
            no_docs, decontamination._build_benchmark_windows(items, 10)
        )
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Arrow|Pandas|SortMergeJoin|NestedLoop", plan)
