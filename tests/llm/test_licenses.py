"""Check license scans against a brute-force search and SPDX expressions against Python operators. Notices are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratelake.llm import license_terms, queries
from ratelake.llm.license_terms import (
    COPYLEFT,
    LIMITED_USE,
    NO_GRANT,
    PERMISSIVE,
    RESTRICTIONS,
    WEAK_COPYLEFT,
)
from ratelake.llm.licenses import LicensePolicy, filter_by_license, scan_licenses
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    with_conflicting_columns,
)

BASE_LABELS = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
SPDX_TAG = "SPDX-License-Identifier:"
LICENSE_CASES = [
    (
        "MIT\n * LICENSE mit-license; submit license, mit licenses, mit license",
        ["mit"],
        PERMISSIVE,
    ),
    ("ends with mit", [], 0.0),
    ("license at the start", [], 0.0),
    ("GNU Lesser General Public License", ["gpl", "lgpl"], WEAK_COPYLEFT),
    (
        "the General Public License v2 or later, or (at your option) the MIT License",
        ["gpl", "mit"],
        PERMISSIVE,
    ),
    (
        "the General Public License v2 or later. The MIT License",
        ["gpl", "mit"],
        COPYLEFT,
    ),
    (
        "MIT License for code or tests; manuals: General Public License",
        ["gpl", "mit"],
        COPYLEFT,
    ),
    (
        "GPLv2 with the Classpath Exception",
        ["classpath-exception", "gpl"],
        WEAK_COPYLEFT,
    ),
    ("Java threw a classpath exception", ["classpath-exception"], 0.0),
    ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], LIMITED_USE),
    ("© Someone. All rights reserved.", ["all-rights-reserved"], NO_GRANT),
    ("All rights reserved. BSD License", ["all-rights-reserved", "bsd"], PERMISSIVE),
    (
        f"/* {SPDX_TAG} (GPL-2.0+ OR MIT) AND Apache-2.0 */",
        ["apache", "gpl", "mit"],
        PERMISSIVE,
    ),
    (
        f"<!-- {SPDX_TAG} CC-BY-NC-SA-4.0 OR BSD-3-Clause -->",
        ["bsd", "cc-by", "cc-by-nc"],
        PERMISSIVE,
    ),
    (
        f"é {SPDX_TAG} MIT. Pictures: CC BY-ND",
        ["cc-by", "cc-by-nd", "mit"],
        LIMITED_USE,
    ),
    (
        f"{SPDX_TAG} GPL-2.0-only WITH Linux-syscall-note\r\nor MIT",
        ["gpl", "linux-syscall-note"],
        WEAK_COPYLEFT,
    ),
    (f"{SPDX_TAG} MIT\n{SPDX_TAG} LicenseRef-Own", ["mit", "unknown"], LIMITED_USE),
    (f"{SPDX_TAG} (MIT OR", ["mit"], LIMITED_USE),
    (SPDX_TAG, [], LIMITED_USE),
    ("MIT is no SPDX license identifier here", [], 0.0),
    (f"{SPDX_TAG} {'(0BSD OR ' * 20_000}MIT{')' * 20_000}", ["0bsd", "mit"], 0.0),
    ("x" * 3_000_000 + " Apache License", ["apache"], PERMISSIVE),
]
ROWS = [(100 + index, text) for index, (text, *_) in enumerate(LICENSE_CASES)]


def expected_base_row(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_LABELS.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_report(report_df, documents):
    rows = report_df.collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        expected_base_row(*document) for document in documents
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_query_matches_brute_force_search(spark, sample_dir, sample_documents):
    assert_report(queries.license_report(spark, sample_dir), sample_documents)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS + ROWS, []], ids=["odd", "empty"])
def test_query_handles_edge_cases_and_empty_table(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_report(queries.license_report(spark, str(tmp_path)), rows)


def test_labels_and_scores_spdx_tags_and_notices(table_of):
    result_df = (
        scan_licenses(with_conflicting_columns(table_of(ROWS)))
        .orderBy("doc_id")
        .select("labels", "score")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (labels, score) for _, labels, score in LICENSE_CASES
    ]


def test_filters_rows_by_custom_policy(table_of):
    rows = [
        (1, None),
        (2, "MIT License"),
        (2, "MIT License"),
        (3, "Apache License"),
        (4, "Nur FÜR Kunden"),
    ]
    docs_df = with_conflicting_columns(table_of(rows))
    policy = LicensePolicy(
        {"customers": ["nur fÜr kunden"]}, {"customers": NO_GRANT, "apache": COPYLEFT}
    )
    filtered_df = filter_by_license(docs_df, policy=policy)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        row[:2] for row in filtered_df.collect()
    ) == to_multiset(rows[:3])


@given(st.lists(st.sampled_from(["mit", "gpl", "and", "or", "(", ")"]), max_size=9))
def test_parser_accepts_only_well_formed_expressions(tokens):
    symbols = "".join(
        {"mit": "x", "gpl": "x", "and": "+", "or": "+"}.get(token, token)
        for token in tokens
    )
    n_reduced = 1
    while n_reduced:
        symbols, n_reduced = re.subn(r"x\+x|\(x\)", "x", symbols)
    assert (license_terms.to_postfix(tokens) is not None) == (symbols == "x")


@given(
    st.recursive(
        st.sampled_from(["mit", "gpl"]),
        lambda term: st.tuples(term, st.sampled_from(["and", "or"]), term).map(" ".join)
        | term.map("( {} )".format),
    )
)
def test_precedence_matches_python_boolean_operators(expression):
    is_permissive = eval(expression, {"mit": True, "gpl": False})
    assert (
        license_terms.evaluate_expression(expression.split(), RESTRICTIONS).restriction
        == PERMISSIVE
    ) == is_permissive


@pytest.mark.parametrize(
    "expression, postfix",
    [
        ("a or b with c and d", "a b c with d and or"),
        ("( a or b ) with c", None),
        ("a with ( c )", None),
        ("a with b with c", None),
        ("a ) or ( b", None),
    ],
)
def test_with_operator_has_highest_precedence_and_requires_two_identifiers(
    expression, postfix
):
    assert license_terms.to_postfix(expression.split()) == (postfix and postfix.split())
