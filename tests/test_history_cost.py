"""Check the shuffle cost of incrementally merging an edition into the rate history (synthetic data)."""

from ratelake.plans.history import RateHistory
from tests.task_metrics import capture_task_metrics

N_CODES, N_MONTHS = 2000, 4


def test_merge_shuffles_stored_rows_once_and_not_on_rerun(spark, tmp_path):
    document_ids = spark.range(1, N_MONTHS + 1, 1, 1).toDF("document_id")
    plan_exprs = [
        "'p' AS payer_name",
        "'q' AS plan_name",
        "make_date(2025, int(document_id), 1) AS edition_date",
    ]
    documents = document_ids.selectExpr("*", *plan_exprs)
    members = document_ids.selectExpr("*", "1 AS provider_group_id", "'t' AS tin_value")
    rates = spark.range(0, N_MONTHS * N_CODES, 1, 1).selectExpr(
        f"id div {N_CODES} + 1 AS document_id",
        f"string(id % {N_CODES}) AS billing_code",
        "double(id + 1) AS negotiated_rate",
        "1 AS provider_reference",
        "'negotiated' AS negotiated_type",
        "'professional' AS billing_class",
        "string(null) AS billing_code_modifier",
    )
    history = RateHistory(spark, str(tmp_path))
    for month in range(1, N_MONTHS):
        history.merge(documents.filter(f"document_id = {month}"), rates, members)
    n_stored = history.table.folder.read("rows").count()
    with capture_task_metrics(spark) as merge_metrics:
        history.merge(documents, rates, members)
    with capture_task_metrics(spark) as rerun_metrics:
        history.merge(documents, rates, members)
    assert history.periods().count() == N_MONTHS * N_CODES
    assert (
        0 < sum(task.rows_shuffled for task in merge_metrics) < n_stored + 9 * N_CODES
    )
    assert sum(task.rows_shuffled for task in rerun_metrics) < N_CODES / 10
