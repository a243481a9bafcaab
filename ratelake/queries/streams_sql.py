"""DuckDB SQL for the final results of the jobs in :mod:`ratelake.queries.streams`."""

from ratelake.queries.elements_sql import (
    FLATTEN_PROVIDER_GROUPS,
    FLATTEN_RATES,
    ITEM_ROW_COUNT,
)
from ratelake.queries.matches_sql import match_rates_sql
from ratelake.queries.reports_sql import DOLLAR_ROWS

STREAM_HOURLY_INTAKE = f"""
SELECT document_id, received_at::DATE AS intake_date, hour(received_at)::INT AS intake_hour, count(*) AS n_items,
  count(*) FILTER (n = 0) AS n_empty_items, sum(n)::BIGINT AS n_rate_rows
FROM (SELECT *, {ITEM_ROW_COUNT} AS n FROM in_network_items) GROUP BY ALL"""

STREAM_MATCH_RATES = match_rates_sql(
    f"(SELECT * FROM ({FLATTEN_RATES}) WHERE billing_code = '0002M')",
    f"({FLATTEN_PROVIDER_GROUPS})",
)

STREAM_CURRENT_RATES = f"""
SELECT payer_name, plan_name, billing_code, document_id, edition_date, count(*) AS n_rows,
  min(negotiated_rate) AS min_rate, avg(negotiated_rate) AS mean_rate, max(negotiated_rate) AS max_rate
FROM {DOLLAR_ROWS} JOIN rate_documents USING (document_id) GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number()
  OVER (PARTITION BY payer_name, plan_name, billing_code ORDER BY edition_date DESC, document_id DESC) = 1"""

STREAM_LINK_REFERENCES = """
SELECT item_id, entry_id, i.document_id, coalesce(id, 0) AS provider_group_id, count(*) AS n_citations
FROM (SELECT *, unnest(r.provider_references) AS id
  FROM (SELECT item_id, document_id, received_at, unnest(negotiated_rates) AS r FROM in_network_items)) i
JOIN provider_references e ON e.document_id = i.document_id AND coalesce(e.provider_group_id, 0) = coalesce(id, 0)
WHERE abs(epoch_us(i.received_at) - epoch_us(e.received_at)) <= 48 * 3600e6 GROUP BY 1, 2, 3, 4"""
