"""DuckDB SQL for the jobs in :mod:`ratelake.queries.matches`."""

from ratelake.queries.elements_sql import FLATTEN_PROVIDER_GROUPS, FLATTEN_RATES

_REGISTRY_RECORDS = """(SELECT DISTINCT npi, org_name, last_name, first_name, city, state, zip, phone, taxonomy_code
  FROM provider_registry)"""


def match_rates_sql(rates: str, members: str) -> str:
    return f"""
SELECT r.document_id, p.*, provider_group_id, tin_type, tin_value, negotiated_rate, billing_code, billing_code_type,
  negotiation_arrangement, negotiated_type, billing_class
FROM {rates} r
JOIN (SELECT DISTINCT * FROM {members}) m ON m.document_id = r.document_id AND provider_group_id = provider_reference
JOIN {_REGISTRY_RECORDS} p ON p.npi = m.npi"""


def _empty_as_null_sql(*columns: str) -> str:
    return ", ".join(f"nullif({name}, '') AS {name}" for name in columns)


DISTINCT_REGISTRY = (
    f"SELECT *, count(*) OVER (PARTITION BY npi) AS n_records FROM {_REGISTRY_RECORDS}"
)

MATCH_PROVIDER_GROUPS = "SELECT DISTINCT * FROM group_members WHERE npi IN (SELECT npi FROM provider_registry)"

MATCH_RATES_ALL_CODES = match_rates_sql("rate_rows", "group_members")

MATCH_PUBLISHED_FILES = match_rates_sql(
    f"""(SELECT * REPLACE (round(negotiated_rate, 6) AS negotiated_rate,
    {_empty_as_null_sql("billing_code_type", "negotiation_arrangement", "negotiated_type", "billing_class")})
  FROM ({FLATTEN_RATES}) WHERE billing_code = '0002M')""",
    f"(SELECT * REPLACE ({_empty_as_null_sql('tin_type', 'tin_value')}) FROM ({FLATTEN_PROVIDER_GROUPS}))",
)

MATCH_SUMMARY = f"""
SELECT billing_code, count(*) AS n_records, count(DISTINCT npi) AS n_npis,
  count(DISTINCT (document_id, provider_group_id)) AS n_groups
FROM ({MATCH_RATES_ALL_CODES}) GROUP BY ALL"""

MATCH_FUNNEL = f"""
SELECT document_id, count(*) AS n_rate_rows, count(*) FILTER (n IS NULL) AS n_dangling,
  count(*) FILTER (n = 0) AS n_unregistered, count(*) FILTER (n > 0) AS n_matched,
  coalesce(sum(n), 0)::BIGINT AS n_output_rows
FROM rate_rows LEFT JOIN (
  SELECT document_id, provider_group_id AS provider_reference, count(p.npi) AS n
  FROM (SELECT DISTINCT * FROM group_members) m LEFT JOIN {_REGISTRY_RECORDS} p ON p.npi = m.npi GROUP BY ALL
) USING (document_id, provider_reference) GROUP BY ALL"""
