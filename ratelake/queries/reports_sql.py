"""DuckDB SQL for the jobs in :mod:`ratelake.queries.reports` that have a deterministic result."""

from ratelake.queries.elements_sql import trim_sql

DOLLAR_ROWS = """(SELECT *, provider_reference AS provider_group_id FROM rate_rows
  WHERE billing_code IS NOT NULL AND negotiated_type IN ('negotiated', 'fee schedule') AND negotiated_rate > 0)"""
BASE_ROWS = f"(SELECT * FROM {DOLLAR_ROWS} WHERE billing_class = 'professional' AND billing_code_modifier IS NULL)"
_MEMBER_ROWS = f"(SELECT * FROM {BASE_ROWS} JOIN group_members USING (document_id, provider_group_id))"
TIN_ROWS = f"(SELECT * FROM {_MEMBER_ROWS} WHERE tin_value IS NOT NULL)"
PROVIDER_CODES = """(SELECT DISTINCT npi, tin_value, billing_code FROM rate_rows r JOIN group_members m
  ON r.document_id = m.document_id AND provider_reference = provider_group_id WHERE billing_code IS NOT NULL)"""
LISTED_MEMBERS = (
    "(SELECT * FROM group_members WHERE regexp_full_match(npi, '[0-9]{10}'))"
)
_AFFILIATIONS = f"""(SELECT DISTINCT tin_value, npi FROM {LISTED_MEMBERS}
  WHERE tin_value IS NOT NULL AND npi <> '9999999999')"""
_MARKETS = """(SELECT DISTINCT npi, state, taxonomy_code FROM provider_registry
  WHERE state IS NOT NULL AND taxonomy_code IS NOT NULL)"""


def _editions_cte(rows: str) -> str:
    return f"""editions AS (
  SELECT payer_name, plan_name, edition_date, max(document_id) AS document_id,
    row_number() OVER (PARTITION BY payer_name, plan_name ORDER BY edition_date) AS edition_no
  FROM rate_documents WHERE document_id IN (SELECT document_id FROM {rows}) GROUP BY 1, 2, 3)"""


_EDITION_PRICES_CTE = f"""{_editions_cte("rate_rows")}, prices AS (
  SELECT payer_name, plan_name, edition_no, tin_value, billing_code, min(negotiated_rate) AS rate
  FROM {TIN_ROWS} JOIN editions USING (document_id) GROUP BY ALL
), compared AS (
  SELECT payer_name, plan_name, edition_no, tin_value, billing_code, o.rate AS old_rate, n.rate AS new_rate
  FROM prices n FULL JOIN (SELECT * REPLACE (edition_no + 1 AS edition_no) FROM prices) o
  USING (payer_name, plan_name, edition_no, tin_value, billing_code))"""

REFERENCE_INTEGRITY = """WITH r AS (SELECT *, provider_reference AS group_id FROM rate_rows),
  m AS (SELECT *, provider_group_id AS group_id FROM group_members)
SELECT document_id, group_id, 'no_members' AS problem, count(*) AS n_rows, count(DISTINCT billing_code) AS n_distinct
FROM r ANTI JOIN m USING (document_id, group_id) GROUP BY 1, 2
UNION ALL
SELECT document_id, group_id, 'no_rates', count(*), count(DISTINCT npi)
FROM m ANTI JOIN r USING (document_id, group_id) GROUP BY 1, 2"""

UNREGISTERED_NPIS = f"""
SELECT npi,
  CASE WHEN {trim_sql("npi")} IN (SELECT npi FROM provider_registry) THEN 'padded'
    WHEN NOT regexp_full_match(npi, '[0-9]{{10}}') THEN 'bad_format'
    WHEN (24 + list_sum([d // 10 + d % 10
      FOR d IN [(ascii(npi[i]) - 48) * (1 + i % 2) FOR i IN range(1, 11)]])) % 10 > 0
    THEN 'bad_check_digit' ELSE 'not_listed' END AS cause,
  count(*) AS n_rows, count(DISTINCT (document_id, provider_group_id)) AS n_groups,
  count(DISTINCT document_id) AS n_documents
FROM group_members ANTI JOIN provider_registry USING (npi) GROUP BY npi"""

CONFLICTING_PRICES = """
SELECT * EXCLUDE (negotiated_rate), count(DISTINCT negotiated_rate) AS n_amounts, count(*) AS n_rows,
  min(negotiated_rate) AS min_rate, max(negotiated_rate) AS max_rate
FROM rate_rows GROUP BY ALL HAVING n_amounts > 1"""

COMPACT_RATE_ROWS = """
SELECT document_id, billing_code, sum(n)::BIGINT AS n_before, count(*) AS n_after, n_before - n_after AS n_removed
FROM (SELECT *, count(*) AS n FROM rate_rows GROUP BY ALL) GROUP BY 1, 2"""

RATE_OUTLIERS = f"""
SELECT document_id, provider_reference, billing_code, billing_class, billing_code_modifier, negotiated_rate,
  median_rate, negotiated_rate / median_rate AS ratio, CASE WHEN ratio > 10 THEN 'high' ELSE 'low' END AS direction
FROM (SELECT *, quantile_disc(negotiated_rate, 0.5)
  OVER (PARTITION BY billing_code, billing_class, billing_code_modifier) AS median_rate FROM {DOLLAR_ROWS})
WHERE ratio > 10 OR ratio < 0.1"""

SHARED_FEE_SCHEDULES = """
SELECT document_id, provider_reference, len(lines) AS n_lines, count(*) OVER alike AS n_sharing,
  min(provider_reference) OVER alike AS schedule_reference
FROM (SELECT document_id, provider_reference, list_sort(list(DISTINCT (negotiated_rate, billing_code, billing_code_type,
  negotiation_arrangement, negotiated_type, billing_class, billing_code_modifier))) AS lines
  FROM rate_rows GROUP BY ALL)
WINDOW alike AS (PARTITION BY document_id, lines)"""

OFF_SPECIALTY_RATES = f"""WITH coded AS (
  SELECT * FROM {PROVIDER_CODES} JOIN provider_registry USING (npi) WHERE taxonomy_code IS NOT NULL)
SELECT *, n_providers / n_specialty AS share, 20 * n_providers < n_specialty AS off_specialty
FROM (SELECT taxonomy_code, billing_code, count(DISTINCT npi) AS n_providers FROM coded GROUP BY ALL)
JOIN (SELECT taxonomy_code, count(DISTINCT npi) AS n_specialty FROM coded GROUP BY ALL) USING (taxonomy_code)"""

FREQUENT_RATE_AMOUNTS = """
SELECT negotiated_rate, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM rate_rows WHERE negotiated_type IN ('negotiated', 'fee schedule')
GROUP BY 1 QUALIFY 500 * approx_rows >= total_rows"""

RATE_DISTRIBUTION_BY_CODE = f"""
SELECT billing_code, billing_class, billing_code_modifier, count(*) AS n_rows, min(negotiated_rate) AS min_rate,
  quantile_cont(negotiated_rate, 0.25) AS p25, median(negotiated_rate) AS median,
  quantile_cont(negotiated_rate, 0.75) AS p75, quantile_cont(negotiated_rate, 0.9) AS p90,
  max(negotiated_rate) AS max_rate, avg(negotiated_rate) AS mean_rate
FROM {DOLLAR_ROWS} GROUP BY ALL"""

STATE_RATE_BENCHMARKS = f"""WITH paid AS (SELECT * FROM {_MEMBER_ROWS} JOIN {_MARKETS} USING (npi)), observed AS (
  SELECT 'specialty' AS level, billing_code, state, taxonomy_code, npi, negotiated_rate FROM paid
  UNION SELECT 'state', billing_code, state, NULL, npi, negotiated_rate FROM paid
  UNION SELECT 'all', billing_code, NULL, NULL, npi, negotiated_rate FROM paid)
SELECT level, billing_code, state, taxonomy_code, count(DISTINCT npi) AS n_providers, count(*) AS n_observations,
  min(negotiated_rate) AS min_rate, median(negotiated_rate) AS median_rate, max(negotiated_rate) AS max_rate
FROM observed GROUP BY ALL"""

CHEAPEST_PROVIDERS_BY_AREA = f"""
SELECT billing_code, area, row_number() OVER (PARTITION BY billing_code, area ORDER BY rate, npi)::INT AS place,
  npi, rate, payer_name
FROM (SELECT billing_code, zip[:3] AS area, npi, min(negotiated_rate) AS rate,
    first(payer_name ORDER BY negotiated_rate, payer_name) AS payer_name
  FROM {_MEMBER_ROWS} JOIN provider_registry USING (npi) JOIN rate_documents USING (document_id)
  WHERE regexp_matches(zip, '^[0-9]{{5}}')
    AND edition_date = (SELECT max(edition_date) FROM rate_documents SEMI JOIN rate_rows USING (document_id))
  GROUP BY ALL)
QUALIFY place <= 5"""

PAYER_PRICE_COMPARISON = f"""
SELECT edition_date, tin_value, billing_code, count(*) AS n_payers,
  first(payer_name ORDER BY rate, payer_name) AS low_payer, min(rate) AS low_rate,
  first(payer_name ORDER BY rate DESC, payer_name) AS high_payer, max(rate) AS high_rate, high_rate / low_rate AS spread
FROM (SELECT edition_date, tin_value, billing_code, payer_name, min(negotiated_rate) AS rate
  FROM {TIN_ROWS} JOIN rate_documents USING (document_id) GROUP BY ALL)
GROUP BY 1, 2, 3 HAVING n_payers > 1"""

TIN_RATE_RANKS = f"""
SELECT *, count(*) OVER peers AS n_tins, rank() OVER (peers ORDER BY rate) AS rate_rank,
  percent_rank() OVER (peers ORDER BY rate) AS percentile, max(rate) OVER peers - rate AS gap_to_top
FROM (SELECT document_id, billing_code, tin_value, max(negotiated_rate) AS rate FROM {TIN_ROWS} GROUP BY ALL)
WINDOW peers AS (PARTITION BY document_id, billing_code)"""

MODIFIER_PRICE_RATIOS = f"""WITH lowest AS (
  SELECT document_id, provider_reference, billing_code, billing_class, billing_code_modifier,
    min(negotiated_rate) AS rate FROM {DOLLAR_ROWS} GROUP BY ALL)
SELECT payer_name, billing_code_modifier, count(*) AS n_ratios, count(*) FILTER (ratio < 1) AS n_lower,
  median(ratio) AS median_ratio
FROM (SELECT *, rate / min(rate) FILTER (billing_code_modifier IS NULL)
  OVER (PARTITION BY document_id, provider_reference, billing_code, billing_class) AS ratio FROM lowest)
JOIN rate_documents USING (document_id) WHERE ratio IS NOT NULL AND billing_code_modifier IS NOT NULL GROUP BY ALL"""

APPROX_RATE_PERCENTILES = f"""
SELECT billing_code, sum(weight)::BIGINT AS total_weight,
  min(negotiated_rate) FILTER (running >= 0.1::DOUBLE * total) AS p10,
  min(negotiated_rate) FILTER (running >= 0.5::DOUBLE * total) AS p50,
  min(negotiated_rate) FILTER (running >= 0.9::DOUBLE * total) AS p90,
  min(negotiated_rate) FILTER (running >= 0.99::DOUBLE * total) AS p99
FROM (SELECT *, sum(weight) OVER (PARTITION BY billing_code ORDER BY negotiated_rate) AS running,
    sum(weight) OVER (PARTITION BY billing_code) AS total
  FROM {DOLLAR_ROWS}
  JOIN (SELECT document_id, provider_group_id, count(DISTINCT npi) AS weight FROM group_members GROUP BY ALL)
  USING (document_id, provider_group_id))
GROUP BY ALL"""

RATE_CHANGES_BETWEEN_EDITIONS = f"""WITH {_EDITION_PRICES_CTE}
SELECT payer_name, plan_name, edition_date, tin_value, billing_code,
  CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed'
    WHEN new_rate > old_rate THEN 'raised' ELSE 'lowered' END AS change_type, old_rate, new_rate
FROM compared JOIN editions USING (payer_name, plan_name, edition_no)
WHERE edition_no > 1 AND old_rate IS DISTINCT FROM new_rate"""

MERGE_RATE_HISTORY = f"""WITH {_EDITION_PRICES_CTE}, runs AS (
  SELECT payer_name, plan_name, tin_value, billing_code, rate, min(edition_date) AS valid_from,
    max(edition_no) + 1 AS edition_no
  FROM (SELECT *, edition_no - row_number()
      OVER (PARTITION BY payer_name, plan_name, tin_value, billing_code, rate ORDER BY edition_no) AS island
    FROM prices JOIN editions USING (payer_name, plan_name, edition_no))
  GROUP BY 1, 2, 3, 4, 5, island)
SELECT payer_name, plan_name, tin_value, billing_code, valid_from, edition_date AS valid_to, rate
FROM runs LEFT JOIN editions USING (payer_name, plan_name, edition_no)"""

PLAN_PRICE_TREND = f"""WITH {_EDITION_PRICES_CTE}
SELECT *, 100 * product(coalesce(step_ratio, 1))
  OVER (PARTITION BY payer_name, plan_name ORDER BY edition_date) AS price_index
FROM (SELECT payer_name, plan_name, edition_date, count(new_rate / old_rate) AS n_compared,
    exp(avg(ln(new_rate / old_rate))) AS step_ratio
  FROM editions LEFT JOIN compared USING (payer_name, plan_name, edition_no) GROUP BY ALL)"""

NETWORK_CHURN = f"""WITH {_editions_cte("group_members")}, networks AS (
  SELECT payer_name, plan_name, edition_date, coalesce(list(DISTINCT npi) FILTER (npi IS NOT NULL), []) AS npis
  FROM editions LEFT JOIN {LISTED_MEMBERS} USING (document_id) GROUP BY ALL
), compared AS (
  SELECT *, lag(edition_date) OVER by_date AS previous_date, lag(npis) OVER by_date AS previous,
    flatten(list(npis) OVER (by_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earlier
  FROM networks WINDOW by_date AS (PARTITION BY payer_name, plan_name ORDER BY edition_date))
SELECT payer_name, plan_name, edition_date, previous_date, len(npis) AS n_providers,
  len(npis) - n_stayed AS n_joined, len(previous) - n_stayed AS n_left,
  len(list_intersect(npis, earlier)) - n_stayed AS n_returned
FROM (SELECT *, CASE WHEN previous IS NOT NULL THEN len(list_intersect(npis, previous)) END AS n_stayed
  FROM compared)"""

PAYER_NETWORK_OVERLAP = f"""WITH networks AS (
  SELECT edition_date, payer_name, list(DISTINCT npi) AS npis
  FROM {LISTED_MEMBERS} JOIN rate_documents USING (document_id) GROUP BY ALL)
SELECT edition_date, a.payer_name AS payer_a, b.payer_name AS payer_b, len(a.npis) AS n_a, len(b.npis) AS n_b,
  len(list_intersect(a.npis, b.npis)) AS n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM networks a JOIN networks b USING (edition_date) WHERE a.payer_name < b.payer_name"""

NETWORK_COVERAGE = f"""
SELECT d.document_id, state, taxonomy_code, count(*) AS n_registered, count(m.npi) AS n_in_network,
  n_in_network / n_registered AS coverage
FROM (SELECT DISTINCT document_id FROM group_members) d CROSS JOIN {_MARKETS} k
LEFT JOIN (SELECT DISTINCT document_id, npi FROM group_members) m ON m.document_id = d.document_id AND m.npi = k.npi
GROUP BY 1, 2, 3"""

CANONICAL_PROVIDER_GROUPS = """
SELECT document_id, provider_group_id, first(document_id) OVER in_order AS canonical_document_id,
  first(provider_group_id) OVER in_order AS canonical_group_id, len(roster) AS n_members,
  count(*) OVER (PARTITION BY roster) AS n_copies
FROM (SELECT document_id, provider_group_id, list_sort(list(DISTINCT (npi, tin_type, tin_value))) AS roster
  FROM group_members GROUP BY ALL)
WINDOW in_order AS (PARTITION BY roster ORDER BY document_id, provider_group_id)"""

MARKET_CONCENTRATION = f"""
SELECT state, taxonomy_code, sum(n)::BIGINT AS n_affiliations, count(*) AS n_tins, 10000 * sum(share * share) AS hhi,
  first(tin_value ORDER BY n DESC, tin_value) AS top_tin, max(share) AS top_share
FROM (SELECT state, taxonomy_code, tin_value, count(DISTINCT npi) AS n,
    n / sum(n) OVER (PARTITION BY state, taxonomy_code) AS share
  FROM group_members JOIN {_MARKETS} USING (npi) WHERE tin_value IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY ALL"""

PROVIDER_ORGANIZATIONS = f"""WITH RECURSIVE links AS (
  SELECT DISTINCT a.tin_value AS one, b.tin_value AS other FROM {_AFFILIATIONS} a JOIN {_AFFILIATIONS} b USING (npi)
), reach AS (
  SELECT one, other FROM links UNION SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one
), labelled AS (SELECT one AS tin_value, min(other) AS organization FROM reach GROUP BY ALL)
SELECT tin_value, organization, n_tins, n_npis FROM labelled JOIN (
  SELECT organization, count(DISTINCT tin_value) AS n_tins, count(DISTINCT npi) AS n_npis
  FROM labelled JOIN {_AFFILIATIONS} USING (tin_value) GROUP BY ALL) USING (organization)"""

SIMILAR_TIN_ROSTERS = f"""WITH rosters AS (
  SELECT *, count(*) OVER (PARTITION BY tin_value) AS n FROM {_AFFILIATIONS} QUALIFY n >= 3)
SELECT a.tin_value AS tin_a, b.tin_value AS tin_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
  n_shared / (n_a + n_b - n_shared) AS jaccard
FROM rosters a JOIN rosters b USING (npi) WHERE a.tin_value < b.tin_value
GROUP BY 1, 2, 3, 4 HAVING 5 * n_shared >= 4 * (n_a + n_b - n_shared)"""
