"""DuckDB SQL for the jobs in :mod:`ratelake.queries.elements`."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _clean_text_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} IN ('null', '<nil>') THEN '' ELSE {trim_sql(expr)} END"


def _pipe_delimited_sql(array_expr: str) -> str:
    return (
        f"coalesce(array_to_string([coalesce(v, '') FOR v IN {array_expr}], '|'), '')"
    )


_NPI = """CASE WHEN token IS NULL OR token = 'null' THEN '<nil>'
    WHEN token LIKE '"%' THEN json_extract_string(token, '$')
    WHEN regexp_matches(token, '^-?[0-9]') THEN printf('%.0f', try_cast(token AS DOUBLE)) ELSE token END"""
_IS_NPI = "npi NOT IN ('', 'null', '<nil>')"


def _explode_members_sql(source: str) -> str:
    return f"""(SELECT *, {_NPI} AS npi, coalesce(g.tin.type, '') AS tin_type, coalesce(g.tin.value, '') AS tin_value
    FROM (SELECT *, unnest(g.npi) AS token FROM (SELECT *, unnest(provider_groups) AS g FROM {source})))"""


def _json_type_check_sql(path: str, expected_type: str) -> str:
    return f"len([k FOR k IN json_type(body, '$.provider_groups[*]{path}') IF k NOT IN ('NULL', '{expected_type}')]) = 0"


# DuckDB also accepts NaN, Infinity and trailing commas, which are not valid JSON.
_IS_JSON = r"""json_valid(body)
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')"""
_RESPONSES_CTE = f"""answers AS (
  SELECT location,
    CASE WHEN http_status IS NULL THEN 'unreachable' WHEN elapsed_ms > 30000 THEN 'timeout'
      WHEN http_status <> 200 THEN 'bad_status'
      WHEN json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.provider_group_id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(body, '$.location'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.provider_groups'), 'NULL') IN ('NULL', 'ARRAY')
        AND {_json_type_check_sql("", "OBJECT")} AND {_json_type_check_sql(".npi", "ARRAY")} AND {_json_type_check_sql(".tin", "OBJECT")}
        AND {_json_type_check_sql(".tin.type", "VARCHAR")} AND {_json_type_check_sql(".tin.value", "VARCHAR")}
      THEN 'ok' ELSE 'bad_body' END AS outcome,
    from_json(body, '{{"provider_groups": [{{"npi": ["JSON"], "tin": {{"type": "VARCHAR", "value": "VARCHAR"}}}}]}}')
      .provider_groups::STRUCT(npi VARCHAR[], tin STRUCT(type VARCHAR, value VARCHAR))[] AS fetched_groups
  FROM (SELECT DISTINCT location FROM provider_references WHERE location <> '')
  LEFT JOIN (SELECT * REPLACE (CASE WHEN {_IS_JSON} THEN body END AS body) FROM remote_payloads) USING (location)
), entries AS (
  SELECT entry_id, document_id, coalesce(provider_group_id, 0) AS provider_group_id, location, outcome,
    outcome IS NOT NULL AS is_remote, coalesce(outcome = 'ok', true) AS is_usable,
    CASE WHEN outcome IS NULL THEN provider_groups ELSE fetched_groups END AS provider_groups
  FROM provider_references LEFT JOIN answers USING (location))"""

_RATES = """(SELECT * EXCLUDE (negotiated_rates), unnest(negotiated_rates) AS r,
    (generate_subscripts(negotiated_rates, 1) - 1)::INT AS rate_pos FROM in_network_items)"""
_PRICES = f"""(SELECT *, unnest(r.negotiated_prices) AS p, r.provider_groups AS provider_groups,
    coalesce(len(r.provider_references), 0) AS n_ids,
    (generate_subscripts(r.negotiated_prices, 1) - 1)::INT AS price_pos FROM {_RATES})"""
_SERVICE_COLUMNS = """coalesce(billing_code, '') AS billing_code, coalesce(billing_code_type, '') AS billing_code_type,
    coalesce(negotiation_arrangement, '') AS negotiation_arrangement"""
_AMOUNT_COLUMN = "coalesce(p.negotiated_rate, 0) AS negotiated_rate"
_PRICE_TERM_COLUMNS = f"""coalesce(p.negotiated_type, '') AS negotiated_type, coalesce(p.billing_class, '') AS billing_class,
    {_pipe_delimited_sql("p.billing_code_modifier")} AS billing_code_modifier"""
ITEM_ROW_COUNT = "coalesce(list_sum([len(r.negotiated_prices) * len(r.provider_references) FOR r IN negotiated_rates]), 0)"

FETCH_REMOTE_REFERENCES = f"""WITH {_RESPONSES_CTE}
SELECT location, outcome, count(*) AS n_entries,
  max(CASE WHEN outcome = 'ok' THEN coalesce(len(provider_groups), 0) END) AS n_groups
FROM entries WHERE is_remote GROUP BY ALL"""

REMOTE_FETCH_FAILURES = f"""WITH {_RESPONSES_CTE}
SELECT entry_id, document_id, provider_group_id, location, outcome AS reason,
  bool_or(is_usable) OVER (PARTITION BY document_id, provider_group_id) AS id_covered
FROM entries QUALIFY NOT is_usable"""

FLATTEN_PROVIDER_GROUPS = f"""WITH {_RESPONSES_CTE}, resolved AS (
  SELECT * FROM entries WHERE is_usable
  QUALIFY NOT is_remote OR entry_id = max(entry_id) OVER (PARTITION BY document_id, provider_group_id, is_remote))
SELECT document_id, provider_group_id, npi, tin_type, tin_value FROM {_explode_members_sql("resolved")} WHERE {_IS_NPI}"""

FLATTEN_PROVIDER_GROUPS_TRIMMED = f"""
SELECT document_id, coalesce(provider_group_id, 0) AS provider_group_id, {trim_sql("npi")} AS npi, tin_type, tin_value
FROM {_explode_members_sql("provider_references")} WHERE {trim_sql("npi")} <> ''"""

NORMALIZE_NPI_LISTS = f"""
SELECT entry_id, group_pos, {_pipe_delimited_sql("texts")} AS npis, coalesce(len(texts), 0) AS n_npis
FROM (SELECT *, [t FOR t IN [{_NPI} FOR token IN g.npi] IF t <> ''] AS texts
  FROM (SELECT entry_id, unnest(provider_groups) AS g, (generate_subscripts(provider_groups, 1) - 1)::INT AS group_pos
    FROM provider_references))"""

REFERENCE_LOOKUP = f"""WITH {_RESPONSES_CTE}
SELECT document_id, provider_group_id, entry_id, is_remote,
  count(*) OVER (PARTITION BY document_id, provider_group_id) AS n_candidates,
  coalesce(len(provider_groups), 0) AS n_groups, {_pipe_delimited_sql("[g.tin.value FOR g IN provider_groups]")} AS tin_values
FROM entries WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY document_id, provider_group_id ORDER BY is_remote DESC, entry_id DESC) = 1"""

REFERENCE_COUNTS = f"""WITH {_RESPONSES_CTE}
SELECT document_id, count(*) FILTER (NOT is_remote) AS n_local, count(*) FILTER (is_remote) AS n_remote,
  count(*) FILTER (NOT is_usable) AS n_failed,
  count(DISTINCT provider_group_id) FILTER (outcome = 'ok') AS n_remote_resolved,
  n_local + n_remote_resolved AS n_resolved
FROM entries GROUP BY document_id"""

REFERENCE_STATS = f"""
SELECT document_id, n_references, n_groups, n_groups / n_references AS groups_per_reference,
  coalesce(n, 0) AS n_npis, coalesce(n_unique, 0) AS n_unique_npis, n_npis / nullif(n_groups, 0) AS npis_per_group
FROM (SELECT document_id, count(*) AS n_references, coalesce(sum(len(provider_groups)), 0)::BIGINT AS n_groups
  FROM provider_references GROUP BY ALL)
LEFT JOIN (SELECT document_id, count(*) AS n, count(DISTINCT npi) AS n_unique
  FROM {_explode_members_sql("provider_references")} WHERE {_IS_NPI} GROUP BY ALL) USING (document_id)"""

TIN_TYPE_DISTRIBUTION = """
SELECT document_id, coalesce(g.tin.type, '') AS tin_type, count(*) AS n_groups,
  100 * count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS pct
FROM (SELECT document_id, unnest(provider_groups) AS g FROM provider_references) GROUP BY 1, 2"""

FLATTEN_RATES = f"""
SELECT document_id, coalesce(id, 0) AS provider_reference, {_AMOUNT_COLUMN}, {_SERVICE_COLUMNS}, {_PRICE_TERM_COLUMNS}
FROM (SELECT *, unnest(r.provider_references) AS id FROM {_PRICES})"""

FLATTEN_PRICES = f"""
SELECT item_id, rate_pos, price_pos, {_SERVICE_COLUMNS}, {_AMOUNT_COLUMN}, {_PRICE_TERM_COLUMNS}, {_pipe_delimited_sql("p.service_code")} AS service_code,
  coalesce(p.expiration_date, '') AS expiration_date,
  coalesce(p.additional_information, '') AS additional_information, n_ids
FROM {_PRICES}"""

FILTER_FFS_ITEMS = """
SELECT item_id, document_id, coalesce(negotiation_arrangement, '') AS negotiation_arrangement,
  coalesce(billing_code, '') AS billing_code, coalesce(billing_code_type, '') AS billing_code_type,
  coalesce(len(negotiated_rates), 0) AS n_rates
FROM in_network_items WHERE coalesce(negotiation_arrangement, '') IN ('', 'ffs')"""

FILTER_NEGOTIATED_RATES = f"""
SELECT * FROM ({FLATTEN_RATES})
WHERE negotiation_arrangement IN ('', 'ffs') AND negotiated_type IN ('negotiated', 'fee schedule')"""

CLEAN_ITEM_TEXT = f"""
SELECT item_id, {_clean_text_sql("negotiation_arrangement")} AS negotiation_arrangement, {_clean_text_sql("name")} AS name,
  {_clean_text_sql("billing_code_type")} AS billing_code_type,
  {_clean_text_sql("billing_code_type_version")} AS billing_code_type_version,
  {_clean_text_sql("billing_code")} AS billing_code, {_clean_text_sql("description")} AS description
FROM in_network_items"""

CLEAN_PRICE_LISTS = f"""
SELECT item_id, rate_pos, price_pos, {_pipe_delimited_sql("m")} AS modifiers, coalesce(len(m), 0) AS n_modifiers,
  {_pipe_delimited_sql("s")} AS service_codes, coalesce(len(s), 0) AS n_service_codes
FROM (SELECT *, [c FOR c IN [{_clean_text_sql("x")} FOR x IN p.billing_code_modifier] IF c <> ''] AS m,
  [c FOR c IN [{_clean_text_sql("x")} FOR x IN p.service_code] IF c <> ''] AS s FROM {_PRICES})"""

ITEM_COUNTS = f"""
SELECT document_id, count(*) AS n_items, count(*) FILTER (n = 0) AS n_empty_items,
  coalesce(sum(len(negotiated_rates)), 0)::BIGINT AS n_rates,
  coalesce(sum(list_sum([len(r.negotiated_prices) FOR r IN negotiated_rates])), 0)::BIGINT AS n_prices,
  sum(n)::BIGINT AS n_rate_rows, max(n)::BIGINT AS max_item_rows,
  count(DISTINCT coalesce(billing_code, '')) FILTER (n > 0) AS n_codes
FROM (SELECT *, {ITEM_ROW_COUNT} AS n FROM in_network_items) GROUP BY ALL"""

INLINE_GROUP_RATES = f"""
SELECT item_id, document_id, npi, tin_type, tin_value, coalesce(billing_code, '') AS billing_code, {_AMOUNT_COLUMN}, {_PRICE_TERM_COLUMNS}
FROM {_explode_members_sql(_PRICES)} WHERE {_IS_NPI}"""

BILLING_CODE_CATALOG = f"""
SELECT billing_code_type, billing_code, first(name ORDER BY uses DESC, name) FILTER (name <> '') AS name,
  count(DISTINCT nullif(name, '')) AS n_names, count(*) AS n_items, count(DISTINCT document_id) AS n_documents
FROM (SELECT c.*, document_id, count(*) OVER (PARTITION BY c.billing_code_type, c.billing_code, c.name) AS uses
  FROM ({CLEAN_ITEM_TEXT}) c JOIN in_network_items USING (item_id))
WHERE billing_code <> '' GROUP BY 1, 2"""

PRICE_EXPIRY_STATUS = f"""
SELECT document_id,
  CASE WHEN coalesce(ends, '') = '' THEN 'missing'
    WHEN NOT regexp_full_match(ends, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR ends LIKE '0000%'
      OR try_cast(ends AS DATE) IS NULL THEN 'invalid'
    WHEN ends = '9999-12-31' THEN 'open_ended' WHEN try_cast(ends AS DATE) < edition_date THEN 'expired'
    WHEN try_cast(ends AS DATE) <= edition_date + 90 THEN 'expiring' ELSE 'current' END AS status,
  count(*) AS n_prices, count(DISTINCT item_id) AS n_items
FROM (SELECT *, p.expiration_date AS ends FROM {_PRICES}) JOIN rate_documents USING (document_id) GROUP BY ALL"""

PLACE_OF_SERVICE_RATES = f"""WITH placed AS (
  SELECT billing_code, p.negotiated_rate AS rate, n_ids,
    unnest(CASE WHEN len(places) > 0 THEN places ELSE [''] END) AS service_code
  FROM (SELECT *, list_distinct([s FOR s IN p.service_code IF s <> '']) AS places FROM {_PRICES})
  WHERE billing_code <> '' AND n_ids > 0 AND rate > 0 AND p.negotiated_type IN ('negotiated', 'fee schedule'))
SELECT billing_code, service_code, count(*) AS n_prices, sum(n_ids)::BIGINT AS total_weight,
  sum(rate * n_ids) / sum(n_ids) AS mean_rate, min(rate) FILTER (2 * running >= total) AS median_rate
FROM (SELECT *, sum(n_ids) OVER (PARTITION BY billing_code, service_code ORDER BY rate) AS running,
  sum(n_ids) OVER (PARTITION BY billing_code, service_code) AS total FROM placed) GROUP BY ALL"""

RESOLVE_WITHIN_DEADLINE = f"""
WITH queues AS (
  SELECT document_id, count(*) FILTER (location <> '') AS n_remote,
    list([least(greatest(coalesce(elapsed_ms, 0), 0), 30000)::BIGINT] ORDER BY entry_id) FILTER (location <> '') AS ms
  FROM provider_references LEFT JOIN remote_payloads USING (location) GROUP BY document_id
), clocks AS (
  SELECT document_id, n_remote, list_max(list_reduce([[0::BIGINT FOR _ IN range(200)]] || coalesce(ms, []),
    lambda free_at, next: list_sort(free_at[2:] || [free_at[1] + next[1]]))) AS finish_ms
  FROM queues
), written AS (SELECT document_id, count(*) AS n_rows FROM ({FLATTEN_PROVIDER_GROUPS}) GROUP BY document_id)
SELECT clocks.*, finish_ms > 600000 AS timed_out, if(timed_out, 0, coalesce(n_rows, 0)) AS n_provider_rows
FROM clocks LEFT JOIN written USING (document_id)"""
