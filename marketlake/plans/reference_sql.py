"""Reference SQL (DuckDB) stating what the models and reports return.

Each constant is one SELECT over the raw tables registered as views under
their own names (``bronze_overview``, ``bronze_time_series_daily``,
``api_responses``, ``landing_files``). They restate the rules of the Spark
plans with plain windows and joins, independent of the Spark code, and the
tests compare the two. Timestamps are UTC without a zone.
"""

from __future__ import annotations

_ISO = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?"
)


def _compact_time(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}T[0-9]{{6}}Z') "
        f"THEN try_strptime({c}, '%Y%m%dT%H%M%SZ') END)"
    )


def _pull_time(c: str) -> str:
    iso = (
        f"(CASE WHEN regexp_full_match({c}, '{_ISO}') THEN "
        f"CASE WHEN regexp_matches({c}, '[T ][0-9:.]+(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
        f"THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) "
        f"ELSE try_cast({c} AS TIMESTAMP) END END)"
    )
    return f"coalesce({_compact_time(c)}, {iso})"


def _scalar(j: str, key: str) -> str:
    path = f'$."{key}"'
    return (
        f"(CASE WHEN json_type({j}, '{path}') IN ('OBJECT', 'ARRAY') THEN NULL "
        f"ELSE json_extract_string({j}, '{path}') END)"
    )


_TRACKED = "company_name, sector, industry, exchange, country, currency, market_cap"
_TRACKED_ASC = ", ".join(f"{c} NULLS FIRST" for c in _TRACKED.split(", "))
_TRACKED_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _TRACKED.split(", "))
_BAR = "open_price, high_price, low_price, close_price, volume"
_BAR_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _BAR.split(", "))

# Every valid profile pull, typed.
PROFILE_OBSERVATIONS = f"""
WITH src AS (
  SELECT symbol, ingested_at, {_pull_time('ingested_at')} AS pulled_at,
         CASE WHEN json_valid(raw_json) THEN CAST(raw_json AS JSON) END AS j
  FROM bronze_overview
)
SELECT symbol, ingested_at, pulled_at,
       {_scalar('j', 'Symbol')} AS ticker,
       {_scalar('j', 'Name')} AS company_name,
       {_scalar('j', 'Sector')} AS sector,
       {_scalar('j', 'Industry')} AS industry,
       {_scalar('j', 'Exchange')} AS exchange,
       {_scalar('j', 'Country')} AS country,
       {_scalar('j', 'Currency')} AS currency,
       CAST({_scalar('j', 'MarketCapitalization')} AS BIGINT) AS market_cap
FROM src
WHERE {_scalar('j', 'Symbol')} IS NOT NULL
"""

# Newest valid profile per ticker.
LATEST_PROFILES = f"""
WITH obs AS ({PROFILE_OBSERVATIONS}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker ORDER BY pulled_at DESC NULLS LAST, {_TRACKED_DESC}) AS rn
  FROM obs
)
SELECT symbol, ingested_at, pulled_at AS ingested_at_ts, ticker, company_name, sector,
       industry, exchange, country, currency, market_cap
FROM ranked WHERE rn = 1
"""

# Every bar of every price pull, typed.
PRICE_OBSERVATIONS = f"""
WITH src AS (
  SELECT symbol, ingested_at, {_pull_time('ingested_at')} AS ingested_at_ts,
         CAST(raw_json AS JSON) AS j
  FROM bronze_time_series_daily
),
bars AS (
  SELECT symbol, ingested_at, ingested_at_ts, k,
         json_extract(j, '$."Time Series (Daily)"') -> k AS bar
  FROM src, unnest(json_keys(j, '$."Time Series (Daily)"')) AS t(k)
  WHERE json_type(j, '$."Time Series (Daily)"') = 'OBJECT'
)
SELECT symbol, ingested_at, ingested_at_ts, CAST(k AS DATE) AS price_date,
       CAST({_scalar('bar', '1. open')} AS DECIMAL(38, 9)) AS open_price,
       CAST({_scalar('bar', '2. high')} AS DECIMAL(38, 9)) AS high_price,
       CAST({_scalar('bar', '3. low')} AS DECIMAL(38, 9)) AS low_price,
       CAST({_scalar('bar', '4. close')} AS DECIMAL(38, 9)) AS close_price,
       CAST({_scalar('bar', '5. volume')} AS BIGINT) AS volume
FROM bars
"""

# Newest bar per symbol and trading date.
DAILY_PRICES = f"""
WITH obs AS ({PRICE_OBSERVATIONS}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, price_date ORDER BY ingested_at_ts DESC NULLS LAST, {_BAR_DESC}) AS rn
  FROM obs
)
SELECT symbol, price_date, ingested_at_ts, {_BAR} FROM ranked WHERE rn = 1
"""

_CHANGED = " OR ".join(
    f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in _TRACKED.split(", ")
)

# Type 2 history of company profiles, with the effective start used by facts.
EFFECTIVE_HISTORY = f"""
WITH obs AS ({PROFILE_OBSERVATIONS}),
flagged AS (
  SELECT ticker, pulled_at, {_TRACKED},
         CASE WHEN row_number() OVER w = 1 OR {_CHANGED} THEN 1 ELSE 0 END AS chg
  FROM obs
  WINDOW w AS (PARTITION BY ticker ORDER BY pulled_at NULLS FIRST, {_TRACKED_ASC})
),
runs AS (
  SELECT *, sum(chg) OVER (
    PARTITION BY ticker ORDER BY pulled_at NULLS FIRST, {_TRACKED_ASC}
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
),
versions AS (
  SELECT ticker, {_TRACKED}, min(pulled_at) AS dbt_valid_from
  FROM runs GROUP BY ticker, {_TRACKED}, run
),
closed AS (
  SELECT *,
    lead(dbt_valid_from) OVER v AS dbt_valid_to,
    lag(dbt_valid_from) OVER v AS pred_from,
    row_number() OVER v AS pos
  FROM versions
  WINDOW v AS (PARTITION BY ticker ORDER BY dbt_valid_from NULLS FIRST, {_TRACKED_ASC})
)
SELECT ticker, {_TRACKED}, dbt_valid_from, dbt_valid_to, dbt_valid_to IS NULL AS is_current,
       CASE WHEN pos = 1 OR pred_from IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
            ELSE dbt_valid_from END AS effective_from,
       CAST(CASE WHEN pos = 1 OR pred_from IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
            ELSE dbt_valid_from END AS DATE) AS from_date,
       CAST(dbt_valid_to AS DATE) AS to_date
FROM closed
"""

COMPANY_HISTORY = f"""
SELECT ticker, {_TRACKED}, dbt_valid_from, dbt_valid_to, is_current
FROM ({EFFECTIVE_HISTORY}) AS h
"""

# Each bar with the profile version valid on its date.
PRICE_FACTS = f"""
WITH p AS ({DAILY_PRICES}), e AS ({EFFECTIVE_HISTORY})
SELECT p.symbol, p.price_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume,
       e.company_name, e.sector, e.industry, e.exchange, e.country, e.market_cap,
       e.dbt_valid_from AS company_info_valid_from, e.dbt_valid_to AS company_info_valid_to
FROM p LEFT JOIN e
  ON p.symbol = e.ticker AND p.price_date >= e.from_date
 AND (e.to_date IS NULL OR p.price_date < e.to_date)
"""

# ------------------------------------------------------------------ audits

_TAGGED = """
  SELECT 'overview' AS table_name, * FROM bronze_overview
  UNION ALL
  SELECT 'time_series_daily' AS table_name, * FROM bronze_time_series_daily
"""

_VALID_OBJECT = "(json_valid(raw_json) AND json_type(raw_json) = 'OBJECT')"
_KEYS = f"(CASE WHEN {_VALID_OBJECT} THEN json_keys(raw_json) END)"
_SYMBOL = f"(CASE WHEN json_valid(raw_json) THEN {_scalar('raw_json', 'Symbol')} END)"
_SYMBOL_ONLY = f"coalesce(len({_KEYS}) = 1 AND list_contains({_KEYS}, 'Symbol'), false)"
_HAS_SERIES = (
    "coalesce(json_valid(raw_json) AND json_type(raw_json, '$.\"Time Series (Daily)\"') = 'OBJECT', false)"
)
_LACKS_DATA = (
    f"(CASE WHEN table_name = 'overview' THEN {_SYMBOL} IS NULL OR {_SYMBOL_ONLY} "
    f"ELSE NOT {_HAS_SERIES} END)"
)
_NO_DATA_KIND = (
    f"(CASE WHEN coalesce(len({_KEYS}) = 0, false) THEN 'empty' "
    f"WHEN coalesce(list_contains({_KEYS}, 'Information'), false) THEN 'information' "
    f"WHEN table_name = 'overview' AND {_SYMBOL_ONLY} THEN 'symbol_only' "
    f"ELSE 'no_data' END)"
)

# How every distinct ingestion stamp reads.
STAMP_PARSE_AUDIT = f"""
SELECT table_name, ingested_at, {_pull_time('ingested_at')} AS parsed_at,
       CASE WHEN {_compact_time('ingested_at')} IS NOT NULL THEN 'compact'
            WHEN {_pull_time('ingested_at')} IS NOT NULL THEN 'fallback'
            ELSE 'unreadable' END AS form,
       count(*) AS rows
FROM ({_TAGGED}) AS t GROUP BY table_name, ingested_at
"""

# Raw pulls without data per table, symbol and kind.
NOTICE_AUDIT = f"""
SELECT table_name, symbol, {_NO_DATA_KIND} AS kind, count(*) AS rows,
       max({_pull_time('ingested_at')}) AS last_pulled_at
FROM ({_TAGGED}) AS t WHERE {_LACKS_DATA}
GROUP BY ALL
"""

# Rows, symbols and rows without data per raw table and UTC load day.
LOAD_DAY_SUMMARY = f"""
SELECT table_name, CAST({_pull_time('ingested_at')} AS DATE) AS load_date, count(*) AS rows,
       count(DISTINCT symbol) AS symbols, count(*) FILTER (WHERE {_LACKS_DATA}) AS no_data_rows
FROM ({_TAGGED}) AS t GROUP BY ALL
"""

# Exact duplicate raw rows per table and symbol.
BRONZE_DUPLICATE_AUDIT = f"""
WITH d AS (
  SELECT table_name, symbol, count(*) AS n
  FROM ({_TAGGED}) AS t GROUP BY table_name, symbol, ingested_at, source, function, raw_json
)
SELECT table_name, symbol, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS surplus
FROM d GROUP BY table_name, symbol HAVING sum(n) > count(*)
"""

# Both raw tables without exact duplicates.
BRONZE_COMPACTION = f"""
SELECT DISTINCT table_name, ingested_at, source, function, symbol, raw_json FROM ({_TAGGED}) AS t
"""

# Raw rows whose payload is not valid JSON.
PAYLOAD_PARSE_FAILURES = f"""
SELECT table_name, symbol, ingested_at, CAST(length(raw_json) AS INTEGER) AS text_length
FROM ({_TAGGED}) AS t WHERE NOT json_valid(raw_json)
"""

# Profile pulls whose payload Symbol differs from the requested symbol.
SYMBOL_MISMATCH_AUDIT = f"""
WITH p AS (
  SELECT symbol, {_SYMBOL} AS payload_symbol FROM bronze_overview
)
SELECT symbol, payload_symbol,
  CASE WHEN upper(symbol) = upper(payload_symbol) THEN 'case'
       WHEN regexp_replace(symbol, '^\\s+|\\s+$', '', 'g') = regexp_replace(payload_symbol, '^\\s+|\\s+$', '', 'g') THEN 'space'
       WHEN upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) = upper(regexp_replace(payload_symbol, '^\\s+|\\s+$', '', 'g')) THEN 'case_and_space'
       ELSE 'other' END AS kind,
  count(*) AS pulls
FROM p WHERE payload_symbol IS NOT NULL AND symbol <> payload_symbol
GROUP BY ALL
"""

# One line per raw price pull carrying a daily series.
PULL_SUMMARY = f"""
WITH s AS (
  SELECT symbol, ingested_at, {_pull_time('ingested_at')} AS ingested_at_ts,
         json_keys(raw_json, '$."Time Series (Daily)"') AS ks,
         (CASE WHEN json_type(raw_json, '$."Meta Data"') = 'OBJECT'
               THEN {_scalar('json_extract(raw_json, \'$."Meta Data"\')', '4. Output Size')} END) AS output_size
  FROM bronze_time_series_daily WHERE {_HAS_SERIES}
)
SELECT symbol, ingested_at, ingested_at_ts, CAST(len(ks) AS INTEGER) AS days,
       CAST(list_min(ks) AS DATE) AS first_date, CAST(list_max(ks) AS DATE) AS last_date, output_size
FROM s
"""

# Freshness per raw table, as of the default report instant.
SOURCE_FRESHNESS = f"""
WITH t AS (SELECT table_name, max({_compact_time('ingested_at')}) AS loaded_at FROM ({_TAGGED}) AS x GROUP BY table_name),
a AS (SELECT *, CAST(floor(epoch(TIMESTAMP '2025-01-02 00:00:00') - epoch(loaded_at)) AS BIGINT) AS age_seconds FROM t)
SELECT table_name, loaded_at, age_seconds,
  CASE WHEN age_seconds IS NULL OR age_seconds > 604800 THEN 'error'
       WHEN age_seconds > 172800 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

FRESHNESS_BY_SYMBOL = f"""
WITH t AS (SELECT table_name, symbol, max({_compact_time('ingested_at')}) AS loaded_at FROM ({_TAGGED}) AS x GROUP BY table_name, symbol),
a AS (SELECT *, CAST(floor(epoch(TIMESTAMP '2025-01-02 00:00:00') - epoch(loaded_at)) AS BIGINT) AS age_seconds FROM t)
SELECT table_name, symbol, loaded_at, age_seconds,
  CASE WHEN age_seconds IS NULL OR age_seconds > 604800 THEN 'error'
       WHEN age_seconds > 172800 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

# ---------------------------------------------------------------- profiles

EXCHANGE_HISTORY = f"""
WITH obs AS ({PROFILE_OBSERVATIONS}),
f AS (
  SELECT ticker, pulled_at, exchange,
    CASE WHEN row_number() OVER w = 1 OR lag(exchange) OVER w IS DISTINCT FROM exchange THEN 1 ELSE 0 END AS chg
  FROM obs WINDOW w AS (PARTITION BY ticker ORDER BY pulled_at NULLS FIRST, exchange NULLS FIRST)
),
r AS (SELECT *, sum(chg) OVER (PARTITION BY ticker ORDER BY pulled_at NULLS FIRST, exchange NULLS FIRST) AS run FROM f),
v AS (SELECT ticker, exchange, min(pulled_at) AS valid_from FROM r GROUP BY ticker, exchange, run)
SELECT ticker, exchange, valid_from,
  lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST, exchange NULLS FIRST) AS valid_to,
  lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST, exchange NULLS FIRST) IS NULL AS is_current
FROM v
"""

PROFILE_CHANGE_LOG = f"""
WITH h AS (
  SELECT *, row_number() OVER w AS pos,
    {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED.split(", "))}
  FROM ({COMPANY_HISTORY}) AS x
  WINDOW w AS (PARTITION BY ticker ORDER BY dbt_valid_from NULLS FIRST, {_TRACKED_ASC})
)
{" UNION ALL ".join(
    f"SELECT ticker, dbt_valid_from AS changed_at, '{c}' AS attribute, CAST(p_{c} AS VARCHAR) AS old_value, "
    f"CAST({c} AS VARCHAR) AS new_value FROM h WHERE pos > 1 AND p_{c} IS DISTINCT FROM {c}"
    for c in _TRACKED.split(", "))}
"""

CURRENT_PROFILES = f"""
SELECT ticker, {_TRACKED}, dbt_valid_from FROM ({COMPANY_HISTORY}) AS h WHERE is_current
"""

DIMENSION_AS_OF = f"""
SELECT ticker, {_TRACKED}, dbt_valid_from FROM ({COMPANY_HISTORY}) AS h
WHERE dbt_valid_from <= TIMESTAMP '2024-06-30 23:59:59'
  AND (dbt_valid_to IS NULL OR TIMESTAMP '2024-06-30 23:59:59' < dbt_valid_to)
"""

MARKET_CAP_RANKING_AS_OF = f"""
WITH c AS (SELECT * FROM ({DIMENSION_AS_OF}) AS d WHERE sector IS NOT NULL AND market_cap IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY market_cap DESC, ticker ASC) AS rk FROM c)
SELECT sector, CAST(rk AS INTEGER) AS rank_in_sector, ticker, company_name, market_cap FROM r WHERE rk <= 10
"""

HISTORY_INTEGRITY = f"""
WITH h AS (
  SELECT *, lead(dbt_valid_from) OVER w AS next_from, row_number() OVER w AS pos, count(*) OVER (PARTITION BY ticker) AS n
  FROM ({COMPANY_HISTORY}) AS x
  WINDOW w AS (PARTITION BY ticker ORDER BY dbt_valid_from NULLS FIRST, {_TRACKED_ASC})
),
g AS (
  SELECT ticker, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_rows,
    count(*) FILTER (WHERE pos < n AND dbt_valid_to IS DISTINCT FROM next_from) AS gaps,
    count(*) FILTER (WHERE dbt_valid_to = dbt_valid_from) AS zero_length,
    count(*) FILTER (WHERE dbt_valid_from IS NULL) AS null_starts
  FROM h GROUP BY ticker
)
SELECT *, current_rows = 1 AND gaps = 0 AND zero_length = 0 AND null_starts = 0 AS ok FROM g
"""

DAILY_MARKET_CAP = f"""
WITH o AS (SELECT *, CAST(pulled_at AS DATE) AS obs_date FROM ({PROFILE_OBSERVATIONS}) AS x WHERE pulled_at IS NOT NULL)
SELECT ticker, obs_date, arg_max(market_cap, pulled_at) AS market_cap, max(pulled_at) AS pulled_at,
       count(*) AS pulls_that_day
FROM o GROUP BY ticker, obs_date
"""

EXCHANGE_VIOLATIONS = f"""
SELECT exchange, count(*) AS tickers FROM ({LATEST_PROFILES}) AS p
WHERE exchange IS NOT NULL AND exchange NOT IN ('NYSE', 'NASDAQ', 'BATS', 'AMEX')
GROUP BY exchange
"""

# ------------------------------------------------------------------ prices

RESTATED_BARS = f"""
WITH o AS ({PRICE_OBSERVATIONS})
SELECT symbol, price_date,
  (count(DISTINCT ingested_at_ts) + max(CASE WHEN ingested_at_ts IS NULL THEN 1 ELSE 0 END))::BIGINT AS pulls,
  count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS distinct_bars,
  min(close_price) AS min_close, max(close_price) AS max_close
FROM o GROUP BY symbol, price_date
HAVING count(DISTINCT (open_price, high_price, low_price, close_price, volume)) >= 2
"""

_MATCHED_FACTS = f"""
WITH p AS ({DAILY_PRICES}), e AS ({EFFECTIVE_HISTORY})
SELECT p.symbol, p.price_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume,
       e.company_name, e.sector, e.industry, e.exchange, e.country, e.market_cap,
       e.dbt_valid_from AS company_info_valid_from, e.dbt_valid_to AS company_info_valid_to,
       e.ticker IS NOT NULL AS matched
FROM p LEFT JOIN e
  ON p.symbol = e.ticker AND p.price_date >= e.from_date
 AND (e.to_date IS NULL OR p.price_date < e.to_date)
"""

UNMATCHED_PRICES = f"""
WITH f AS ({_MATCHED_FACTS}), h AS ({COMPANY_HISTORY})
SELECT symbol, price_date, close_price,
  CASE WHEN symbol IN (SELECT ticker FROM h) THEN 'no_version'
       WHEN upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) IN
            (SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) FROM h) THEN 'near_miss'
       ELSE 'no_profile' END AS reason
FROM f WHERE NOT matched
"""

FACT_KEY_DUPLICATES = f"""
SELECT symbol, price_date, count(*) AS fact_rows,
       count(*) FILTER (WHERE company_info_valid_from IS NULL) AS null_start_rows
FROM ({PRICE_FACTS}) AS f GROUP BY symbol, price_date HAVING count(*) > 1
"""

LOOKAHEAD_FACTS = f"""
SELECT symbol, price_date, company_info_valid_from,
       CAST(date_diff('day', price_date, CAST(company_info_valid_from AS DATE)) AS INTEGER) AS days_ahead
FROM ({_MATCHED_FACTS}) AS f
WHERE matched AND (company_info_valid_from IS NULL OR CAST(company_info_valid_from AS DATE) > price_date)
"""

SYMBOL_COVERAGE = f"""
WITH p AS ({DAILY_PRICES}), o AS ({PRICE_OBSERVATIONS}), h AS ({COMPANY_HISTORY}), f AS ({_MATCHED_FACTS}),
span AS (SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS trading_days FROM p GROUP BY symbol),
pulls AS (SELECT symbol, count(*) AS pulls FROM (SELECT DISTINCT symbol, ingested_at_ts FROM o) AS d GROUP BY symbol),
fc AS (SELECT symbol, count(*) AS fact_rows, count(*) FILTER (WHERE NOT matched) AS unmatched_days FROM f GROUP BY symbol)
SELECT s.symbol, first_date, last_date, trading_days, coalesce(pulls, 0) AS pulls,
       s.symbol IN (SELECT ticker FROM h) AS has_profile,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(unmatched_days, 0) AS unmatched_days
FROM span s LEFT JOIN pulls USING (symbol) LEFT JOIN fc USING (symbol)
"""

PULL_PROFILE_AS_OF = f"""
WITH r AS (SELECT symbol, {_pull_time('ingested_at')} AS pulled_at FROM bronze_time_series_daily),
h AS ({COMPANY_HISTORY})
SELECT r.symbol, r.pulled_at, h.company_name, h.sector, h.exchange, h.market_cap, h.dbt_valid_from AS version_from
FROM r LEFT JOIN h ON r.symbol = h.ticker AND h.dbt_valid_from <= r.pulled_at
  AND (h.dbt_valid_to IS NULL OR r.pulled_at < h.dbt_valid_to)
WHERE r.pulled_at IS NOT NULL
"""

SECTOR_MONTH_SUMMARY = f"""
SELECT sector, CAST(date_trunc('month', price_date) AS DATE) AS month, count(DISTINCT symbol) AS symbols,
       count(*) AS bars, CAST(sum(volume) AS BIGINT) AS total_volume
FROM ({PRICE_FACTS}) AS f GROUP BY ALL
"""

NULL_FIELD_ROWS = f"""
SELECT 'stg_overview' AS model, ticker AS entity, CAST(NULL AS DATE) AS price_date,
  concat_ws(',', CASE WHEN ticker IS NULL THEN 'ticker' END, CASE WHEN company_name IS NULL THEN 'company_name' END,
            CASE WHEN sector IS NULL THEN 'sector' END, CASE WHEN exchange IS NULL THEN 'exchange' END,
            CASE WHEN market_cap IS NULL THEN 'market_cap' END) AS null_columns
FROM ({LATEST_PROFILES}) AS p
WHERE ticker IS NULL OR company_name IS NULL OR sector IS NULL OR exchange IS NULL OR market_cap IS NULL
UNION ALL
SELECT 'stg_daily_prices', symbol, price_date,
  concat_ws(',', CASE WHEN symbol IS NULL THEN 'symbol' END, CASE WHEN price_date IS NULL THEN 'price_date' END,
            CASE WHEN close_price IS NULL THEN 'close_price' END)
FROM ({DAILY_PRICES}) AS d
WHERE symbol IS NULL OR price_date IS NULL OR close_price IS NULL
"""

OUT_OF_RANGE_VALUES = f"""
SELECT 'dim_company_overview_scd2' AS model, 'market_cap' AS column_name, ticker AS entity,
       dbt_valid_from AS at, CAST(market_cap AS DECIMAL(38, 9)) AS value
FROM ({COMPANY_HISTORY}) AS h WHERE market_cap < 0 OR market_cap > 10000000000000
UNION ALL
SELECT 'fct_daily_prices', 'close_price', symbol, CAST(price_date AS TIMESTAMP), CAST(close_price AS DECIMAL(38, 9))
FROM ({PRICE_FACTS}) AS f WHERE close_price < 0 OR close_price > 100000
UNION ALL
SELECT 'fct_daily_prices', 'volume', symbol, CAST(price_date AS TIMESTAMP), CAST(volume AS DECIMAL(38, 9))
FROM ({PRICE_FACTS}) AS f WHERE volume < 0 OR volume > 10000000000
"""

PRICE_FACTS_AS_BUILT_AT = (
    PRICE_FACTS.replace(
        "FROM bronze_time_series_daily",
        f"FROM bronze_time_series_daily WHERE {_pull_time('ingested_at')} <= TIMESTAMP '2024-06-30 23:59:59'",
    ).replace(
        "FROM bronze_overview",
        f"FROM bronze_overview WHERE {_pull_time('ingested_at')} <= TIMESTAMP '2024-06-30 23:59:59'",
    )
)

# ---------------------------------------------------------- responses, landing

_OUTCOME = """
  CASE WHEN http_status >= 400 THEN 'http_error'
       WHEN NOT json_valid(body) THEN 'invalid_json'
       WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'Error Message') THEN 'api_error'
       WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'Note') THEN 'rate_limited'
       ELSE 'accepted' END
"""

RESPONSE_OUTCOME_SUMMARY = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, function, {_OUTCOME} AS outcome,
       count(*) AS responses, count(DISTINCT symbol) AS symbols
FROM api_responses GROUP BY ALL
"""

LANDING_INVENTORY = """
WITH f AS (
  SELECT path, CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) END AS folder FROM landing_files
)
SELECT path, folder,
  CASE WHEN folder IS NULL OR folder NOT IN ('overview', 'time_series_daily') THEN 'unknown_folder'
       WHEN strpos(substr(path, length(folder) + 2), '/') > 0 THEN 'nested'
       WHEN NOT ends_with(path, '.json') THEN 'wrong_extension'
       ELSE 'eligible' END AS reason,
  CASE WHEN folder IN ('overview', 'time_series_daily')
        AND strpos(substr(path, length(folder) + 2), '/') = 0 AND ends_with(path, '.json') THEN true ELSE false END AS loadable
FROM f
"""

# ----------------------------------------------------------- quality report

def _not_null(model: str, source: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, 'not_null' AS \"check\", '{column}' AS columns, 'error' AS severity, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {source}"
    )


def _between(model: str, source: str, column: str, low: int, high: int) -> str:
    return (
        f"SELECT '{model}', 'between', '{column}', 'warn', "
        f"count(*) FILTER (WHERE {column} < {low} OR {column} > {high}) FROM {source}"
    )


def _combination(model: str, source: str) -> str:
    return (
        f"SELECT '{model}', 'unique_combination', 'symbol,price_date', 'error', count(*) FROM "
        f"(SELECT symbol, price_date FROM {source} GROUP BY symbol, price_date HAVING count(*) > 1) AS d"
    )


# The 20 declared assertions over the four models.
QUALITY_REPORT = f"""
WITH p AS ({LATEST_PROFILES}), d AS ({DAILY_PRICES}), h AS ({COMPANY_HISTORY}), f AS ({PRICE_FACTS}),
r AS (
  {_not_null('stg_overview', 'p', 'ticker')}
  UNION ALL SELECT 'stg_overview', 'unique', 'ticker', 'error', count(*) FROM
    (SELECT ticker FROM p WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1) AS u
  UNION ALL {_not_null('stg_overview', 'p', 'company_name')}
  UNION ALL {_not_null('stg_overview', 'p', 'sector')}
  UNION ALL {_not_null('stg_overview', 'p', 'exchange')}
  UNION ALL SELECT 'stg_overview', 'accepted_values', 'exchange', 'warn', count(DISTINCT exchange) FROM p
    WHERE exchange IS NOT NULL AND exchange NOT IN ('NYSE', 'NASDAQ', 'BATS', 'AMEX')
  UNION ALL {_not_null('stg_overview', 'p', 'market_cap')}
  UNION ALL {_not_null('stg_daily_prices', 'd', 'symbol')}
  UNION ALL {_not_null('stg_daily_prices', 'd', 'price_date')}
  UNION ALL {_not_null('stg_daily_prices', 'd', 'close_price')}
  UNION ALL {_combination('stg_daily_prices', 'd')}
  UNION ALL {_not_null('dim_company_overview_scd2', 'h', 'ticker')}
  UNION ALL {_between('dim_company_overview_scd2', 'h', 'market_cap', 0, 10**13)}
  UNION ALL {_not_null('fct_daily_prices', 'f', 'symbol')}
  UNION ALL {_not_null('fct_daily_prices', 'f', 'price_date')}
  UNION ALL {_not_null('fct_daily_prices', 'f', 'close_price')}
  UNION ALL {_between('fct_daily_prices', 'f', 'close_price', 0, 100000)}
  UNION ALL {_between('fct_daily_prices', 'f', 'volume', 0, 10**10)}
  UNION ALL {_combination('fct_daily_prices', 'f')}
  UNION ALL SELECT 'fct_daily_prices', 'row_count', '', 'error', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM f
)
SELECT model, "check", columns, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM r
"""


def _one_check(check: str) -> str:
    return f"SELECT * FROM ({QUALITY_REPORT}) AS q WHERE \"check\" = '{check}'"


CHECK_NOT_NULL = _one_check("not_null")
CHECK_UNIQUE = _one_check("unique")
CHECK_ACCEPTED_VALUES = _one_check("accepted_values")
CHECK_UNIQUE_COMBINATION = _one_check("unique_combination")
CHECK_BETWEEN = _one_check("between")
CHECK_ROW_COUNT = _one_check("row_count")

# Raw profile rows whose payload has a Symbol.
VALID_PAYLOAD_FILTER = f"""
SELECT ingested_at, source, function, symbol, raw_json FROM bronze_overview WHERE {_SYMBOL} IS NOT NULL
"""

# Stamp, dataset and label of each accepted response.
LANDING_LABELS = f"""
WITH a AS (SELECT *, strftime(timezone('UTC', fetched_at), '%Y%m%dT%H%M%SZ') AS stamp FROM api_responses WHERE {_OUTCOME} = 'accepted')
SELECT request_id, stamp, lower(function) AS dataset, symbol || '_' || stamp AS label FROM a
"""

_OBS_ORDER = f"pulled_at NULLS FIRST, {_TRACKED_ASC}"

# Each valid pull flagged 1 when it starts a new run.
CHANGE_FLAG = f"""
SELECT ticker, pulled_at, {_TRACKED},
       CASE WHEN row_number() OVER w = 1 OR {_CHANGED} THEN 1 ELSE 0 END AS is_new_version
FROM ({PROFILE_OBSERVATIONS}) AS o
WINDOW w AS (PARTITION BY ticker ORDER BY {_OBS_ORDER})
"""

# Each valid pull with the previous pull's tracked attributes.
PREVIOUS_STATE = f"""
SELECT ticker, pulled_at, {_TRACKED},
       {", ".join(f"lag({c}) OVER w AS previous_{c}" for c in _TRACKED.split(", "))}
FROM ({PROFILE_OBSERVATIONS}) AS o
WINDOW w AS (PARTITION BY ticker ORDER BY {_OBS_ORDER})
"""

# Each valid pull with the number of its run.
VERSION_NUMBERS = f"""
SELECT ticker, pulled_at, {_TRACKED},
       CAST(sum(is_new_version) OVER (PARTITION BY ticker ORDER BY {_OBS_ORDER}) AS BIGINT) AS version_id
FROM ({CHANGE_FLAG}) AS f
"""

# One row per run with its earliest pull time.
COLLAPSE_RUNS = f"""
SELECT ticker, {_TRACKED}, dbt_valid_from FROM ({COMPANY_HISTORY}) AS h
"""
