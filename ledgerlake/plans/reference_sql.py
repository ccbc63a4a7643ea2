"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result from the raw tables registered as
views under their own names (``raw_transactions``, ``user_extracts``,
``rate_candles``, ``rate_pages``).  The tests run them in DuckDB and compare
with the Spark jobs.  Times are converted to UTC explicitly, so the result
does not depend on DuckDB's time zone setting.
"""

from __future__ import annotations

_WS = r"'^\s+|\s+$'"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS}, '', 'g')"


def _amount(col: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_matches({s}, {_NUM}) THEN TRY_CAST({s} AS DECIMAL(20,8)) END"


def _utc(expr: str) -> str:
    return f"({expr} AT TIME ZONE 'UTC')"


def _month(expr: str) -> str:
    return f"(date_trunc('month', {_utc(expr)}) AT TIME ZONE 'UTC')"


def _quarter(expr: str) -> str:
    return f"(date_trunc('quarter', {_utc(expr)}) AT TIME ZONE 'UTC')"


def _day(expr: str) -> str:
    return f"CAST({_utc(expr)} AS DATE)"


CTES = {
    "stg_tx": f"""stg_tx AS (
  SELECT txn_id AS transaction_id, user_id, source_currency, destination_currency,
         {_amount('source_amount')} AS source_amount,
         {_amount('destination_amount')} AS destination_amount,
         created_at, status
  FROM raw_transactions WHERE txn_id IS NOT NULL)""",
    "stg_users": f"""stg_users AS (
  SELECT user_id, nullif(upper({_strip('kyc_level')}), '') AS kyc_level, created_at, updated_at,
         extract_date
  FROM user_extracts WHERE user_id IS NOT NULL)""",
    "stg_rates": """stg_rates AS (
  SELECT symbol, open_time, close_time, CAST(open AS DECIMAL(17,8)) AS open_price,
         CAST(close AS DECIMAL(17,8)) AS close_price, volume, quote_asset_volume AS quote_volume,
         num_trades, taker_buy_base, taker_buy_quote
  FROM rate_candles WHERE symbol IS NOT NULL AND close IS NOT NULL)""",
    "history": """eff AS (
  SELECT *, coalesce(updated_at, created_at) AS effective_at FROM stg_users
  WHERE coalesce(updated_at, created_at) IS NOT NULL),
ver AS (
  SELECT user_id, kyc_level, effective_at AS valid_from, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, effective_at
      ORDER BY extract_date ASC, kyc_level DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM eff) WHERE rn = 1),
history AS (
  SELECT user_id, kyc_level, valid_from,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, created_at
  FROM ver)""",
    "pit": """pit AS (
  SELECT t.*, h.kyc_level AS kyc_level_at_transaction
  FROM stg_tx t LEFT JOIN history h
    ON t.user_id = h.user_id AND h.valid_from <= t.created_at
   AND (h.valid_to IS NULL OR t.created_at < h.valid_to))""",
    "asof": """candles AS (
  SELECT regexp_extract(symbol, '^(.*)USDT$', 1) AS base, close_time, max(close_price) AS close_price
  FROM stg_rates WHERE suffix(symbol, 'USDT') GROUP BY 1, 2),
coded AS (
  SELECT p.*, upper(regexp_replace(p.source_currency, '^\\s+|\\s+$', '', 'g')) AS code FROM pit p),
matched AS (
  SELECT c.*, r.close_time AS r_close_time, r.close_price AS r_close_price
  FROM coded c ASOF LEFT JOIN candles r ON c.code = r.base AND c.created_at >= r.close_time),
priced AS (
  SELECT * EXCLUDE (r_close_time, r_close_price),
    CASE WHEN code IN ('USD', 'USDT') THEN CAST(1 AS DECIMAL(17,8))
         WHEN r_close_time >= created_at - INTERVAL 24 HOUR THEN r_close_price END AS close_rate_to_usd,
    CASE WHEN code IN ('USD', 'USDT') THEN NULL
         WHEN r_close_time >= created_at - INTERVAL 24 HOUR THEN r_close_time END AS rate_close_time
  FROM matched)""",
    "enriched": """enriched AS (
  SELECT transaction_id, user_id, source_currency, destination_currency, source_amount,
         destination_amount, close_rate_to_usd,
         CAST(source_amount * close_rate_to_usd AS DECIMAL(29,8)) AS amount_usd, status,
         created_at AS transaction_date, kyc_level_at_transaction
  FROM priced)""",
    "fact": """fact AS (
  SELECT transaction_id, user_id, source_amount, destination_amount, source_currency,
         destination_currency AS currency, close_rate_to_usd, amount_usd, status, transaction_date,
         kyc_level_at_transaction
  FROM enriched WHERE status = 'completed')""",
}

_ORDER = ["stg_tx", "stg_users", "stg_rates", "history", "pit", "asof", "enriched", "fact"]
_NEEDS = {"stg_tx": [], "stg_users": [], "stg_rates": [], "history": ["stg_users"],
          "pit": ["stg_tx", "history"], "asof": ["pit", "stg_rates"], "enriched": ["asof"],
          "fact": ["enriched"]}


def _with(*names: str) -> str:
    wanted: set[str] = set()

    def add(n):
        if n not in wanted:
            wanted.add(n)
            for d in _NEEDS[n]:
                add(d)
    for n in names:
        add(n)
    return "WITH " + ",\n".join(CTES[n] for n in _ORDER if n in wanted) + "\n"


def _rollup(period_expr: str, label: str) -> str:
    return _with("fact") + f"""SELECT user_id, kyc_level_at_transaction, {period_expr} AS {label},
  count(*) AS num_transactions, CAST(sum(amount_usd) AS DECIMAL(38,8)) AS total_amount_usd
FROM fact GROUP BY ALL"""


STAGED_TRANSACTIONS = _with("stg_tx") + "SELECT * FROM stg_tx"
STAGED_USERS = _with("stg_users") + "SELECT * FROM stg_users"
STAGED_RATES = _with("stg_rates") + "SELECT * FROM stg_rates"

LATEST_USER_STATE = _with("stg_users") + """SELECT user_id, kyc_level, created_at,
  coalesce(updated_at, created_at) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY coalesce(updated_at, created_at)
        DESC NULLS LAST, extract_date DESC, kyc_level DESC NULLS LAST, created_at DESC NULLS LAST) rn
      FROM stg_users) WHERE rn = 1"""

KYC_HISTORY_BACKFILL = _with("history") + "SELECT * FROM history"

KYC_HISTORY_SNAPSHOT = _with("stg_users") + """, eff AS (
  SELECT *, coalesce(updated_at, created_at) AS effective_at FROM stg_users
  WHERE coalesce(updated_at, created_at) IS NOT NULL),
cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY extract_date, user_id
    ORDER BY effective_at DESC, kyc_level DESC NULLS LAST, created_at DESC NULLS LAST) rn FROM eff)
  WHERE rn = 1),
acc AS (
  SELECT * FROM (SELECT *, max(effective_at) OVER (PARTITION BY user_id ORDER BY extract_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM cand)
  WHERE prior_max IS NULL OR effective_at > prior_max)
SELECT user_id, kyc_level, effective_at AS valid_from,
  lead(effective_at) OVER (PARTITION BY user_id ORDER BY effective_at) AS valid_to, created_at
FROM acc"""

KYC_HISTORY_DAILY_APPLY = KYC_HISTORY_SNAPSHOT

POINT_IN_TIME_KYC = _with("pit") + """SELECT transaction_id, user_id, created_at,
  kyc_level_at_transaction FROM pit"""

TRANSACTIONS_WITH_CURRENT_LEVEL = _with("pit") + """SELECT p.transaction_id, p.user_id, p.created_at,
  p.kyc_level_at_transaction, h.kyc_level AS current_kyc_level
FROM pit p LEFT JOIN history h ON p.user_id = h.user_id AND h.valid_to IS NULL"""

ASOF_RATES = _with("asof") + """SELECT transaction_id, source_currency, created_at, close_rate_to_usd,
  rate_close_time FROM priced"""

ENRICHED_TRANSACTIONS = _with("enriched") + "SELECT * FROM enriched"
COMPLETED_FACT = _with("fact") + "SELECT * FROM fact"
WAREHOUSE_BUILD = COMPLETED_FACT
PUBLISHED_VIEWS = STAGED_TRANSACTIONS

USD_VALUE_LITERAL_FLOAT = _with("fact") + """SELECT transaction_id, transaction_date,
  CAST(source_amount AS FLOAT) AS source_amount, CAST(destination_amount AS FLOAT) AS destination_amount,
  CAST(close_rate_to_usd AS FLOAT) AS close_rate_to_usd,
  CAST(CAST(source_amount AS FLOAT) * CAST(close_rate_to_usd AS FLOAT) AS FLOAT) AS amount_usd
FROM fact"""


def _same_day(cond: str) -> str:
    return _with("stg_tx", "stg_rates") + f"""SELECT t.transaction_id, t.source_currency, t.created_at,
  r.close_time, r.close_price AS close_rate_to_usd,
  CAST(t.source_amount * r.close_price AS DECIMAL(29,8)) AS amount_usd
FROM stg_tx t LEFT JOIN stg_rates r
  ON {cond} AND {_day('r.close_time')} = {_day('t.created_at')}"""


SAME_DAY_RATE_JOIN = _same_day(
    "suffix(r.symbol, 'USDT') AND t.source_currency = regexp_extract(r.symbol, '^(.*)USDT$', 1)")
SAME_DAY_RATE_JOIN_LITERAL = _same_day("t.source_currency = r.symbol")

ROWS_AFTER_HIGH_WATER_MARK = _with("stg_tx") + """, mark AS (
  SELECT max(created_at) AS m FROM raw_transactions
  WHERE txn_id IS NOT NULL AND landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT s.* FROM stg_tx s, mark
WHERE s.created_at IS NOT NULL AND (mark.m IS NULL OR s.created_at > mark.m)"""

DAILY_VOLUME = _rollup(_day("transaction_date"), "day")
MONTHLY_VOLUME = _rollup(_month("transaction_date"), "month")
QUARTERLY_VOLUME = _rollup(_quarter("transaction_date"), "quarter")

DAILY_VOLUME_INSTANT_GRAIN = _with("fact") + f"""SELECT user_id, count(*) AS num_transactions,
  {_day('transaction_date')} AS day, CAST(sum(amount_usd) AS DECIMAL(38,8)) AS total_amount_usd,
  kyc_level_at_transaction
FROM fact GROUP BY user_id, kyc_level_at_transaction, transaction_date"""

DAILY_ROLLUP_GRAIN_CHECK = _with("fact") + f""", lit AS (
  SELECT user_id, kyc_level_at_transaction, {_day('transaction_date')} AS day
  FROM fact GROUP BY user_id, kyc_level_at_transaction, transaction_date)
SELECT user_id, kyc_level_at_transaction, day, count(*) AS n_records FROM lit
GROUP BY ALL HAVING count(*) > 1"""

TOTAL_VOLUME = _with("fact") + f"""SELECT 'day' AS grain,
  (date_trunc('day', {_utc('transaction_date')}) AT TIME ZONE 'UTC') AS period_start,
  count(*) AS num_transactions, CAST(sum(amount_usd) AS DECIMAL(38,8)) AS total_amount_usd
FROM fact GROUP BY 1, 2
UNION ALL SELECT 'month', {_month('transaction_date')}, count(*), CAST(sum(amount_usd) AS DECIMAL(38,8))
FROM fact GROUP BY 1, 2
UNION ALL SELECT 'quarter', {_quarter('transaction_date')}, count(*), CAST(sum(amount_usd) AS DECIMAL(38,8))
FROM fact GROUP BY 1, 2"""

VOLUME_BY_KYC_LEVEL = _with("fact") + """SELECT kyc_level_at_transaction, count(*) AS num_transactions,
  count(DISTINCT user_id) AS num_users, CAST(sum(amount_usd) AS DECIMAL(38,8)) AS total_amount_usd
FROM fact GROUP BY 1"""

PAIR_DAILY_VOLUME = _with("fact") + f"""SELECT {_day('transaction_date')} AS day,
  upper({_strip('source_currency')}) AS source_currency, upper({_strip('currency')}) AS currency,
  count(*) AS num_transactions, CAST(sum(source_amount) AS DECIMAL(38,8)) AS total_source_amount,
  CAST(sum(amount_usd) AS DECIMAL(38,8)) AS total_amount_usd
FROM fact GROUP BY 1, 2, 3"""

TOP_USERS_MONTHLY = _with("fact") + f""", per_user AS (
  SELECT {_month('transaction_date')} AS month, user_id,
    CAST(sum(amount_usd) AS DECIMAL(38,8)) AS total_amount_usd, count(*) AS num_transactions
  FROM fact WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL
  GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, user_id, total_amount_usd, num_transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_amount_usd DESC, user_id ASC) AS rank
  FROM per_user) WHERE rank <= 10"""

MONTHLY_ACTIVE_USERS_BY_LEVEL = _with("fact") + f"""SELECT {_month('transaction_date')} AS month,
  kyc_level_at_transaction, count(DISTINCT user_id) AS num_users
FROM fact WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2"""

STATUS_MIX_DAILY = _with("stg_tx") + f"""SELECT {_day('created_at')} AS day, status,
  count(*) AS num_transactions FROM stg_tx GROUP BY 1, 2"""

LATEST_TRANSACTIONS_PREVIEW = _with("fact") + """SELECT CAST(row_number() OVER (ORDER BY
    transaction_date DESC, transaction_id ASC NULLS LAST, source_amount DESC NULLS LAST) AS INTEGER)
    AS position, transaction_id, user_id, transaction_date, source_amount, amount_usd,
  kyc_level_at_transaction
FROM fact WHERE transaction_date IS NOT NULL
ORDER BY position LIMIT 10"""

NULL_KEY_ROWS = """SELECT user_id, created_at, status, landed_at, source_file
FROM raw_transactions WHERE txn_id IS NULL"""

REPEATED_KEY_VALUES = _with("stg_tx") + """SELECT transaction_id AS unique_field, count(*) AS n_records
FROM stg_tx WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

UNACCEPTED_STATUS_VALUES = _with("stg_tx") + """SELECT status, count(*) AS n_records FROM stg_tx
WHERE status IS NOT NULL AND status NOT IN ('completed', 'canceled', 'canceled_by_system')
GROUP BY 1"""

ORPHAN_USER_IDS = _with("stg_tx", "stg_users") + """SELECT user_id, count(*) AS n_transactions
FROM stg_tx t WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_users u WHERE u.user_id = t.user_id)
GROUP BY 1"""

_PAIRS = """pairs AS (SELECT DISTINCT regexp_extract(symbol, '^(.*)USDT$', 1) AS base FROM stg_rates
  WHERE suffix(symbol, 'USDT'))"""

UNPRICED_CURRENCIES = _with("stg_tx", "stg_rates") + f""", {_PAIRS}
SELECT upper({_strip('source_currency')}) AS currency, count(*) AS n_transactions FROM stg_tx
WHERE upper({_strip('source_currency')}) NOT IN ('', 'USD', 'USDT')
  AND upper({_strip('source_currency')}) NOT IN (SELECT base FROM pairs)
GROUP BY 1"""

STALE_RATE_PAIRS = _with("stg_rates") + """SELECT symbol, max(close_time) AS last_close_time,
  CAST(floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(close_time))) / 1000000)
       AS BIGINT) AS age_seconds
FROM stg_rates GROUP BY 1
HAVING max(close_time) < TIMESTAMPTZ '2025-06-30 00:00:00+00'"""

KYC_LEVEL_VALUE_CHECK = _with("stg_users") + """SELECT kyc_level, count(*) AS n_records FROM stg_users
WHERE kyc_level IS NULL OR kyc_level NOT IN ('L0', 'L1', 'L2') GROUP BY 1"""

RESCUED_TRANSACTION_ROWS = """SELECT txn_id, source_file, landed_at, rescued_data,
  CASE WHEN json_valid(rescued_data) AND json_type(rescued_data) = 'OBJECT'
       THEN list_sort(json_keys(rescued_data)) ELSE []::VARCHAR[] END AS rescued_keys
FROM raw_transactions WHERE rescued_data IS NOT NULL"""

DUPLICATE_TRANSACTION_REPORT = """SELECT txn_id, count(*) AS n_rows,
  count(DISTINCT (user_id, source_currency, destination_currency, source_amount, destination_amount,
                  created_at, status)) AS n_versions,
  CASE WHEN count(DISTINCT (user_id, source_currency, destination_currency, source_amount,
       destination_amount, created_at, status)) = 1 THEN 'exact' ELSE 'conflicting' END AS kind,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_transactions WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

TRANSACTION_QUARANTINE = f"""WITH r AS (SELECT *, {_strip('source_amount')} AS sa,
  {_strip('destination_amount')} AS da FROM raw_transactions)
SELECT txn_id, user_id, source_amount, destination_amount, status, landed_at, source_file,
  'null_txn_id' AS reason FROM r WHERE txn_id IS NULL
UNION ALL SELECT txn_id, user_id, source_amount, destination_amount, status, landed_at, source_file,
  'bad_source_amount' FROM r WHERE source_amount IS NOT NULL AND NOT regexp_matches(sa, {_NUM})
UNION ALL SELECT txn_id, user_id, source_amount, destination_amount, status, landed_at, source_file,
  'bad_destination_amount' FROM r
  WHERE destination_amount IS NOT NULL AND NOT regexp_matches(da, {_NUM})
UNION ALL SELECT txn_id, user_id, source_amount, destination_amount, status, landed_at, source_file,
  'status_not_accepted' FROM r
  WHERE status IS NOT NULL AND status NOT IN ('completed', 'canceled', 'canceled_by_system')"""

CANDLE_GAP_HOURS = _with("stg_rates") + """, span AS (
  SELECT symbol, min(open_time) AS lo, max(open_time) AS hi FROM stg_rates GROUP BY 1),
hours AS (
  SELECT symbol, unnest(generate_series(lo_h + CASE WHEN lo_h < lo THEN INTERVAL 1 HOUR
         ELSE INTERVAL 0 HOUR END, hi, INTERVAL 1 HOUR)) AS h
  FROM (SELECT *, date_trunc('hour', lo AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS lo_h FROM span))
SELECT symbol, h AS missing_open_time FROM hours
WHERE NOT EXISTS (SELECT 1 FROM stg_rates r WHERE r.symbol = hours.symbol AND r.open_time = hours.h)"""

KYC_LEVEL_DURATIONS = _with("history") + """SELECT user_id, kyc_level, count(*) AS num_versions,
  CAST(sum(CASE WHEN valid_from >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 0 ELSE
    floor((epoch_us(coalesce(valid_to, TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(valid_from))
          / 1000000) END) AS BIGINT) AS total_seconds
FROM history GROUP BY 1, 2"""

USERS_BY_LEVEL_DAILY = _with("history") + """, days AS (
  SELECT CAST(d AS DATE) AS day,
    (CAST(CAST(d AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') - INTERVAL 1 MICROSECOND AS e
  FROM unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) t(d))
SELECT day, kyc_level, count(*) AS num_users FROM days JOIN history h
  ON h.valid_from <= days.e AND (h.valid_to IS NULL OR h.valid_to > days.e)
GROUP BY 1, 2"""

UNPRICED_TRANSACTIONS_REPORT = _with("fact") + f""", {_PAIRS},
r AS (SELECT {_month('transaction_date')} AS month, upper({_strip('source_currency')}) AS code,
        source_amount FROM fact WHERE amount_usd IS NULL)
SELECT month, code AS source_currency,
  CASE WHEN source_amount IS NULL THEN 'no_amount'
       WHEN code IS NULL OR (code NOT IN ('', 'USD', 'USDT') AND code NOT IN (SELECT base FROM pairs))
       THEN 'no_pair' ELSE 'no_recent_candle' END AS reason,
  count(*) AS num_transactions
FROM r GROUP BY 1, 2, 3"""

LATE_ARRIVAL_REPORT = f"""SELECT {_month('created_at')} AS month, count(*) AS n_rows,
  count(*) FILTER (WHERE landed_at - created_at > INTERVAL 24 HOUR) AS n_late_1d,
  count(*) FILTER (WHERE {_month('landed_at')} > {_month('created_at')}) AS n_after_month,
  count(*) FILTER (WHERE landed_at < created_at) AS n_before_created,
  CAST(max(floor((epoch_us(landed_at) - epoch_us(created_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM raw_transactions WHERE created_at IS NOT NULL GROUP BY 1"""

LEVEL_MISMATCH_REPORT = _with("pit") + """SELECT p.kyc_level_at_transaction,
  h.kyc_level AS current_kyc_level, count(*) AS num_transactions
FROM pit p LEFT JOIN history h ON p.user_id = h.user_id AND h.valid_to IS NULL
WHERE p.status = 'completed' GROUP BY 1, 2"""

RATE_COVERAGE_BY_CURRENCY = _with("asof") + f"""SELECT upper({_strip('source_currency')}) AS source_currency,
  count(*) AS n_rows, count(close_rate_to_usd) AS n_priced,
  count(close_rate_to_usd) / count(*) AS priced_share
FROM priced GROUP BY 1"""

DISTINCT_CURRENCIES = """SELECT DISTINCT c AS currency FROM (
  SELECT source_currency AS c FROM raw_transactions UNION ALL
  SELECT destination_currency FROM raw_transactions) WHERE c IS NOT NULL"""

HOURLY_TIME_RANGE = """WITH b AS (SELECT min(created_at) AS lo, max(created_at) AS hi FROM raw_transactions),
h AS (SELECT lo, hi, date_trunc('hour', lo AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS lo_h,
        date_trunc('hour', hi AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hi_h FROM b),
r AS (SELECT lo_h AS start_time,
        CASE WHEN hi_h = hi THEN hi ELSE hi_h + INTERVAL 1 HOUR END AS end_time FROM h)
SELECT start_time, end_time, epoch_ms(start_time) AS start_ms, epoch_ms(end_time) AS end_ms FROM r"""

TRADING_PAIRS = f"""SELECT DISTINCT c AS currency, c || 'USDT' AS symbol FROM (
  SELECT upper({_strip('source_currency')}) AS c FROM raw_transactions UNION ALL
  SELECT upper({_strip('destination_currency')}) FROM raw_transactions)
WHERE c IS NOT NULL AND c NOT IN ('', 'USD', 'USDT')"""

RATE_FETCH_PAGES = f"""WITH pairs AS ({TRADING_PAIRS}), rng AS ({HOURLY_TIME_RANGE}),
p AS (SELECT symbol, unnest(generate_series(start_ms, end_ms, 3600000000)) AS page_start_ms, end_ms
      FROM pairs, rng)
SELECT symbol, page_start_ms, least(page_start_ms + CAST(999 AS BIGINT) * 3600000, end_ms) AS page_end_ms,
  CAST((least(page_start_ms + CAST(999 AS BIGINT) * 3600000, end_ms) - page_start_ms) / 3600000 + 1 AS INTEGER) AS n_hours
FROM p"""

RATE_FETCH_OUTCOMES = """WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, start_time_ms ORDER BY attempt DESC) rn
                 FROM rate_pages) WHERE rn = 1),
o AS (SELECT symbol, start_time_ms, attempt AS attempts, http_status AS final_status,
        coalesce(http_status = 200, false) AS ok,
        CASE WHEN http_status = 200 THEN CAST(json_array_length(body) AS INTEGER) END AS n_candles,
        coalesce(error, CASE WHEN http_status <> 200 THEN body END) AS error FROM last)
SELECT *, bool_and(ok) OVER (PARTITION BY symbol) AS pair_ok FROM o"""

WAREHOUSE_INCREMENTAL_REFRESH = ("WITH raw_winners AS (SELECT * EXCLUDE (rn) FROM ("
                                 "SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at DESC "
                                 "NULLS LAST, source_file DESC NULLS LAST, status DESC NULLS LAST, "
                                 "source_amount DESC NULLS LAST, user_id DESC NULLS LAST, "
                                 "source_currency DESC NULLS LAST, destination_currency DESC NULLS LAST, "
                                 "destination_amount DESC NULLS LAST, created_at DESC NULLS LAST, "
                                 "rescued_data DESC NULLS LAST) AS rn FROM raw_transactions "
                                 "WHERE txn_id IS NOT NULL) WHERE rn = 1),\n"
                                 + COMPLETED_FACT[len("WITH "):].replace("FROM raw_transactions WHERE txn_id",
                                                                          "FROM raw_winners WHERE txn_id", 1))

PRICE_STALENESS_REPORT = _with("asof") + f"""SELECT {_month('created_at')} AS month,
  upper({_strip('source_currency')}) AS source_currency, count(*) AS n_priced,
  avg(floor((epoch_us(created_at) - epoch_us(rate_close_time)) / 1000000)) AS avg_age_seconds,
  CAST(max(floor((epoch_us(created_at) - epoch_us(rate_close_time)) / 1000000)) AS BIGINT)
    AS max_age_seconds
FROM priced WHERE rate_close_time IS NOT NULL GROUP BY 1, 2"""

KYC_TRANSITIONS_MONTHLY = _with("history") + f""", moves AS (
  SELECT *, lag(kyc_level) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_level,
         row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS rn FROM history)
SELECT {_month('valid_from')} AS month, from_level, kyc_level AS to_level, count(DISTINCT user_id) AS n_users
FROM moves WHERE rn > 1 AND from_level IS DISTINCT FROM kyc_level GROUP BY 1, 2, 3"""


def _key_checks(table: str, source: str, key: str) -> str:
    return (f"SELECT 'not_null_{table}_{key}' AS check_name, 'error' AS severity, "
            f"count(*) FILTER (WHERE {key} IS NULL) AS failures FROM {source}\n"
            f"UNION ALL SELECT 'unique_{table}_{key}', 'warn', (SELECT count(*) FROM (SELECT {key} "
            f"FROM {source} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")


QUALITY_REPORT = _with("fact", "stg_users") + f""", daily AS (
  SELECT user_id, kyc_level_at_transaction, {_day('transaction_date')} AS day, count(*) AS n
  FROM fact GROUP BY ALL),
checks AS (
{_key_checks('stg_users', 'stg_users', 'user_id')}
UNION ALL {_key_checks('stg_transactions', 'stg_tx', 'transaction_id')}
UNION ALL SELECT 'accepted_values_stg_transactions_status', 'error', (SELECT count(DISTINCT status)
  FROM stg_tx WHERE status NOT IN ('completed', 'canceled', 'canceled_by_system'))
UNION ALL {_key_checks('int_transactions_enriched', 'enriched', 'transaction_id')}
UNION ALL {_key_checks('fact_transactions', 'fact', 'transaction_id')}
UNION ALL {_key_checks('agg_transactions_daily', 'daily', 'user_id')})
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures, failures <> 0 AS should_warn,
  failures <> 0 AS should_error, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS verdict
FROM checks"""


def _num(e: str) -> str:
    return f"CASE WHEN regexp_matches({e}, {_NUM}) THEN CAST({e} AS DOUBLE) END"


def _ms_ts(e: str) -> str:
    return f"(make_timestamp(TRY_CAST({e} AS BIGINT) * 1000) AT TIME ZONE 'UTC')"


DECODED_RATE_PAGES = f"""WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, start_time_ms ORDER BY attempt DESC) rn
                 FROM rate_pages) WHERE rn = 1),
good AS (SELECT symbol FROM last GROUP BY symbol HAVING bool_and(coalesce(http_status = 200, false))),
el AS (SELECT symbol, requested_at, unnest(json_transform(body, '[["VARCHAR"]]')) AS e
       FROM last WHERE symbol IN (SELECT symbol FROM good)),
decoded AS (
  SELECT symbol, requested_at, {_ms_ts('e[1]')} AS open_time, {_num('e[2]')} AS open,
    {_num('e[3]')} AS high, {_num('e[4]')} AS low, {_num('e[5]')} AS close, {_num('e[6]')} AS volume,
    {_ms_ts('e[7]')} AS close_time, {_num('e[8]')} AS quote_asset_volume,
    TRY_CAST(e[9] AS BIGINT) AS num_trades, {_num('e[10]')} AS taker_buy_base,
    {_num('e[11]')} AS taker_buy_quote
  FROM el)
SELECT * EXCLUDE (requested_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY requested_at DESC) AS rn
  FROM decoded) WHERE rn = 1"""

COMBINED_CANDLES = f"""SELECT * FROM rate_candles
UNION ALL BY NAME SELECT * FROM ({DECODED_RATE_PAGES})"""

CANDLE_REFRESH_MERGE = f"""WITH fresh AS ({DECODED_RATE_PAGES}),
old AS (
  SELECT * EXCLUDE (ignore, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY close_time DESC NULLS LAST,
      close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST, quote_asset_volume DESC NULLS LAST, num_trades DESC NULLS LAST,
      taker_buy_base DESC NULLS LAST, taker_buy_quote DESC NULLS LAST) AS rn
    FROM rate_candles WHERE symbol IS NOT NULL) WHERE rn = 1)
SELECT * FROM fresh
UNION ALL SELECT * FROM old
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = old.symbol AND f.open_time = old.open_time)"""

# Round trips and loads return their input unchanged.
RAW_TRANSACTIONS_BATCH_LOAD = "SELECT * FROM raw_transactions"
RAW_USERS_BATCH_LOAD = "SELECT * FROM user_extracts"
TRANSACTION_FILE_LANDING = RAW_TRANSACTIONS_BATCH_LOAD
USER_FILE_LANDING = RAW_USERS_BATCH_LOAD
EXTERNAL_RATES_TABLE = "SELECT * FROM rate_candles"
CANDLES_CSV_EXPORT = EXTERNAL_RATES_TABLE
RATE_BRONZE_COPY = EXTERNAL_RATES_TABLE

# Streams end equal to the batch results over the same input.
STREAM_ENRICHED_FACT = COMPLETED_FACT
STREAM_DAILY_VOLUME = DAILY_VOLUME
STREAM_TRANSACTION_QUARANTINE = TRANSACTION_QUARANTINE
STREAM_KYC_HISTORY = KYC_HISTORY_SNAPSHOT


def _landed_first(alias: str = "") -> str:
    """Order of a transaction's landed rows: the one that counts first."""
    columns = ("landed_at", "source_file", "status", "source_amount", "user_id", "source_currency", "destination_currency",
               "destination_amount", "created_at")
    return ", ".join(f"{alias}{column} DESC NULLS LAST" for column in columns)


STREAM_TRANSACTION_STATE = f"""SELECT txn_id AS transaction_id, user_id, source_currency, destination_currency,
  {_amount('source_amount')} AS source_amount, {_amount('destination_amount')} AS destination_amount, created_at, status, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {_landed_first()}) AS rn
      FROM raw_transactions WHERE txn_id IS NOT NULL) WHERE rn = 1"""


def _priced_rows(rows: str, rates: str, label: str) -> str:
    """CTEs that add USD values from ``rates`` to ``rows``, which have source_currency, created_at and source_amount."""
    return f"""{label}_candles AS (
  SELECT regexp_extract(symbol, '^(.*)USDT$', 1) AS base, close_time, max(CAST(close AS DECIMAL(17,8))) AS close_price
  FROM {rates} WHERE suffix(symbol, 'USDT') AND close IS NOT NULL GROUP BY 1, 2),
{label}_matched AS (
  SELECT t.*, CASE WHEN t.code IN ('USD', 'USDT') THEN CAST(1 AS DECIMAL(17,8))
                   WHEN r.close_time >= t.created_at - INTERVAL 24 HOUR THEN r.close_price END AS {label}_rate
  FROM (SELECT *, upper({_strip('source_currency')}) AS code FROM {rows}) t
  ASOF LEFT JOIN {label}_candles r ON t.code = r.base AND t.created_at >= r.close_time),
{label}_priced AS (
  SELECT * EXCLUDE (code), CAST(source_amount * {label}_rate AS DECIMAL(29,8)) AS {label}_usd FROM {label}_matched)"""


MONTH_CLOSE_RESTATEMENT = f"""WITH months AS (
  SELECT DISTINCT {_month('created_at')} AS month FROM raw_transactions WHERE created_at IS NOT NULL),
cuts AS (
  SELECT month, 'reported' AS state, ((month AT TIME ZONE 'UTC') + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS cut FROM months
  UNION ALL SELECT month, 'current', TIMESTAMPTZ '9999-01-01 00:00:00+00' FROM months),
winners AS (
  SELECT c.month, c.state, r.* FROM cuts c JOIN raw_transactions r ON r.landed_at < c.cut AND r.txn_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.month, c.state, r.txn_id ORDER BY {_landed_first('r.')}) = 1),
counted AS (
  SELECT month, state, txn_id, source_currency, created_at, {_amount('source_amount')} AS source_amount
  FROM winners WHERE status = 'completed' AND {_month('created_at')} = month),
{_priced_rows('counted', 'rate_candles', 'as')},
compared AS (
  SELECT coalesce(r.month, c.month) AS month, r.txn_id AS r_id, c.txn_id AS c_id, r.as_usd AS r_usd, c.as_usd AS c_usd
  FROM (SELECT * FROM as_priced WHERE state = 'reported') r
  FULL JOIN (SELECT * FROM as_priced WHERE state = 'current') c ON r.month = c.month AND r.txn_id = c.txn_id)
SELECT month, count(r_id) AS reported_transactions, CAST(sum(r_usd) AS DECIMAL(38,8)) AS reported_amount_usd,
  count(c_id) AS current_transactions, CAST(sum(c_usd) AS DECIMAL(38,8)) AS current_amount_usd,
  count(*) FILTER (r_id IS NULL) AS num_added, count(*) FILTER (c_id IS NULL) AS num_removed,
  count(*) FILTER (r_id IS NOT NULL AND c_id IS NOT NULL AND r_usd IS DISTINCT FROM c_usd) AS num_changed
FROM compared GROUP BY month"""

KYC_CHANGE_VOLUME_EFFECT = _with("fact") + """, changes AS (
  SELECT user_id, kyc_level AS to_level, valid_from, lag(kyc_level) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_level
  FROM history),
met AS (
  SELECT c.*, f.transaction_date >= c.valid_from AS after, f.transaction_date, f.amount_usd
  FROM (SELECT * FROM changes WHERE from_level <> to_level
          AND valid_from BETWEEN TIMESTAMPTZ '2024-01-31 00:00:00+00' AND TIMESTAMPTZ '2025-06-01 00:00:00+00') c
  LEFT JOIN fact f ON f.user_id = c.user_id AND f.transaction_date >= c.valid_from - INTERVAL 720 HOUR
    AND f.transaction_date < c.valid_from + INTERVAL 720 HOUR)
SELECT from_level, to_level, count(DISTINCT (user_id, valid_from)) AS num_changes, count(DISTINCT user_id) AS num_users,
  count(*) FILTER (NOT after) AS transactions_before, count(*) FILTER (after) AS transactions_after,
  CAST(sum(amount_usd) FILTER (NOT after) AS DECIMAL(38,8)) AS amount_usd_before,
  CAST(sum(amount_usd) FILTER (after) AS DECIMAL(38,8)) AS amount_usd_after
FROM met GROUP BY from_level, to_level"""

USER_COHORT_RETENTION = _with("fact") + f""", placed AS (
  SELECT user_id, amount_usd, {_month('transaction_date')} AS month,
    min({_month('transaction_date')}) OVER (PARTITION BY user_id) AS cohort_month
  FROM fact WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM placed GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', {_utc('cohort_month')}, {_utc('month')}) AS INTEGER) AS months_since, cohort_users,
  count(DISTINCT user_id) AS active_users, CAST(sum(amount_usd) AS DECIMAL(38,8)) AS total_amount_usd
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_users"""

RATE_REFETCH_PLAN = f"""WITH codes AS (
  SELECT DISTINCT upper({_strip('c')}) || 'USDT' AS symbol
  FROM (SELECT source_currency AS c FROM raw_transactions UNION SELECT destination_currency FROM raw_transactions)
  WHERE upper({_strip('c')}) NOT IN ('', 'USD', 'USDT')),
span AS (
  SELECT epoch_us(min(created_at)) // 3600000000 AS first, (epoch_us(max(created_at)) + 3599999999) // 3600000000 AS last FROM raw_transactions),
missing AS (
  SELECT symbol, hour FROM codes, (SELECT unnest(generate_series(first, last)) AS hour FROM span)
  EXCEPT SELECT symbol, epoch_us(open_time) // 3600000000 FROM rate_candles
  WHERE close IS NOT NULL AND epoch_us(open_time) % 3600000000 = 0),
runs AS (SELECT *, hour - row_number() OVER (PARTITION BY symbol ORDER BY hour) AS run FROM missing),
numbered AS (SELECT *, (row_number() OVER (PARTITION BY symbol, run ORDER BY hour) - 1) // 1000 AS page FROM runs)
SELECT symbol, min(hour) * 3600000 AS page_start_ms, max(hour) * 3600000 AS page_end_ms, CAST(count(*) AS INTEGER) AS n_hours
FROM numbered GROUP BY symbol, run, page"""

NAMED_WAREHOUSE_RUN = "\nUNION ALL\n".join(
    f"SELECT 'agg_transactions_{table}' AS table_name, user_id, kyc_level_at_transaction, {start} AS period_start, "
    f"num_transactions, total_amount_usd FROM ({rollup})"
    for table, start, rollup in (("daily", "(CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC')", DAILY_VOLUME),
                                 ("monthly", "month", MONTHLY_VOLUME), ("quarterly", "quarter", QUARTERLY_VOLUME)))

LATE_DATA_REPAIR = _with("history") + f""", known AS (
  SELECT v.user_id, v.kyc_level, v.valid_from, min(e.extract_date) AS known_from
  FROM ver v JOIN eff e ON v.user_id = e.user_id AND v.valid_from = e.effective_at GROUP BY ALL),
tx AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, txn_id AS transaction_id, user_id, source_currency, {_amount('source_amount')} AS source_amount,
    created_at, landed_at
  FROM raw_transactions WHERE txn_id IS NOT NULL AND status = 'completed'),
leveled AS (
  SELECT row_id, max(struct_pack(f := k.valid_from, l := k.kyc_level)).l AS new_level,
    max(struct_pack(f := k.valid_from, l := k.kyc_level)) FILTER (k.known_from <= {_day('t.landed_at')}) AS old_version
  FROM tx t JOIN known k ON t.user_id = k.user_id AND k.valid_from <= t.created_at GROUP BY row_id),
fresh AS (SELECT * FROM ({DECODED_RATE_PAGES}) WHERE close IS NOT NULL),
merged AS (
  SELECT symbol, close_time, close FROM fresh
  UNION ALL SELECT symbol, close_time, close FROM rate_candles c
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = c.symbol AND f.open_time = c.open_time)),
{_priced_rows('tx', 'rate_candles', 'old')},
{_priced_rows('old_priced', 'merged', 'new')}
SELECT transaction_id, created_at AS transaction_date, old_version.l AS old_kyc_level, new_level AS new_kyc_level,
  old_rate AS old_close_rate_to_usd, new_rate AS new_close_rate_to_usd, old_usd AS old_amount_usd, new_usd AS new_amount_usd
FROM new_priced LEFT JOIN leveled USING (row_id)
WHERE old_version.l IS DISTINCT FROM new_level OR old_rate IS DISTINCT FROM new_rate OR old_usd IS DISTINCT FROM new_usd"""
