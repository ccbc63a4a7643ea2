"""SQL views of the staged and enriched data that follow their raw tables.

A view keeps its text, and Spark resolves that text whenever the view is read.  Rows
that were appended after publishing therefore show up, which a view of a DataFrame can't do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlake.functions.text import DECIMAL_TEXT, WHITE_SPACE
from ledgerlake.functions.timecols import MICROS_PER_HOUR
from ledgerlake.operators.pricing import DEFAULT_TOLERANCE_HOURS
from ledgerlake.sources.tables import table_path

_BLANKS = "'" + WHITE_SPACE.encode("unicode_escape").decode().replace("\\x0b", "\\u000b").replace("\\x0c", "\\u000c") + "'"


def _amount(column: str) -> str:
    text = f"btrim({column}, {_BLANKS})"
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_TEXT}' THEN try_cast({text} AS DECIMAL(20,8)) END AS {column}"


STG_TRANSACTIONS = f"""
SELECT txn_id AS transaction_id, user_id, source_currency, destination_currency,
  {_amount("source_amount")}, {_amount("destination_amount")}, created_at, status
FROM {{transactions}} WHERE txn_id IS NOT NULL"""

STG_USERS = f"""
SELECT user_id, nullif(upper(btrim(kyc_level, {_BLANKS})), '') AS kyc_level, created_at, updated_at, extract_date
FROM {{users}} WHERE user_id IS NOT NULL"""

STG_RATES = """
SELECT symbol, open_time, close_time, try_cast(open AS DECIMAL(17,8)) AS open_price, try_cast(close AS DECIMAL(17,8)) AS close_price,
  volume, quote_asset_volume AS quote_volume, num_trades, taker_buy_base, taker_buy_quote
FROM {rates} WHERE symbol IS NOT NULL AND close IS NOT NULL"""

# The earliest extract decides a version, then the greatest level.
KYC_HISTORY = """
SELECT user_id, version.kyc_level, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
  version.created_at
FROM (SELECT user_id, coalesce(updated_at, created_at) AS valid_from,
        max(struct(-unix_date(extract_date) AS newest_last, kyc_level, created_at)) AS version
      FROM stg_users WHERE coalesce(updated_at, created_at) IS NOT NULL
      GROUP BY user_id, coalesce(updated_at, created_at))"""

# The times that each candle prices, once for every hour that they touch.
USD_RATES = f"""
SELECT code, close_price, first_micros, last_micros,
  explode(sequence(first_micros DIV {MICROS_PER_HOUR}, last_micros DIV {MICROS_PER_HOUR})) AS hour
FROM (SELECT code, close_price, first_micros, least(first_micros + {DEFAULT_TOLERANCE_HOURS * MICROS_PER_HOUR},
        coalesce(lead(first_micros) OVER (PARTITION BY code ORDER BY first_micros) - 1, {2 ** 62})) AS last_micros
      FROM (SELECT substring(symbol, 1, length(symbol) - 4) AS code, unix_micros(close_time) AS first_micros,
              max(close_price) AS close_price
            FROM stg_rates WHERE endswith(symbol, 'USDT') GROUP BY symbol, close_time))"""

INT_TRANSACTIONS_ENRICHED = f"""
SELECT transaction_id, user_id, source_currency, destination_currency, source_amount, destination_amount,
  close_rate_to_usd, CAST(source_amount * close_rate_to_usd AS DECIMAL(29,8)) AS amount_usd, status,
  created_at AS transaction_date, kyc_level_at_transaction
FROM (SELECT t.*, h.kyc_level AS kyc_level_at_transaction,
        CASE WHEN t.code IN ('USD', 'USDT') THEN CAST(1 AS DECIMAL(17,8)) ELSE r.close_price END AS close_rate_to_usd
      FROM (SELECT *, upper(btrim(source_currency, {_BLANKS})) AS code, unix_micros(created_at) AS micros FROM stg_transactions) t
      LEFT JOIN kyc_history h ON t.user_id = h.user_id AND h.valid_from <= t.created_at
        AND (h.valid_to IS NULL OR t.created_at < h.valid_to)
      LEFT JOIN usd_rates r ON t.code = r.code AND t.micros DIV {MICROS_PER_HOUR} = r.hour
        AND t.micros BETWEEN r.first_micros AND r.last_micros)"""

# In this order, since later views read earlier ones.
VIEWS = {"stg_transactions": STG_TRANSACTIONS, "stg_users": STG_USERS, "stg_rates": STG_RATES, "kyc_history": KYC_HISTORY,
         "usd_rates": USD_RATES, "int_transactions_enriched": INT_TRANSACTIONS_ENRICHED}


def publish_views(spark: SparkSession, transactions: str, users: str, rates: str) -> None:
    """Register all views over three raw relations: table names, or files as ``parquet_relation`` names them."""
    for name, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS " + text.format(transactions=transactions, users=users, rates=rates))


def parquet_relation(base_dir: str, name: str) -> str:
    """How SQL names a raw Parquet table that is not in the catalog."""
    return f"parquet.`{table_path(base_dir, name)}`"
