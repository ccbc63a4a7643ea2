"""Declared schemas of the raw inputs and of the staged, silver and gold tables."""

from pyspark.sql import types as T

S, TS, D, DB, L, I = (T.StringType(), T.TimestampType(), T.DateType(),
                      T.DoubleType(), T.LongType(), T.IntegerType())


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AMOUNT = T.DecimalType(20, 8)     # amounts: 12 integer digits, 8 decimals
PRICE = T.DecimalType(17, 8)      # prices: 9 integer digits, 8 decimals
USD = T.DecimalType(29, 8)        # amount x price, rounded to 8 decimals
TOTAL = T.DecimalType(38, 8)      # sums of USD values

RAW_TRANSACTIONS = _struct(
    ("txn_id", S), ("user_id", S), ("source_currency", S), ("destination_currency", S),
    ("source_amount", S), ("destination_amount", S), ("created_at", TS), ("status", S),
    ("landed_at", TS), ("source_file", S), ("rescued_data", S))

USER_EXTRACTS = _struct(
    ("user_id", S), ("kyc_level", S), ("created_at", TS), ("updated_at", TS),
    ("extract_date", D))

RATE_CANDLES = _struct(
    ("symbol", S), ("open_time", TS), ("open", DB), ("high", DB), ("low", DB), ("close", DB),
    ("volume", DB), ("close_time", TS), ("quote_asset_volume", DB), ("num_trades", L),
    ("taker_buy_base", DB), ("taker_buy_quote", DB), ("ignore", S))

RATE_PAGES = _struct(
    ("symbol", S), ("start_time_ms", L), ("end_time_ms", L), ("row_limit", I),
    ("attempt", I), ("requested_at", TS), ("http_status", I), ("body", S), ("error", S))

RAW_TABLES = {
    "raw_transactions": RAW_TRANSACTIONS,
    "user_extracts": USER_EXTRACTS,
    "rate_candles": RATE_CANDLES,
    "rate_pages": RATE_PAGES,
}

# Candle columns without the unused trailing field.
CANDLE_COLUMNS = [f.name for f in RATE_CANDLES.fields if f.name != "ignore"]
