"""Bronze staging: drop rows without keys, rename and type columns.

Staging is a projection and a filter, so it stays lazy and Catalyst pushes the
key filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import clean_level, parse_amount
from ledgerlake.schemas import AMOUNT, PRICE

STAGED_TRANSACTION_COLUMNS = [
    "transaction_id", "user_id", "source_currency", "destination_currency",
    "source_amount", "destination_amount", "created_at", "status",
]


def _amount(name: str, numeric: str):
    if numeric == "decimal":
        return parse_amount(name, AMOUNT).alias(name)
    if numeric == "float":
        return parse_amount(name, AMOUNT).cast("float").alias(name)
    raise ValueError(f"numeric must be 'decimal' or 'float', not {numeric!r}")


def stage_transactions(raw: DataFrame, id_column: str = "txn_id",
                       numeric: str = "decimal", keep=()) -> DataFrame:
    """Staged transactions: rows with an id, amounts parsed, text untouched.

    Repeated rows and ids stay; status and currency codes pass through as
    written so the quality checks can still see their spellings.
    ``numeric="float"`` types amounts as 32-bit floats, as the original models do.
    ``keep`` names extra raw columns to carry along.
    """
    return (raw.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("string").alias("transaction_id"),
                    F.col("user_id").cast("string").alias("user_id"),
                    "source_currency", "destination_currency",
                    _amount("source_amount", numeric),
                    _amount("destination_amount", numeric),
                    "created_at", "status", *keep))


def stage_users(raw: DataFrame) -> DataFrame:
    """Staged user extract rows: rows with a user id, KYC level cleaned."""
    return (raw.where(F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("string").alias("user_id"),
                    clean_level("kyc_level").alias("kyc_level"),
                    "created_at", "updated_at", "extract_date"))


def stage_rates(raw: DataFrame, numeric: str = "decimal") -> DataFrame:
    """Staged candles: rows with a symbol and a close; prices as decimals."""
    if numeric == "decimal":
        open_price = F.col("open").try_cast(PRICE)
        close_price = F.col("close").try_cast(PRICE)
    elif numeric == "float":
        open_price, close_price = F.col("open").cast("float"), F.col("close").cast("float")
    else:
        raise ValueError(f"numeric must be 'decimal' or 'float', not {numeric!r}")
    return (raw.where(F.col("symbol").isNotNull() & F.col("close").isNotNull())
            .select("symbol", "open_time", "close_time",
                    open_price.alias("open_price"), close_price.alias("close_price"),
                    "volume", F.col("quote_asset_volume").alias("quote_volume"),
                    "num_trades", "taker_buy_base", "taker_buy_quote"))
