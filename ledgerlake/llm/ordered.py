"""Running totals along the rows of each key, without gathering a key's rows in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.llm.storage import stored

BLOCK = "__block"

#: How a total so far goes on with later rows, by aggregate function.
CONTINUED: dict[str, Callable[[Column, Column], Column]] = {
    "sum": lambda before, here: before + here,
    "bit_xor": lambda before, here: before.bitwiseXOR(here),
    "max": lambda before, here: F.greatest(before, here),
}


def in_blocks(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """``rows`` sorted by key and ``order`` and cut into stored blocks of similar size.

    A key with few rows lies in one block, and one with very many in several that
    follow each other.  ``__block`` numbers the blocks in order.
    """
    return stored(rows.repartitionByRange(F.col(key), *order).withColumn(BLOCK, F.spark_partition_id()))


def with_running(blocks: DataFrame, key: str, order: list[Column],
                 columns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add the running totals ``{name: (function, value)}`` of each key's rows, this row included.

    ``function`` is one of ``CONTINUED``.  Each block is totalled by itself.  What a key's
    earlier blocks hold is added to it.  Only a key that goes on over the end of a block has
    earlier ones, so those are fewer rows than there are blocks, and are broadcast.
    """
    here = Window.partitionBy(key, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    totals = spanning_keys(blocks, key, columns).select(
        F.col(key).alias("__key"), F.col(BLOCK).alias("__at"),
        *[getattr(F, function)(f"__{name}").over(earlier).alias(f"__{name}") for name, (function, _) in columns.items()])
    local = blocks.select("*", *[getattr(F, function)(value).over(here).alias(name)
                                 for name, (function, value) in columns.items()])
    joined = local.join(F.broadcast(totals), (F.col(key) == F.col("__key")) & (F.col(BLOCK) == F.col("__at")), "left")
    return joined.select(*blocks.columns, *[
        F.when(F.col(f"__{name}").isNull(), F.col(name)).when(F.col(name).isNull(), F.col(f"__{name}"))
        .otherwise(CONTINUED[function](F.col(f"__{name}"), F.col(name))).alias(name)
        for name, (function, _) in columns.items()])


def spanning_keys(blocks: DataFrame, key: str, columns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Totals per block of the keys that lie in several blocks; at most two keys a block do."""
    ends = blocks.groupBy(BLOCK).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    shared = (ends.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("__shared"))
              .groupBy("__shared").count().where("count > 1"))
    return (blocks.join(F.broadcast(shared), F.col(key) == F.col("__shared"), "left_semi").groupBy(key, BLOCK)
            .agg(*[getattr(F, function)(value).alias(f"__{name}") for name, (function, value) in columns.items()]))
