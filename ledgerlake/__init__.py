"""ledgerlake: a Spark-native warehouse for crypto and currency transactions.

Raw transaction drops, daily user extracts and hourly price candles are staged,
joined into a point-in-time view (the KYC level a user held and the USD price in
force when each transaction happened), and rolled up into daily, monthly and
quarterly volume marts with data-quality reports.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans, prunes and pushes down the whole pipeline.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
