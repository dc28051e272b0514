"""ledgerspark: Spark-native analytics for a vehicle-workshop ERP.

Operators take DataFrames and explicit parameters (dates are always passed
in, never read from the clock) and return DataFrames, so every report runs
over all companies, accounts, partners and products at once on Spark's SQL
engine. ``ledgerspark.plans`` wires the operators to tables stored as
Parquet files in one folder.
"""

__version__ = "0.1.0"
