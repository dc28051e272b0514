"""Report jobs over a folder of ERP tables.

Each public function here takes ``(spark, base_dir)``, reads the tables it
needs from ``base_dir`` with their fixed schemas, runs one operator with the
parameters in :mod:`ledgerspark.plans.params` and returns a DataFrame. Next
to some modules lie ``.sql`` files: the same report written as plain SQL
over the same tables, used by the test-suite as an independent check.
"""
