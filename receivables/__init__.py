"""Accounts-receivable and service-staffing reports as PySpark DataFrame jobs.

Subpackages: ``functions`` (column builders), ``operators`` (reports,
quarantines, rollups, replays, the delay model), ``plans`` (the weekly run,
bundles, history and staged tables), ``sources`` (Parquet and JDBC reads,
schema checks) and ``streaming`` (the reports over streams). ``jobs`` has
one ready-made job per report.
"""

__version__ = "0.1.0"
