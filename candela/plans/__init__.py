"""Ready-to-run jobs: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the landed tables as ``<name>.parquet``.
Reference SQL (DuckDB dialect, tables registered as views under their names)
sits beside the jobs it states, as module constants ending in ``_SQL``.
"""
