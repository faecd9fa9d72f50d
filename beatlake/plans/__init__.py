"""Query plans over a table folder: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the landed topics and stored tables as ``<name>.parquet``.
Plans only compose operators, sources and jobs; parameters that the definition of
the job fixes (salt, run id, clocks) are module constants that callers can
override by calling the operators directly.
"""
