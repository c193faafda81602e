"""Runnable jobs.

Each module offers ``(spark, folder) -> DataFrame`` entry points that read
the named tables from ``folder`` and return the result, plus ``run_*``
functions that write results, reports and quarantines to given paths.
"""
