"""The analyses of each business area.

Each module holds pure ``DataFrame -> DataFrame`` functions, a ``run_*`` job
per analysis that reads the raw tables from a base directory, and the
reference SQL (DuckDB dialect) that states what each analysis returns.
"""
