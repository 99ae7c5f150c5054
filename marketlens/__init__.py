"""Customer and sales analytics as composable Spark DataFrame jobs.

The package is organised in layers:

* ``sources``   -- typed readers for the raw Parquet tables and catalog loaders.
* ``functions`` -- column expressions (date parsing, text cleaning, exact rounding).
* ``operators`` -- domain-free DataFrame operators (ties-kept top per group,
  discrete percentiles, running balances, basket combinations, shares).
* ``plans``     -- the analyses of each business area, built from the layers above.
* ``streaming`` -- Structured Streaming jobs that keep results current as rows arrive.
* ``cli``       -- ``python -m marketlens <area>.<job> --base-dir ... --output ...``.

Every job is a function that returns a lazy DataFrame; nothing is collected
to the driver, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
