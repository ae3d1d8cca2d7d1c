"""regforge: clean, keyed reference data from messy administrative downloads, on Spark.

Subpackages:

* ``sources``   reading the downloads, writing registers and side tables
* ``functions`` column expressions (cleaning, patterns, dates, linked data)
* ``operators`` reusable DataFrame operations (melts, joins, ids, profiles, graphs)
* ``plans``     the jobs: food approvals, meat audits, food type taxonomy, allergens
* ``streaming`` merging new downloads into append-only registers
"""
