"""rebound: product-returns analytics on Spark.

The library turns four shop tables (order items, orders, products, customer
accounts) into an item-level fact table and a set of return-rate reports.
Everything is expressed with the DataFrame API so that Catalyst plans it and
the same code runs on a laptop or on a large cluster.

Layout:

* ``rebound.functions``  column expressions: return flags, money rounding,
  order month, and the exact return measures shared by every report.
* ``rebound.operators``  DataFrame-to-DataFrame steps: the fact table,
  the report tables ("marts"), rankings and data-quality reports.
* ``rebound.sources``    I/O: CSV export and load, the versioned table store,
  and the partitioned, clustered fact-table layout.
* ``rebound.plans``      whole jobs that read a folder of source tables and
  store their results, plus the full and mart-only refreshes.
"""

__all__ = ["functions", "operators", "sources", "plans"]
