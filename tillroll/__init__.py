"""tillroll: a retail ELT and analytics library built on Spark DataFrames.

The library lands raw CSV and JSON drops in a date-partitioned lake, cleans
customers, products and orders, builds a star schema (customer dimension,
sales fact, daily and per-product summaries), and reports data-quality
violations.  Every transformation is a plain function from DataFrames to a
DataFrame, so Catalyst plans each mart as one query and the work scales with
the cluster.

Sub-packages:

* ``tillroll.sources``   - table scans, file drops, landing, catalog and sinks
* ``tillroll.functions`` - column expressions (amounts, tiers, calendar, keys)
* ``tillroll.operators`` - reusable DataFrame operators (dedup, global row
  numbers, per-group top-k, quality checks, profiles)
* ``tillroll.plans``     - the models, marts, reports and refresh jobs
* ``tillroll.streaming`` - Structured Streaming versions of the daily jobs
"""

__version__ = "0.1.0"
