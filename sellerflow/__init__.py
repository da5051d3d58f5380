"""Marketplace sales and inventory analytics on Spark.

Landed API pages (order listings, order items, stock) become typed tables,
daily sales per country and per ASIN, stock per pool, append-only run
history with latest-snapshot views, and load checks.  Every operator is a
DataFrame function that handles all scopes and days in one job.
"""

__version__ = "0.1.0"
