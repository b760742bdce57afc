"""Trip analytics on Spark.

Raw taxi-trip exports are loaded into a typed Bronze layer, cleaned into
Silver by named rules, and aggregated into Gold trip measures at several
grains. Quality checks reconcile one layer with the next, and serving
operators reshape Gold for dashboards. Every operator is a lazy
DataFrame-to-DataFrame function built from Spark built-ins.
"""

__version__ = "0.1.0"
