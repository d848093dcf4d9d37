"""tessera: Spark-native analytics for taxi trips, ledger exports, trip graphs and web-log streams.

The library is a set of DataFrame functions.  Each takes typed DataFrames (or a folder of
tables, for the runners in :mod:`tessera.jobs`) and returns a lazy DataFrame, so Catalyst
can push filters into scans, prune columns and plan joins and aggregations as a whole.
"""

__version__ = "0.1.0"
