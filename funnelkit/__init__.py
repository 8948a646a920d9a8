"""Marketing and sales funnel analytics on Spark.

Cleans dirty campaign extracts (web orders, sales leads and a
campaign-to-channel mapping), treats outliers, fills missing keys, and
builds a channel dimension, daily and monthly performance facts and
data-quality reports, as composable DataFrame functions.
"""

__version__ = "0.1.0"
