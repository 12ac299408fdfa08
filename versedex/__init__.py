"""versedex: TF-IDF weighting and keyword search over text collections, on Spark.

Every stage is a plain function from Column to Column or from DataFrame to
DataFrame, built from Spark's own expressions, so the same code runs on a
laptop and on a cluster.  See README.md for the map of modules.
"""

__version__ = "0.1.0"
