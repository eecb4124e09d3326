"""salesmart: a Spark-native sales warehouse and gross-margin engine.

Delimited files from many companies are loaded into all-text staging tables,
turned into a company hierarchy, three dimensions and an order-line fact, and
reported as revenue and monthly gross margin under several costing rules.
Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so the same code runs in a local session or on a cluster.
"""

from salesmart.sources.staging import Staging, read_staging

__all__ = ["Staging", "read_staging"]
__version__ = "0.1.0"
