"""cobasket: market-basket analysis of review data on Apache Spark.

Interactions (who reviewed what) become baskets in either direction; the
library finds every set of items that occurs together in at least a given
number of baskets, exactly, and describes the entities behind those sets.
Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and the work spreads over the cluster.
"""

__version__ = "0.1.0"
