"""deckhand: a PySpark pipeline for paginated card feeds.

It lands a paginated JSON feed as dated raw snapshots, flattens and cleans the
cards, registers a date-partitioned catalog, publishes a validated serving
table, answers list and name-search requests and reports on the fetch log,
the card history and the search traffic. Everything is expressed as Spark
DataFrame operations so that the same code runs on a laptop and a cluster.
"""

__version__ = "0.1.0"
