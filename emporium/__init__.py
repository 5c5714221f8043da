"""emporium: marketplace sales analytics on Apache Spark.

Loads raw marketplace exports, types them into staging models, joins them
into one order-line table and aggregates that into daily, seller and state
marts, with the data-quality checks and dashboard queries that sit on top.
Every step is a DataFrame function, so Catalyst plans the whole chain and the
work runs on the cluster's executors.
"""

__version__ = "0.1.0"
