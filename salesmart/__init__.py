"""salesmart: a PySpark sales-mart engine.

It cleans raw retail-bank sales extracts (sales, customers, cities, branches),
joins them into one enriched fact table, publishes fact and dimensions to CSV
and JDBC sinks, and computes the report and forecast tables a sales dashboard
shows. Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and Spark runs it on any cluster size.
"""

__version__ = "0.2.0"
