"""tidemark: retail order analytics on Spark.

Rebuilds each order's current state from a change log, cleans and
de-duplicates order lines, reports revenue, audits data quality, and
publishes bronze, silver and gold tables with batch, incremental and
streaming refresh. Everything is expressed with DataFrame and Spark SQL
operations so that Catalyst plans the joins, aggregates and shuffles.
"""

__version__ = "0.1.0"
