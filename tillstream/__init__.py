"""tillstream: sales analytics of an online shop on Spark.

Jobs decode the transaction topic, keep cent-exact sales totals by category, day
and month, reduce resent transactions to their latest version, and deliver
transactions and totals to keyed tables, a search index and topics.  Every job is
a DataFrame plan that runs the same way on a batch table and on a Structured
Streaming source.
"""

__version__ = "0.1.0"
