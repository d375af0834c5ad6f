"""Named jobs: each takes a session and the folder of the shop's tables and returns a DataFrame.

``ledger`` reads the typed transaction log, ``topic`` the transaction topic and the
consumer offsets, ``tables`` the relational transactions table, and ``streams`` runs
the Structured Streaming jobs over the topic.
"""
