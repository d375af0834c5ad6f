"""Readers of the shop's data: table files, JDBC tables and the transaction topic."""
