"""Readers for the till extract and stored tables, table operations, JDBC loads and SQL export."""
