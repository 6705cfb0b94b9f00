"""Data sources and sinks: input tables, topics, Parquet tables and databases.

Nothing in this package deletes or overwrites a file. Writes only add files, and replacing a
table's contents points its readers at the new ones.
"""
