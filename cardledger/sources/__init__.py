"""Readers and writers: the warehouse table, report folders, CSV files and JDBC."""
