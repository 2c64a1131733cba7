"""Readers and writers for Parquet tables, text exports, relational databases and scratch space."""
