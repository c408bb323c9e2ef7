"""Readers: named Parquet tables, landing folders of CSV deliveries, JDBC tables."""
