"""Writers: versioned tables, write-once batch logs, BOM-prefixed CSV and JDBC loads."""
