"""Reading sources and writing results: tables, staging, JDBC, CSV feeds, publishing."""
