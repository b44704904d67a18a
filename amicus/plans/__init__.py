"""Named queries: each takes ``(spark, folder)``, reads the tables it needs from the folder and
returns a DataFrame. Reference SQL (DuckDB dialect, tables as views of the same names) sits
beside the queries whose result it can state, for the test-suite to compare against."""
