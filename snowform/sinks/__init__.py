"""Writers that publish a table set as a whole: Parquet, CSV and JDBC."""
