"""Writers for partitioned Parquet tables and the serving database."""
