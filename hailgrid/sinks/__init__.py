"""Writers for text results and Parquet tables."""
