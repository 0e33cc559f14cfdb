"""Readers for trip CSV, stored text results and Parquet tables."""
