"""Readers for the inputs: Parquet tables, workbooks and staging CSV files."""
