"""Readers for the marketplace's CSV and Parquet exports."""
