"""Batch ETL that builds a star schema, four metric tables and a quality report from raw exports."""
