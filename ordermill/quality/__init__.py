"""Data quality audits that report source data issues and how the batch job silently handles them."""
