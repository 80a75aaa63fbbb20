"""Approximate aggregations and sampling, for when an exact answer is not worth a full shuffle."""
