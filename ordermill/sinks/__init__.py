"""Output sinks: CSV exports, SQL tables, and incrementally updated versioned tables."""
