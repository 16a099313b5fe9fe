"""Data quality checks, profiles and audits. Each returns a DataFrame and modifies no data."""
