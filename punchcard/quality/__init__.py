"""Data quality checks for load completeness and business plausibility."""
