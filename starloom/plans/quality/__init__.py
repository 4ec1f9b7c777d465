"""Data quality checks and profiles for validating raw tables before loading."""
