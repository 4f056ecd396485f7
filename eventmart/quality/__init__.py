"""Data quality checks and profiles for the source feed, staging table and star schema."""
