"""Data quality checks for logs, payloads, the category table and completed loads."""
