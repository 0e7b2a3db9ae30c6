"""Data quality and load job audits. Every audit runs on the full dataset, without sampling."""
