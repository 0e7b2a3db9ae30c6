"""Reports, dashboard tables and daily digests built on the fact table and marts."""
