"""Table definitions, one module per layer."""

from gatetally.tables import analytics, raw, reference, web

WAREHOUSE_TABLES = (*raw.TABLES, *web.TABLES, *reference.TABLES, *analytics.TABLES)
