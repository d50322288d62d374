"""Gold layer: materialized business aggregates for dashboards."""
