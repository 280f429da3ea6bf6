"""Time-series operators on scraped metrics, and the dashboards and health checks built from them."""
