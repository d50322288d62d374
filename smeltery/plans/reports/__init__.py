"""Read-only reports on the Silver layer."""
