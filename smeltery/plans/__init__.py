"""Jobs and reports for the shop, with one package per domain."""
