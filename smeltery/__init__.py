"""Bronze, Silver and Gold data jobs for an online shop, written for Spark."""
