"""Change data capture (CDC) and SCD Type 2 history for customers and products."""
