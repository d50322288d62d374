"""Generic DataFrame and table operators with no shop-specific business logic."""
