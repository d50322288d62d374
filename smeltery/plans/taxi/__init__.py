"""Taxi fare reporting, independent of the retail pipeline."""
