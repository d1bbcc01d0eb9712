"""Data quality checks for raw trips, rejected rows and cleaned output."""
