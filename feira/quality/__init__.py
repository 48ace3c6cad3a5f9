"""Data quality checks for the source tables and the fact tables built from them."""
