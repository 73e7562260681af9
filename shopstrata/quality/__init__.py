"""Data-quality checks on landed files, on raw tables, and on the results built from them."""
