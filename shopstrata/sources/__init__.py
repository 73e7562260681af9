"""Schema definitions, readers for landing files and exported tables, and the layered table store."""
