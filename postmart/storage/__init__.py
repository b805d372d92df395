"""Storage layer: folders, scratch space and tables with atomic writes."""
