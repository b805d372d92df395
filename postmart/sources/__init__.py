"""External data sources: the JSON lake, run summaries, images and detection CSV files."""
