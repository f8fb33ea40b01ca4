"""Reports on repeat purchases, audiences and input data quality."""
