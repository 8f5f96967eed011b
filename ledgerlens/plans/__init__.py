"""Named jobs.  Each takes a SparkSession and the folder holding the raw
exports (``<table>.parquet``) and returns a DataFrame."""
