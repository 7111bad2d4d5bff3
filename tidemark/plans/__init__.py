"""Named jobs: each takes (spark, root), reads the raw source tables stored as
``<root>/<name>.parquet`` and returns the job's result as a DataFrame."""
