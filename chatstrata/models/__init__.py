"""Models trained on the archives using Spark MLlib or simple aggregations."""
