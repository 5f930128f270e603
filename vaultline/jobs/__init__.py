"""Named jobs: each takes a Spark session and an extract directory and returns a DataFrame."""
