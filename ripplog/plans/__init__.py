"""Named jobs: each binds operators to the tables under a data folder and returns a DataFrame."""
