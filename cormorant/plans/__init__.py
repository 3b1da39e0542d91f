"""End-to-end jobs: each reads its input tables from a folder and returns a DataFrame."""
