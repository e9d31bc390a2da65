"""End-to-end jobs: each reads tables from a folder and returns a DataFrame."""
