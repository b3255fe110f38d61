"""The named jobs: each takes a session and a folder of source tables and returns a DataFrame."""
