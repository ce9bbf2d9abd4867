"""Whole jobs: each takes a Spark session and a tables directory."""
