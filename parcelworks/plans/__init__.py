"""Batch jobs over the property roll, sales and lookup tables.

Each job takes a Spark session and the source directory, and returns a DataFrame. Jobs are
composed of DataFrame transformations that can also be used independently.
"""
