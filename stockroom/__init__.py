"""stockroom: a Spark-native ETL and reporting library for a retail sales and
inventory warehouse.

The library reads raw operational sources (document collections, a paged REST
feed, relational exports and text dumps), cleans and validates them, loads a
star schema of Parquet tables and computes the warehouse reports. Every job is
a plain function from DataFrames to a DataFrame, so Catalyst sees the whole
plan; the ``plans`` package wires those functions to raw table folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "warehouse"]
