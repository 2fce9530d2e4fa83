"""Warehouse modelling on Spark: cumulative and SCD Type 2 dimensions, facts, graphs and activity."""

__version__ = "0.1.0"
