"""Warehouse table definitions and the transformations that build them from raw inputs."""
