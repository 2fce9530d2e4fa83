"""Data sources and sinks: input tables, warehouse tables and shared scratch storage."""
