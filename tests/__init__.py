"""Test suite for tallyhouse."""

import os

# Multithreaded OpenBLAS can deadlock after the process forks to start Spark.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
