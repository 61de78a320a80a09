"""The library's tests."""

import os

# Multithreaded OpenBLAS can deadlock after a fork, and starting Spark forks the process.
os.environ["OPENBLAS_NUM_THREADS"] = "1"
