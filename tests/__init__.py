"""Tests for the library."""

import os

# The tests use small matrices, which are much slower when BLAS threads compete with Spark for cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
