"""quarry: batch and streaming ETL on Spark.

Operators are plain functions from DataFrame to DataFrame (``quarry.operators``),
sources and sinks wrap Spark's readers and writers (``quarry.sources``), and the
retail jobs compose them (``quarry.plans``, ``quarry.streaming``).

The most used entry points are importable from the package itself.
"""

from quarry.plans.pipeline import Pipeline, migrate
from quarry.session import checkpoint_root, local_session

__all__ = ["Pipeline", "checkpoint_root", "local_session", "migrate"]
__version__ = "0.1.0"
