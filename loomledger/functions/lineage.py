"""Cutting the lineage of iterative jobs.

Iterative jobs (fixed points, label propagation) checkpoint each round's
state to the shared folder the cluster names in ``spark.checkpoint.dir``, so
a lost executor recomputes one round, not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loomledger.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with a short lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
