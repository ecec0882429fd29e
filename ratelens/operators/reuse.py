"""Computing an intermediate result once when several branches of a plan read it.

Spark reuses a shuffle only when two branches plan it identically; after
column pruning and filter pushdown, branches that read the same aggregate
often differ, and each would rescan and recompute its input. An aggregated
intermediate that feeds several branches is therefore checkpointed: written
once to the session's checkpoint folder (shared storage), with its lineage
cut, so a lost executor does not force the upstream work to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratelens.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
