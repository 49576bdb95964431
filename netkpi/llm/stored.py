"""Tables written once to the cluster's shared checkpoint folder and read from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from netkpi.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and return the written table.

    Cuts the lineage, keeps column pruning, and survives the loss of an executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(columns: list[str], name: str) -> str:
    """``name`` behind as many underscores as it takes to differ from all ``columns`` in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name
