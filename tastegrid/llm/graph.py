"""Saved intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastegrid.operators import linking
from tastegrid.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that later steps don't recompute it and survive lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node."""
    return linking.components(links, cut)
