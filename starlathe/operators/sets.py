"""Set operations over same-shaped inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Concatenate inputs, keeping duplicates; by column position unless ``by_name``."""
    return reduce(DataFrame.unionByName if by_name else DataFrame.union, dfs)
