"""Chains of frame-to-frame functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]


def apply_chain(df: DataFrame, chain: Sequence[Transform]) -> DataFrame:
    """Apply ``chain`` left to right (an empty chain returns ``df``)."""
    return reduce(lambda acc, f: acc.transform(f), chain, df)


def apply_chains(frames: Mapping[str, DataFrame], chains: Sequence[Sequence[Transform]]) -> dict[str, DataFrame]:
    """Apply the i-th chain to the i-th named frame; the counts must agree."""
    if len(frames) != len(chains):
        raise ValueError(f"{len(frames)} frames but {len(chains)} chains")
    return {name: apply_chain(df, chain) for (name, df), chain in zip(frames.items(), chains)}
