"""Cut a large relation to the keys a smaller one actually uses."""

from __future__ import annotations

from pyspark.sql import DataFrame


def touching(df: DataFrame, keys, present: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``present``.

    Loads and lookups only ever compare their own keys with the registry,
    and a batch of them is small next to a registry.  Cutting the registry
    to the batch's keys first means that, when those keys fit a broadcast,
    the registry is filtered as it is scanned and only its matching rows
    reach a shuffle; otherwise it is an ordinary semi-join.
    """
    keys = list(keys)
    return df.join(present.select(*keys).distinct(), keys, "left_semi")
