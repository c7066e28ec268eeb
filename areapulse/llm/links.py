"""Group linked near duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.operators.components import connected_components


def union_groups(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the groups of each (left, right) index pair in place. A label is the smallest index in its group.

    This lets a task reduce any number of links to fewer edges than it has rows.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels[:] = parent_labels


def merge_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``component`` to all rows whose current components are connected by edges (``a``, ``b``)."""
    rows = rows.join(
        connected_components(edges).toDF("component", "merged"), "component", "left"
    )
    return rows.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
