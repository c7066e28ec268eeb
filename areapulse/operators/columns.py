"""Column profiling counts, with one output row per column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.functions.values import quoted


def count_populated_values(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` with the total row count (``rows``) and its non-null count (``filled``)."""
    counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*(F.count(quoted(name)) for name in df.columns))
    )
    summary = df.agg(F.count("*").alias("rows"), counts.alias("counts"))
    return summary.select("rows", F.explode("counts").alias("column_name", "filled"))
