"""Parse and validate the numbers, labels and keys stored as strings in bronze tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's congestion labels, from least to most crowded.
CONGESTION_LEVELS = ("여유", "보통", "약간 붐빔", "붐빔")
CROWDED_RANK = 3
VERY_CROWDED_RANK = 4

# The source's precipitation labels.
DRY, RAIN, SNOW = "없음", "비", "눈"

# Placeholder values for a facility key that is unknown to the source.
UNKNOWN_KEYS = ("", "None")

_NUMBER_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,12})?\z"
_POSITIVE_NUMBER_PATTERN = r"\A(?=[0.]*+[1-9])[0-9]{1,12}(?:\.[0-9]{1,12})?\z"


def quoted(name: str) -> str:
    """Backtick-quote a column name for Spark. Undeclared column names can contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that predicate pushdown cannot inline and re-evaluate it."""
    return F.explode(F.array(expr))


def number(column: Column | str) -> Column:
    """Parse a plain decimal string as a double. Placeholders, exponents, separators and padding yield null."""
    return F.when(F.rlike(column, F.lit(_NUMBER_PATTERN)), _as_double(column))


def parse_positive_number(column: Column | str) -> Column:
    """Parse like ``number``, but also return null for negatives and for zero, which the source uses for "unknown"."""
    return F.when(F.rlike(column, F.lit(_POSITIVE_NUMBER_PATTERN)), _as_double(column))


def _as_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).try_cast("double")


def congestion_rank(label_col: str = "area_congest_lvl") -> Column:
    """Map a congestion label to a rank from 1 (least crowded) to 4 (most crowded); null without an exact match."""
    ranks = [
        F.when(F.col(label_col) == level, rank)
        for rank, level in enumerate(CONGESTION_LEVELS, start=1)
    ]
    return F.coalesce(*ranks)


def has_precipitation(label_col: str) -> Column:
    """Return whether a precipitation label indicates rain or snow. Never null."""
    return F.col(label_col).isin(RAIN, SNOW).eqNullSafe(True)


def is_known_key(key_col: str) -> Column:
    """Return whether a facility or event key is neither null nor a placeholder."""
    return F.col(key_col).isNotNull() & ~F.col(key_col).isin(*UNKNOWN_KEYS)
