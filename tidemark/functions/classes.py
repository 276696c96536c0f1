"""Quality classes of a vote-weighted score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The allowed quality labels, best first; this is also the declared order of
# the enumerated type they replace.
QUALITY_CLASSES = ["star", "good", "average", "bad"]

# Strict lower bounds of the first three classes; anything not above 6 is 'bad'.
STAR_ABOVE = 8.0
GOOD_ABOVE = 7.0
AVERAGE_ABOVE = 6.0


def quality_class(score: Column) -> Column:
    """'star' above 8, 'good' above 7, 'average' above 6, else 'bad'; null for a null score."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score > STAR_ABOVE, F.lit("star"))
        .when(score > GOOD_ABOVE, F.lit("good"))
        .when(score > AVERAGE_ABOVE, F.lit("average"))
        .otherwise(F.lit("bad"))
    )
