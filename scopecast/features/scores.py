"""Sustainability score scale and weighting."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The scale of all four scores, and the weight of each pillar in the overall score.
BEST_SCORE, WORST_SCORE = 1, 5
PILLAR_WEIGHTS = {
    "environmental_score": 0.45,
    "social_score": 0.30,
    "governance_score": 0.25,
}


def weighted_score() -> Column:
    """Return the weighted sum of the three pillar scores, or null if any is missing."""
    return sum(weight * col(pillar) for pillar, weight in PILLAR_WEIGHTS.items())
