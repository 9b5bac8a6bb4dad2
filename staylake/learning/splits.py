"""Train/holdout split for model training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
HOLDOUT = "holdout"

_HOLDOUT_MODULUS = 5


def split(has_label: Column, unlabeled_split: str) -> Column:
    """Hold out 20% of listings, splitting by id so that no listing leaks across splits."""
    labeled_split = F.when(F.col("id") % _HOLDOUT_MODULUS == 0, HOLDOUT).otherwise(
        TRAIN
    )
    return F.when(has_label, labeled_split).otherwise(unlabeled_split)
