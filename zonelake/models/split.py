"""Train/test split shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_SPLIT_MODULUS = 5


def split(is_labelled: Column, prescriber_col: str) -> Column:
    """Assign the split by prescriber id, so that models are tested only on unseen prescribers."""
    train_or_test = F.when(
        F.col(prescriber_col) % TEST_SPLIT_MODULUS == 0, TEST
    ).otherwise(TRAIN)
    return F.when(is_labelled, train_or_test).otherwise(UNLABELLED)
