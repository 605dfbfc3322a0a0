"""Column expressions for a contact's outcome, training label and age group."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.features import AGE_EDGES, AGE_GROUPS
from callyield.functions.values import bucketize

YES, NO = "yes", "no"


def is_subscribed() -> Column:
    """Return whether the customer subscribed. Pending or invalid outcomes yield false, never null."""
    return F.col("y").eqNullSafe(YES)


def is_labelled() -> Column:
    """Return whether the contact has a known outcome and can be used for training and evaluation."""
    return F.col("y").isNotNull() & F.col("y").isin(YES, NO)


def label() -> Column:
    """Encode the outcome as 1 for 'yes', 0 for 'no' and null otherwise."""
    return F.when(F.col("y") == YES, 1).when(F.col("y") == NO, 0).alias("label")


def age_group() -> Column:
    """Return the customer's age group, or null if the age is missing or out of range."""
    return bucketize("age", AGE_EDGES, AGE_GROUPS).alias("age_group")
