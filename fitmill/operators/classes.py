"""Class counts and weights for handling class imbalance. Label 1 is fraud and 0 is genuine."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from fitmill.errors import TrainingDataError


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return one row with the class counts, the fraud share and the genuine-to-fraud ratio."""
    counts_df = df.agg(
        count("*").alias("n_rows"),
        count_if(col(label) == 1).alias("n_fraud"),
        count_if(col(label) == 0).alias("n_genuine"),
    )
    return counts_df.selectExpr(
        "*",
        "n_rows - n_fraud - n_genuine AS n_unlabeled",
        "try_divide(n_fraud, n_fraud + n_genuine) AS fraud_share",
        "try_divide(n_genuine, n_fraud) AS genuine_per_fraud",
    )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the two classes, and the class weights derived from them."""

    n_fraud: int
    n_genuine: int

    @property
    def n_rows(self) -> int:
        return self.n_fraud + self.n_genuine

    @property
    def genuine_per_fraud(self) -> float | None:
        return self.n_genuine / self.n_fraud if self.n_fraud else None

    def require_both(self) -> None:
        if not (self.n_fraud and self.n_genuine):
            raise TrainingDataError(
                f"training needs both classes, but has {self.n_fraud} fraud "
                f"and {self.n_genuine} genuine rows"
            )

    def balanced_weight(self, label: str) -> Column:
        """Weight each row by the proportion of the opposite class."""
        other_class_count = when(col(label) == 1, self.n_genuine).otherwise(
            self.n_fraud
        )
        return try_divide(other_class_count, lit(self.n_rows))

    def positive_weight(self, label: str) -> Column:
        """Weight genuine rows by 1 and fraud rows by the genuine-to-fraud ratio."""
        return when(col(label) == 1, self.genuine_per_fraud).otherwise(1.0)


def count_classes(df: DataFrame, label: str) -> ClassCounts:
    """Eagerly count both classes, ignoring rows with any other label."""
    balance = class_balance(df, label).first()
    return ClassCounts(balance.n_fraud, balance.n_genuine)
