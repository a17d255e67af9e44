"""Results of evaluating a model on held-out data."""

import sys
from typing import NamedTuple

from pyspark.sql import DataFrame


class Evaluation(NamedTuple):
    """Held-out predictions, the model's error on them, and the error of a constant baseline.

    An error is None if the training or test set was empty.
    """

    predictions: DataFrame
    model_error: float | None
    constant_error: float | None

    def report(self, title: str) -> "Evaluation":
        """Print the model and baseline errors to stderr and return ``self``."""
        summary = (
            f"model error {self.model_error}, constant's error {self.constant_error}"
        )
        print(f"{title}: {summary}", file=sys.stderr)
        return self
