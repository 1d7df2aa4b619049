"""Feature encoder that maps a feature table row to an array of model inputs."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from riskqueue.functions.literals import sql_array, sql_double

MAX_INPUTS = 2000


class ModelInput(NamedTuple):
    """A one-hot indicator (kind "cat") or a standardized numeric feature (kind "num")."""

    feature: str
    source_column: str
    kind: str
    category: int = 0
    center: float = 0.0
    spread: float = 1.0

    @classmethod
    def indicator(cls, column: str, category: int) -> "ModelInput":
        """Create a one-hot input for `column` == `category`, named like `cat__SEX_2`."""
        return cls(f"cat__{column.upper()}_{category}", column, "cat", category)

    @classmethod
    def standardized(
        cls, column: str, center: float = 0.0, spread: float = 1.0
    ) -> "ModelInput":
        """Create the input (`column` - `center`) / `spread`, named like `num__AGE`."""
        return cls(
            f"num__{column.upper()}", column, "num", center=center, spread=spread
        )

    def unscaled_sql(self) -> str:
        """Return the SQL expression for the input's value before standardization."""
        comparison = f" <=> {self.category}" if self.kind == "cat" else ""
        return f"double(`{self.source_column}`{comparison})"

    def scale_sql(self) -> str:
        """Return `center` and `spread` as a SQL struct; indicators are not scaled."""
        center, spread = (0, 1) if self.kind == "cat" else (self.center, self.spread)
        return f"struct({sql_double(center)} AS center, {sql_double(spread)} AS spread)"


@dataclass(frozen=True)
class Encoder:
    """Model inputs ordered by `feature_no`."""

    inputs: tuple[ModelInput, ...]

    @property
    def width(self) -> int:
        """The number of inputs."""
        return len(self.inputs)

    @property
    def feature_names(self) -> list[str]:
        """The names of the inputs, in order."""
        return [model_input.feature for model_input in self.inputs]

    def positions_by_source(self) -> dict[str, list[int]]:
        """Map each source column to the indices of the inputs derived from it."""
        positions: dict[str, list[int]] = {}
        for feature_no, model_input in enumerate(self.inputs):
            positions.setdefault(model_input.source_column, []).append(feature_no)
        return positions

    def features(self) -> Column:
        """Build the feature array for a complete account; unseen categories encode as all zeros.

        Scaling uses a single `zip_with` over the array. One expression per input would make the
        stage's generated code too large for the JVM to compile, and eight times slower.
        """
        values = sql_array(model_input.unscaled_sql() for model_input in self.inputs)
        scales = sql_array(model_input.scale_sql() for model_input in self.inputs)
        scaling_lambda = "(value, scale) -> (value - scale.center) / scale.spread"
        return expr(f"zip_with({values}, {scales}, {scaling_lambda})").alias("features")

    def name_of(self, feature_no: Column) -> Column:
        """Return the name of the input at index `feature_no`."""
        return lit(self.feature_names)[feature_no].alias("feature")
