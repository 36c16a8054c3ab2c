"""A model bundled with its input scaler, serialisable as a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelworks.models.model import Model
from parcelworks.operators.scaling import SCALED_SUFFIX, Scaler
from parcelworks.sources.literal import create_local_df

_SCHEMA = (
    "inputs array<string>, centers array<double>, spreads array<double>,"
    " intercept double, terms array<array<string>>, weights array<double>, log_link boolean,"
    " basis_features array<string>, basis array<array<double>>"
)


@dataclass(frozen=True)
class Scorer:
    """Computes predictions from unscaled inputs. Without a model, every prediction is null."""

    scaler: Scaler
    model: Model | None

    def score(self, df: DataFrame, prediction_col: str = "predicted") -> DataFrame:
        """Replace the input columns of ``df`` with the prediction column."""
        prediction = self.model.prediction() if self.model else lit(None).cast("double")
        scaled_cols = [input_col + SCALED_SUFFIX for input_col in self.scaler.scales]
        return (
            self.scaler.transform(df)
            .withColumn(prediction_col, prediction)
            .drop(*scaled_cols)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise all fitted parameters to a single-row DataFrame."""
        scales = self.scaler.scales
        row = [
            list(scales),
            [centre for centre, _ in scales.values()],
            [scale for _, scale in scales.values()],
        ]
        if self.model:
            weights = self.model.weights
            row += [
                self.model.intercept,
                list(weights),
                list(weights.values()),
                self.model.log_link,
            ]
            row += [list(self.model.basis), list(self.model.basis.values())]
        else:
            row += [None] * 6
        return create_local_df(spark, [row], _SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> Scorer:
        """Deserialise a scorer from the output of `to_table`."""
        row = df.first()
        scaler = Scaler(dict(zip(row.inputs, zip(row.centers, row.spreads))))
        if row.intercept is None:
            return cls(scaler, None)
        weights = dict(zip(map(tuple, row.terms), row.weights))
        basis = (
            dict(zip(row.basis_features, map(tuple, row.basis)))
            if "basis" in row
            else {}
        )
        return cls(scaler, Model(row.intercept, weights, row.log_link, basis))
