"""The result type returned by a model run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df

_QUALITY_SCHEMA = "metric_value double, records_scored bigint, notes string"


@dataclass(frozen=True)
class ModelOutcome:
    """Scored rows and a one-row summary of ``metric_value``, ``records_scored`` and JSON ``notes``."""

    scores: DataFrame
    quality: DataFrame

    @classmethod
    def measured(
        cls, scores_df: DataFrame, metric_value: float, record_count: int, notes: str
    ) -> "ModelOutcome":
        quality_df = create_literal_df(
            scores_df.sparkSession,
            [(metric_value, record_count, notes)],
            _QUALITY_SCHEMA,
        )
        return cls(scores_df, quality_df)

    @classmethod
    def skipped(cls, rows: DataFrame, **score_types: str) -> "ModelOutcome":
        """Return an outcome with no scores or quality row, for a model with insufficient data."""
        null_cols = {
            name: F.lit(None).cast(data_type) for name, data_type in score_types.items()
        }
        quality_df = create_literal_df(rows.sparkSession, [], _QUALITY_SCHEMA)
        return cls(rows.limit(0).withColumns(null_cols), quality_df)
