"""Additive model for durations in days, fitted to minimize absolute error."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from casepipe.functions.measures import lookup
from casepipe.operators.quantiles import Distribution
from casepipe.sources.workspace import materialized

# Minimum row count and default minimum share of rows for a level to get its own effect. The share caps the model
# at 1,000 levels per feature, regardless of the data.
MIN_LEVEL_ROWS = 20
MIN_LEVEL_SHARE = 0.001

# Rare levels are pooled under this name. All other level names are prefixed with "=".
OTHER_LEVEL = "other"


def _encode_level(feature: Column) -> Column:
    return concat_ws("", lit("="), feature.cast("string"))


def _lookup_effect(level: Column, effects: Mapping[str, int]) -> Column:
    return lookup(level, effects, effects.get(OTHER_LEVEL, 0))


@dataclass(frozen=True)
class MedianModel:
    """Predicts a duration as the overall median plus an effect in days for each feature's level.

    Null is treated as a regular level. Rare levels share one fitted effect, which also applies to unseen levels.
    """

    median: int
    effects: dict[str, dict[str, int]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        days: Column,
        min_level_share: float = MIN_LEVEL_SHARE,
    ) -> "MedianModel":
        """Fit features sequentially, setting each level's effect to its median residual after the earlier features.

        No step can increase the absolute error, so list the most predictive feature first. Levels with less than
        `min_level_share` of the rows are pooled.
        """
        levels = [
            _encode_level(feature).alias(name) for name, feature in features.items()
        ]
        with materialized(df.groupBy(*levels, days.alias("days")).count()) as counts:
            overall = Distribution(counts, [], "days", weight="count")
            median, total_rows = overall.summarize(
                median=overall.quantile(50), rows=overall.count()
            ).first()
            min_rows = max(MIN_LEVEL_ROWS, min_level_share * total_rows)
            residual, effects = col("days") - (median or 0), {}
            for name in features:
                sizes = counts.groupBy(name).agg(F.sum("count").alias("rows"))
                frequent = dict.fromkeys(
                    (
                        level
                        for level, _ in sizes.filter(col("rows") >= min_rows).collect()
                    ),
                    1,
                )
                level = when(lookup(col(name), frequent, 0) == 1, col(name)).otherwise(
                    OTHER_LEVEL
                )
                pooled = counts.select(
                    level.alias("level"), residual.alias("rest"), "count"
                )
                residual_dist = Distribution(pooled, ["level"], "rest", weight="count")
                level_stats = residual_dist.summarize(
                    effect=residual_dist.quantile(50), rows=residual_dist.count()
                )
                effects[name] = dict(
                    level_stats.filter(col("rows") >= MIN_LEVEL_ROWS)
                    .drop("rows")
                    .collect()
                )
                residual -= _lookup_effect(col(name), effects[name])
        return cls(median or 0, effects)

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted duration in days, which is never null."""
        effects = (
            _lookup_effect(_encode_level(features[name]), by_level)
            for name, by_level in self.effects.items()
        )
        return reduce(add, effects, lit(self.median))
