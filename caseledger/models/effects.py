"""An additive model over categorical features: a global mean plus one effect per factor level."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from caseledger.functions.sql import literal
from caseledger.operators.frames import aggregate, with_columns
from caseledger.operators.lookups import lookup
from caseledger.workspace import materialize


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Null is treated as its own level; unseen levels have zero effect."""

    mean: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, df: DataFrame, spread_by: str = "id_tramitacao") -> DataFrame:
        """Add the model's prediction as the ``expected`` column."""
        df = with_columns(df, expected=literal(self.mean))
        for factor, level_effects in self.effects.items():
            keyed = df.selectExpr("*", f"struct({factor}) AS level")
            joined = lookup(keyed, level_effects, ["level"], spread_by=spread_by)
            df = with_columns(joined, expected="expected + coalesce(effect, 0)").drop(
                "level", "effect"
            )
        return df


def fit_effects(
    df: DataFrame, target: str, factors: Sequence[str], prior_count: int = 10
) -> AdditiveModel:
    """Fit each factor in turn to the residuals of the previous ones, scanning ``df`` once.

    Each effect is shrunk as if its level had ``prior_count`` extra rows with zero residual, so
    predictions for rare levels stay near the mean.
    """
    group_totals = materialize(
        aggregate(df, factors, n="count(*)", total=f"sum({target})")
    )
    model = AdditiveModel(
        group_totals.selectExpr("coalesce(sum(total) / sum(n), 0D)").first()[0]
    )
    for factor in factors:
        level_effects = aggregate(
            model.predict(group_totals, spread_by=", ".join(factors)),
            [f"struct({factor}) AS level"],
            effect=f"sum(total - n * expected) / (sum(n) + {literal(prior_count)})",
        )
        model = replace(
            model, effects={**model.effects, factor: materialize(level_effects)}
        )
    return model
