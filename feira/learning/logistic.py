"""Logistic regression on SQL expressions, and forecast evaluation with ROC AUC."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import safe_divide
from feira.operators.numbering import with_row_numbers

RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-4

# Task completion order affects the last digits of each weight. Rounding makes runs reproducible.
WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, features: Sequence[str]
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    ``features`` are SQL expressions, with nulls imputed as 0. Unless the training data contains both
    classes, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    row_count, positive_count = train_df.agg(
        *alias_columns(rows="count(*)", hits=f"count_if({label_col})")
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))

    feature_exprs = [f"coalesce(double({feature}), 0)" for feature in features]
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=TOLERANCE)
    model = estimator.fit(
        train_df.select(*alias_columns(label=f"double({label_col})", features=vector))
    )
    terms = zip([model.intercept, *model.coefficients.toArray()], ["1", *feature_exprs])
    log_odds = " + ".join(
        f"{weight:.{WEIGHT_DECIMALS}f}D * {expr}" for weight, expr in terms
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def evaluate_forecast(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the count, actual and predicted rates, and ROC AUC of the labeled rows.

    AUC is the probability that a positive row ranks above a negative one, with ties counting half.
    It is computed exactly from the rank sum of the positives, as in the Mann-Whitney U test.
    """
    labeled_df = scored_df.filter(f"{label_col} IS NOT NULL").selectExpr(
        label_col, probability_col, "xxhash64(*) AS tie_break"
    )
    score_groups = (
        with_row_numbers(labeled_df, "rank", order_by=[probability_col, "tie_break"])
        .groupBy(probability_col)
        .agg(
            *alias_columns(
                rows="count(*)",
                hits=f"count_if({label_col})",
                rank="(min(rank) + max(rank)) / 2",
            )
        )
    )
    u_statistic = "sum(hits * rank) - sum(hits) / 2 * (sum(hits) + 1)"
    return score_groups.agg(
        *alias_columns(
            outcomes="coalesce(sum(rows), 0)",
            actual_rate=safe_divide("sum(hits)", "sum(rows)"),
            forecast_rate=safe_divide(f"sum(rows * {probability_col})", "sum(rows)"),
            area_under_roc=safe_divide(
                u_statistic, "double(sum(hits)) * sum(rows - hits)"
            ),
        )
    )
