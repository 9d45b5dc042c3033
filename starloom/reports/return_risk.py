"""Score order lines by their probability of being returned."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from starloom.functions.sql import to_columns, literal
from starloom.model.orders import accepted_lines
from starloom.operators.rules import mark_foreign_key
from starloom.operators.skew import salted_join
from starloom.reports.products import get_latest_brands
from starloom.sources.scratch import materialize_with_metrics

NUM_FOLDS = 5
# Weight of the prior, in lines, when smoothing a brand's return rate towards the overall rate.
PRIOR_LINES = 200
# The brand feature is used only if its covariance with held-out returns reaches this z-score.
MIN_BRAND_EVIDENCE = 3.0
MIN_WEIGHT = 1e-3
FEATURE_DIGITS = 3


def score_return_risk(
    lines_df: DataFrame, returns_df: DataFrame, products_df: DataFrame, cutoff: date
) -> DataFrame:
    """Train on lines shipped before `cutoff` and score each later line with a `risk` from 0 to 1.

    The model is a logistic regression on the line's discount and its brand's return history. Both
    coefficients are constrained to be positive, so a small training set cannot flip their signs.
    If the training set lacks either class, the risk falls back to the overall return rate.
    """
    examples_df, metrics = materialize_with_metrics(
        _build_examples(lines_df, returns_df, products_df, cutoff),
        lines="count_if(is_training)",
        returned="count_if(is_training AND was_returned)",
    )
    base_rate = metrics["returned"] / max(metrics["lines"], 1)
    risk_expr = literal(base_rate)
    if 0 < base_rate < 1:
        examples_df = _with_brand_lift(examples_df, base_rate)
        risk_expr = _fit_logistic_regression(
            examples_df.filter("is_training"), metrics["lines"], base_rate
        )
    scoring_df = examples_df.filter("NOT is_training")
    return scoring_df.selectExpr(
        "order_detail_code", "was_returned", f"{risk_expr} AS risk"
    )


def _build_examples(
    lines_df: DataFrame, returns_df: DataFrame, products_df: DataFrame, cutoff: date
) -> DataFrame:
    shipped_df = accepted_lines(lines_df).filter("ship_date IS NOT NULL")
    labelled_df = mark_foreign_key(
        shipped_df, returns_df, ["order_detail_code"], "was_returned", lines_df
    )
    with_brand_df = salted_join(
        labelled_df,
        get_latest_brands(products_df),
        ["product_number"],
        "left",
        lines_df,
    )
    return with_brand_df.selectExpr(
        "order_detail_code",
        "was_returned",
        "product_brand_code",
        f"ship_date < {literal(cutoff)} AS is_training",
        f"IF(is_training, pmod(hash(order_detail_code), {NUM_FOLDS}), {NUM_FOLDS}) AS fold",
        "greatest(1 - double(unit_sale_price) / double(unit_price), -1) AS discount",
    )


def _with_brand_lift(examples_df: DataFrame, base_rate: float) -> DataFrame:
    """Add `brand_lift`, the out-of-fold log ratio of the brand's return rate to `base_rate`."""
    lift_exprs = [
        f"""ln((count_if(fold <> {fold} AND was_returned) / {literal(base_rate)} + {PRIOR_LINES})
               / (count_if(fold <> {fold}) + {PRIOR_LINES}))"""
        for fold in range(NUM_FOLDS + 1)
    ]
    by_brand = examples_df.filter("is_training").groupBy("product_brand_code")
    brand_lifts_df = by_brand.agg(array(*to_columns(*lift_exprs)).alias("lifts"))
    joined_df = salted_join(examples_df, brand_lifts_df, ["product_brand_code"], "left")
    return joined_df.selectExpr(
        "* EXCEPT (lifts)", "coalesce(lifts[fold], 0) AS brand_lift"
    )


def _fit_logistic_regression(
    training_df: DataFrame, num_rows: int, base_rate: float
) -> str:
    """Fit the model and return it as a SQL expression."""
    # Aggregate by label and rounded features into weighted rows, so iteration cost stays bounded.
    grouped = training_df.groupBy(
        *to_columns(
            "double(was_returned) AS label",
            f"bround(discount, {FEATURE_DIGITS}) AS discount",
            f"bround(brand_lift, {FEATURE_DIGITS}) AS brand_lift",
        )
    )
    weighted_df, moments = materialize_with_metrics(
        grouped.count(),
        lift=f"sum(count * brand_lift) / {num_rows}",
        square=f"sum(count * brand_lift * brand_lift) / {num_rows}",
        covariance=f"sum(count * brand_lift * (label - {literal(base_rate)})) / {num_rows}",
    )
    variance = max(
        moments["square"] - moments["lift"] ** 2, 10.0 ** (-2 * FEATURE_DIGITS)
    )
    standard_error = (variance * base_rate * (1 - base_rate) / num_rows) ** 0.5
    features = ["discount"]
    if moments["covariance"] >= MIN_BRAND_EVIDENCE * standard_error:
        features.append("brand_lift")
    lower_bounds = Matrices.dense(1, len(features), [MIN_WEIGHT] * len(features))
    regression = LogisticRegression(
        weightCol="count", lowerBoundsOnCoefficients=lower_bounds, tol=1e-5
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector(array(*features)))
    )
    weights = zip(model.coefficients, features, strict=True)
    terms = [
        literal(model.intercept),
        *(f"{literal(weight)} * {name}" for weight, name in weights),
    ]
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
