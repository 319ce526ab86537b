"""Column expressions for scoring, risk bands, insight flags and suggested actions.

"High risk" follows the product's convention: a *high reorder probability*.
Everything here is a native expression (no Python UDF), evaluated per row inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.columns import nan_to_null
from cartwheel.sources.schemas import PROBABILITY

DEFAULT_THRESHOLD = 0.20

# Coefficients of the stand-in score (intercept first, then one per feature).
STAND_IN_INTERCEPT = -1.0
STAND_IN_COEFFICIENTS = (
    ("recency_days", -0.004),
    ("frequency", 0.15),
    ("avg_delivery_days", -0.01),
    ("late_rate", -0.8),
    ("avg_review_score", 0.1),
)


def stand_in_probability(features: dict[str, Column] | None = None) -> Column:
    """Fixed-coefficient reorder probability, rounded half away from zero to 6 places.

    ``z = -1.0 - 0.004 recency + 0.15 frequency - 0.01 delivery days - 0.8 late rate
    + 0.1 review``; ``p = 1 / (1 + exp(-z))``.  Null when any feature is null or NaN.
    """
    features = features or {}
    z = F.lit(STAND_IN_INTERCEPT)
    for name, coefficient in STAND_IN_COEFFICIENTS:
        value = nan_to_null(features.get(name, F.col(name)).cast("double"))
        z = z + F.lit(coefficient) * value
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return F.round(p, 6).cast(PROBABILITY)


def risk_bucket(probability: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """'high' if p >= threshold, 'medium' if p >= threshold / 2, else 'low' (null or NaN p: 'low')."""
    p = nan_to_null(probability.cast("double"))
    return (
        F.when(p >= F.lit(float(threshold)), "high")
        .when(p >= F.lit(float(threshold) * 0.5), "medium")
        .otherwise("low")
    )


def _zero_default(column: str, default: float = 0.0) -> Column:
    return F.coalesce(nan_to_null(F.col(column).cast("double")), F.lit(default))


def late_flag() -> Column:
    return _zero_default("late_rate") >= 0.10


def low_review_flag() -> Column:
    return _zero_default("avg_review_score", 5.0) <= 3.5


def high_recency_flag() -> Column:
    return _zero_default("recency_days") >= 120


def low_frequency_flag() -> Column:
    return _zero_default("frequency") <= 1


def high_value_flag(q95: Column) -> Column:
    return _zero_default("monetary") >= q95


def insight_columns(top_monetary: Column) -> dict[str, Column]:
    """All five flags by column name; high value is at least ``top_monetary``, if there is one."""
    return {
        "flag_late_delivery": late_flag(),
        "flag_low_reviews": low_review_flag(),
        "flag_high_recency": high_recency_flag(),
        "flag_low_frequency": low_frequency_flag(),
        "flag_high_value": F.coalesce(high_value_flag(top_monetary), F.lit(False)),
    }


# Insight drivers, in report order: (flag column, label).
DRIVERS = (
    ("flag_late_delivery", "Late delivery problems (late_rate >= 10%)"),
    ("flag_low_reviews", "Low reviews (avg_review_score <= 3.5)"),
    ("flag_high_recency", "Long time since last purchase (recency_days >= 120)"),
    ("flag_low_frequency", "Low frequency (<= 1 order)"),
    ("flag_high_value", "High value (top 5% spend)"),
)

# Recommended actions, in report order.
ACTIONS = (
    "Retention outreach (high risk)",
    "Delivery issue follow-up (late delivery flagged)",
    "Customer support follow-up (low reviews flagged)",
    "Win-back campaign (high risk + high recency)",
    "Upsell / cross-sell (low risk)",
)


def action_flags() -> list[Column]:
    """One boolean per action of :data:`ACTIONS`, from risk_bucket and the insight flags."""
    band = F.col("risk_bucket")
    engaged = band.isin("high", "medium")
    return [
        band == "high",
        engaged & F.col("flag_late_delivery"),
        engaged & F.col("flag_low_reviews"),
        (band == "high") & F.col("flag_high_recency"),
        band == "low",
    ]


# Suggested action texts of the scoring app, per band, in the order they are listed.
SUGGESTION_TEXTS = {
    "R1": "Retention outreach within 24–48 hours (WhatsApp/email/call).",
    "H1": "High value: offer targeted coupon/loyalty reward.",
    "H2": "Delivery issue likely: apologize / compensate / investigate logistics.",
    "H3": "Low satisfaction: customer support follow-up.",
    "H4": "Win-back: best-sellers + limited-time offer.",
    "M0": "Nudge campaign: personalized recommendations + small incentive.",
    "M1": "Ask for feedback and resolve pain points.",
    "M2": "Frequent buyer: upsell bundles / subscription-style offers.",
    "L0": "Upsell/cross-sell, membership, and referral programs.",
    "L1": "Recommend complementary products to increase AOV.",
}


def suggestions(band: Column) -> Column:
    """Ordered list of suggested actions from the band and the features (null or 0 taken as 0)."""
    monetary = _zero_default("monetary")
    late = _zero_default("late_rate")
    review = _zero_default("avg_review_score")
    recency = _zero_default("recency_days")
    frequency = _zero_default("frequency")
    low_satisfaction = (review > 0) & (review <= 3.5)
    text = SUGGESTION_TEXTS

    def item(condition: Column, code: str) -> Column:
        return F.when(condition, F.lit(text[code]))

    high = band == "high"
    medium = band == "medium"
    low = ~(high | medium)
    return F.array_compact(
        F.array(
            item(high, "R1"),
            item(high & (monetary >= 200), "H1"),
            item(high & (late >= 0.10), "H2"),
            item(high & low_satisfaction, "H3"),
            item(high & (recency >= 120), "H4"),
            item(medium, "M0"),
            item(medium & low_satisfaction, "M1"),
            item(medium & (frequency >= 3), "M2"),
            item(low, "L0"),
            item(low & (frequency >= 2), "L1"),
        )
    )
