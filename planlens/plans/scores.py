"""Composite score and grade for each plan's mental-health benefits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import (
    TYPE_BITS,
    clip,
    covered_type_bit,
    has_charge,
    member_cost_share,
)
from planlens.operators.keyed import join_null_safe
from planlens.plans.listings import (
    get_individual_deductibles,
    deduplicate_listings,
    aggregate_by_listing,
)

DEFAULT_WEIGHTS = {
    "coverage_score": 0.30,
    "charge_score": 0.30,
    "deductible_score": 0.15,
    "network_score": 0.10,
    "premium_score": 0.15,
}
# Minimum score, out of 100, for each grade. Anything lower is an F.
GRADE_THRESHOLDS = {"A": 75, "B": 68, "C": 60, "D": 50}
# Deductibles at or above this dollar amount score 0.
DEDUCTIBLE_CAP = 10_000


def mental_health_plan_score(
    plans: DataFrame,
    benefits: DataFrame,
    deductibles: DataFrame,
    weights: dict[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute each plan's ``score`` from 0 to 100, its ``grade`` and the five component scores.

    Each component ranges from 0 (worst) to 1 (best) and is averaged over the plan's listings:

    * coverage: the fraction of the four benefit types that is covered;
    * charge: the share of their assumed price that the plan pays in network;
    * deductible: how far the individual deductible is below ``DEDUCTIBLE_CAP``;
    * network: the share of the assumed price that the plan pays out of network;
    * premium: 0.5 at the search's geometric mean premium, 1 at half of it and 0 at double.

    Null components are excluded and the remaining weights are renormalized. A plan with no benefit
    rows has a null score and is ``unrated``.
    """
    deductible_score = F.avg(clip(1 - F.col("deductible") / DEDUCTIBLE_CAP))
    plan_deductible_scores = (
        get_individual_deductibles(deductibles)
        .groupBy("plan_id")
        .agg(deductible_score.alias("deductible_score"))
    )
    component_scores = (
        _compute_premium_score(plans)
        .join(_compute_benefit_scores(benefits), "plan_id", "full")
        .join(plan_deductible_scores, "plan_id", "full")
    )

    weighted_sum = sum(F.zeroifnull(name) * weight for name, weight in weights.items())
    total_weight = sum(
        F.isnotnull(name).cast("int") * weight for name, weight in weights.items()
    )
    score = F.when(
        F.isnotnull("coverage_score"),
        F.round(100 * F.try_divide(weighted_sum, total_weight), 1),
    )
    grade = F.when(F.isnull("score"), "unrated")
    for letter, min_score in GRADE_THRESHOLDS.items():
        grade = grade.when(F.col("score") >= min_score, letter)
    rounded_components = (F.round(name, 4).alias(name) for name in DEFAULT_WEIGHTS)
    scored = component_scores.select(
        "plan_id", *rounded_components, score.alias("score")
    )
    return scored.withColumn("grade", grade.otherwise("F"))


def _compute_benefit_scores(benefits: DataFrame) -> DataFrame:
    # Treat sentinel values such as a copay of -1, and rates given in percent, as an unknown cost.
    is_valid_cost = (F.zeroifnull("copay") >= 0) & F.zeroifnull(
        "coinsurance_rate"
    ).between(0, 1)
    with_paid_share = benefits.withColumns(
        {
            "bit": covered_type_bit(),
            "paid": F.when(has_charge() & is_valid_cost, 1 - member_cost_share()),
        }
    )

    def max_paid_share(type_bit: int, tier: str) -> Column:
        """Return a type's highest paid share in a tier: 0 if not covered, null without a charge."""
        is_covered = (F.col("bit") == type_bit) & (F.col("network_tier") == tier)
        return F.when(
            F.bool_or(is_covered), F.max(F.when(is_covered, F.col("paid")))
        ).otherwise(0)

    def avg_paid_share(tier: str) -> Column:
        shares = [max_paid_share(type_bit, tier) for type_bit in TYPE_BITS.values()]
        non_null_count = sum(share.isNotNull().cast("int") for share in shares)
        return F.try_divide(sum(map(F.zeroifnull, shares)), non_null_count)

    score_exprs = {
        "coverage_score": F.bit_count(F.bit_or("bit")) / len(TYPE_BITS),
        "charge_score": avg_paid_share(codes.IN_NETWORK),
        "network_score": avg_paid_share(codes.OUT_OF_NETWORK),
    }
    listing_scores = aggregate_by_listing(
        with_paid_share, *(expr.alias(name) for name, expr in score_exprs.items())
    )
    return listing_scores.groupBy("plan_id").agg(
        *(F.avg(name).alias(name) for name in score_exprs)
    )


def _compute_premium_score(plans: DataFrame) -> DataFrame:
    """Score premiums relative to their own search, so expensive regions are not penalized."""
    log_premiums = deduplicate_listings(plans, "premium").withColumn(
        "level", F.log2("premium")
    )
    search_means = log_premiums.groupBy("search_id").agg(
        F.avg("level").alias("typical")
    )
    premium_score = F.avg(clip(0.5 - (F.col("level") - F.col("typical")) / 2))
    with_search_mean = join_null_safe(log_premiums, search_means, ["search_id"])
    return with_search_mean.groupBy("plan_id").agg(premium_score.alias("premium_score"))
