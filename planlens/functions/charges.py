"""Column expressions for coverage and member cost sharing on benefit rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlens import codes

TYPE_BITS = {
    name: 1 << position for position, name in enumerate(codes.MENTAL_HEALTH_TYPES)
}


def is_mental_health() -> Column:
    """Return whether the row has one of the four mental-health benefit types."""
    return F.col("benefit_type").isin(*codes.MENTAL_HEALTH_TYPES)


def is_covered_in_network(benefit_type: str) -> Column:
    """Return whether the row is a covered, in-network benefit of the given type."""
    in_network = F.col("network_tier") == codes.IN_NETWORK
    return (F.col("benefit_type") == benefit_type) & F.col("covered") & in_network


def covered_type_bit() -> Column:
    """Return the bit flag of a covered mental-health type, or 0 for any other row.

    Aggregating with ``bit_or`` gives a bitmask of the covered types. Unlike a distinct count, it
    combines map-side into one number per group.
    """
    bit = F.lit(0)
    for benefit_type, flag in TYPE_BITS.items():
        bit = F.when(F.col("benefit_type") == benefit_type, flag).otherwise(bit)
    return F.when(F.col("covered"), bit).otherwise(0)


def covers_all_types(bitmask: Column | str) -> Column:
    """Return whether a bitmask of :func:`covered_type_bit` flags includes all four types."""
    return F.bit_count(bitmask) == len(codes.MENTAL_HEALTH_TYPES)


def assumed_price() -> Column:
    """Return the assumed full price per visit or stay for the row's benefit type."""
    is_inpatient = F.col("benefit_type").isin(*codes.INPATIENT_TYPES)
    return F.when(is_inpatient, codes.ASSUMED_STAY_PRICE).otherwise(
        codes.ASSUMED_VISIT_PRICE
    )


def round_to_cents(amount: Column) -> Column:
    """Round a dollar amount to the nearest cent."""
    return F.round(amount, 2)


def has_charge() -> Column:
    """Return whether the row has a non-null copay or coinsurance rate."""
    return F.col("copay").isNotNull() | F.col("coinsurance_rate").isNotNull()


def unrounded_charge() -> Column:
    """Return the member's cost per visit or stay: copay plus coinsurance on the assumed price.

    Some issuers report 0 as null, so a single null is treated as 0. If both are null, the charge
    is unknown and the result is null.
    """
    return F.when(
        has_charge(),
        F.zeroifnull("copay") + F.zeroifnull("coinsurance_rate") * assumed_price(),
    )


def min_charge(condition: Column) -> Column:
    """Aggregate the minimum charge over rows matching ``condition``, rounded to cents."""
    return round_to_cents(F.min(F.when(condition, unrounded_charge())))


def min_cost_sharing_aggs() -> dict[str, Column]:
    """Aggregate each type's minimum in-network copay and rate, keyed like ``mental_in_copay``."""
    return {
        f"{prefix}_{suffix}": F.min(
            F.when(is_covered_in_network(benefit_type), F.col(source_col))
        )
        for benefit_type, prefix in codes.MENTAL_HEALTH_COLUMNS.items()
        for source_col, suffix in (("copay", "copay"), ("coinsurance_rate", "rate"))
    }


def clip(value: Column, lower: float = 0.0, upper: float = 1.0) -> Column:
    """Clip ``value`` to the range from ``lower`` to ``upper``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def member_cost_share() -> Column:
    """Return the fraction of the assumed price a member pays, from 0 to 1; nulls count as 0."""
    return clip(
        F.zeroifnull("copay") / assumed_price() + F.zeroifnull("coinsurance_rate")
    )
