"""Codes and defaults of the plan search service, and assumed prices of care."""

DEFAULT_YEAR = 2025
PAGE_SIZE = 25

# Values of design_type that mark a standardised plan design.
STANDARD_DESIGNS = ("DESIGN1", "DESIGN2", "DESIGN3", "DESIGN4", "DESIGN5")

# Values of benefit_type for mental-health and substance-abuse care.
MENTAL_INPATIENT = "MENTAL_BEHAVIORAL_HEALTH_INPATIENT_SERVICES"
MENTAL_OUTPATIENT = "MENTAL_BEHAVIORAL_HEALTH_OUTPATIENT_SERVICES"
SUBSTANCE_INPATIENT = "SUBSTANCE_ABUSE_DISORDER_INPATIENT_SERVICES"
SUBSTANCE_OUTPATIENT = "SUBSTANCE_ABUSE_DISORDER_OUTPATIENT_SERVICES"

# Column name prefix for each of these benefit types.
MENTAL_HEALTH_COLUMNS = {
    MENTAL_INPATIENT: "mental_in",
    MENTAL_OUTPATIENT: "mental_out",
    SUBSTANCE_INPATIENT: "substance_in",
    SUBSTANCE_OUTPATIENT: "substance_out",
}
MENTAL_HEALTH_TYPES = tuple(MENTAL_HEALTH_COLUMNS)

# The medical benefit type that each mental-health type is compared with.
PRIMARY_CARE = "PRIMARY_CARE_VISIT"
HOSPITAL_STAY = "HOSPITAL_STAY"
MEDICAL_COUNTERPART = {
    MENTAL_INPATIENT: HOSPITAL_STAY,
    MENTAL_OUTPATIENT: PRIMARY_CARE,
    SUBSTANCE_INPATIENT: HOSPITAL_STAY,
    SUBSTANCE_OUTPATIENT: PRIMARY_CARE,
}

# Assumed full prices in dollars, used to make copays and coinsurance rates comparable.
ASSUMED_VISIT_PRICE = 150
ASSUMED_STAY_PRICE = 12000
INPATIENT_TYPES = (MENTAL_INPATIENT, SUBSTANCE_INPATIENT, HOSPITAL_STAY)

# Values of network_tier.
IN_NETWORK = "In-Network"
OUT_OF_NETWORK = "Out-of-Network"

# Names of the three CSV outputs of an extraction.
BENEFITS_CSV = "benefit_info"
DEDUCTIBLES_CSV = "deductibles_df"
PLANS_CSV = "plans_df"
