"""Request bodies for the plan search service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.sources.tables import with_default_plan_year

# All searches use the same applicant profile so that premiums are comparable across places.
DEFAULT_APPLICANT = {
    "is_pregnant": False,
    "is_parent": False,
    "uses_tobacco": False,
    "gender": "Male",
}
# The market to search and the sort order of the results.
LISTING_OPTIONS = {"market": "Individual", "sort": "premium", "order": "asc"}


def _literal_struct(**fields: Column | str | int | bool) -> Column:
    return F.struct(*(F.lit(value).alias(key) for key, value in fields.items()))


def build_search_requests(
    searches: DataFrame, limit: int = codes.PAGE_SIZE
) -> DataFrame:
    """Return ``search_id`` and the JSON ``request`` body for the first page of each search.

    Place fields are sent as is, including nulls; use
    :func:`planlens.quality.rules.validate_searches` to validate them first.
    """
    body = _literal_struct(
        household=_literal_struct(
            people=F.array(_literal_struct(**DEFAULT_APPLICANT)),
            has_married_couple=False,
        ),
        place=_literal_struct(
            countyfips=F.col("fips"), state=F.col("state"), zipcode=F.col("zipcode")
        ),
        **LISTING_OPTIONS,
        year=F.col("year"),
        limit=limit,
        offset=0,
    )
    request = F.to_json(body, {"ignoreNullFields": "false"})
    return with_default_plan_year(searches).select(
        "search_id", request.alias("request")
    )
