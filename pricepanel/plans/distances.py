"""Distance job: extract road distances between the cities in each area from landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import CITY_PAIR_KEY, ROUTE_SERVICE_URL
from pricepanel.functions.json_text import get_json_field, parse_json_object
from pricepanel.functions.markup import paragraphs
from pricepanel.functions.numbers import first_number
from pricepanel.operators.lookup import disable_broadcast
from pricepanel.operators.neighbours import city_pairs_within_group
from pricepanel.plans.outputs import Outputs
from pricepanel.sources.fetch_log import count_attempts, get_first_successes
from pricepanel.sources.manifest import build_route_url
from pricepanel.sources.published import PartitionFingerprints, Published

_DISTANCE_PATH = "rows[0].elements[0].distance"
_METRES_PER_MILE = 1609.344


def parse_route_fields(responses: DataFrame) -> DataFrame:
    """Add route fields parsed from ``body``: raw JSON, or JSON in an HTML page's first paragraph.

    ``road_distance`` is the number in the display text, regardless of ``unit``. Missing fields are
    null. If the body can't be parsed, ``parsed`` is false and all extracted fields are null.
    """
    body = F.col("body")
    json_text = F.when(body.rlike(r"\A\s*\{"), body).otherwise(
        F.get(paragraphs(body), 0)
    )
    distance_text = F.col("distance_text")
    return (
        responses.withColumn("_text", json_text)
        .withColumn("_answer", parse_json_object(F.col("_text")))
        .select(
            *responses.columns,
            F.col("_answer").isNotNull().alias("parsed"),
            get_json_field("_answer", "status", "string").alias("service_status"),
            get_json_field("_answer", f"{_DISTANCE_PATH}.text", "string").alias(
                "distance_text"
            ),
            get_json_field("_answer", f"{_DISTANCE_PATH}.value", "bigint").alias(
                "metres"
            ),
        )
        .withColumn("road_distance", first_number(distance_text))
        .withColumn(
            "unit",
            F.when(
                distance_text.contains(" "), F.substring_index(distance_text, " ", -1)
            ),
        )
    )


def find_unit_mismatches(responses: DataFrame) -> DataFrame:
    """Find first successful responses whose ``road_distance`` isn't in miles, and add ``miles``.

    These distances distort the neighbour ranking: 450 feet is treated as 450 miles.
    """
    return (
        parse_route_fields(get_first_successes(responses, CITY_PAIR_KEY, "response_id"))
        .filter("road_distance IS NOT NULL AND NOT unit <=> 'mi'")
        .select(
            *CITY_PAIR_KEY,
            "road_distance",
            "unit",
            (F.col("metres") / _METRES_PER_MILE).alias("miles"),
        )
    )


def match_pairs_to_responses(panel: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each pair of cities in the same area to its first successful response.

    ``road_distance`` is null if there is no such response or it contains no distance. Responses
    that are bucketed by city pair aren't shuffled.
    """
    first_successes = get_first_successes(responses, CITY_PAIR_KEY, "response_id")
    joined_df = city_pairs_within_group(panel, "area").join(
        disable_broadcast(first_successes), list(CITY_PAIR_KEY), "left"
    )
    return parse_route_fields(joined_df).select(*joined_df.columns, "road_distance")


def get_route_archive(outputs: Outputs) -> Published:
    """Return the snapshot of ``match_pairs_to_responses``, partitioned by ``landed_month``.

    The month is in yyyyMM form, such as 201902, or null for pairs with no successful response.
    """
    return outputs.snapshot("routes", "landed_month")


def update_route_archive(
    panel: DataFrame, responses: DataFrame, outputs: Outputs
) -> PartitionFingerprints:
    """Refresh the route archive and return the result for each monthly partition.

    New responses affect only their own month and the null partition. An earlier month is rewritten
    only if it gains or loses a pair, for example when a lower-numbered attempt arrives late.
    """
    landed_month = 100 * F.year("landed_at") + F.month("landed_at")
    routes = match_pairs_to_responses(panel, responses).withColumn(
        "landed_month", landed_month
    )
    return get_route_archive(outputs).refresh(routes)


def run_distance_job(
    panel: DataFrame, responses: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write and return the ``distances`` stage table, built from ``match_pairs_to_responses``.

    ``update_route_archive`` saves the selected responses in the ``routes`` snapshot.
    """
    update_route_archive(panel, responses, outputs)
    distances = (
        get_route_archive(outputs).read().select(*CITY_PAIR_KEY, "road_distance")
    )
    outputs.stage("distances").replace(distances)
    return distances


def find_unanswered_pairs(
    panel: DataFrame, responses: DataFrame, service_url: str = ROUTE_SERVICE_URL
) -> DataFrame:
    """Return city pairs with no successful response, with their ``link`` and attempt count."""
    return (
        city_pairs_within_group(panel, "area")
        .join(count_attempts(responses, CITY_PAIR_KEY), list(CITY_PAIR_KEY), "left")
        .filter("answered IS NOT TRUE")
        .select(
            *CITY_PAIR_KEY,
            build_route_url(service_url).alias("link"),
            "n_attempts",
            "last_attempt",
        )
        .fillna(0, ["n_attempts"])
    )
