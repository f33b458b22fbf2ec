"""Daily air quality of cities in relation to the cities around them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.functions import json_values
from hazeflow.functions.aqi import POLLUTED_THRESHOLD
from hazeflow.functions.times import utc_day
from hazeflow.operators import proximity
from hazeflow.operators.components import with_connected_component
from hazeflow.operators.payloads import validate_records
from hazeflow.operators.readings import filter_finite
from hazeflow.operators.totals import with_group_totals
from hazeflow.sources.tables import TIME_ORDER
from hazeflow.sources.workspace import materialize_to_parquet

NEIGHBOUR_RADIUS_KM = 25.0

_AQI_OUTLIER_THRESHOLD = 1e5


def compute_daily_means_with_location(raw_records: DataFrame) -> DataFrame:
    """Each city's mean AQI per UTC day, with the latest valid position that it reported.

    Cities that never reported one are left out.
    """
    sighting = F.when(F.col("position").isNotNull(), F.struct(*TIME_ORDER, "position"))
    daily = materialize_to_parquet(
        filter_finite(validate_records(raw_records, geo="city.geo"))
        .withColumn("position", _parse_coordinates(F.col("geo")))
        .groupBy("city", utc_day("ts").alias("utc_day"))
        .agg(F.avg("aqi").alias("mean_aqi"), F.max(sighting).alias("sighting"))
    )
    positions = (
        daily.filter(F.col("sighting").isNotNull())
        .groupBy("city")
        .agg(F.max("sighting")["position"].alias("position"))
    )
    return daily.join(positions, "city").select(
        "city", "utc_day", "mean_aqi", "position.*"
    )


def compare_with_neighbours(
    daily: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Set each located daily mean beside the mean of the other cities within the radius."""
    cities = _with_points(daily, radius_km)
    mean = F.col("mean_aqi")
    # A city's own mean is subtracted from the sum in its reach. Absurd means are summed apart, or
    # that subtraction would cancel the neighbours of just the city that needs exposing.
    is_absurd = F.abs(mean) > _AQI_OUTLIER_THRESHOLD
    usual = F.when(is_absurd, 0.0).otherwise(mean)
    absurd = F.when(is_absurd, mean).otherwise(0.0)
    sites = _aggregate_by_site(
        cities, F.sum(usual).alias("usual"), F.sum(absurd).alias("absurd")
    )
    # Stashed, the sums are joined by broadcast if small, and else with skew handling.
    around = materialize_to_parquet(
        proximity.aggregate_within_radius(sites, "utc_day", ["n", "usual", "absurd"])
        .groupBy("utc_day", "point")
        .agg(
            (F.sum("n") - 1).alias("n_neighbours"),
            F.sum("usual").alias("usual"),
            F.sum("absurd").alias("absurd"),
        )
    )
    others = (F.col("usual") - usual) + (F.col("absurd") - absurd)
    neighbour_mean = F.try_divide(others, F.col("n_neighbours"))
    return cities.join(around, ["utc_day", "point"]).select(
        "city",
        "utc_day",
        "mean_aqi",
        "n_neighbours",
        neighbour_mean.alias("neighbour_mean"),
    )


def find_polluted_regions(
    daily: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    above: float = POLLUTED_THRESHOLD,
) -> DataFrame:
    """Join each day's polluted cities into regions, through chains of neighbours of any length.

    A region is named after its smallest city. The graph's nodes are patches of mutual neighbours,
    so its size is bounded by the polluted area however many cities crowd into it.
    """
    cities = _with_points(daily.filter(F.col("mean_aqi") > above), radius_km)

    def node(patch: Column) -> Column:
        return F.struct("utc_day", patch).cast("string")

    own_patch = proximity.get_patch(F.col("point"))
    links = (
        proximity.aggregate_within_radius(_aggregate_by_site(cities), "utc_day")
        .select("utc_day", own_patch.alias("own"), "patch")
        .distinct()
        .select(node(F.col("own")).alias("a"), node(F.col("patch")).alias("b"))
    )
    members = with_connected_component(
        cities.withColumn("node", node(own_patch)), "node", links
    )
    regions = with_group_totals(
        members,
        "component",
        "city",
        region_city=(F.min, "city"),
        n_cities=(F.sum, F.lit(1)),
    )
    return regions.select("utc_day", "city", "mean_aqi", "region_city", "n_cities")


def _parse_coordinates(geo: Column) -> Column:
    """A JSON array of exactly a latitude and a longitude, both in range; otherwise null."""
    latitude = json_values.number(geo, "$[0]")
    longitude = json_values.number(geo, "$[1]")
    is_pair = json_values.extract_value(geo, "$[2]").isNull()
    is_valid = is_pair & (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(
        is_valid, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def _with_points(daily: DataFrame, radius_km: float) -> DataFrame:
    point = proximity.to_point(F.col("latitude"), F.col("longitude"), radius_km)
    return materialize_to_parquet(
        daily.select("city", "utc_day", "mean_aqi", point.alias("point"))
    )


def _aggregate_by_site(cities: DataFrame, *amounts: Column) -> DataFrame:
    """Cities that share a position act as one site, of weight ``n``."""
    return cities.groupBy("utc_day", "point").agg(F.count("*").alias("n"), *amounts)
