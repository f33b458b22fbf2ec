"""Exact aggregation within a great-circle radius, without an all-pairs comparison.

Sites are converted to 3D Cartesian points, where the radius becomes a chord length and the poles
and antimeridian need no special handling. Space is divided into nested cubes. Cube pairs entirely
within the radius contribute their totals to each other, pairs entirely outside it are pruned, and
only boundary pairs are subdivided. Individual sites are compared once no cube holds more than a
few, so in a cluster of n sites the work per site is O(sqrt(n)).
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.sources.workspace import materialize_to_parquet

EARTH_RADIUS_KM = 6371.0
MAX_SITES_PER_CUBE = 64

_AXES = ("x", "y", "z")

# Lengths are in units of half the radius. Level 0 cubes ("patches") have side 1, so any two sites
# in a patch are within the radius of each other. Each level divides the side length by four, and
# a site's search radius overlaps two top-level cubes per axis.
_SCALED_RADIUS = 2.0
_SPLIT_FACTOR = 4.0
_TOP_LEVEL = -1
_PATCH_LEVEL = 0
# At this depth the cube size reaches the precision limit of the coordinates.
_MAX_LEVEL = 22


def to_point(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Convert degrees to the radius-scaled ``point`` used by :func:`aggregate_within_radius`."""
    chord = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    scale = _SCALED_RADIUS / chord
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (scale * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (scale * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (scale * F.sin(lat_rad)).alias("z"),
    )


def get_patch(point: Column) -> Column:
    """Return a point's patch. All points in a patch are within the radius of each other."""
    return _cube_index(point, _PATCH_LEVEL)


def aggregate_within_radius(
    sites: DataFrame,
    group_key: str,
    sum_columns: Sequence[str] = ("n",),
    few_sites: int = MAX_SITES_PER_CUBE,
) -> DataFrame:
    """Aggregate the same-group sites within the radius of each site, including the site itself.

    ``sites`` has one row per ``group_key`` and ``point``. For each site, the result has partial
    aggregates over disjoint subsets of its neighbors. Each row holds the ``patch`` containing the
    subset and its totals for ``sum_columns``.
    """
    sums = [F.sum(name).alias(name) for name in sum_columns]
    level = _TOP_LEVEL
    # A boundary pair is a site's own cube and another that may be partly within the radius.
    probes = _assign_cubes(sites, group_key, level).withColumn(
        "cube", F.explode(_candidate_top_cubes())
    )
    boundary_pairs = probes.select(group_key, "own", "cube").distinct()
    partial_aggregates = []
    while level < _MAX_LEVEL and _has_dense_cubes(sites, group_key, level, few_sites):
        subcube_pairs = materialize_to_parquet(
            _expand_boundary_pairs(
                boundary_pairs,
                _aggregate_subcubes(sites, group_key, level, sums),
                group_key,
            )
        )
        level += 1
        site_cubes = _assign_cubes(sites, group_key, level)
        totals = (
            subcube_pairs.filter("is_inside")
            .groupBy(group_key, "own", "patch")
            .agg(*sums)
        )
        partial_aggregates.append(site_cubes.join(totals, [group_key, "own"]))
        boundary_pairs = subcube_pairs.filter(~F.col("is_inside")).select(
            group_key, "own", "cube"
        )
        probes = _repartition_across_cores(boundary_pairs).join(
            site_cubes, [group_key, "own"]
        )
    partial_aggregates.append(
        _join_sites_within_radius(probes, sites, group_key, level)
    )
    columns = group_key, "point", "patch", *sum_columns
    return reduce(
        DataFrame.unionByName, (df.select(*columns) for df in partial_aggregates)
    )


def _cube_index(point: Column, level: int) -> Column:
    return F.struct(
        *(F.floor(point[axis] * _SPLIT_FACTOR**level).alias(axis) for axis in _AXES)
    )


def _assign_cubes(sites: DataFrame, group_key: str, level: int) -> DataFrame:
    return sites.select(
        group_key, "point", _cube_index(F.col("point"), level).alias("own")
    )


def _candidate_top_cubes() -> Column:
    min_index = {
        axis: F.floor(
            (F.col("point")[axis] - _SCALED_RADIUS) * _SPLIT_FACTOR**_TOP_LEVEL
        )
        for axis in _AXES
    }
    offsets = [dict(x=x, y=y, z=z) for x in (0, 1) for y in (0, 1) for z in (0, 1)]
    return F.array(
        *(
            F.struct(*((min_index[axis] + offset[axis]).alias(axis) for axis in _AXES))
            for offset in offsets
        )
    )


def _has_dense_cubes(
    sites: DataFrame, group_key: str, level: int, few_sites: int
) -> bool:
    counts = _assign_cubes(sites, group_key, level).groupBy(group_key, "own").count()
    return not counts.filter(F.col("count") > few_sites).isEmpty()


def _aggregate_subcubes(
    sites: DataFrame, group_key: str, level: int, sums: list[Column]
) -> DataFrame:
    """Compute the totals and bounding box of the sites in each non-empty cube of the next level."""
    point = F.col("point")
    return sites.groupBy(
        group_key,
        _cube_index(point, level).alias("cube"),
        _cube_index(point, level + 1).alias("subcube"),
        get_patch(point).alias("patch"),
    ).agg(
        F.struct(*(F.min(point[axis]).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(point[axis]).alias(axis) for axis in _AXES)).alias("high"),
        *sums,
    )


def _expand_boundary_pairs(
    boundary_pairs: DataFrame, subcubes: DataFrame, group_key: str
) -> DataFrame:
    """Split boundary pairs into subcube pairs within the radius, flagging those fully inside."""
    own_boxes = subcubes.select(
        group_key,
        F.col("cube").alias("own"),
        F.struct("subcube", "low", "high").alias("box"),
    )
    # Signed gaps per axis: the other box's lower bound minus this box's upper, and vice versa.
    gaps = [
        (
            F.col("low")[axis] - F.col("box.high")[axis],
            F.col("box.low")[axis] - F.col("high")[axis],
        )
        for axis in _AXES
    ]
    is_in_range = _is_within_radius(F.greatest(*gap, F.lit(0.0)) for gap in gaps)
    is_inside = _is_within_radius(F.least(*gap) for gap in gaps)
    return (
        _repartition_across_cores(boundary_pairs)
        .join(own_boxes, [group_key, "own"])
        .join(subcubes, [group_key, "cube"])
        .filter(is_in_range)
        .withColumns({"own": F.col("box.subcube"), "cube": F.col("subcube")})
        .withColumn("is_inside", is_inside)
        .drop("box", "subcube", "low", "high")
    )


def _join_sites_within_radius(
    probes: DataFrame, sites: DataFrame, group_key: str, level: int
) -> DataFrame:
    other_point = F.col("other")
    candidates = sites.withColumnRenamed("point", "other").withColumns(
        {"cube": _cube_index(other_point, level), "patch": get_patch(other_point)}
    )
    is_in_range = _is_within_radius(
        F.col("point")[axis] - other_point[axis] for axis in _AXES
    )
    return probes.join(candidates, [group_key, "cube"]).filter(is_in_range)


def _is_within_radius(offsets: Iterable[Column]) -> Column:
    return sum(offset * offset for offset in offsets) <= _SCALED_RADIUS**2


def _repartition_across_cores(boundary_pairs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, as input size understates the work after fan-out."""
    return boundary_pairs.repartition(
        boundary_pairs.sparkSession.sparkContext.defaultParallelism,
        *boundary_pairs.columns,
    )
