"""Geospatial analysis of demand and supply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    min_by,
    when,
)

from farelake.analytics.dashboard import (
    MIN_RIDES_PER_CELL,
    PICKUP_COORDINATE_COLUMNS,
    grid_cell,
    pickup_extent,
)
from farelake.analytics.measures import ride_count
from farelake.functions.numbers import percent
from farelake.functions.time import SECONDS_PER_MINUTE
from farelake.operators.graphs import connected_components, page_rank
from farelake.operators.joins import lookup_join
from farelake.operators.proximity import (
    NEIGHBOURHOOD_KEYS,
    join_recent_nearby,
    is_valid_coordinate,
)
from farelake.storage.scratch import materialize


def city_pickup_hotspots(rides: DataFrame) -> DataFrame:
    """Bin pickups into a grid over each city's bounding box and return cells with at least MIN_RIDES_PER_CELL."""
    pickups = rides.dropna(subset=["pickup_city_id", *PICKUP_COORDINATE_COLUMNS])
    extents = materialize(pickups.groupBy("pickup_city_id").agg(pickup_extent()))
    bin_columns = grid_cell()
    cells = (
        lookup_join(pickups, extents, ["pickup_city_id"], "ride_id", "inner")
        .withColumns(bin_columns)
        .groupBy("pickup_city_id", *bin_columns)
        .agg(ride_count(), avg("surge_multiplier").alias("avg_surge"))
    )
    share = percent("rides", F.sum("rides").over(Window.partitionBy("pickup_city_id")))
    return (
        cells.select(
            "pickup_city_id",
            *bin_columns,
            "rides",
            share.alias("pct_of_city"),
            "avg_surge"
        )
        .filter(col("rides") >= MIN_RIDES_PER_CELL)
        .dropna(subset=list(bin_columns))
    )


def nearby_supply(
    rides: DataFrame, radius_metres: float = 2000, lookback_minutes: int = 30
) -> DataFrame:
    """For each booking, return the number of drivers with a recent dropoff nearby and the nearest distance."""
    pickup_columns = {"latitude": "pickup_latitude", "longitude": "pickup_longitude"}
    dropoff_columns = {"latitude": "dropoff_latitude", "longitude": "dropoff_longitude"}
    time_columns = ["booking_timestamp", "dropoff_timestamp"]
    rides = materialize(
        rides.select(
            "ride_id",
            "driver_id",
            *time_columns,
            *pickup_columns.values(),
            *dropoff_columns.values()
        )
    )

    def select_points(
        coords: dict[str, str], time_column: str, *id_columns: str
    ) -> DataFrame:
        valid_df = (
            rides.filter(is_valid_coordinate(**coords))
            .select(*id_columns, *coords.values(), time_column)
            .dropna()
        )
        return valid_df.toDF(*id_columns, *coords, "at")

    # Deduplicate dropoffs. A ride's own dropoff is excluded from its supply unless it has a duplicate.
    dropoffs = (
        select_points(dropoff_columns, "dropoff_timestamp", "ride_id", "driver_id")
        .groupBy("driver_id", "latitude", "longitude", "at")
        .agg(when(count("*") == 1, F.min("ride_id")).alias("only_ride_id"))
    )
    pairs = join_recent_nearby(
        select_points(pickup_columns, "booking_timestamp", "ride_id"),
        dropoffs,
        radius_metres,
        lookback_minutes * SECONDS_PER_MINUTE,
        spread_by="ride_id",
        condition=~col("ride_id").eqNullSafe(col("only_ride_id")),
    )
    return (
        pairs.groupBy(*NEIGHBOURHOOD_KEYS, "ride_id")
        .agg(
            count_distinct("driver_id").alias("nearby_drivers"),
            F.min("metres").alias("nearest_metres"),
        )
        .drop(*NEIGHBOURHOOD_KEYS)
    )


def dense_zones(
    rides: DataFrame, cells_per_degree: int = 200, min_rides: int = MIN_RIDES_PER_CELL
) -> DataFrame:
    """Label each dense pickup cell with its zone: a connected component of adjacent dense cells."""
    stride = 1000 * cells_per_degree
    cells = materialize(
        rides.filter(is_valid_coordinate(*PICKUP_COORDINATE_COLUMNS))
        .groupBy(
            floor(col("pickup_latitude") * cells_per_degree)
            .cast("int")
            .alias("lat_cell"),
            floor(col("pickup_longitude") * cells_per_degree)
            .cast("int")
            .alias("lon_cell"),
        )
        .agg(ride_count())
        .filter(col("rides") >= min_rides)
        .withColumn("node", col("lat_cell").cast("bigint") * stride + col("lon_cell"))
    )
    neighbour_ids = array(
        *(col("node") + offset for offset in (1, stride - 1, stride, stride + 1))
    )
    candidate_edges = cells.select(
        col("node").alias("a"), explode(neighbour_ids).alias("b")
    )
    edges = candidate_edges.join(cells.select(col("node").alias("b")), "b", "left_semi")
    labelled_cells = materialize(
        cells.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    zones = labelled_cells.groupBy("component").agg(
        F.min("lat_cell").alias("zone_lat_cell"),
        min_by("lon_cell", "node").alias("zone_lon_cell"),
        count("*").alias("zone_cells"),
        F.sum("rides").alias("zone_rides"),
    )
    return lookup_join(labelled_cells, zones, ["component"], "node").drop(
        "component", "node"
    )


def location_flow_rank(rides: DataFrame) -> DataFrame:
    """Score locations with PageRank on the pickup-to-dropoff graph, weighted by completed trip count."""
    trips = (
        rides.filter("is_completed")
        .select("pickup_location_id", "dropoff_location_id")
        .dropna()
    )
    routes = trips.groupBy(trips.columns).count().toDF("source", "target", "weight")
    return page_rank(routes).toDF("location_id", "departures", "arrivals", "score")
