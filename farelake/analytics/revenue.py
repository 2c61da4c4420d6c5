"""Revenue reports by payment method, vehicle, driver, city pair and week."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from farelake.analytics.measures import (
    filter_by_booking_period,
    is_tipped,
    revenue,
    ride_count,
)
from farelake.functions.bands import coalesce_unknown
from farelake.functions.numbers import exact_difference, exact_sum, percent, safe_divide
from farelake.functions.time import Period


def payment_tip_summary(rides: DataFrame) -> DataFrame:
    """Summarize revenue share and tips for completed rides by payment method."""
    method_totals = (
        rides.filter("is_completed")
        .groupBy(coalesce_unknown("payment_method_name").alias("payment_method"))
        .agg(
            count("*").alias("completed_rides"),
            zeroifnull(revenue()).alias("revenue"),
            zeroifnull(exact_sum("tip_amount")).alias("tips"),
            percent(count_if(is_tipped()), count("*")).alias("tipped_pct"),
            avg(when(is_tipped(), col("tip_amount"))).alias("avg_tip"),
        )
    )
    return method_totals.select(
        "payment_method",
        "completed_rides",
        "revenue",
        "tips",
        percent("revenue", exact_sum("revenue", Window.partitionBy())).alias(
            "revenue_share_pct"
        ),
        "tipped_pct",
        "avg_tip",
    )


def vehicle_economics(rides: DataFrame) -> DataFrame:
    """Compute revenue, revenue per mile and average rating of completed rides by vehicle type and make."""
    fare = col("total_fare")
    miles = col("distance_miles")
    has_fare_and_miles = fare.isNotNull() & (miles > 0)
    revenue_per_mile = safe_divide(
        F.sum(when(has_fare_and_miles, fare)), F.sum(when(has_fare_and_miles, miles))
    )
    return (
        rides.filter("is_completed")
        .groupBy(
            *(
                coalesce_unknown(name).alias(name)
                for name in ("vehicle_type", "vehicle_make")
            )
        )
        .agg(
            count("*").alias("completed_rides"),
            count_distinct("vehicle_id").alias("vehicles"),
            revenue().alias("revenue"),
            revenue_per_mile.alias("revenue_per_mile"),
            avg("rating").alias("avg_rating"),
        )
    )


def top_drivers_per_city(
    rides: DataFrame, drivers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's `top_n` drivers by revenue, with name and rating from their current profiles."""
    driver_totals = (
        rides.filter("is_completed")
        .dropna(subset=["pickup_city_id", "driver_id", "total_fare"])
        .groupBy("pickup_city_id", "driver_id")
        .agg(count("*").alias("completed_rides"), revenue().alias("revenue"))
    )
    # Aggregate city totals separately: computing them in the ranking window would prevent Spark
    # from applying the top-N limit within each task before the shuffle.
    city_totals = driver_totals.groupBy("pickup_city_id").agg(
        exact_sum("revenue").alias("city_revenue")
    )
    rank_window = Window.partitionBy("pickup_city_id").orderBy(
        desc("revenue"), "driver_id"
    )
    return (
        driver_totals.withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= top_n)
        .join(city_totals, "pickup_city_id")
        .join(drivers, "driver_id", "left")
        .select(
            "pickup_city_id",
            "city_rank",
            "driver_id",
            "driver_name",
            col("driver_rating").alias("driver_rating_current"),
            "completed_rides",
            "revenue",
            percent("revenue", "city_revenue").alias("city_share_pct"),
        )
    )


def city_flow_matrix(rides: DataFrame) -> DataFrame:
    """Aggregate completed trips by origin and destination city, with net flow against the reverse direction."""
    origin = col("pickup_city")
    destination = col("dropoff_city")
    miles = col("distance_miles")
    city_pairs = (
        rides.filter("is_completed")
        .groupBy(
            coalesce_unknown("pickup_city_name").alias("pickup_city"),
            coalesce_unknown("dropoff_city_name").alias("dropoff_city"),
        )
        .agg(
            ride_count(),
            revenue().alias("revenue"),
            avg(when(miles > 0, miles)).alias("avg_miles"),
        )
    )
    city_pair_window = Window.partitionBy(
        least(origin, destination), greatest(origin, destination)
    )
    reverse_rides = F.sum("rides").over(city_pair_window) - col("rides")
    return city_pairs.withColumns(
        {
            "pct_of_origin": percent(
                "rides", F.sum("rides").over(Window.partitionBy(origin))
            ),
            "net_rides": when(origin == destination, 0).otherwise(
                col("rides") - reverse_rides
            ),
        }
    )


def restatement(reported: DataFrame, rides: DataFrame, close_date: date) -> DataFrame:
    """Return booking dates through `close_date` whose ride count or revenue differs from what was reported."""

    def aggregate_daily(snapshot: DataFrame, prefix: str) -> DataFrame:
        by_date = snapshot.filter(col("booking_date") <= close_date).groupBy(
            "booking_date"
        )
        return by_date.agg(
            count("*").alias(f"{prefix}rides"), revenue().alias(f"{prefix}revenue")
        )

    return (
        aggregate_daily(reported, "reported_")
        .join(aggregate_daily(rides, ""), "booking_date", "full")
        .fillna(0)
        .select(
            "booking_date", "reported_rides", "rides", "reported_revenue", "revenue"
        )
        .withColumn("revenue_change", exact_difference("revenue", "reported_revenue"))
        .filter("rides != reported_rides OR revenue_change != 0")
    )


def weekly_city_growth(rides: DataFrame, period: Period) -> DataFrame:
    """Return rides, revenue, growth and cumulative revenue per city for every week overlapping the period."""
    week_start = trunc("booking_date", "week").alias("monday")
    weekly_totals = (
        filter_by_booking_period(rides, period)
        .groupBy(coalesce_unknown("pickup_city_name").alias("pickup_city"), week_start)
        .agg(struct(ride_count(), revenue().alias("revenue")).alias("totals"))
    )
    # The collected map is bounded: each city has at most one entry per week in the period.
    cities = weekly_totals.groupBy("pickup_city").agg(
        map_from_entries(collect_list(struct("monday", "totals"))).alias("weeks")
    )
    week_starts = sequence(
        trunc(lit(period.start), "week"), lit(period.end), expr("INTERVAL 7 DAYS")
    )
    totals = try_element_at("weeks", col("week_start_date"))
    all_weeks = cities.withColumn("week_start_date", explode(week_starts)).select(
        "pickup_city",
        "week_start_date",
        *(zeroifnull(totals[name]).alias(name) for name in ("rides", "revenue")),
    )
    city_window = Window.partitionBy("pickup_city").orderBy("week_start_date")
    previous_revenue = lag("revenue").over(city_window)
    return all_weeks.withColumns(
        {
            "previous_revenue": previous_revenue,
            "growth_pct": percent(
                exact_difference("revenue", previous_revenue), previous_revenue
            ),
            "cumulative_revenue": exact_sum("revenue", city_window),
        }
    )
