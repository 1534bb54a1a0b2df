"""Outage detection: find runs of consecutive missing hours and group the sensors that share them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.times import epoch_hour, from_epoch
from furrow.operators.gaps import silences
from furrow.operators.selection import filter_reported_readings, filter_usable_readings
from furrow.scaling.components import connected_components
from furrow.scaling.groups import split_groups_by_size
from furrow.scaling.joins import join_lookup
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import SERIES_KEYS

_INTERVAL_COLUMNS = ("start_hour", "end_hour")


def find_series_outages(df: DataFrame) -> DataFrame:
    """Return each series' outages. `sensor_silent` distinguishes a device-wide outage from a single failed probe."""
    reported_hours = filter_reported_readings(df).select(
        *SERIES_KEYS, epoch_hour(F.col("timestamp")).alias("hour")
    )
    reported_hours = truncate_lineage(reported_hours.distinct())
    # The series reported just before and after its outage, so a device-wide outage covering it has identical bounds.
    device_outages = silences(
        reported_hours.select("sensor_id", "hour").distinct(), ["sensor_id"]
    )
    return (
        silences(reported_hours, SERIES_KEYS)
        .join(
            device_outages.withColumn("is_shared", F.lit(True)),
            ["sensor_id", *_INTERVAL_COLUMNS],
            "left",
        )
        .select(
            *SERIES_KEYS,
            from_epoch("HOUR", "start_hour").alias("outage_start"),
            from_epoch("HOUR", "end_hour").alias("outage_end"),
            (F.col("end_hour") - F.col("start_hour")).alias("missing_hours"),
            F.col("is_shared").isNotNull().alias("sensor_silent"),
        )
    )


def find_outage_groups(df: DataFrame, min_hours: int = 3) -> DataFrame:
    """Group sensors that repeatedly go offline together, which suggests a shared relay or power supply.

    Two sensors are linked if they share two outages of at least `min_hours` with identical bounds. Each group is a
    connected component of the resulting graph, identified by its minimum sensor ID.
    """
    reported_hours = filter_usable_readings(df).select(
        "sensor_id", epoch_hour(F.col("timestamp")).alias("hour")
    )
    reported_hours = truncate_lineage(reported_hours.distinct())
    outages = silences(reported_hours, ["sensor_id"]).filter(
        F.col("end_hour") - F.col("start_hour") >= min_hours
    )
    outages = truncate_lineage(
        outages.select("sensor_id", F.struct(*_INTERVAL_COLUMNS).alias("outage"))
    )

    components = connected_components(_build_sensor_edges(outages)).toDF(
        "sensor_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    sensors = (
        reported_hours.select("sensor_id")
        .distinct()
        .join(
            outages.groupBy("sensor_id").agg(F.count("*").alias("outage_count")),
            "sensor_id",
            "left",
        )
        .join(components, "sensor_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "sensor_id"))
    )
    return join_lookup(sensors, group_sizes, ["group_id"]).fillna(
        {"outage_count": 0, "group_size": 1}
    )


def _build_sensor_edges(outages: DataFrame) -> DataFrame:
    """Build enough edges to connect all sensors that share two outages.

    Sensors that fail together usually share consecutive outages, which a single pass finds. Outages whose sensors are
    then already connected are pruned, and sensors with identical remaining outages are collapsed into one
    representative. The exhaustive search runs only on the remainder.
    """
    shared_outages = _filter_shared_outages(
        outages.withColumn("party", F.col("sensor_id"))
    )
    next_outage = F.lead("outage").over(
        Window.partitionBy("sensor_id").orderBy("outage")
    )
    consecutive_outages = shared_outages.withColumn("following", next_outage).dropna()
    components = connected_components(
        _with_hub_sensor(consecutive_outages, ["outage", "following"]).select(
            "sensor_id", "hub"
        )
    )

    labelled_outages = shared_outages.join(
        components.toDF("sensor_id", "party"), "sensor_id", "left"
    )
    remaining_outages = _filter_shared_outages(
        labelled_outages.withColumn("party", F.coalesce("party", "sensor_id"))
    )
    outages_by_sensor = remaining_outages.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list("outage")).alias("outages")
    )
    hub_assignments = truncate_lineage(
        _with_hub_sensor(outages_by_sensor.filter(F.size("outages") > 1), ["outages"])
    )
    if hub_assignments.isEmpty():
        return components
    hub_outages = hub_assignments.filter("sensor_id = hub").select(
        "sensor_id", F.explode("outages").alias("outage")
    )
    return components.union(hub_assignments.select("sensor_id", "hub")).union(
        _all_links(hub_outages)
    )


def _filter_shared_outages(outages: DataFrame) -> DataFrame:
    """Keep outages shared by more than one `party` (a sensor or connected component)."""
    outages = truncate_lineage(outages)
    shared_outages = (
        outages.groupBy("outage")
        .agg((F.min("party") < F.max("party")).alias("is_shared"))
        .filter("is_shared")
    )
    return join_lookup(
        outages, shared_outages.select("outage"), ["outage"], "left_semi"
    ).drop("party")


def _with_hub_sensor(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add `hub`, the minimum sensor ID per group. Linking sensors to the hub connects them without generating all pairs."""
    return (
        split_groups_by_size(truncate_lineage(df), keys)
        .with_aggregates({"hub": F.min("sensor_id")})
        .rows()
    )


def _all_links(outages: DataFrame) -> DataFrame:
    """Search exhaustively for edges that connect sensors sharing two outages.

    Two sensors and two shared outages form a 4-cycle in the bipartite sensor-outage graph. Each cycle is found from its
    highest-degree vertex by taking two hops through lower-degree ones (Chiba and Nishizeki, 1985). This avoids expanding
    a fleet-wide outage into sensor pairs, or a flapping sensor into outage pairs.
    """
    ranked_edges = _rank_by_degree(outages)
    sensor_paths = _find_two_hop_paths(ranked_edges, "sensor", via="outage")
    direct_edges = sensor_paths.groupBy("origin", "target").count().filter("count >= 2")

    # Link sensors that share the same two outages to the one with the minimum ID instead of pairwise.
    outage_paths = truncate_lineage(
        _find_two_hop_paths(ranked_edges, "outage", via="sensor")
    )
    star_edges = (
        split_groups_by_size(outage_paths, ["origin", "target"])
        .with_aggregates({"hub": F.min("sensor.id")})
        .rows()
    )
    return star_edges.select("sensor.id", "hub").union(
        direct_edges.select("origin.id", "target.id")
    )


def _rank_by_degree(outages: DataFrame) -> DataFrame:
    """Return `sensor` and `outage` as (degree, id) structs, pruning degree-1 vertices, which cannot form a link."""
    shared_outages = (
        split_groups_by_size(outages, ["outage"])
        .with_aggregates({"sensors": F.count("*")})
        .rows()
        .filter("sensors > 1")
    )
    shared_outages = shared_outages.withColumn(
        "outages", F.count("*").over(Window.partitionBy("sensor_id"))
    ).filter("outages > 1")
    return truncate_lineage(
        shared_outages.select(
            F.struct(
                F.col("outages").alias("degree"), F.col("sensor_id").alias("id")
            ).alias("sensor"),
            F.struct(
                F.col("sensors").alias("degree"), F.col("outage").alias("id")
            ).alias("outage"),
        )
    )


def _find_two_hop_paths(
    ranked_edges: DataFrame, endpoint_col: str, via: str
) -> DataFrame:
    first_hops = ranked_edges.filter(
        F.col(f"{via}.degree") <= F.col(f"{endpoint_col}.degree")
    ).withColumnRenamed(endpoint_col, "origin")
    return first_hops.join(
        ranked_edges.withColumnRenamed(endpoint_col, "target"), via
    ).filter(F.col("target") < F.col("origin"))
