"""How far fraud cases reach over ports that contracts share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.runtime import materialize, scratch_path
from stagehand.sources.files import read_dataset

FRAUD = "fraud_block"


def reach_of(links: DataFrame, cases: DataFrame) -> DataFrame:
    """Contracts that can be reached from a case, with the nearest case and its distance.

    ``links`` pairs ``co_id`` and ``port_id``; contracts with a port in common are
    neighbours. ``cases`` has the ``co_id`` of each case, which is at distance 0 of
    itself. Of several nearest cases the one with the smallest ``co_id`` counts. Rows
    with a NULL connect nothing, repeated ones count once.

    Each step stores the contracts one further away, so there are as many steps as
    the greatest distance. A neighbour is at most one step nearer or further; only the
    last two steps are searched for contracts that are known already.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "reach")
    complete = links.where("co_id IS NOT NULL AND port_id IS NOT NULL")
    # Most ports have one contract only and lead nowhere.
    shared = complete.groupBy("port_id").agg(F.min("co_id").alias("low"), F.max("co_id").alias("high")).where("low < high")
    links = materialize(complete.join(shared, "port_id", "left_semi").select("co_id", "port_id").distinct())

    def reached() -> DataFrame:
        return spark.read.schema("co_id bigint, case_co_id bigint, distance int").parquet(folder)

    found = cases.where("co_id IS NOT NULL").select("co_id", F.col("co_id").alias("case_co_id")).distinct()
    distance = 0
    while True:
        found.write.parquet(f"{folder}/distance={distance}")
        last = reached().where(F.col("distance") == distance)
        if last.isEmpty():
            return reached().select("co_id", "distance", "case_co_id")
        nearest = F.min("case_co_id").alias("case_co_id")
        ports = links.join(last, "co_id").groupBy("port_id").agg(nearest)
        known = reached().where(F.col("distance") >= distance - 1)
        found = links.join(ports, "port_id").groupBy("co_id").agg(nearest).join(known, "co_id", "left_anti")
        distance += 1


def fraud_case_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract connected to a fraud-blocked one, in the mirror or any staged version."""
    link = lambda name: read_dataset(spark, data_dir, name).select("co_id", "port_id")
    requests = read_dataset(spark, data_dir, "delete_requests")
    return reach_of(link("device_mirror").unionByName(link("device_staging")), requests.where(F.lower(F.trim("reason")) == FRAUD))
