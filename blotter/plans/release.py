"""Victim records fit for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import age_band
from blotter.operators.joins import join_lookup
from blotter.session import materialize

DESCRIPTION = ["year", "area", "age_band", "vict_sex", "vict_descent"]
HIDDEN = "*"


def anonymised_victim_release(incidents: DataFrame, least_records: int = 5, can_hide: int = 3) -> DataFrame:
    """Victim descriptions, coarse enough that each fits at least `least_records` different reports.

    Rows whose description is too rare get their last column hidden and are
    compared with one another again, up to `can_hide` columns; those still too
    rare are withheld. Returns a row for every released row: its description,
    `hidden_columns` and `crm_cd`.

    A description that is too rare has few record numbers, so after the first
    comparison the rounds work on a small table.
    """
    rows = incidents.where(F.col("date_rptd").isNotNull()).select(
        F.struct(F.year("date_rptd").alias("year"), "area", age_band("vict_age").alias("age_band"), "vict_sex", "vict_descent")
        .alias("description"),
        "dr_no", "crm_cd",
    )
    records = materialize(rows.select("description", "dr_no").distinct())
    left = records.withColumn("shown", F.col("description"))
    released = []
    for hidden in range(can_hide + 1):
        shown = F.struct(*[F.col(f"description.{c}").alias(c) for c in DESCRIPTION[: len(DESCRIPTION) - hidden]])
        left = left.withColumn("shown", shown)
        sizes = left.groupBy("shown").agg(F.count_distinct("dr_no").alias("records"))
        sized = left.join(sizes, left["shown"].eqNullSafe(sizes["shown"])).select("description", "dr_no", "records")
        enough = F.col("records") >= least_records
        released.append(sized.where(enough).select("description", F.lit(hidden).alias("hidden_columns")).distinct())
        left = materialize(sized.where(~enough).drop("records"))
    rounds = released[0]
    for more in released[1:]:
        rounds = rounds.unionByName(more)
    rounds = materialize(rounds.withColumnRenamed("description", "described"))
    found = join_lookup(rows, rounds, F.col("description").eqNullSafe(F.col("described")))

    def published(place: int, name: str):
        value = F.col(f"description.{name}")
        hides = len(DESCRIPTION) - place  # the round that hides this column first
        return (F.when(F.col("hidden_columns") >= hides, HIDDEN).otherwise(value) if hides <= can_hide else value).alias(name)

    return found.select(*[published(i, c) for i, c in enumerate(DESCRIPTION)], "hidden_columns", "crm_cd")
