"""What kind of crime, where in the day, against whom: grouped counts and rankings.

Like the calendar analyses, these are hash aggregates with map-side combining
followed, where a ranking is asked for, by a window over the aggregated rows.
Rankings with a cut-off filter on a literal k, which Spark turns into a
per-task `WindowGroupLimit` before the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import (
    DAY_PARTS,
    age_band,
    is_arrest,
    is_firearm,
    label_of,
    mocode_set,
    normalized_address,
    part_of_day,
    weapon_category,
)
from blotter.functions import integer
from blotter.operators.ranking import rank_within
from blotter.session import materialize
from blotter.sources.delimited import fields_by_position
from blotter.sources.extracts import REPORT_COLUMNS

DAY_PART_NAMES = tuple(name for _, _, name in DAY_PARTS) + ("night",)


def street_incidents(incidents: DataFrame, premises: str = "STREET") -> DataFrame:
    """Incidents whose premises text is exactly `premises` (case and spaces matter)."""
    return incidents.where(F.col("premis_desc") == F.lit(premises))


def day_part_counts(incidents: DataFrame, time_col: str = "time_occ") -> DataFrame:
    """Incidents per part of day; parts without incidents have no row."""
    return incidents.groupBy(part_of_day(time_col).alias("part_of_day")).agg(F.count(F.lit(1)).alias("crime_count"))


def rank_day_parts(counts: DataFrame, ties: str = "dense_rank") -> DataFrame:
    """Rank the (at most four) part-of-day counts, busiest first.

    `dense_rank` gives 1, 1, 2; `row_number` numbers 1..n with equal counts by
    part name. The input is already aggregated, so the single-group window
    sees four rows.
    """
    order = [F.col("crime_count").desc()] + ([F.col("part_of_day").asc()] if ties == "row_number" else [])
    ranked = rank_within(counts, order, ties=ties)
    return ranked.select("part_of_day", "crime_count", F.col("rank").cast("int")).orderBy("rank", "part_of_day")


def street_day_parts(incidents: DataFrame, premises: str = "STREET", ties: str = "dense_rank") -> DataFrame:
    """Street incidents per part of day, ranked busiest first."""
    return rank_day_parts(day_part_counts(street_incidents(incidents, premises)), ties=ties)


def street_day_parts_from_lines(lines: DataFrame, premises: str = "STREET", ties: str = "row_number") -> DataFrame:
    """The street day-part counts from raw comma-separated report lines, fields by position.

    `lines` has one text line per row (`value`), as written by an export of
    the report layout: a header line of column names per file, then the 23
    fields in layout order. Only the occurrence time and premises fields are
    parsed; header lines are dropped and quoted commas do not split fields.
    """
    header = ",".join(REPORT_COLUMNS)
    positions = {REPORT_COLUMNS.index("time_occ"): "time_text", REPORT_COLUMNS.index("premis_desc"): "premis_desc"}
    fields = fields_by_position(lines, positions, header=header)
    rows = fields.where(F.col("premis_desc") == F.lit(premises))
    counts = rows.groupBy(part_of_day(integer("time_text")).alias("part_of_day")).agg(F.count(F.lit(1)).alias("crime_count"))
    return rank_day_parts(counts, ties=ties)


def street_day_parts_by_year(incidents: DataFrame, premises: str = "STREET") -> DataFrame:
    """Street incidents per report year and part of day, densely ranked within the year."""
    rows = street_incidents(incidents, premises).where(F.col("date_rptd").isNotNull())
    counts = rows.groupBy(F.year("date_rptd").alias("year"), part_of_day("time_occ").alias("part_of_day")).agg(
        F.count(F.lit(1)).alias("crime_count")
    )
    ranked = rank_within(counts, [F.col("crime_count").desc()], partition_by=["year"], ties="dense_rank")
    return ranked.select("year", "part_of_day", "crime_count", F.col("rank").cast("int"))


def day_parts_by_premises(incidents: DataFrame) -> DataFrame:
    """Incidents per premises text and part of day, densely ranked within each premises."""
    rows = incidents.where(F.col("premis_desc").isNotNull())
    counts = rows.groupBy("premis_desc", part_of_day("time_occ").alias("part_of_day")).agg(F.count(F.lit(1)).alias("crime_count"))
    ranked = rank_within(counts, [F.col("crime_count").desc()], partition_by=["premis_desc"], ties="dense_rank")
    return ranked.select("premis_desc", "part_of_day", "crime_count", F.col("rank").cast("int"))


def part_of_day_pivot_by_area(incidents: DataFrame) -> DataFrame:
    """One row per area with its incident count in each part of the day as a column.

    Written as conditional counts in one aggregate rather than `pivot`, which
    would first run a job to find the distinct part names.
    """
    part = part_of_day("time_occ")
    return incidents.groupBy("area").agg(
        *[F.count_if(part == F.lit(name)).alias(name) for name in DAY_PART_NAMES]
    )


def weapon_category_by_part_of_day(incidents: DataFrame) -> DataFrame:
    """Incidents per weapon category and part of day."""
    return incidents.groupBy(
        weapon_category("weapon_used_cd").alias("weapon_category"), part_of_day("time_occ").alias("part_of_day")
    ).agg(F.count(F.lit(1)).alias("crime_count"))


def victims_by_descent(incidents: DataFrame) -> DataFrame:
    """Victims per descent code with its label; unmapped codes keep a NULL label.

    The label is attached after aggregation, to one row per code.
    """
    counts = incidents.where(F.col("vict_descent").isNotNull()).groupBy("vict_descent").agg(F.count(F.lit(1)).alias("victim_count"))
    return counts.select("vict_descent", label_of("vict_descent").alias("descent"), "victim_count")


def victim_age_bands(incidents: DataFrame) -> DataFrame:
    """Victims per age band (ages 1 to 120) and their share of all victims with such an age."""
    banded = incidents.select(age_band("vict_age").alias("age_band")).where(F.col("age_band").isNotNull())
    counts = banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("victim_count"))
    # The window spans the (at most seven) aggregated bands.
    total = F.sum("victim_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("victim_count") / total)


def victim_sex_by_crime_type(incidents: DataFrame) -> DataFrame:
    """Person victims (age not 0; unknown age included) per crime code and recorded sex."""
    rows = incidents.where(F.col("vict_age").isNull() | (F.col("vict_age") != 0))
    return rows.groupBy("crm_cd", "vict_sex").agg(F.count(F.lit(1)).alias("victim_count"))


def firearm_share_by_area_year(incidents: DataFrame) -> DataFrame:
    """Per area and occurrence year: incidents, firearm incidents and the firearm share."""
    rows = incidents.where(F.col("date_occ").isNotNull())
    agg = rows.groupBy("area", F.year("date_occ").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(is_firearm("weapon_used_cd")).alias("firearm_count")
    )
    return agg.withColumn("firearm_share", F.col("firearm_count") / F.col("incidents"))


def clearance_rate(incidents: DataFrame, by: list) -> DataFrame:
    """Incidents, arrests and arrest rate per group."""
    agg = incidents.groupBy(*by).agg(F.count(F.lit(1)).alias("incidents"), F.count_if(is_arrest("status")).alias("arrests"))
    return agg.withColumn("arrest_rate", F.col("arrests") / F.col("incidents"))


def clearance_rate_by_area_year(incidents: DataFrame) -> DataFrame:
    """Arrest rate per area and report year, every row counted as given."""
    rows = incidents.where(F.col("date_rptd").isNotNull())
    return clearance_rate(rows, ["area", F.year("date_rptd").alias("year")])


def clearance_rate_by_crime_type(incidents: DataFrame) -> DataFrame:
    """Arrest rate per crime code over all years."""
    return clearance_rate(incidents, ["crm_cd"])


def top_crime_types_per_area(incidents: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent crime codes of each area; tied codes share a rank."""
    counts = incidents.groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("crime_count"))
    ranked = rank_within(counts, [F.col("crime_count").desc()], partition_by=["area"], ties="rank", k=k)
    return ranked.select("area", "crm_cd", "crime_count", F.col("rank").cast("int"))


def top_premises_per_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The k most common premises texts of each area; ties share a rank."""
    counts = incidents.where(F.col("premis_desc").isNotNull()).groupBy("area", "premis_desc").agg(F.count(F.lit(1)).alias("crime_count"))
    ranked = rank_within(counts, [F.col("crime_count").desc()], partition_by=["area"], ties="rank", k=k)
    return ranked.select("area", "premis_desc", "crime_count", F.col("rank").cast("int"))


def top_addresses(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The addresses (normalised text) with the most incidents, rank <= k with ties kept.

    The ranking covers every address in the data, but the rank filter becomes a
    per-task limit before the single-group window, so only about k rows (plus
    ties) per task are brought together.
    """
    counts = incidents.groupBy(normalized_address("location").alias("address")).agg(F.count(F.lit(1)).alias("crime_count"))
    ranked = rank_within(counts, [F.col("crime_count").desc()], ties="rank", k=k)
    return ranked.select("address", "crime_count", F.col("rank").cast("int"))


def area_name_variants(incidents: DataFrame) -> DataFrame:
    """Per area: how many exact spellings its name has, the spellings, and the canonical name
    (most frequent trimmed upper-case form, ties to the smallest text)."""
    spellings = materialize(incidents.groupBy("area", "area_name").agg(F.count(F.lit(1)).alias("n")))
    variants = spellings.groupBy("area").agg(
        F.count("area_name").alias("variant_count"),
        F.array_sort(F.collect_list("area_name")).alias("names"),
    )
    canon = spellings.groupBy("area", F.upper(F.trim("area_name")).alias("canonical")).agg(F.sum("n").alias("n"))
    # Most frequent first, then the smallest text: max over (n, -text) is not expressible
    # for strings, so rank within the area instead.
    best = rank_within(canon, [F.col("n").desc(), F.col("canonical").asc()], partition_by=["area"], ties="row_number", k=1)
    named = best.select(F.col("area").alias("_area"), "canonical")
    return variants.join(named, F.col("area").eqNullSafe(F.col("_area")), "left").select(
        "area", "variant_count", "names", "canonical"
    )


def incident_counts_rollup(incidents: DataFrame) -> DataFrame:
    """Counts by area, report year and crime code with subtotals and a grand total.

    `rollup` expands each row into its four grouping levels inside the partial
    aggregate, so this is still one shuffle of partial counts. `level` is the
    number of rolled-up keys (0 = finest, 3 = grand total).
    """
    rows = incidents.where(F.col("date_rptd").isNotNull()).withColumn("year", F.year("date_rptd"))
    agg = rows.rollup("area", "year", "crm_cd").agg(
        F.count(F.lit(1)).alias("crime_count"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return agg.select(level.cast("int").alias("level"), "area", "year", "crm_cd", "crime_count")


def mocode_frequencies(incidents: DataFrame) -> DataFrame:
    """How many incidents mention each modus operandi code, and their share of incidents with codes.

    Codes are exploded per row (a row lists a handful), counted with partial
    aggregation, and divided by the number of rows with codes, which the same
    aggregate counts.
    """
    rows = incidents.where(F.col("mocodes").isNotNull()).select(mocode_set("mocodes").alias("codes"))
    # Each row also contributes one NULL element, whose count is the number of rows,
    # so codes and the row total come out of a single aggregate over one scan.
    marked = rows.select(F.explode(F.concat("codes", F.array(F.lit(None).cast("string")))).alias("mocode"))
    counts = marked.groupBy("mocode").agg(F.count(F.lit(1)).alias("incident_count"))
    # The window spans the aggregated codes (one row per distinct code), not incidents.
    total = F.max(F.when(F.col("mocode").isNull(), F.col("incident_count"))).over(Window.partitionBy())
    shares = counts.withColumn("share", F.col("incident_count") / total)
    return shares.where(F.col("mocode").isNotNull())


def mocode_pairs(incidents: DataFrame, k: int = 100) -> DataFrame:
    """The code pairs that most often appear together in one report, rank <= k with ties.

    Each report's sorted distinct codes are turned into their ordered pairs by
    array functions inside the row, so no join or shuffle of reports is needed;
    only the pair counts are shuffled, after map-side combining.
    """
    rows = incidents.where(F.col("mocodes").isNotNull()).select(mocode_set("mocodes").alias("codes"))
    pairs = F.flatten(
        F.transform(
            "codes",
            lambda a, i: F.transform(
                F.slice("codes", i + 2, F.greatest(F.size("codes") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("mocode_a"), b.alias("mocode_b")),
            ),
        )
    )
    exploded = rows.select(F.explode(pairs).alias("p")).select("p.mocode_a", "p.mocode_b")
    counts = exploded.groupBy("mocode_a", "mocode_b").agg(F.count(F.lit(1)).alias("row_count"))
    ranked = rank_within(counts, [F.col("row_count").desc()], ties="rank", k=k)
    return ranked.select("mocode_a", "mocode_b", "row_count", F.col("rank").cast("int"))


def mocode_signatures(coded: DataFrame, k: int = 10) -> DataFrame:
    """The modus operandi codes that mark each crime code: far more frequent in it than in all others.

    `excess` is a code's share of the crime code's rows less its share of all
    other rows. Codes with the `k` highest excesses above 0 are returned, equal
    ones sharing a rank. All shares come from one table of counts by crime code
    and code, in which NULL stands for all rows of the crime code.
    """
    marked = F.concat(mocode_set("mocodes"), F.array(F.lit(None).cast("string")))
    rows = coded.where(F.col("mocodes").isNotNull()).select("crm_cd", F.explode(marked).alias("mocode"))
    counts = materialize(rows.groupBy("crm_cd", "mocode").agg(F.count(F.lit(1)).alias("row_count")))
    all_codes = counts.groupBy("mocode").agg(F.sum("row_count").alias("_code_rows"))
    of_crime = counts.where("mocode is null").select("crm_cd", F.col("row_count").alias("_crime_rows"))
    total = all_codes.where("mocode is null").select("_code_rows").scalar()
    other_rows = total - F.col("_crime_rows")
    outside = F.when(other_rows > 0, (F.col("_code_rows") - F.col("row_count")) / other_rows).otherwise(0.0)
    shares = (
        counts.join(all_codes, "mocode").join(of_crime, "crm_cd")
        .withColumn("share_inside", F.col("row_count") / F.col("_crime_rows"))
        .withColumn("share_outside", outside)
        .withColumn("excess", F.col("share_inside") - F.col("share_outside"))
    )
    ranked = rank_within(shares, [F.col("excess").desc()], partition_by=["crm_cd"], ties="rank", k=k).where("excess > 0")
    return ranked.select("crm_cd", "mocode", "row_count", "share_inside", "share_outside", "excess", F.col("rank").cast("int"))
