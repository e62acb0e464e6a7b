"""Metrics on how much indicators and recession flags are revised after their first release.

Models are trained on revised history but forecast from first releases. The larger the revisions,
the more a backtest overstates model performance.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.numbers import finite, ratio
from warnpanel.operators.joins import LookupTable, shuffled
from warnpanel.operators.panel import add_missing_indicators
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    FLAG_ARRIVAL_ORDER,
    read_current_row_ids,
    read_flags,
    filter_valid_flags,
    parse_indicator_rows,
)
from warnpanel.plans.preparation.revisions import get_latest_revisions, parse_revisions
from warnpanel.sources.tables import read_table, read_wide_table


def indicator_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per indicator how much the latest revisions change the values of the current rows.

    A cell is included if it was finite and was revised after its row was received. It counts as
    ``withdrawn`` if the revised value is null or non-finite. For the remaining cells,
    ``mean_revision`` measures first-release bias, and ``relative_revision`` is the sum of absolute
    changes divided by the sum of absolute initial values.
    """
    raw_df, indicator_names = read_wide_table(spark, data_dir, "indicator_rows")
    revisions_df = parse_revisions(
        read_table(spark, data_dir, "indicator_revisions"), indicator_names
    )
    row_revisions_df = (
        get_latest_revisions(revisions_df.filter(F.col("reason").isNull()))
        .join(shuffled(read_current_row_ids(spark, data_dir)), AREA_DATE_KEY)
        .groupBy("row_id")
        .agg(
            F.collect_list(F.struct("position", "published_at", "value")).alias(
                "_revisions"
            )
        )
    )
    # Join first so that only rows with a revision are parsed.
    lookup = LookupTable(
        row_revisions_df, ["row_id"], row_bytes=48 * len(indicator_names)
    )
    revised_df = parse_indicator_rows(lookup.join_to(raw_df), indicator_names)
    first_value = finite(F.get("indicators", "position"))
    changes_df = (
        revised_df.select("received_at", "indicators", F.inline("_revisions"))
        .filter(
            first_value.isNotNull() & (F.col("published_at") > F.col("received_at"))
        )
        .select(
            "position",
            first_value.alias("first"),
            (finite(F.col("value")) - first_value).alias("change"),
        )
    )
    abs_first_value = F.when(F.col("change").isNotNull(), F.abs("first"))
    stats_df = changes_df.groupBy("position").agg(
        F.count("change").alias("revised"),
        F.count_if(F.col("change").isNull()).alias("withdrawn"),
        F.avg("change").alias("mean_revision"),
        F.avg(F.abs("change")).alias("mean_absolute_revision"),
        ratio(F.sum(F.abs("change")), F.sum(abs_first_value)).alias(
            "relative_revision"
        ),
    )
    return add_missing_indicators(stats_df, indicator_names, "revised", "withdrawn")


def flag_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays and restatement counts of recession flags per area.

    This shows how old a month must be before its label is reliable. Delays are in days from the
    flagged date. ``longest_restatement_delay`` is measured to the arrival of the current flag, for
    dates where it differs from the first.
    """
    version = F.struct(*FLAG_ARRIVAL_ORDER, "recession")
    versions_df = (
        filter_valid_flags(read_flags(spark, data_dir))
        .groupBy(*AREA_DATE_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("current"))
    )
    change = F.col("current.recession") - F.col("first.recession")
    first_delay, current_delay = (
        F.datediff(F.col(f"{version_col}.received_at").cast("date"), "date")
        for version_col in ("first", "current")
    )
    return versions_df.groupBy("area_id").agg(
        F.count("*").alias("flagged_dates"),
        F.count_if(change > 0).alias("restated_as_recession"),
        F.count_if(change < 0).alias("restated_as_calm"),
        F.avg(first_delay).alias("mean_first_delay"),
        F.max(F.when(change != 0, current_delay)).alias("longest_restatement_delay"),
    )
