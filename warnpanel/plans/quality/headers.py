"""Schema drift detection for the headers of delivered indicator files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.operators.blocks import BlockLayout
from warnpanel.operators.joins import shuffled
from warnpanel.operators.series import with_lead
from warnpanel.sources.file_text import parse_header_titles
from warnpanel.sources.storage import materialize
from warnpanel.sources.tables import read_table


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header columns added, removed or moved since an area's previous delivery.

    Features are derived from the header, so drift silently changes a model's inputs. Empty files
    are skipped. Positions are 1-based field numbers; duplicate names use their first occurrence.
    """
    deliveries_df = read_table(spark, data_dir, "csv_deliveries").filter(
        F.col("indicator_csv") != ""
    )
    titles = parse_header_titles(F.col("indicator_csv")).alias("titles")
    headers_df = materialize(
        deliveries_df.select("delivery_id", "area_id", "received_at", titles)
    )
    layout = BlockLayout.of(headers_df, ["area_id"], ["received_at", "delivery_id"])
    previous_df = with_lead(
        headers_df, layout, F.col("delivery_id"), 1, "next_id"
    ).select(
        F.col("next_id").alias("delivery_id"),
        F.col("delivery_id").alias("previous_delivery_id"),
        F.col("titles").alias("old_titles"),
    )
    old_pos = F.col("old_position")
    new_pos = F.col("new_position")
    change_type = (
        F.when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        headers_df.join(shuffled(previous_df), "delivery_id")
        .filter(F.col("titles") != F.col("old_titles"))
        .withColumn("title", F.explode(F.array_union("old_titles", "titles")))
        .withColumns(
            {
                "old_position": _field_no("old_titles"),
                "new_position": _field_no("titles"),
            }
        )
        .filter(~old_pos.eqNullSafe(new_pos))
        .withColumn("change", change_type)
        .select(
            "delivery_id",
            "title",
            "area_id",
            "previous_delivery_id",
            "change",
            old_pos,
            new_pos,
        )
    )


def _field_no(titles_col: str) -> Column:
    """Return the first position of ``title`` (the date field is 1), or null if it is absent."""
    return (F.nullifzero(F.array_position(titles_col, F.col("title"))) + 1).cast("int")
