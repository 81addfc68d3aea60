"""Customer segmentation by experiment feature usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.models.kmeans import fit_centres, with_cluster
from accountlens.plans.experiments import count_experiments_by_number
from accountlens.sources.extracts import Extracts
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import Table

SHARE_COLUMNS = {
    f"{feature}_share": feature
    for feature in ("multivariate", "multipage", "conditional", "manual")
}


def get_segments_table(spark: SparkSession, output: str) -> Table:
    """Return the table of segment sizes and mean feature usage shares."""
    return Table(spark, f"{output}/usage_segments")


def usage_segments(
    spark: SparkSession, source: str, *, output: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster account numbers by the share of their experiments using each feature, and save a segment summary."""
    shares = materialize(
        count_experiments_by_number(Extracts(spark, source)).select(
            "account_number",
            *(
                (F.col(feature) / F.col("experiments")).alias(name)
                for name, feature in SHARE_COLUMNS.items()
            ),
        )
    )
    feature_cols = list(SHARE_COLUMNS)
    points = materialize(shares.groupBy(*feature_cols).count())
    centres = fit_centres(points, feature_cols, "count", segments)

    means = [
        (F.sum(F.col(name) * F.col("count")) / F.sum("count")).alias(name)
        for name in feature_cols
    ]
    by_segment = with_cluster(points, feature_cols, centres, "segment").groupBy(
        "segment"
    )
    get_segments_table(spark, output_folder(spark, output)).replace(
        by_segment.agg(F.sum("count").alias("accounts"), *means)
    )
    return with_cluster(shares, feature_cols, centres, "segment")
