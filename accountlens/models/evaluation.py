"""Model evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.running import Running, Span, with_position


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive row scores higher than a negative row.

    Ties count as 0.5. Returns ``None`` unless both classes are present.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives").cast("double")
    class_counts = F.count_if(label_col).alias("positives"), F.count_if(
        ~F.col(label_col)
    ).alias("negatives")
    cumulative_negatives = Running(F.sum, negatives, Span.THROUGH)
    ranked_df = with_position(
        df.groupBy(score_col).agg(*class_counts),
        [],
        [F.col(score_col)],
        negatives_through=cumulative_negatives,
    )
    u_statistic = F.sum(positives * (F.col("negatives_through") - negatives / 2))
    return ranked_df.agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]
