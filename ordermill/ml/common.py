"""Helpers for time-based train/test splits and model persistence."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

# Models are trained on data before this date and score data from this date onwards.
DEFAULT_CUTOFF = "2024-07-01"


def before(timestamp_col: str, cutoff: str) -> Column:
    """Return whether a parsed timestamp precedes the ISO date `cutoff`, or null if it is null."""
    return col(timestamp_col) < lit(cutoff).cast("timestamp_ntz")


def fit_and_save_pipeline(stages: list, train_df: DataFrame, path: str) -> None:
    """Fit an MLlib pipeline and save it to `path` on shared storage, overwriting any old model."""
    Pipeline(stages=stages).fit(train_df).write().overwrite().save(path)


def build_constant_predictor(output_col: str, value: float) -> SQLTransformer:
    """Build a fallback stage that always predicts `value`, for when training data is lacking."""
    return SQLTransformer(
        statement=f"SELECT *, {float(value)!r}D AS {output_col} FROM __THIS__"
    )


def apply_saved_model(path: str, df: DataFrame) -> DataFrame:
    """Load the model saved at `path` and apply it to `df`."""
    return PipelineModel.load(path).transform(df)


def fit_classifier(stages: list, df: DataFrame, label_col: str, path: str) -> None:
    """Fit and save a binary classifier on the rows where the boolean `label_col` is not null.

    If either class is missing, the saved model predicts the smoothed positive rate for every row.
    """
    train_df = df.filter(isnotnull(label_col)).withColumn(
        "label", col(label_col).cast("double")
    )
    n_positive, n_rows = train_df.agg(count_if(label_col), count("*")).first()
    if n_positive in (0, n_rows):
        stages = [build_constant_predictor("chance", (n_positive + 1) / (n_rows + 2))]
    fit_and_save_pipeline(stages, train_df, path)


def apply_classifier(path: str, df: DataFrame) -> DataFrame:
    """Apply the classifier saved at `path`, adding the positive-class probability as `chance`."""
    scored = apply_saved_model(path, df)
    if "chance" in scored.columns:
        return scored
    return scored.withColumn("chance", vector_to_array("probability")[1])
