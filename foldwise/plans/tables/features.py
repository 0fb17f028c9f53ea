"""Feature engineering jobs that derive new features from existing columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from foldwise.functions import dates, text
from foldwise.functions.columns import aliased
from foldwise.operators.features.automatic import fit_feature_recipe
from foldwise.operators.features.clusters import fit_clusters
from foldwise.operators.features.components import fit_components, project_examples
from foldwise.operators.features.construction import interactions_by_pair
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.fitting import explode_by_model
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.tables.cleaning import recode_values
from foldwise.operators.tables.stages import Chain, RowRule
from foldwise.plans import inputs
from foldwise.sources.model_store import save_model
from foldwise.sources.outputs import JobOutput

# Titles grouped as unmarried women, married women, men and boys. All other titles form group 0.
TITLE_GROUPS = {"Ms": 1, "Miss": 1, "Mlle": 1, "Mrs": 2, "Mme": 2, "Mr": 3, "Master": 4}


def parse_text_fields(
    spark: SparkSession, data_dir: str, custom_rules: Sequence[RowRule] = ()
) -> DataFrame:
    """Parse amounts, rates, titles and ticket codes from loan text, and append the columns added by `custom_rules`."""
    loans = inputs.load_loans(spark, data_dir)
    transformed_df = Chain(custom_rules).transform(loans)
    title = text.name_title("full_name")
    ticket = text.split_code("ticket")
    parsed_cols = aliased(
        deposit=text.parse_money("deposit_text"),
        rate=text.parse_rate("rate_text"),
        title=title,
        title_group=recode_values(title, TITLE_GROUPS, other=0),
        ticket_prefix=ticket.prefix,
        ticket_number=ticket.number,
    )
    return transformed_df.select(
        "row_id", *parsed_cols, *transformed_df.columns[len(loans.columns) :]
    )


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, a weekend flag and seven cyclical encodings from each loan's application time."""
    features_df = inputs.load_loans(spark, data_dir).select(
        "row_id", *aliased(**dates.date_features("applied_at"))
    )
    return features_df.withColumnRenamed("year", "applied_year")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute products, sums, differences, ratios, logarithms and squares for each pair of six loan features."""
    columns = ["age", "income", "amount", "debt_ratio", "on_time_pct", "balance"]
    return interactions_by_pair(inputs.load_loans(spark, data_dir), "row_id", columns)


def cluster_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each loan's distance to every k-means centroid, and save the centroids for use on new rows."""
    loans = inputs.load_loans(spark, data_dir)
    cluster_model = fit_clusters(
        loans, ["age", "term_months", "bureau_score", "debt_ratio", "on_time_pct"]
    )
    save_model(
        spark,
        cluster_model,
        JobOutput(spark, output_dir, "cluster_features").path("clusters"),
    )
    return (
        cluster_model.locate(loans)
        .select(
            "row_id",
            "cluster",
            posexplode_outer("distances").alias("cluster_id", "distance"),
        )
        .select(
            "row_id",
            "cluster_id",
            "distance",
            (col("cluster_id") == col("cluster")).alias("is_nearest"),
        )
    )


def pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each dataset onto the fewest principal components that explain 99.9% of its variance."""
    examples = Examples(inputs.task_rows(spark, data_dir).withColumn("label", lit(0)))
    projected_df = project_examples(examples, fit_components(FoldedExamples(examples)))
    return projected_df.select(
        "row_id", "component", col("task").alias("dataset"), "value", "variance_share"
    )


def auto_feature_engineering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a feature recipe on the raw loans and return the `value` of every selected `feature` for each new loan.

    Writes the train and new tables in wide format, the recipe, and a report of the decision made for each
    column and derived feature.
    """
    train_df = inputs.load_labelled_loans(spark, data_dir).drop("defaulted", "profit")
    new_df = inputs.new_loans(spark, data_dir)
    recipe = fit_feature_recipe(
        train_df, absent_later=set(train_df.columns) - set(new_df.columns)
    )
    output = JobOutput(spark, output_dir, "auto_feature_engineering")
    save_model(spark, recipe, output.path("recipe"))
    output.document({"roles": recipe.roles, "features": recipe.verdicts}, "report.json")
    saved_tables = output.tables(
        train=recipe.transform(train_df), new=recipe.transform(new_df).drop("label")
    )
    values = FeatureLayout(recipe.features).features()
    return saved_tables["new"].select(
        "row_id", explode_by_model(recipe.features, values, "feature", "value")
    )
