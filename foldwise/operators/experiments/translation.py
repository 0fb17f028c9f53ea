"""Map an external benchmark's parameter columns to this library's model families and setting names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, to_json, try_divide, when

from foldwise.functions.columns import map_lookup
from foldwise.functions.missing import finite
from foldwise.operators.relational.reshape import melt

CONFIG_KEY_COLUMNS = ("model", "param_index")

# Maps each benchmark model to the corresponding model family.
FAMILY_BY_MODEL = {
    "boost": "boosting",
    "gbm": "boosting",
    "cat_trees": "boosting",
    "forest": "forest",
    "fast_forest": "forest",
    "knn": "knn",
    "elastic_net": "logistic",
    "svm": "svm",
}
# Maps each benchmark parameter column to the families that derive settings from it.
FAMILIES_BY_PARAMETER = {
    "n_trees": ("boosting", "forest"),
    "shrinkage": ("boosting",),
    "tree_depth": ("boosting",),
    "bag_fraction": ("boosting",),
    "node_size": ("boosting", "forest"),
    "with_replacement": ("forest",),
    "split_rule": (),
    "k": ("knn",),
    "distance": ("knn",),
    "alpha": ("logistic",),
    "reg_lambda": ("logistic",),
    "svm_cost": ("svm",),
}
PARAMETER_COLUMNS = tuple(FAMILIES_BY_PARAMETER)


def translated_family() -> Column:
    """Return the family for a row's `model`, or null if the model is unmapped."""
    return map_lookup("model", FAMILY_BY_MODEL)


def translated_settings() -> dict[str, Column]:
    """Build an expression for each setting from the parameter columns; null for families that do not use it."""
    source = {name: when(_is_used(name), col(name)) for name in PARAMETER_COLUMNS}
    distance = source["distance"]
    alpha = source["alpha"]
    metric = when(distance == 1, "manhattan").when(distance == 2, "euclidean")
    penalty = when(alpha == 0, "l2").when(alpha == 1, "l1")
    inverse_penalty = when(
        finite("reg_lambda") > 0, try_divide(lit(1.0), "reg_lambda")
    ).otherwise(1.0)
    return {
        "n_estimators": source["n_trees"],
        "learning_rate": source["shrinkage"],
        "max_depth": source["tree_depth"],
        "subsample": source["bag_fraction"],
        "min_samples_leaf": source["node_size"],
        "bootstrap": source["with_replacement"],
        "n_neighbors": source["k"],
        "metric": metric.when(distance.isNotNull(), "minkowski"),
        "p": when(metric.isNull(), distance),
        "penalty": penalty.when(alpha.isNotNull(), "elasticnet"),
        "l1_ratio": when(penalty.isNull(), alpha),
        "c": when(_is_used("reg_lambda"), inverse_penalty).otherwise(
            source["svm_cost"]
        ),
    }


def translate_params(params: DataFrame) -> DataFrame:
    """Return one row per configuration of a known model, with its `family` and one column per setting."""
    settings = (value.alias(name) for name, value in translated_settings().items())
    return params.select(
        *CONFIG_KEY_COLUMNS, translated_family().alias("family"), *settings
    ).dropna(subset="family")


def settings_json() -> Column:
    """Serialize a row's translated settings as the `params` JSON of a portfolio entry, omitting nulls."""
    settings = translated_settings()
    settings["C"] = settings.pop("c")
    return to_json(struct(*(value.alias(name) for name, value in settings.items())))


def untranslated(params: DataFrame) -> DataFrame:
    """Count configurations (`n_configs`) per unmapped `model`, and per known model and ignored `setting`."""
    has_family = translated_family().isNotNull()

    def is_ignored(name: str) -> Column:
        return col(name).isNotNull() & ~_is_used(name)

    long_df = melt(
        params.filter(has_family),
        ["model"],
        PARAMETER_COLUMNS,
        is_ignored,
        "setting",
        "is_lost",
    )
    unmapped_df = long_df.filter("is_lost").unionByName(
        params.filter(~has_family).select("model"), allowMissingColumns=True
    )
    return unmapped_df.groupBy("model", "setting").agg(count("*").alias("n_configs"))


def _is_used(parameter: str) -> Column:
    models = [
        model
        for model, family in FAMILY_BY_MODEL.items()
        if family in FAMILIES_BY_PARAMETER[parameter]
    ]
    return col("model").isin(models)
