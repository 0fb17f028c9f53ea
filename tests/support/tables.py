"""Load Parquet test tables with pandas and prepare them for the brute-force reference checks."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd

from foldwise.plans.inputs import NUMERIC_FEATURES
from tests.support import brute_force

NUMERIC = list(NUMERIC_FEATURES)


def to_matrix(df: pd.DataFrame, columns=NUMERIC) -> np.ndarray:
    """Convert the given columns to a float matrix, replacing non-finite values with NaN."""
    values = df[list(columns)].astype(float).to_numpy()
    return np.where(np.isfinite(values), values, np.nan)


class Tables:
    def __init__(self, folder: Path):
        self.folder = folder

    def read(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.folder / f"{name}.parquet")

    @cached_property
    def loans(self) -> pd.DataFrame:
        return self.read("loans").set_index("row_id").sort_index()

    @cached_property
    def labelled(self) -> pd.DataFrame:
        labelled_df = self.loans[self.loans.defaulted.isin(["no", "yes"])]
        return labelled_df.assign(label=(labelled_df.defaulted == "yes").astype(int))

    @cached_property
    def labels(self) -> np.ndarray:
        return self.labelled.label.to_numpy()

    @cached_property
    def with_profit(self) -> pd.DataFrame:
        return self.loans[np.isfinite(self.loans.profit)]

    @cached_property
    def new(self) -> pd.DataFrame:
        return (
            self.read("new_loans")
            .drop_duplicates("row_id")
            .set_index("row_id")
            .sort_index()
        )

    @cached_property
    def standardized(self) -> tuple[np.ndarray, np.ndarray]:
        """Standardized numeric feature matrices for the labelled loans and the new loans."""
        return brute_force.standardize(to_matrix(self.labelled), to_matrix(self.new))

    @cached_property
    def logistic_scores(self) -> pd.Series:
        train_features, new_features = self.standardized
        return pd.Series(
            brute_force.logistic_scores(train_features, self.labels, new_features),
            self.new.index,
        )

    @cached_property
    def logistic_cv_auc(self) -> float:
        return brute_force.logistic_cv_auc(to_matrix(self.labelled), self.labels)

    def auc_shortfall(
        self, scored_df: pd.DataFrame, score_column: str = "probability"
    ) -> float:
        """Return the baseline logistic regression AUC minus the AUC of the given scores on the new loans."""
        outcomes_df = self.read("loan_outcomes").query("defaulted in ('no', 'yes')")
        default_rates = (
            (outcomes_df.defaulted == "yes").groupby(outcomes_df.row_id).mean()
        )
        labels = default_rates[
            default_rates.isin([0, 1]) & default_rates.index.isin(self.new.index)
        ]
        scores = scored_df.set_index("row_id")[score_column]
        assert (
            sorted(scores.index) == list(self.new.index) and scores.between(0, 1).all()
        )
        return brute_force.auc(
            labels, self.logistic_scores[labels.index]
        ) - brute_force.auc(labels, scores[labels.index])

    @cached_property
    def tasks(self) -> dict[str, tuple[pd.DataFrame, np.ndarray]]:
        """Mapping from dataset name to its rows and feature matrix, sorted by row_id."""
        tasks = {}
        for name, task_df in (
            self.read("task_rows").sort_values("row_id").groupby("dataset")
        ):
            padded_df = pd.DataFrame(map(list, task_df.features))
            tasks[name] = task_df.set_index("row_id"), to_matrix(
                padded_df, padded_df.columns
            )
        return tasks

    def labelled_tasks(
        self, min_class_rows: int = 10
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return features and labels for datasets with at least `min_class_rows` rows per class."""
        return {
            name: (
                features[task_df.label.isin([0, 1])],
                task_df.label[task_df.label.isin([0, 1])].to_numpy(),
            )
            for name, (task_df, features) in self.tasks.items()
            if min((task_df.label == 0).sum(), (task_df.label == 1).sum())
            >= min_class_rows
        }

    @cached_property
    def task_logistic_aucs(self) -> pd.Series:
        tasks = self.labelled_tasks().items()
        return pd.Series(
            {
                name: brute_force.logistic_cv_auc(*data, fill=np.nanmean)
                for name, data in tasks
            }
        )

    @cached_property
    def predictions(self) -> pd.DataFrame:
        oof_df = self.read("oof_scores").drop_duplicates(["model", "row_id"])
        return oof_df[oof_df.label.isin([0, 1]) & oof_df.score.between(0, 1)]

    def cases(self) -> dict[str, pd.DataFrame]:
        """Pivot each dataset's scores to one column per model, keeping only rows scored by every model."""
        return {
            name: dataset_df.pivot(
                index=["row_id", "fold", "label"], columns="model", values="score"
            ).dropna()
            for name, dataset_df in self.predictions.groupby("dataset")
        }

    @cached_property
    def full_data_trials(self) -> pd.DataFrame:
        trials_df = (
            self.read("trials")
            .drop_duplicates("trial_id")
            .sort_values(["trial_no", "trial_id"])
        )
        return trials_df[
            (trials_df.state == "COMPLETE")
            & np.isfinite(trials_df.score)
            & (trials_df.fraction == 100)
        ]
