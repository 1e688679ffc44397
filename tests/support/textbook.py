"""Reference lead and deal models, fitted without Spark on features and labels from the reference SQL."""

from datetime import timedelta

import pandas as pd

from tests.support import brute_force
from tests.support.exports import TODAY


class ReferenceModels:
    """In-memory lead or deal features and the reference models fitted on them."""

    def __init__(self, reference, entity: str):
        self.plain = reference
        self.noun = entity
        self.key = f"{entity}_id"
        self.features = reference.result(f"{entity}_features").to_pandas()
        inputs = self.features.drop(columns=["snapshot_date", self.key])
        self.categories = list(inputs.select_dtypes(object))
        self.numbers = list(inputs.select_dtypes("number"))
        self.model = self.fit(self.rows("training_labels"))
        self.today = self.on(TODAY)

    def rows(self, label_query: str) -> pd.DataFrame:
        return self.features.merge(
            self.plain.result(f"{self.noun}_{label_query}").to_pandas()
        )

    def on(self, snapshot_date) -> pd.DataFrame:
        return self.features[self.features.snapshot_date == snapshot_date].set_index(
            self.key
        )

    def fit(self, train_df: pd.DataFrame) -> brute_force.ReferenceLogisticRegression:
        return brute_force.ReferenceLogisticRegression(
            train_df, self.categories, self.numbers
        )

    def tested(self) -> pd.DataFrame:
        splits = dict(list(self.rows("backtest_split").groupby("split")))
        return splits["test"].assign(chance=self.fit(splits["train"]).chances)

    def contributions(self, factors: dict[str, str], weighted: bool) -> pd.DataFrame:
        sums = {
            name: self.model.contribution(self.today, inputs.split(), weighted)
            for name, inputs in factors.items()
        }
        return pd.DataFrame(sums, self.today.index)

    def chances_within(self, horizon: int, as_of) -> pd.Series:
        df = self.rows("horizon_labels").assign(weight=1)
        train_df = df[
            (df.horizon_days == horizon)
            & (df.snapshot_date <= as_of - timedelta(horizon))
        ]
        return pd.Series(
            self.fit(train_df).chances(self.on(as_of)), self.on(as_of).index
        )
