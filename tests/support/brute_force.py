"""In-memory reference implementations of the models and metrics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class ReferenceLogisticRegression:
    """Logistic regression on explicitly standardised numeric features and one-hot encoded categorical features."""

    training: pd.DataFrame
    categories: list[str]
    numbers: list[str]

    def __post_init__(self):
        encoded = self.encode(self.training)
        x = np.c_[np.ones(len(encoded)), encoded]
        labels = self.training.label.to_numpy()
        weights = self.training.weight.to_numpy(float)
        l2_penalty = np.r_[0, np.full(encoded.shape[1], 2.0)]
        beta = np.zeros(x.shape[1])
        for _ in range(60):
            probs = 1 / (1 + np.exp(-x @ beta))
            gradient = x.T @ (weights * (probs - labels)) + l2_penalty * beta
            if np.abs(gradient).max() < 1e-8:
                break
            hessian = (x.T * (weights * probs * (1 - probs))) @ x + np.diag(l2_penalty)
            beta -= np.linalg.solve(hessian, gradient)
        else:
            raise AssertionError("the textbook fit did not converge")
        self.intercept, self.effects = beta[0], pd.Series(beta[1:], encoded.columns)

    def encode(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {}
        for name in self.numbers:
            train_values = self.training[name]
            columns[name] = (df[name] - train_values.mean()) / (
                train_values.std(ddof=0) if train_values.nunique() > 1 else 1
            )
        for name in self.categories:
            columns |= {
                f"{name}_{value}": df[name] == value
                for value in self.training[name].unique()
            }
        return pd.DataFrame(columns).astype(float)

    def chances(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (
            1
            + np.exp(
                -self.intercept - self.encode(df).to_numpy() @ self.effects.to_numpy()
            )
        )

    def contribution(
        self, df: pd.DataFrame, features: list[str], weighted: bool
    ) -> np.ndarray:
        """Return the log-odds contribution of `features`, relative to the training mean."""
        columns = [name for name in features if name in self.numbers]
        for name in set(features) & set(self.categories):
            columns += [f"{name}_{value}" for value in self.training[name].unique()]
        weights = self.training.weight if weighted else None
        train_mean = np.average(
            self.encode(self.training)[columns], axis=0, weights=weights
        )
        return (self.encode(df)[columns] - train_mean).to_numpy() @ self.effects[
            columns
        ].to_numpy()


def auc(labels, probs, weights=None) -> float:
    """Compute ROC AUC as the weighted fraction of correctly ranked positive-negative pairs. Ties count as half."""
    labels = np.asarray(labels) == 1
    probs = np.asarray(probs)
    weights = np.ones(len(labels)) if weights is None else np.asarray(weights)
    concordance = (1 + np.sign(probs[labels][:, None] - probs[~labels])) / 2
    return float(
        np.average(concordance, weights=np.outer(weights[labels], weights[~labels]))
    )


def log_loss(labels, probs, weights) -> float:
    clipped = np.clip(probs, 1e-15, 1 - 1e-15)
    return float(
        np.average(
            -np.log(np.where(np.asarray(labels) == 1, clipped, 1 - clipped)),
            weights=weights,
        )
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(other_points - point, axis=1) for point in points])


def group_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def lowest_kmeans_cost(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest cost over `n_init` runs of Lloyd's algorithm with k-means++ initialisation."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = pairwise_distances(centroids, points).min(axis=0) ** 2
            centroids = np.r_[
                centroids,
                points[[rng.choice(len(points), p=sq_distances / sq_distances.sum())]],
            ]
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(centroids, points).argmin(axis=0)
        ):
            centroids = group_means(points, labels)
        costs.append(clustering_cost(points, labels))
    return min(costs)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(
        pairwise_distances(points, points), labels, strict=True
    ):
        num_other_members = (labels == label).sum() - 1
        intra_cluster = distances[labels == label].sum() / max(num_other_members, 1)
        inter_cluster = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_cluster - intra_cluster) / max(intra_cluster, inter_cluster)
            if num_other_members
            else 0
        )
    return float(np.mean(scores))
