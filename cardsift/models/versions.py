"""Portable model serialisation: one row for a model's scaler and coefficients, plus one row per forest node."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.models.forest import NODES_PER_GROUP, Forest, ForestModel, load_forest
from cardsift.models.logistic import LogisticModel
from cardsift.operators.scaling import Scaler
from cardsift.schema import FEATURES

Model = LogisticModel | Forest


@dataclass(frozen=True)
class ModelVersion:
    """A registered model and its scaler. A model saved without a scaler can only score precomputed features."""

    number: int
    own_scaler: Scaler | None
    model: Model

    @property
    def scaler(self) -> Scaler:
        """The scaler for raw transactions."""
        if self.own_scaler is None:
            raise ValueError(
                f"Version {self.number} was saved without its scaler, so it can't score raw transactions"
            )
        return self.own_scaler

    def probabilities(self, unscaled: np.ndarray) -> np.ndarray:
        """Standardise an unscaled feature matrix and return the fraud probability for each row."""
        means = [self.scaler.means.get(name, 0.0) for name in FEATURES]
        scales = [self.scaler.scales.get(name, 1.0) for name in FEATURES]
        return self.model.probabilities((unscaled - means) / scales)


class VersionTables(NamedTuple):
    """Servable versions as two tables: one row per version, and forest nodes keyed by ``model_version``."""

    models: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, versions: DataFrame | VersionTables) -> VersionTables:
        """Split a DataFrame with a nested ``nodes`` column into two tables, or return ``VersionTables`` unchanged."""
        if isinstance(versions, VersionTables):
            return versions
        return cls(
            versions.drop("nodes"),
            versions.selectExpr("model_version", "inline(nodes)"),
        )

    def nodes_of(self, version_number: int) -> DataFrame:
        """Return the forest nodes of the given version."""
        return self.nodes.filter(f"model_version = {version_number}L")

    def newest_row(self) -> Mapping[str, Any] | None:
        """Return the row with the highest version number, or None if there is none. Does not read forest nodes."""
        return next(
            iter(
                self.models.orderBy(F.desc("model_version"))
                .limit(1)
                .toArrow()
                .to_pylist()
            ),
            None,
        )


def find_latest_version(
    versions: DataFrame | VersionTables, nodes_per_group: int = NODES_PER_GROUP
) -> ModelVersion | None:
    """Return the highest-numbered version, or None if there are no versions."""
    versions = VersionTables.of(versions)
    if (row := versions.newest_row()) is None:
        return None
    version_number = row["model_version"]
    return ModelVersion(
        version_number,
        *deserialize_model(row, versions.nodes_of(version_number), nodes_per_group),
    )


def get_latest_version(versions: DataFrame | VersionTables) -> ModelVersion:
    """Return the highest-numbered version, raising ``LookupError`` if there are no versions."""
    version = find_latest_version(versions)
    if version is None:
        raise LookupError("There is no model version to score with")
    return version


def iter_version_groups(
    versions_df: DataFrame, nodes_per_group: int = NODES_PER_GROUP
) -> Iterator[list[ModelVersion]]:
    """Yield versions in groups small enough to send to every task. An oversized forest is yielded alone, unloaded."""
    groups, remaining_capacity = [], -1
    node_counts = dict(
        versions_df.selectExpr("model_version", "coalesce(size(nodes), 0)").collect()
    )
    for version_number, n_nodes in sorted(node_counts.items()):
        if n_nodes > remaining_capacity:
            groups.append([])
            remaining_capacity = nodes_per_group
        groups[-1].append(version_number)
        remaining_capacity -= n_nodes
    for group in groups:
        group_df = versions_df.filter(
            f"model_version BETWEEN {group[0]}L AND {group[-1]}L"
        )
        if node_counts[group[0]] > nodes_per_group:
            yield [find_latest_version(group_df, nodes_per_group)]
        else:
            table = group_df.toArrow()
            rows = table.drop("nodes").to_pylist()
            forests = (
                pa.Table.from_struct_array(nodes.values) for nodes in table["nodes"]
            )
            yield [
                ModelVersion(row["model_version"], *deserialize_model(row, nodes))
                for row, nodes in zip(rows, forests)
            ]


def serialize_model(model: Model, scaler: Scaler | None) -> dict[str, Any]:
    """Serialise a model to a row with no nulls. A missing scaler and a forest's weights become empty lists."""
    is_logistic = isinstance(model, LogisticModel)
    weights = zip(FEATURES, model.weights if is_logistic else ())
    return {
        "family": model.family,
        "scaler": scaler.to_records() if scaler else [],
        "intercept": model.intercept if is_logistic else 0.0,
        "weights": [{"feature": name, "weight": weight} for name, weight in weights],
    }


def deserialize_model(
    row: Mapping[str, Any],
    nodes: DataFrame | pa.Table,
    nodes_per_group: int = NODES_PER_GROUP,
) -> tuple[Scaler | None, Model]:
    """Rebuild the scaler and model from a serialised row and its nodes."""
    if row["scaler"] is None:
        raise LookupError(f"No model is stored for run {row['run_id']}")
    if row["family"] == LogisticModel.family:
        weights = {entry["feature"]: entry["weight"] for entry in row["weights"]}
        model = LogisticModel(
            row["intercept"], tuple(weights[name] for name in FEATURES)
        )
    elif row["family"] == ForestModel.family:
        model = (
            ForestModel.from_nodes(nodes)
            if isinstance(nodes, pa.Table)
            else load_forest(nodes, nodes_per_group)
        )
    else:
        raise ValueError(f"Unknown model family {row['family']!r}")
    return Scaler.from_records(row["scaler"]) if row["scaler"] else None, model
