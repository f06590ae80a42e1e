"""A stored risk model: everything between a row of the feature table and its score.

The chain is fitted on training stays alone - category codes, choice of features, imputation,
scaling and a boosted model - written to a folder, and loaded again in any session to score
stays it has never seen. Scoring is one pass without joins or shuffles, and each stay is
computed by itself, so its score does not depend on the others."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.models.boosting import TREE_FIELDS, BoostedModel, BoostParams, Tree, _bins, fit_boosted
from wardflow.plans import preparation as P
from wardflow.plans.imputation import ChainedImputerModel, fit_chained_imputer


@dataclass
class RiskModel:
    categories: dict[str, list[str]]  # values of each text column; a value's code is its place
    imputer: ChainedImputerModel
    scaling: dict[str, tuple[float, float]]
    booster: BoostedModel

    def score(self, table: DataFrame, keep: Sequence[str] = ("stay_id",)) -> DataFrame:
        """The columns ``keep``, score (probability of outcome 1) and predicted (1 if it is above one half).

        A category that was not seen in training counts as a missing number."""
        features = self.imputer.features
        source = table.select(*keep, *[F.coalesce(F.col(c), F.lit(P.MISSING_TEXT)).alias(f"_{c}") if c in self.categories else F.col(c).cast("double").alias(f"_{c}") for c in features])
        codes = {c: {value: code for code, value in enumerate(values)} for c, values in self.categories.items()}
        mean, spread = np.array([self.scaling[c] for c in features], float).reshape(-1, 2).T

        def run(batches):
            for pdf in batches:
                columns = [pdf[f"_{c}"].map(codes[c]) if c in codes else pdf[f"_{c}"] for c in features]
                x = np.column_stack([c.to_numpy(float, na_value=np.nan) for c in columns]) if features else np.zeros((len(pdf), 0))
                x = self.imputer.replay(x, np.isnan(x))
                z = np.where(spread > 0, (x - mean) / np.where(spread > 0, spread, 1), 0.0)
                score = 1 / (1 + np.exp(-self.booster.margin(_bins(z, self.booster.cuts))))
                yield pdf[list(keep)].assign(score=score, predicted=(score > 0.5).astype(np.int32))

        schema = T.StructType([*source.schema.fields[:len(keep)], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
        return source.mapInPandas(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new folder ``path``, in any store that Spark writes to."""
        imputer, booster = self.imputer, self.booster
        parts = {
            "categories": self.categories, "scaling": self.scaling,
            "imputer": {"features": imputer.features, "means": imputer.means, "rounds": imputer.rounds, "steps": [[int(j), list(map(float, coef)), float(const)] for j, coef, const in imputer.steps]},
            "booster": {"params": vars(booster.params), "features": booster.features, "cuts": [c.tolist() for c in booster.cuts], "init_margin": booster.init_margin,
                        "trees": [{x: list(map(float if x == "value" else int, getattr(t, x))) for x in TREE_FIELDS} for t in booster.trees], "gains": booster.gains.tolist()},
        }
        spark.createDataFrame([(name, json.dumps(part)) for name, part in parts.items()], "part string, content string").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> RiskModel:
        parts = {r["part"]: json.loads(r["content"]) for r in spark.read.parquet(path).collect()}
        imputer, booster = parts["imputer"], parts["booster"]
        imputer["steps"] = [(j, np.array(coef), const) for j, coef, const in imputer["steps"]]
        booster |= {"params": BoostParams(**booster["params"]), "cuts": [np.array(c, float) for c in booster["cuts"]], "trees": [Tree(**t) for t in booster["trees"]],
                    "gains": np.array(booster["gains"], float).reshape(-1, len(booster["features"]))}
        return RiskModel(parts["categories"], ChainedImputerModel(**imputer), {c: tuple(x) for c, x in parts["scaling"].items()}, BoostedModel(**booster))


def fit_risk_model(train: DataFrame, text_columns: Sequence[str], features: Sequence[str], label: str, params: BoostParams, sparse_threshold: float = 0.2) -> RiskModel:
    """Fit the whole chain on ``train``. Features with a larger share of missing values than ``sparse_threshold`` are left out."""
    texts = [c for c in features if c in text_columns]
    categories = P.category_values(train, texts)
    coded = P.apply_category_codes(P.category_indexer(categories), train, texts, replace=True)
    rates = {r["feature"]: r["missing_rate"] for r in P.missing_rates(coded, list(features)).collect()}
    kept = [c for c in features if (rates[c] or 0) <= sparse_threshold]
    imputer = fit_chained_imputer(coded, kept)
    filled = imputer.transform(coded, keep=[label]).persist()
    scaling = P.fit_standardizer(filled, imputer.features)
    booster = fit_boosted(P.standardize_columns(filled, scaling, keep=[label]), imputer.features, label, [params])[0]
    filled.unpersist()
    return RiskModel({c: v for c, v in categories.items() if c in imputer.features}, imputer, scaling, booster)
