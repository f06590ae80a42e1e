"""The stored risk model: fitted on training stays only, loaded again, and the same for a stay alone or among others."""

import os

import pytest
from pyspark.sql import functions as F

from wardflow.jobs import models as jm
from wardflow.jobs.study import study_for
from wardflow.models.risk_model import RiskModel


@pytest.fixture(scope="module")
def study(spark, data_dir):
    return study_for(spark, os.path.join(data_dir, "sf0.01"))


def test_scores_of_new_stays(spark, data_dir, study):
    rows = jm.score_new_stays(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {r["stay_id"] for r in rows} == {r["stay_id"] for r in study.split.filter("part = 'test'").collect()}
    assert all(0 < r["score"] < 1 and r["predicted"] == (r["score"] > 0.5) for r in rows)


def test_a_stay_scores_the_same_alone_and_in_another_session(spark, study):
    path = jm.stored_risk_model(study)
    table = study.features
    together = {r["stay_id"]: r["score"] for r in RiskModel.load(spark, path).score(table.repartition(1)).collect()}
    other = RiskModel.load(spark.newSession(), path)
    for stay, score in list(together.items())[:6]:
        assert other.score(table.filter(F.col("stay_id") == stay)).first()["score"] == score
    assert len(set(together.values())) > 3


def test_unseen_categories_and_missing_values(spark, study):
    odd = study.features.limit(3).withColumn("race", F.lit("Not seen in training")).withColumn("gender", F.lit(None).cast("string")).withColumn("baseline_scr", F.lit(None).cast("double"))
    rows = RiskModel.load(spark, jm.stored_risk_model(study)).score(odd, ["stay_id", "race"]).collect()
    assert len(rows) == 3 and all(0 < r["score"] < 1 for r in rows)


def test_the_fit_sees_nothing_of_the_test_stays(spark, study):
    train = study.features.join(study.split.filter("part = 'train'").select("stay_id"), "stay_id", "left_semi")
    again = jm.fit_study_model(study, train)
    stored = RiskModel.load(spark, jm.stored_risk_model(study))
    assert again.categories == stored.categories and again.imputer.features == stored.imputer.features
    assert [t.feature for t in again.booster.trees] == [t.feature for t in stored.booster.trees]
