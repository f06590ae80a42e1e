"""Stored results are replaced as a whole, and the study stores one row per report, model and metric."""

import os
from wardflow.jobs.ingest import ingest_folder


def test_folders_are_the_same_in_every_application(spark):
    assert ingest_folder(spark, "/x") == ingest_folder(spark.newSession(), "/x/")
    assert not ingest_folder(spark, "/x").startswith(spark.sparkContext.getCheckpointDir())
