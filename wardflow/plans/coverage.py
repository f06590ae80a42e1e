"""Which dictionary items are measured often enough to become features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import events_in_window
from wardflow.presets import AKI, AkiStudy

#: Where the values of an item are found, by the table that the dictionary names: key and value column.
EVENT_TABLES = {"labevents": ("subject_id", "valuenum"), "chartevents": ("stay_id", "valuenum"), "outputevents": ("stay_id", "value")}


def item_coverage(cohort: DataFrame, d_items: DataFrame, events: dict[str, DataFrame], study: AkiStudy = AKI) -> DataFrame:
    """Per item of the dictionary: itemid, label, linksto, the number and share of cohort stays with a value of it in
    their first 24 hours (n_stays, coverage), and whether it would be kept as a feature.

    An item is looked up only in the table that the dictionary names, laboratory results by patient and the others by
    stay. Items never measured have a row too. Without cohort stays, coverage and keep are NULL."""
    found = None
    for table, (key, value) in EVENT_TABLES.items():
        measured = events[table].filter(F.col(value).isNotNull()).select(key, "itemid", "charttime")
        joined = events_in_window(cohort.select(*{key, "stay_id"}, "intime"), measured, key, "charttime",
                                  lambda e: e("intime"), lambda e: e("intime") + F.expr(study.feature_window))
        # Distinct pairs are formed before anything is counted, so a stay with very many rows is spread over tasks.
        stays = joined.select("ev.itemid", "ep.stay_id").distinct().groupBy("itemid").agg(F.count("*").alias("n_stays")).withColumn("linksto", F.lit(table))
        found = stays if found is None else found.unionByName(stays)
    total = cohort.count()
    n = F.coalesce("n_stays", F.lit(0))
    return d_items.select("itemid", "label", "linksto").join(found, ["itemid", "linksto"], "left").select(
        "itemid", "label", "linksto", n.alias("n_stays"), F.try_divide(n, F.lit(total)).alias("coverage"),
        (F.try_divide(total - n, F.lit(total)) <= study.sparse_threshold).alias("keep"))
