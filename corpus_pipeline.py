"""From raw documents to a token corpus, in five stages.

Toxic documents go, then those of low quality; one document of each group of near
duplicates stays; the sources are mixed to their target weights; and what is left is
encoded. Each stage works on all that the one before kept, and all but the last return
the columns of the documents table. ``run`` writes each stage's result and reads it
again, so a lost executor costs one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.mixing import mix_sources
from wardflow.llm.quality import fit_quality, quality_scorer
from wardflow.llm.shingle_join import near_duplicate_groups
from wardflow.llm.tables import read_input, staged
from wardflow.llm.tokens import encode_texts, tokenizer_json
from wardflow.llm.toxicity import text_id, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with a toxicity score of at most one half."""
    toxic = toxicity_scores(docs, read_input(spark, sf_dir, "labels")).filter("score > 0.5").select("id")
    return docs.join(staged(toxic, "toxic-texts").withColumnRenamed("id", "__toxic"), text_id("text") == F.col("__toxic"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with a quality score of at least one half."""
    score = quality_scorer(spark, fit_quality(docs, read_input(spark, sf_dir, "labels")))
    return docs.filter(score("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group. Texts without words are not copies of each other and stay."""
    groups = near_duplicate_groups(docs)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("__copy"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it; documents without words have no part in it."""
    times = mix_sources(docs).groupBy(F.col("doc_id").alias("__of")).agg(F.max(F.when(F.col("size") > 0, F.col("times")).otherwise(0)).cast("int").alias("__times"))
    taken = docs.join(times.filter("__times > 0"), F.col("doc_id") == F.col("__of"))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*[taken[c] for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, the packed token ids and their number."""
    encoded = encode_texts(docs, tokenizer_json(), keep=("doc_id", "source"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
