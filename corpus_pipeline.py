"""From raw documents to a training mix, one written table per stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; all but the last keep the columns
of ``documents``. ``base_dir`` holds the ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitpulse.llm.decontamination import drop_contaminated
from commitpulse.llm.mixing import mix_by_form_and_language
from commitpulse.llm.near_duplicates import drop_near_duplicates
from commitpulse.llm.quality_rules import keep_good_documents
from commitpulse.llm.secrets import redact_secrets
from commitpulse.llm.tables import materialise, read


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents beyond the labelled quality cutoffs."""
    return keep_good_documents(docs, read(spark, base_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return drop_contaminated(docs, read(spark, base_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker."""
    return redact_secrets(docs)


def training_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Choose documents and epochs to the target shares of forms, languages and sources."""
    return mix_by_form_and_language(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("training mix", training_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and reread."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
