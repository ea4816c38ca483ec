"""Turn a raw corpus into a training mixture: filter, deduplicate, decontaminate, mask and sample.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
Its result is written to the shared checkpoint directory, so losing an executor requires
recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from travel_mart.llm.decontamination import drop_contaminated
from travel_mart.llm.frames import read_texts, stored
from travel_mart.llm.jaccard_join import drop_near_duplicates
from travel_mart.llm.mixing import rebalance_corpus, with_token_count_and_topic
from travel_mart.llm.pii import mask_personal_data, train_tagger
from travel_mart.llm.pii_examples import create_seed_examples
from travel_mart.llm.quality_classifier import fit_quality_model, drop_low_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_low_quality(
        docs, fit_quality_model(read_texts(spark, sf_dir, "documents"), labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Documents with no words or a null id never match other documents. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Documents with no text or id are kept."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept, and null text stays null."""
    masked = mask_personal_data(docs, train_tagger(create_seed_examples(spark)))
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half of the tokens, rebalancing across sources, languages and topics.

    Sets ``n_tokens``, ``topic`` and ``probability``. Null values form a separate group.
    """
    return (
        rebalance_corpus(with_token_count_and_topic(docs))
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_pii),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
