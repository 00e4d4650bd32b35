"""Corpus preparation settings, and the pipeline steps that need inputs besides the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.mixing import MixtureLevel, lookup_value, mix_documents
from cabcarbon.llm.quality import fit_quality_model, quality_score
from cabcarbon.llm.steps import assign_fold

NUM_NEIGHBOURS = 5
QUERY_EVERY = 50
MIN_QUALITY = 0.7
REPEAT_WORDS = 20

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Sources for each curated domain. All other sources default to "web".
CURATED_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6"),
    "news": ("src7", "src8", "src9", "src10"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "reference": 0.2, "books": 0.2, "news": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.05
MIXED_SHARE = 0.8
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_language_model_holdout() -> Column:
    """Flag 10% of IDs as the language model's holdout set. Null IDs stay in the training set."""
    return assign_fold("doc_id", 10).eqNullSafe(0)


def is_quality_model_holdout() -> Column:
    """Flag 25% of IDs as the quality model's holdout set."""
    return assign_fold("doc_id", 4).eqNullSafe(2)


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a model on the ``quality`` labels outside the holdout set and return its score column."""
    train_labels_df = labels.filter(~is_quality_model_holdout())
    return quality_score(
        fit_quality_model(
            docs, train_labels_df.select("doc_id", F.col("quality").alias("label"))
        )
    )


def source_domain() -> Column:
    domains = {
        source: name for name, sources in CURATED_SOURCES.items() for source in sources
    }
    return lookup_value("source", domains, "web")


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Build the training mix, weighted by domain, then by language, then evenly across sources."""
    levels = [
        MixtureLevel(source_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return mix_documents(docs, levels, share=MIXED_SHARE, max_epochs=MAX_EPOCHS)
