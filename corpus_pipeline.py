"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the source table directory.
All stages but the last preserve their input columns. Null text is treated as empty, and empty
input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm import recipe
from cabcarbon.llm.cli import main
from cabcarbon.llm.exact_dedup import drop_exact_duplicates
from cabcarbon.llm.jaccard_join import drop_near_duplicates
from cabcarbon.llm.sentence_pieces import encode_documents, read_model
from cabcarbon.llm.steps import pack_rows, stored, unpack_rows, working_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Without labels, keep all documents."""
    score = recipe.fit_and_score_quality(
        docs, recipe.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= recipe.MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights. A document may appear twice."""
    packed_df = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "lang", "source")}
    )
    return unpack_rows(recipe.build_training_mix(packed_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, and add ``n_tokens`` and a ``lossless`` flag."""
    encoded_df = encode_documents(docs, read_model())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet.

    The final output remains in the shared directory. Intermediate outputs are nearly full copies
    of the corpus, so they are deleted when the run completes or fails.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    sys.exit(main(job=run))
