"""Queries that apply each corpus operator to a full table, with equivalent SQL where possible.

Each query takes a Spark session and the directory of input tables. The SQL uses DuckDB's dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm import recipe
from cabcarbon.llm.exact_dedup import find_exact_duplicate_groups
from cabcarbon.llm.jaccard_join import find_near_duplicate_groups
from cabcarbon.llm.language_model import fit_language_model, score_documents
from cabcarbon.llm.neighbours import find_nearest_neighbours
from cabcarbon.llm.pii import find_personal_data, fit_span_model
from cabcarbon.llm.pii_candidates import STRICT_GENERATORS
from cabcarbon.llm.pii_examples import generate_synthetic_examples
from cabcarbon.llm.recipe import read_table
from cabcarbon.llm.sentence_pieces import encode_documents, read_model
from cabcarbon.llm.steps import normalize_whitespace
from cabcarbon.llm.substring_dedup import remove_repeated_spans
from cabcarbon.llm.url_filter import apply_url_rules


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every 50th vector ID."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % recipe.QUERY_EVERY == 0)
    return find_nearest_neighbours(vectors_df, queries_df, recipe.NUM_NEIGHBOURS)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicate_groups(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the longest matching URL rule for each page. Unmatched pages are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in recipe.URL_RULES))
    rules_df = (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, sf_dir, "pages"), rules_df)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents")).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and recurrent models of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = recipe.is_language_model_holdout()
    model = fit_language_model(docs, held_out=is_holdout)
    return score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    docs = read_table(spark, sf_dir, "documents")
    score = recipe.fit_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
    scored_df = docs.select(
        "doc_id",
        recipe.is_quality_model_holdout().alias("held_out"),
        score.alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its strict matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans_df = find_personal_data(
        docs, fit_span_model(generate_synthetic_examples(docs))
    )

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            count_strict_spans(generator.kind).alias(f"n_{generator.kind}")
            for generator in STRICT_GENERATORS
        ),
        F.sha2(serialize_spans("strict_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining text's hash."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(normalize_whitespace(F.col("text")))
    return remove_repeated_spans(docs, recipe.REPEAT_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per document for each epoch it appears in."""
    mixed_df = recipe.build_training_mix(read_table(spark, sf_dir, "documents"))
    return mixed_df.select(
        "doc_id",
        recipe.source_domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip to its text."""
    encoded_df = encode_documents(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_model()
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace("text", f"translate(text, {_UPPER}, {_LOWER})")

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, recipe.URL_RULES))}),
addresses AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     {_UPPER}, {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {recipe.REPEAT_WORDS - 1} FOLLOWING
    )
),
repeats AS (
    SELECT doc_id, place, word, size = {recipe.REPEAT_WORDS}
           AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {recipe.REPEAT_WORDS - 1} PRECEDING
    ) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
