"""Predefined corpus queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The queries run the operators with the settings below and replace large outputs with digests, so
results are easy to compare across runs.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)
from tokenizers import Tokenizer

from flowcast.llm import bpe
from flowcast.llm.documents import text_bytes, word_count
from flowcast.llm.embedding_dedup import PivotSettings, find_similar_vectors
from flowcast.llm.exact_dedup import find_exact_duplicates
from flowcast.llm.html_extraction import (
    extract_main_text,
    label_by_landmarks,
    train_extractor,
)
from flowcast.llm.mixing import MixSettings, Source, mix_sources
from flowcast.llm.pii import find_personal_data, train_pii_model
from flowcast.llm.pii_spans import BASE_KINDS
from flowcast.llm.repeats import RepeatSettings, remove_repeats
from flowcast.llm.simhash import SimHashSettings, find_near_duplicates
from flowcast.llm.starter_pages import generate_starter_pages
from flowcast.llm.token_counts import count_tokens, load_encoding, paragraph_sections
from flowcast.llm.vocabularies import resolve_vocabulary_path
from flowcast.workspace import materialize

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
ENCODING_VOCABULARY = "word_bpe_49k.json"
EMBEDDING_SETTINGS = PivotSettings(min_cosine=0.9)
KEEP_STRATEGY = "largest"
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)
REPEAT_SETTINGS = RepeatSettings(min_length=400)
SIMHASH_SETTINGS = SimHashSettings(shingle_words=3, max_distance=3)
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign weights to `sources` in order, cycling through `SOURCE_WEIGHTS`."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and paragraph, assigning boundary tokens by majority overlap."""
    encoding = load_encoding(
        resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(
        read_corpus_table(spark, data_dir), paragraph_sections(), encoding, "majority"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on starter and landmark-labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    training_df = materialize(label_by_landmarks(pages)).unionByName(
        generate_starter_pages(spark)
    )
    extracted_df = extract_main_text(pages, train_extractor(training_df))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing by source weight."""
    docs = read_corpus_table(spark, data_dir)
    word_counts_df = materialize(
        docs.select("doc_id", "source", word_count().alias("words"))
    )
    return mix_sources(
        word_counts_df, col("words"), source_weights, MIX_SETTINGS
    ).usage()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with per-kind counts and a digest of its base spans."""
    docs = read_corpus_table(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(docs, train_pii_model(docs)).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all long duplicate substrings and return per-document removal statistics."""
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(read_corpus_table(spark, data_dir), REPEAT_SETTINGS).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), KEEP_STRATEGY, carry=(digest,)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(
        resolve_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    )
    return summarize_decoding(
        bpe.encode(read_corpus_table(spark, data_dir), tokenizer), tokenizer
    )


def summarize_decoding(
    encoded_df: DataFrame, tokenizer: Tokenizer, *extra_cols: str
) -> DataFrame:
    """Decode and return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `extra_cols`."""
    summary_cols = [
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
    ]
    decoded_df = bpe.decode(encoded_df, tokenizer, [*summary_cols, *extra_cols])
    digest = sha2("text", 256).alias("decoded_sha256")
    return decoded_df.select("doc_id", "n_tokens", "ids_sha256", digest, *extra_cols)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), EMBEDDING_SETTINGS
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicates(
        read_corpus_table(spark, data_dir), SIMHASH_SETTINGS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
