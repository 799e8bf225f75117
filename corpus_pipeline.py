"""A five-stage pipeline from raw documents to a training mix. Each stage is saved as Parquet.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. It returns the
columns of ``documents`` and drops any others; the last stage adds its own. Empty input produces
empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm import mixing
from monthline.llm.decontamination import remove_contaminated_documents
from monthline.llm.language import UNDETERMINED, identify_languages, train_dictionaries
from monthline.llm.line_dedup import deduplicate_lines
from monthline.llm.simhash import drop_near_duplicates
from monthline.llm.tables import COLUMNS, read_table
from monthline.storage import materialize, new_work_folder, write_and_read

DOCUMENTS = COLUMNS["documents"]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no language clearly. Duplicates are kept.

    Dictionaries are trained on the labelled rows. A null ``lang`` is filled with the prediction.
    """
    accepted_df = identify_languages(
        docs.select(DOCUMENTS), train_dictionaries(docs)
    ).filter("NOT rejected")
    predicted_lang = F.nullif("lang_pred", F.lit(UNDETERMINED))
    return accepted_df.withColumn("lang", F.coalesce("lang", predicted_lang)).select(
        DOCUMENTS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    deduplicated_df = deduplicate_lines(docs.select(DOCUMENTS))
    is_unchanged = F.size("removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduplicated_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENTS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs.select(DOCUMENTS), shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Null texts and duplicates are kept."""
    return remove_contaminated_documents(
        docs.select(DOCUMENTS), read_table(spark, sf_dir, "benchmark")
    )


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Temperature-sample half the tokens by source, language and topic. Null is its own category.

    Adds ``n_tokens``, ``topic`` and ``probability``. Duplicate rows are kept or dropped together.
    """
    enriched_df = mixing.with_tokens_and_topic(docs.select(DOCUMENTS))
    profile_df = materialize(enriched_df.select(*mixing.DIMENSIONS, "n_tokens"))
    return mixing.calibrate(profile_df, mixing.tempered_targets(profile_df)).sample(
        enriched_df
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
