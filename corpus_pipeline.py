"""A five-stage pipeline that converts raw documents to token ids.

Each stage takes the session, the previous stage's output and the source directory. All but the
last preserve their input columns. Stage outputs are checkpointed to Parquet, so losing an executor
never recomputes an earlier stage. `run` keeps the checkpoints until the application ends.
`prepare_corpus` writes them to an output directory and can resume from them after an interruption:

    python corpus_pipeline.py prepare_corpus --source-dir FOLDER --output-dir FOLDER

Every stage accepts empty input, nulls in any column, duplicate rows and extra columns of any
name. Their handling is documented on each operator and summarised here.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from casemart.cli import main
from casemart.llm import bpe, decontamination, personal_data, quality_rules, simhash
from casemart.llm.tables import read_corpus_table
from casemart.llm.training import get_positive_documents
from casemart.runtime import create_scratch_dir
from casemart.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents, including those with null or empty text.

    Documents with quality label 1 define the target distribution. If there are none, only the
    count-based rules reject documents.
    """
    target_docs = get_positive_documents(
        docs, read_corpus_table(spark, source_dir, "labels"), "quality"
    )
    return quality_rules.drop_low_quality(
        docs, quality_rules.fit_likelihood_ratio(target_docs, docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    benchmark_df = read_corpus_table(spark, source_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Keep all rows, even with null text."""
    masked_df = personal_data.redact(docs, personal_data.fit_tagger_on_corpus(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens.

    `round_trip` indicates whether the ids decode back to the original text.
    """
    encoded_df = bpe.with_tokens(
        docs, bpe.load_tokenizer(), ("token_ids", "round_trip")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a source directory."""
    *_, final_path = _run_pending_stages(
        spark, sf_dir, create_scratch_dir(spark)
    ).values()
    return spark.read.parquet(final_path)


def prepare_corpus(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Checkpoint every stage and return each stage's document count and output path.

    Stages already completed in `output_dir` are skipped, so do not reuse it for a different
    source. Partial output from an interrupted stage is never read.
    """
    paths = _run_pending_stages(spark, source_dir, output_dir)
    summary = [
        (name, spark.read.parquet(path).count(), path) for name, path in paths.items()
    ]
    return spark.createDataFrame(summary, "stage string, documents long, folder string")


def _run_pending_stages(
    spark: SparkSession, source_dir: str, output_dir: str
) -> dict[str, str]:
    """Run the stages with no successful attempt and return the output path of every stage."""
    docs = read_corpus_table(spark, source_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        path = _find_successful_attempt(spark, f"{output_dir}/{name}")
        if path is None:
            path = f"{output_dir}/{name}/attempt-{uuid4().hex[:8]}"
            stage(spark, docs, source_dir).write.parquet(path)
        docs, paths[name] = spark.read.parquet(path), path
    return paths


def _find_successful_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempt_paths = (
        f"{stage_dir}/{name}" for name in files.list_names(spark, stage_dir)
    )
    return next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/_SUCCESS")),
        None,
    )


if __name__ == "__main__":
    main(functions=[prepare_corpus])
