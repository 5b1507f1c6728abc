"""Find similar resolved complaints that an officer can refer to when answering an open one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, size, sort_array, transform, xxhash64

from casemart.catalog import job
from casemart.functions.text import words
from casemart.functions.vocabulary import RESOLVED, has_status, is_deleted, is_open
from casemart.operators.joins import lookup_join
from casemart.operators.similarity import most_similar
from casemart.runtime import materialize
from casemart.sources.tables import read_table


def suggest_precedents(
    complaints: DataFrame, threshold: float, suggestions: int
) -> DataFrame:
    """Return pairs of open and resolved complaints with the Jaccard similarity of their tokens.

    Identical token sets are deduplicated before the search, and suggested under their minimum id.
    """
    hashes = transform(words("description", "[a-z]"), lambda word: xxhash64(word))
    tokens = sort_array(array_distinct(hashes))
    candidates = complaints.filter(is_open() | has_status(RESOLVED))
    tokenized = materialize(
        candidates.select("id", is_open().alias("is_probe"), tokens.alias("tokens"))
    )
    tokenized = tokenized.filter(size("tokens") > 0)
    token_sets = materialize(
        tokenized.groupBy("tokens", "is_probe").agg(F.min("id").alias("set_id"))
    )

    matches = most_similar(token_sets, threshold, suggestions)
    probes = token_sets.filter("is_probe").selectExpr("set_id AS probe_id", "tokens")
    probe_matches = matches.join(probes, "probe_id")
    pairs = lookup_join(
        tokenized.filter("is_probe"), probe_matches, "tokens", spread_by="id"
    )
    return pairs.selectExpr(
        "id AS complaint_id", "target_id AS resolved_id", "similarity"
    )


@job
def similar_resolved_complaints(
    spark: SparkSession, source_dir: str, threshold: float = 0.7, suggestions: int = 3
) -> DataFrame:
    """Suggest resolved complaints with near-duplicate descriptions for each open complaint."""
    complaints = read_table(spark, source_dir, "complaints")
    return suggest_precedents(complaints.filter(~is_deleted()), threshold, suggestions)
