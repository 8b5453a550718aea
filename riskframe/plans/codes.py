"""Diagnosis code frequencies, dictionary lookups and vocabulary exports."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import vocabularies
from riskframe.operators import codes, reshape
from riskframe.readmission import DEMOGRAPHICS, DIAGNOSES, PATIENT_KEY, STAY_KEY
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_table


def code_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct codes that occur as a first, second or third diagnosis."""
    return codes.code_universe(read_table(spark, data_dir, "encounters"), DIAGNOSES)


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each code's occurrences as first, second and third diagnosis."""
    return codes.code_frequencies(read_table(spark, data_dir, "encounters"), DIAGNOSES)


def top_codes(
    spark: SparkSession, data_dir: str, count: int = vocabularies.DEFAULT_TOP_CODES
) -> DataFrame:
    """List the most frequent codes."""
    return codes.top_codes(read_table(spark, data_dir, "encounters"), DIAGNOSES, count)


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients for each code."""
    stays = read_table(spark, data_dir, "encounters")
    return codes.approx_entities_per_code(
        stays, DIAGNOSES, PATIENT_KEY, "approx_patients"
    )


def ranked_code_descriptions(
    spark: SparkSession, data_dir: str, pad: bool = False
) -> DataFrame:
    """Rank codes by frequency and join their descriptions; ``pad`` restores leading zeros first."""
    totals = codes.count_code_totals(
        read_table(spark, data_dir, "encounters"), DIAGNOSES
    )
    dictionary = read_table(spark, data_dir, "diagnosis_codes")
    enriched = codes.join_code_descriptions(codes.rank_codes(totals), dictionary, pad)
    return enriched.select(
        "diag", "diagnosis", "total_ct", "code_rank", "long_text", "short_text"
    )


def padded_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which codes match no dictionary entry, or the wrong one, without zero-padding."""
    totals = codes.count_code_totals(
        read_table(spark, data_dir, "encounters"), DIAGNOSES
    )
    return codes.check_padded_matches(
        totals, read_table(spark, data_dir, "diagnosis_codes")
    )


def code_group_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one description for each three-character code group in the dictionary."""
    return codes.get_group_descriptions(read_table(spark, data_dir, "diagnosis_codes"))


def code_group_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each code group with the two most frequent terms in its descriptions."""
    return codes.get_group_top_terms(read_table(spark, data_dir, "diagnosis_codes"))


def annotated_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each dictionary entry with its group and the group's description and top terms."""
    return codes.annotate_dictionary(read_table(spark, data_dir, "diagnosis_codes"))


def encounter_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stay with its primary diagnosis group and that group's description."""
    stays = read_table(spark, data_dir, "encounters").select(STAY_KEY, "diag_1")
    return codes.with_code_group(
        stays, "diag_1", read_table(spark, data_dir, "diagnosis_codes")
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct race, gender and age values."""
    return reshape.distinct_values(
        read_table(spark, data_dir, "encounters"), DEMOGRAPHICS
    )


def vocabulary_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the request form's vocabularies as CSV files and read them back."""
    store = TableStore(spark, output_dir)
    vocabularies.export_vocabularies(read_table(spark, data_dir, "encounters"), store)
    return vocabularies.read_vocabularies(store)
