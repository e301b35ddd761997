"""Cleaning: raw customer export to a complete numeric table.

Steps, each a DataFrame operator: learn label dictionaries on the whole table
and index the three label columns; blank out implausible customer numbers and
incomes; mark which cells are missing; fill every gap with the mean of the 10
nearest donors over the 16 numeric columns. The table is never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.categories import apply_dictionary, build_dictionary, dictionary_sizes
from marketlens.operators.columns import mask_ranges, missing_indicators
from marketlens.operators.knn import TileSizes, knn_impute, nearest_donors
from marketlens.operators.profile import null_profile
from marketlens.operators.regression_impute import regression_impute
from marketlens.operators.split import in_train
from marketlens.functions.expressions import nan_to_null, unit_hash
from marketlens.session import cut_lineage, output_table
from marketlens.sources import tables
from marketlens.sources.delimited import read_stage, write_stage
from marketlens.sources.tables import (
    IMPLAUSIBLE_RANGES,
    IMPUTE_COLUMNS,
    INDEX_NAMES,
    INDICATORS,
    LABEL_COLUMNS,
)

# Neighbours per filled cell.
K_NEIGHBOURS = 10
# Blocks of donors that the approximate search visits for each record.
NEAREST_BLOCKS = 2

CLEANED_COLUMNS = ["record_id", *IMPUTE_COLUMNS, *INDICATORS]


@dataclass
class Dictionaries:
    """Learned label dictionaries and their per-column sizes."""

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def learn(cls, df: DataFrame, skip_null_labels: bool = False) -> "Dictionaries":
        """Learn on every row; a null label is an error unless it is skipped (null index)."""
        table = build_dictionary(df, LABEL_COLUMNS, skip_nulls=skip_null_labels)
        return cls(table, dictionary_sizes(table))


def index_labels(df: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``Mar_st``, ``Edu``, ``Dt`` (int) from the dictionaries; unseen labels give null."""
    return apply_dictionary(df, dictionaries.table, INDEX_NAMES)


def masked_numeric(df: DataFrame, key: list[str], dictionaries: Dictionaries,
                   ranges: dict[str, tuple[float, float]] = IMPLAUSIBLE_RANGES) -> DataFrame:
    """Key, then the 16 imputation columns as doubles after indexing and masking."""
    indexed = index_labels(df, dictionaries)
    masked = mask_ranges(indexed, ranges)
    return masked.select(*key, *[nan_to_null(F.col(c).cast("double")).alias(c)
                                for c in IMPUTE_COLUMNS])


def clean_records(df: DataFrame, key: list[str] | str = "record_id",
                  dictionaries: Dictionaries | None = None, k: int = K_NEIGHBOURS,
                  donors: DataFrame | None = None, distance_columns: list[str] | None = None,
                  tiles: TileSizes = TileSizes()) -> DataFrame:
    """The cleaned table: key, 16 filled numeric columns, then the four indicators.

    ``donors`` restricts which masked rows lend values (and the fallback means);
    ``distance_columns`` restricts the distance to a subset of the 16 columns.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    dictionaries = Dictionaries.learn(df) if dictionaries is None else dictionaries
    prepared = missing_indicators(masked_numeric(df, key_cols, dictionaries), INDICATORS)
    features = IMPUTE_COLUMNS if distance_columns is None else distance_columns
    donor_rows = None if donors is None else donors(prepared) if callable(donors) else donors
    return knn_impute(prepared, key_cols, features=features, targets=IMPUTE_COLUMNS, k=k,
                      donors=donor_rows, tiles=tiles)


@dataclass
class CleaningResult:
    """Outputs of the cleaning job: the cleaned table and the raw table's null profile."""

    cleaned: DataFrame
    raw_null_profile: DataFrame
    dictionaries: Dictionaries


def clean_export(raw: DataFrame, output_path: str | None = None,
                 k: int = K_NEIGHBOURS, profile_path: str | None = None) -> CleaningResult:
    """Run the cleaning job on a raw export; write its tables where a path is given.

    Written folders are replaced; the returned table is read back from it, so
    later jobs start from storage rather than from the imputation's lineage.
    """
    profile = null_profile(raw)
    if profile_path is not None:
        profile.write.mode("overwrite").parquet(profile_path)
        profile = raw.sparkSession.read.parquet(profile_path)
    dictionaries = Dictionaries.learn(raw)
    cleaned = clean_records(raw, "record_id", dictionaries, k=k).select(*CLEANED_COLUMNS)
    if output_path is not None:
        cleaned.write.mode("overwrite").parquet(output_path)
        cleaned = raw.sparkSession.read.parquet(output_path)
    return CleaningResult(cleaned, profile, dictionaries)


# ---------------------------------------------------------------------------
# Query functions: (spark, data folder) -> DataFrame
# ---------------------------------------------------------------------------


def mask_implausible_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers in [1, 1000] and incomes in [0, 10000] become null."""
    raw = tables.campaign_raw(spark, data_dir).select("record_id", "ID", "Income")
    return mask_ranges(raw, IMPLAUSIBLE_RANGES)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer frequency ranks of education, marital status and enrolment date."""
    raw = tables.campaign_raw(spark, data_dir)
    indexed = index_labels(raw, Dictionaries.learn(raw))
    return indexed.select("record_id", "Edu", "Mar_st", "Dt")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label of the three label columns with its row count and index."""
    raw = tables.campaign_raw(spark, data_dir)
    return Dictionaries.learn(raw).table.select(
        "column_name", "label", F.col("n_rows").cast("bigint"), "label_index"
    )


def indexed_campaign_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with its label columns replaced by integer indices."""
    raw = tables.campaign_raw(spark, data_dir)
    indexed = index_labels(raw, Dictionaries.learn(raw))
    numeric = [c for c in raw.columns if c not in LABEL_COLUMNS]
    return indexed.select(*numeric, "Mar_st", "Edu", "Dt")


def missing_indicators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags of the cells that are missing after masking, bound by column name."""
    raw = tables.campaign_raw(spark, data_dir)
    masked = mask_ranges(raw, IMPLAUSIBLE_RANGES)
    return missing_indicators(masked, INDICATORS).select("record_id", *INDICATORS)


def clean_campaign_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table, written beside the null profile of the raw export."""
    raw = tables.campaign_raw(spark, data_dir)
    place = lambda table: output_table(spark, data_dir, "clean_campaign_export", table)
    result = clean_export(raw, place("cleaned"), profile_path=place("raw_null_profile"))
    return result.cleaned


def cleaned_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table as the modelling jobs consume it (checkpointed, not written)."""
    raw = tables.campaign_raw(spark, data_dir)
    return cut_lineage(clean_records(raw).select(*CLEANED_COLUMNS))


def nearest_income_donors(spark: SparkSession, data_dir: str, target: str = "Income",
                          k: int = K_NEIGHBOURS, most_blocks: int | None = None) -> DataFrame:
    """For each record missing the target, its k donors with rank and distance."""
    raw = tables.campaign_raw(spark, data_dir)
    prepared = cut_lineage(masked_numeric(raw, ["record_id"], Dictionaries.learn(raw)))
    receivers = prepared.filter(F.col(target).isNull())
    chosen = nearest_donors(receivers, prepared, "record_id", IMPUTE_COLUMNS, [target], k=k,
                            most_blocks=most_blocks)
    return chosen.select(
        F.col("r_record_id").alias("record_id"),
        F.col("d_record_id").alias("donor_record_id"),
        "rank", "distance", "donor_value",
    )


def approx_income_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely donors of each record without an income, from the blocks of donors nearest to it."""
    return nearest_income_donors(spark, data_dir, most_blocks=NEAREST_BLOCKS)


def knn_impute_numeric(spark: SparkSession, data_dir: str, k: int = K_NEIGHBOURS) -> DataFrame:
    """Fill the raw export's 13 numeric columns by 10-nearest-neighbour means, unmasked."""
    raw = tables.campaign_raw(spark, data_dir)
    numeric = tables.NUMERIC_ATTRIBUTES
    return knn_impute(raw.select("record_id", *numeric), "record_id", features=numeric, k=k)


def knn_impute_train_donors(spark: SparkSession, data_dir: str, weight: float = 0.8,
                            seed: int = 80) -> DataFrame:
    """Cleaning without leakage: only training records donate; Edu stays out of distances."""
    raw = tables.campaign_raw(spark, data_dir)
    distance = [c for c in IMPUTE_COLUMNS if c != "Edu"]
    cleaned = clean_records(
        raw, donors=lambda prepared: prepared.filter(in_train("record_id", weight, seed)),
        distance_columns=distance,
    )
    return cleaned.select(*CLEANED_COLUMNS)


def knn_impute_sampled_donors(spark: SparkSession, data_dir: str,
                              rate: float = 0.05) -> DataFrame:
    """Cleaning whose donors come from a repeatable key-hashed sample of the records."""
    raw = tables.campaign_raw(spark, data_dir)
    cleaned = clean_records(
        raw, donors=lambda prepared: prepared.filter(unit_hash(7, "record_id") < F.lit(rate)),
    )
    return cleaned.select(*CLEANED_COLUMNS)


def with_hidden_incomes(spark: SparkSession, data_dir: str, rate: float = 0.02) -> DataFrame:
    """The masked numeric table with some known incomes blanked out and kept in ``__true_income``."""
    raw = tables.campaign_raw(spark, data_dir)
    prepared = masked_numeric(raw, ["record_id"], Dictionaries.learn(raw))
    hide = F.col("Income").isNotNull() & (unit_hash(3, "record_id") < F.lit(rate))
    return cut_lineage(prepared.withColumns({
        "__true_income": F.when(hide, F.col("Income")),
        "Income": F.when(~hide, F.col("Income")),
    }))


def income_errors(filled: DataFrame, hidden: DataFrame) -> DataFrame:
    """One row: how far the fillings of the hidden incomes are from the truth."""
    truth = hidden.where("__true_income is not null").select("record_id", "__true_income")
    err = F.col("Income") - F.col("__true_income")
    baseline = hidden.agg(F.avg("Income")).first()[0]
    return filled.select("record_id", "Income").join(truth, "record_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_hidden"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.lit(baseline) - F.col("__true_income"))).alias("baseline_mae"),
    )


def knn_imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide 2% of known incomes, fill them, and measure the error against the truth."""
    hidden = with_hidden_incomes(spark, data_dir)
    filled = knn_impute(hidden.drop("__true_income"), "record_id", features=IMPUTE_COLUMNS, k=K_NEIGHBOURS)
    return income_errors(filled, hidden)


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked numeric table with its gaps filled by chained regressions instead of neighbours.

    Writes how well both ways restore the incomes that `knn_imputation_holdout_error` hides.
    """
    hidden = with_hidden_incomes(spark, data_dir)
    by_regression = regression_impute(hidden, "record_id", IMPUTE_COLUMNS)
    errors = [income_errors(by_regression, hidden).withColumn("method", F.lit("regression")),
              knn_imputation_holdout_error(spark, data_dir).withColumn("method", F.lit("neighbours"))]
    errors[0].unionByName(errors[1]).write.mode("overwrite").parquet(
        output_table(spark, data_dir, "impute_by_regression", "income_errors"))
    raw = tables.campaign_raw(spark, data_dir)
    prepared = masked_numeric(raw, ["record_id"], Dictionaries.learn(raw))
    return regression_impute(cut_lineage(prepared), "record_id", IMPUTE_COLUMNS)


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each column of the raw export holds any null."""
    return null_profile(tables.campaign_raw(spark, data_dir))


def write_cleaned_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the cleaned table as headed CSV and read it back with its written schema."""
    cleaned = cleaned_campaign(spark, data_dir)
    path = output_table(spark, data_dir, "write_cleaned_stage", "cleaned_csv")
    write_stage(cleaned, path, fmt="csv")
    return read_stage(spark, path, fmt="csv")
