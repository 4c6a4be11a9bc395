"""Jobs that turn customer profile columns into features without requiring a fixed schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.horizons import TWO_MONTHS
from ebbwatch.models.boosting import COMPACT_TREE_SETTINGS, ChurnModel, TreeSettings
from ebbwatch.operators.encode import CategoryCodes, fit_ordinal_codes
from ebbwatch.operators.features import prepared
from ebbwatch.operators.one_hot import fit_one_hot_positions, encode_one_hot_positions
from ebbwatch.plans.features import build_feature_table, read_panel
from ebbwatch.schemas import MONTHLY_SCHEMA, text_columns, sanitize_column_names
from ebbwatch.sources.outputs import HorizonOutputs
from ebbwatch.sources.tables import read_table, write_table
from ebbwatch.sources.workspace import unique_folder_path

FREE_TEXT_COLUMNS = ("support_note",)


def ordinal_encode_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add an ordinal ``NAME_code`` per profile text column, null if its cardinality is >= 5."""
    output_dir = output_dir or unique_folder_path(spark, "profile-codes")
    profiles = _read_profiles(spark, data_dir)
    text_cols = text_columns(profiles, exclude=["customer_id"])
    codes = fit_ordinal_codes(profiles, text_cols)
    codes.save(spark, f"{output_dir}/profile_codes.json")
    return profiles.withColumns(
        {f"{name}_code": codes.code(name) for name in text_cols}
    )


def one_hot_encode_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    free_text: Sequence[str] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    """Build a sparse one-hot vector per profile from columns with too many values for ordinals."""
    output_dir = output_dir or unique_folder_path(spark, "profile-positions")
    profiles = _read_profiles(spark, data_dir)
    text_cols = text_columns(profiles, exclude=["customer_id", *free_text])
    positions = write_table(
        fit_one_hot_positions(profiles, text_cols), f"{output_dir}/one_hot_positions"
    )
    return encode_one_hot_positions(profiles, "customer_id", positions)


def wide_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    free_text: Sequence[str] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    """Write a wide feature table with a data-dependent schema, for use outside this library.

    It has both labels, a named count column per plan, and every profile column. Low-cardinality
    columns are ordinal-encoded; the other categorical columns and the plans are one-hot encoded
    into named 0/1 columns. The number of plans and values is not capped. Numeric and ``free_text``
    columns are unchanged.
    """
    output_dir = output_dir or unique_folder_path(spark, "wide-features")
    profiles = _read_profiles(spark, data_dir)
    codes = CategoryCodes.fit(
        profiles, text_columns(profiles, ["customer_id", *free_text])
    )
    with prepared(read_panel(spark, data_dir), named_plans=True) as (
        features,
        plan_codes,
    ):
        extra_text_cols = text_columns(
            features, ["customer_id", *plan_codes.one_hot, *free_text]
        )
        codes |= plan_codes | CategoryCodes.fit(features, extra_text_cols)
        # Expanding after the join keeps the one-hot columns out of the shuffle.
        wide_df = codes.expand(
            codes.encode(features.join(profiles, "customer_id", "left"))
        )
        output_df = write_table(wide_df, f"{output_dir}/wide_features")
    codes.save(spark, f"{output_dir}/wide_feature_codes.json")
    return output_df


def train_with_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = COMPACT_TREE_SETTINGS,
    free_text: Sequence[str] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    """Train with all profile columns except ``free_text``, and score the validation month."""
    output_dir = output_dir or unique_folder_path(spark, "profile-model")
    profiles = _read_profiles(spark, data_dir).drop(*free_text)
    flagged_profiles = profiles.withColumn("has_profile", F.lit(True))
    table = build_feature_table(spark, data_dir, output_dir, flagged_profiles)
    codes = table.codes_for_training([*free_text, *profiles.columns])
    codes |= CategoryCodes.fit(profiles, text_columns(profiles, ["customer_id"]))
    features = table.read()

    train_df = TWO_MONTHS.rows_to_learn_from(features).drop("has_profile", *free_text)
    model = ChurnModel.fit(train_df, TWO_MONTHS.label, codes, settings)
    model.save(spark, HorizonOutputs(spark, output_dir, TWO_MONTHS).model_path)
    return model.score(TWO_MONTHS.validation_rows(features)).select(
        "customer_id",
        "date",
        F.col("has_profile").isNotNull().alias("has_profile"),
        F.col(model.label).alias("label"),
        "probability",
        "prediction",
    )


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    reserved_names = set(MONTHLY_SCHEMA.names) - {"customer_id"}
    return sanitize_column_names(
        read_table(spark, data_dir, "customer_profiles"), reserved_names
    )
