"""Column names, model constants and the declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The three indicator columns, keyed by role: the short name used as a prefix for their derived columns.
INDICATOR_BY_ROLE = {
    "bond": "bond_yield_change",
    "cds": "cds_change",
    "deficit": "deficit_change",
}
# A column matches an indicator when its lowercased name contains one of these keywords.
KEYWORDS_BY_ROLE = {"bond": ("bond", "yield"), "cds": ("cds",), "deficit": ("deficit",)}

ROLES = tuple(INDICATOR_BY_ROLE)
INDICATORS = tuple(INDICATOR_BY_ROLE.values())
SHOCKS = tuple(f"{role}_dev" for role in ROLES)
PANEL_COLUMNS = ("obs_date", *INDICATORS, "country")

N_REGIMES = 4
CRISIS_REGIME = 2
SEED = 42

# Defaults for jobs that operate on a single country or saved model.
FOCUS_COUNTRY = "Velmora"
CURRENT_MODEL = "current"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "workbooks": _build_schema(
        workbook_id=LongType(),
        file_name=StringType(),
        uploaded_at=TimestampNTZType(),
        file_bytes=BinaryType(),
    ),
    "sheet_headers": _build_schema(
        sheet_id=LongType(),
        file_name=StringType(),
        sheet_name=StringType(),
        uploaded_at=TimestampNTZType(),
        headers=ArrayType(StringType()),
    ),
    "sheet_rows": _build_schema(
        sheet_id=LongType(), row_no=IntegerType(), cells=ArrayType(StringType())
    ),
    "panel_files": _build_schema(
        file_id=LongType(),
        file_name=StringType(),
        uploaded_at=TimestampNTZType(),
        csv_text=StringType(),
    ),
    "indicator_panel": _build_schema(
        row_id=LongType(),
        obs_date=DateType(),
        bond_yield_change=DoubleType(),
        cds_change=DoubleType(),
        deficit_change=DoubleType(),
        country=StringType(),
    ),
    "indicator_feed": _build_schema(
        release_id=LongType(),
        country=StringType(),
        indicator_name=StringType(),
        obs_date=DateType(),
        reading=DoubleType(),
        received_at=TimestampNTZType(),
    ),
    "score_history": _build_schema(
        score_id=LongType(),
        obs_date=DateType(),
        country=StringType(),
        bond_dev=DoubleType(),
        cds_dev=DoubleType(),
        deficit_dev=DoubleType(),
        crisis_prob=DoubleType(),
        regime=IntegerType(),
    ),
    "watchlists": _build_schema(
        watchlist_id=LongType(),
        countries=ArrayType(StringType()),
        risk_filter=StringType(),
        trend_country=StringType(),
        smoothed=BooleanType(),
    ),
    "saved_models": _build_schema(
        model_name=StringType(),
        scaler_mean=ArrayType(DoubleType()),
        scaler_scale=ArrayType(DoubleType()),
        weights=ArrayType(DoubleType()),
        means=ArrayType(ArrayType(DoubleType())),
        covariances=ArrayType(ArrayType(DoubleType())),
    ),
    "crisis_episodes": _build_schema(
        episode_id=LongType(),
        country=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    ),
    "feature_importance": _build_schema(feature=StringType(), importance=DoubleType()),
}
