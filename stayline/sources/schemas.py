"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stayline.domain import ID_COL, LIFECYCLE_DATE_COLS, USAGE_MEASURES

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "churn_status": build_schema(
        subscriber_id=LONG,
        churn=TEXT,
        **dict.fromkeys(LIFECYCLE_DATE_COLS, TEXT),
        selectionprob=DOUBLE,
        samplingweight=DOUBLE,
        classe_anciennete=TEXT,
        sales_channel_description=TEXT,
    ),
    "sociodemo": build_schema(
        subscriber_id=LONG,
        msisdn=TEXT,
        age=DOUBLE,
        gender=TEXT,
        marital_status=TEXT,
        customer_language=TEXT,
        contact_city=TEXT,
    ),
    "monthly_agg": build_schema(
        subscriber_id=LONG, period_id=TEXT, **dict.fromkeys(USAGE_MEASURES, DOUBLE)
    ),
    "data_bundle": build_schema(
        subscriber_id=LONG, periode=TEXT, revenu_furfait_data_dinar=DOUBLE
    ),
    "backtest_scores": build_schema(
        subscriber_id=LONG,
        model=TEXT,
        label=INT,
        p=DOUBLE,
        scored_at=TimestampNTZType(),
    ),
    "backtest_attributions": build_schema(
        subscriber_id=LONG,
        model=TEXT,
        feature=TEXT,
        value_num=DOUBLE,
        value_str=TEXT,
        shap_value=DOUBLE,
    ),
    "feature_catalogue": build_schema(
        feature=TEXT,
        feature_order=INT,
        short_label=TEXT,
        category=TEXT,
        kind=TEXT,
        clauses=ArrayType(build_schema(match_value=TEXT, clause=TEXT)),
        note=TEXT,
    ),
    "phrase_book": build_schema(phrase_key=TEXT, phrase=TEXT),
    "linear_terms": build_schema(
        term=TEXT,
        kind=TEXT,
        feature=TEXT,
        level_name=TEXT,
        center=DOUBLE,
        spread=DOUBLE,
        weight=DOUBLE,
    ),
    "tree_nodes": build_schema(
        node_id=LONG,
        model=TEXT,
        tree_no=INT,
        is_root=BOOLEAN,
        kind=TEXT,
        feature=TEXT,
        threshold=DOUBLE,
        left_levels=ArrayType(TEXT),
        null_left=BOOLEAN,
        left_id=LONG,
        right_id=LONG,
        cover=DOUBLE,
        leaf_value=DOUBLE,
    ),
}

# The expected unique key of each of the four raw sources.
RAW_KEYS = {
    "churn_status": (ID_COL,),
    "sociodemo": (ID_COL,),
    "monthly_agg": (ID_COL, "period_id"),
    "data_bundle": (ID_COL, "periode"),
}
RAW_SOURCES = tuple(RAW_KEYS)
