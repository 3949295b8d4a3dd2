"""Shared column names and business constants for the subscriber data."""

ID_COL = "subscriber_id"
PERIOD_COL = "period_date"
OUTCOME_COL = "is_churn"
LABEL_COL = "label"
SNAPSHOT_DATE_COL = "snapshot_date"
SPLIT_COL = "split"

SUBSCRIBER_KEY = (ID_COL,)
PANEL_KEY = (ID_COL, PERIOD_COL)

# Seed for all pseudo-random operations (splitting, sampling, folds, oversampling, trees).
SEED = 42

# Columns of the lifecycle source that hold timestamps as strings.
LIFECYCLE_DATE_COLS = (
    "date_activation",
    "churn_date",
    "first_call_date",
    "last_call_date",
    "first_recharge_date",
    "last_international_call_date",
    "dat_attrib_kridi",
    "dat_remb_kridi_net",
    "ported_in_request_date",
)

# The telecom operator's tenure classes, in ascending order.
TENURE_CLASS_COL = "classe_anciennete"
TENURE_CLASSES = (
    "0 to 3 Months",
    "3 to 6 Months",
    "6 to 12 Months",
    "12 to 36 Months",
    "More than 36 Months",
)

# Measures of the monthly sources, in source column order.
CALL_MINUTES_COLS = (
    "mou_onnet",
    "mou_offnet_mobile",
    "mou_offnet_fix",
    "mou_international",
)
DATA_VOLUME_COL = "data_trafic_volume"
BUNDLE_REVENUE_COL = "revenu_furfait_data_dinar"
USAGE_MEASURES = (
    "recharge_amount",
    "number_of_recharges",
    "number_of_sms_onnet",
    "number_of_sms_offnet",
    "number_of_sms_international",
    *CALL_MINUTES_COLS,
    "consumption_revenue",
    "arpu_out_without_bonus",
    "incoming_revenue",
    DATA_VOLUME_COL,
    "total_voice_revenu_amount",
    "total_data_revenu_amount",
)
PANEL_MEASURES = (*USAGE_MEASURES, BUNDLE_REVENUE_COL)

# Demographic attributes used as categorical features, and the placeholder category for nulls.
CATEGORICAL_FEATURES = ("gender", "marital_status", "customer_language")
MISSING_CATEGORY = "Missing"

# Model names. The main model is the one used by the retention team.
LOGISTIC = "logistic"
GBT_SHALLOW = "gbt_shallow"
GBT_DEEP = "gbt_deep"
ENSEMBLE = "ensemble"
ENSEMBLE_MEMBERS = (LOGISTIC, GBT_SHALLOW, GBT_DEEP)
MAIN_MODEL = GBT_DEEP
MODEL_LABELS = {
    LOGISTIC: "Logistic baseline",
    GBT_SHALLOW: "Boosted trees, limited depth",
    GBT_DEEP: "Boosted trees, limited leaves",
    ENSEMBLE: "Mean of the three",
}

# Subscribers with a churn probability at or above this threshold are flagged for outreach.
DECISION_THRESHOLD = 0.18
