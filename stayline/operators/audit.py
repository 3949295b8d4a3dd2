"""Data quality checks on the raw sources. Counts cover all rows, including duplicates and null ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from stayline.domain import ID_COL, OUTCOME_COL
from stayline.functions.dates import (
    elapsed_days,
    start_of_day,
    parse_period,
    parse_timestamp,
)
from stayline.functions.values import (
    aggregate_to_rows,
    explode_records,
    missing_to_null,
    quoted,
    record,
    union_all,
    normalize_missing_values,
)
from stayline.operators.bounded import create_literal_df
from stayline.operators.cleaning import has_churned, parse_lifecycle
from stayline.operators.quantiles import summary, summarise_groups, value_counts

SourceTables = Mapping[str, DataFrame]

LIFECYCLE_SOURCE = "churn_status"

# Names of monthly period columns, and the parse rate a string column must exceed to count as a timestamp column.
PERIOD_COLUMN_NAMES = ("period_id", "periode")
MIN_PARSED_PERCENT = 80

# Column name substrings that suggest a measure of subscriber tenure.
TENURE_NAME_FRAGMENTS = (
    "tenure",
    "anciennete",
    "ancien",
    "age_compte",
    "jours",
    "days",
    "delai",
    "duration",
)

# Expected order of lifecycle dates, as (earlier, later) column pairs.
DATE_ORDER_PAIRS = (
    ("date_activation", "first_call_date"),
    ("first_call_date", "last_call_date"),
    ("date_activation", "first_recharge_date"),
    ("date_activation", "churn_date"),
    ("last_call_date", "churn_date"),
)

GAP_PERCENTS = (10, 25, 50, 75, 90)
EXAMPLE_ROWS = 5

# 2^16 HyperLogLog registers give a standard error of 0.4%.
SKETCH_BITS = 16


def table_profile(sources: SourceTables) -> DataFrame:
    """Return each table's row and column counts, and each column's data type and missing value count."""

    def profile_source(source: str, table: DataFrame) -> DataFrame:
        non_null_counts = F.array(
            *[F.count(missing_to_null(field)) for field in table.schema]
        )
        totals = table.agg(
            F.count("*").alias("n_rows"), non_null_counts.alias("filled")
        )
        names, types = (F.lit(list(values)) for values in zip(*table.dtypes))
        return totals.select(
            "n_rows", F.posexplode("filled").alias("position", "n_filled")
        ).select(
            F.lit(source).alias("source"),
            F.get(names, "position").alias("column_name"),
            F.get(types, "position").alias("data_type"),
            "n_rows",
            F.lit(len(table.columns)).alias("n_columns"),
            (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
        )

    return union_all(profile_source(source, table) for source, table in sources.items())


def value_profile(sources: SourceTables) -> DataFrame:
    """Compute per-column control totals for reconciling data after a transfer.

    Returns row, null and exact distinct counts, the total length of strings and the sum of doubles.
    """
    all_columns = [
        (source, name, data_type)
        for source, table in sources.items()
        for name, data_type in table.dtypes
    ]
    value_types = ("bigint", "double", "string")
    frequency = F.col("count")

    def to_cell(source: str, name: str, data_type: str) -> Column:
        target_type = data_type if data_type in value_types else "string"
        fields = {
            dtype: F.expr(
                f"{dtype}({quoted(name) if dtype == target_type else 'null'})"
            )
            for dtype in value_types
        }
        return record(column_no=all_columns.index((source, name, data_type)), **fields)

    cells = union_all(
        table.select(
            explode_records(to_cell(source, *column) for column in table.dtypes)
        )
        for source, table in sources.items()
    )
    cell_counts = cells.groupBy("column_no", *value_types).count()
    is_null = F.isnull("bigint") & F.isnull("double") & F.isnull("string")
    totals = cell_counts.groupBy("column_no").agg(
        F.sum(frequency).alias("n_rows"),
        F.sum(F.when(is_null, frequency)).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
        F.sum(F.length("string") * frequency).alias("n_chars"),
        F.sum(F.col("double") * frequency).alias("total"),
    )
    indexed_columns = [(index, *column) for index, column in enumerate(all_columns)]
    schema = "column_no int, source string, column_name string, data_type string"
    profile = create_literal_df(totals.sparkSession, indexed_columns, schema).join(
        totals, "column_no", "left"
    )
    return (
        profile.fillna(0, ["n_rows", "n_null", "n_distinct", "n_chars"])
        .withColumn("n_chars", F.when(F.col("data_type") == "string", F.col("n_chars")))
        .drop("column_no", "data_type")
    )


def date_column_profile(sources: SourceTables) -> DataFrame:
    """Detect period columns by name and timestamp columns by content, and report their parse rate and range."""
    values = union_all(
        _parse_date_candidates(table).withColumn("source", F.lit(name))
        for name, table in sources.items()
    )
    parse_stats = values.groupBy("source", "column_name", "kind").agg(
        F.count("parsed").alias("n_parsed"),
        (F.count("parsed") / F.count("*")).alias("share_parsed"),
        F.min("parsed").alias("earliest"),
        F.max("parsed").alias("latest"),
        _meets_parse_threshold().alias("mostly_parses"),
    )
    period_columns = [
        (source, name, "period")
        for source, table in sources.items()
        for name in table.columns
        if _is_period_column(name)
    ]
    periods = create_literal_df(
        parse_stats.sparkSession,
        period_columns,
        "source string, column_name string, kind string",
    )
    profile = parse_stats.join(periods, periods.columns, "full")
    return (
        profile.filter("kind = 'period' or mostly_parses")
        .drop("mostly_parses")
        .fillna({"n_parsed": 0})
    )


def label_date_audit(churn_status: DataFrame) -> DataFrame:
    """Compare each timestamp column's fill rate for churners and non-churners. A gap suggests target leakage."""
    values = _parse_date_candidates(
        churn_status, has_churned(F.col("churn")).alias(OUTCOME_COL)
    ).filter("kind = 'timestamp'")
    churned = F.col(OUTCOME_COL)
    is_parsed = F.col("parsed").isNotNull().cast("int")
    fill_rates = values.groupBy("column_name").agg(
        F.count_if(churned).alias("n_churn"),
        F.count_if(~churned).alias("n_no_churn"),
        F.avg(F.when(churned, is_parsed)).alias("share_churn"),
        F.avg(F.when(~churned, is_parsed)).alias("share_no_churn"),
        _meets_parse_threshold().alias("mostly_parses"),
    )
    return fill_rates.filter("mostly_parses").drop("mostly_parses")


def raw_labels(churn_status: DataFrame) -> DataFrame:
    """Return each distinct raw churn value with its row count and parsed outcome."""
    label_counts = churn_status.groupBy("churn").agg(F.count("*").alias("n_rows"))
    return label_counts.withColumn(OUTCOME_COL, has_churned(F.col("churn")))


def tenure_levels(sources: SourceTables) -> DataFrame:
    """Cross-tabulate the values of string columns with a tenure-like name against the churn outcome."""
    levels = _tenure_values(sources, StringType, "string").withColumnRenamed(
        "value", "level"
    )
    churned = F.when(F.col("level").isNotNull(), F.col(OUTCOME_COL))
    return levels.groupBy("source", "column_name", "level").agg(
        F.count("*").alias("n_rows"),
        F.avg(churned.cast("int")).alias("share_churn"),
        F.avg((~churned).cast("int")).alias("share_no_churn"),
    )


def tenure_numbers(sources: SourceTables) -> DataFrame:
    """Summarise numeric columns with a tenure-like name, overall ('all') and per churn outcome."""
    outcome = F.when(F.col(OUTCOME_COL), "churn").when(~F.col(OUTCOME_COL), "no_churn")
    populations = F.explode(F.array_compact(F.array(F.lit("all"), outcome)))
    values = _tenure_values(sources, NumericType, "double").withColumn(
        "population", populations
    )
    return summary(
        value_counts(values, ["source", "column_name", "population"]), (25, 50, 75)
    )


def find_tenure_columns(table: DataFrame, data_type: type) -> list[StructField]:
    """Return the schema fields of the given data type that have a tenure-like name."""
    fields = [field for field in table.schema if isinstance(field.dataType, data_type)]
    return [
        field
        for field in fields
        if any(fragment in field.name.lower() for fragment in TENURE_NAME_FRAGMENTS)
    ]


def chronology_violations(
    churn_status: DataFrame, pairs: Sequence[tuple[str, str]] = DATE_ORDER_PAIRS
) -> DataFrame:
    """Count out-of-order dates for each (earlier, later) column pair, among rows that have both dates."""
    date_columns = dict.fromkeys(name for pair in pairs for name in pair)
    dates = churn_status.select(
        *[parse_timestamp(name).alias(name) for name in date_columns]
    )
    checks = [
        record(
            earlier_column=earlier,
            later_column=later,
            n_both=F.count(F.col(earlier) > F.col(later)),
            n_violations=F.count_if(F.col(earlier) > F.col(later)),
        )
        for earlier, later in pairs
    ]
    return aggregate_to_rows(dates, checks).withColumn(
        "violation_share", F.try_divide("n_violations", "n_both")
    )


def lifecycle_gaps(churn_status: DataFrame, monthly_agg: DataFrame) -> DataFrame:
    """Summarise days inactive, from activation to churn and since churn, as of the latest usage month.

    These intervals bound the prediction window.
    """
    as_of = start_of_day(
        monthly_agg.select("period_id")
        .distinct()
        .agg(F.max(parse_period("period_id")))
        .scalar()
    )
    intervals = {
        "inactivity_days": ("last_call_date", "as_of"),
        "activation_to_churn_days": ("date_activation", "churn_date"),
        "churn_to_reference_days": ("churn_date", "as_of"),
    }
    gaps = explode_records(
        record(gap=name, value=elapsed_days(F.col(start), F.col(end)).cast("double"))
        for name, (start, end) in intervals.items()
    )
    values = (
        parse_lifecycle(churn_status)
        .withColumn("as_of", as_of)
        .select(OUTCOME_COL, gaps)
    )
    group_keys = [("inactivity_days", False), *((name, True) for name in intervals)]
    groups = create_literal_df(
        churn_status.sparkSession, group_keys, f"gap string, {OUTCOME_COL} boolean"
    )
    return summarise_groups(values, groups, GAP_PERCENTS)


def duplicate_keys(
    sources: SourceTables, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count duplicate keys and exact duplicate rows in each source.

    Groups by all columns first to spread skewed keys across partitions, then rolls the counts up by key.
    """

    def count_by_key(source: str, table: DataFrame) -> DataFrame:
        row_counts = (
            normalize_missing_values(table)
            .groupBy(*map(quoted, table.columns))
            .agg(F.count("*").alias("_copies"))
        )
        n_copies = F.col("_copies")
        return row_counts.groupBy(*keys[source]).agg(
            F.sum(n_copies).alias("n"),
            F.sum(F.when(n_copies > 1, n_copies)).alias("n_identical"),
        )

    rows_per_key = F.col("n")
    totals = union_all(
        count_by_key(source, table).agg(
            F.lit(source).alias("source"),
            F.sum(rows_per_key).alias("n_rows"),
            F.count_if(rows_per_key > 1).alias("n_duplicate_keys"),
            F.sum(F.when(rows_per_key > 1, rows_per_key)).alias("n_duplicate_rows"),
            F.sum(rows_per_key - 1).alias("n_surplus_rows"),
            F.sum("n_identical").alias("n_identical_rows"),
        )
        for source, table in sources.items()
    ).fillna(0)
    duplicate_share = F.try_divide("n_duplicate_rows", "n_rows").alias(
        "duplicate_share"
    )
    return totals.select(*totals.columns[:-1], duplicate_share, "n_identical_rows")


def repeated_key_example(
    table: DataFrame, key: Sequence[str], n_rows: int = EXAMPLE_ROWS
) -> DataFrame:
    """Return up to `n_rows` example rows for the smallest duplicated key."""
    rows = normalize_missing_values(table)
    key_struct = F.struct(*key)
    min_duplicate_key = (
        rows.groupBy(*key).count().filter("count > 1").agg(F.min(key_struct)).scalar()
    )
    return (
        rows.filter(key_struct == min_duplicate_key)
        .orderBy(*map(quoted, rows.columns))
        .limit(n_rows)
    )


def null_key_example(table: DataFrame, n_rows: int = EXAMPLE_ROWS) -> DataFrame:
    """Return up to `n_rows` example rows with a null id, each with the table's total null id count."""
    null_id_rows = table.filter(F.col(ID_COL).isNull())
    example = null_id_rows.orderBy(*map(quoted, table.columns)).limit(n_rows)
    return example.withColumn("n_null_ids", null_id_rows.agg(F.count("*")).scalar())


def key_overlap(sources: SourceTables, base: str = LIFECYCLE_SOURCE) -> DataFrame:
    """Count each source's distinct and null ids, and measure its coverage of the base source's ids."""
    source_ids = union_all(
        table.select(ID_COL, F.lit(source).alias("source"))
        for source, table in sources.items()
    )
    rows_per_id = source_ids.groupBy(ID_COL).agg(
        *[F.count_if(F.col("source") == source).alias(source) for source in sources]
    )
    in_source = {
        source: F.col(ID_COL).isNotNull() & (F.col(source) > 0) for source in sources
    }

    def compute_coverage(source: str) -> Column:
        n_shared = F.count_if(in_source[source] & in_source[base])
        return record(
            source=source,
            n_null_ids=F.coalesce(
                F.sum(F.when(F.col(ID_COL).isNull(), F.col(source))), F.lit(0)
            ),
            n_ids=F.count_if(in_source[source]),
            n_shared=n_shared,
            overlap_share=F.coalesce(
                F.try_divide(n_shared, F.count_if(in_source[base])), F.lit(0.0)
            ),
        )

    return aggregate_to_rows(rows_per_id, map(compute_coverage, sources))


def approx_key_overlap(
    sources: SourceTables, base: str = LIFECYCLE_SOURCE
) -> DataFrame:
    """Approximate `key_overlap` with HyperLogLog sketches, scanning each source once without shuffling ids."""
    sketches = union_all(
        table.agg(
            F.lit(source).alias("source"),
            F.count("*").alias("n"),
            F.hll_sketch_agg(ID_COL, SKETCH_BITS).alias("ids"),
        )
        for source, table in sources.items()
    )
    pivoted = sketches.agg(
        *[
            F.any_value(
                F.when(F.col("source") == name, F.struct("n", "ids")), True
            ).alias(name)
            for name in sources
        ]
    )

    def estimate_coverage(source: str) -> Column:
        n_ids = F.hll_sketch_estimate(f"{source}.ids")
        n_base = F.hll_sketch_estimate(f"{base}.ids")
        n_union = F.hll_sketch_estimate(F.hll_union(f"{source}.ids", f"{base}.ids"))
        n_shared = (
            n_ids
            if source == base
            else F.greatest(F.least(n_ids + n_base - n_union, n_ids, n_base), F.lit(0))
        )
        return record(
            source=source,
            n_rows=F.col(f"{source}.n"),
            est_ids=n_ids,
            est_shared=n_shared,
        )

    return pivoted.select(explode_records(map(estimate_coverage, sources)))


def build_audit_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the main metrics of the seven checks into rows of (check_name, source, subject, metric, value)."""
    column_name = F.col("column_name")
    report_specs = {
        "table_profile": (column_name, ("n_rows", "n_null")),
        "date_column_profile": (column_name, ("n_parsed", "share_parsed")),
        "label_date_audit": (column_name, ("share_churn", "share_no_churn")),
        "chronology_violations": (
            F.concat_ws("<=", "earlier_column", "later_column"),
            ("n_both", "n_violations"),
        ),
        "lifecycle_gaps": (
            F.concat_ws(":", "gap", F.col(OUTCOME_COL).cast("string")),
            ("n", "p50"),
        ),
        "key_overlap": (F.lit(ID_COL), ("n_ids", "n_null_ids", "overlap_share")),
        "duplicate_keys": (
            F.lit("key"),
            ("n_duplicate_rows", "n_duplicate_keys", "n_identical_rows"),
        ),
    }
    return union_all(
        checks[name].select(
            F.lit(name).alias("check_name"),
            (
                "source"
                if "source" in checks[name].columns
                else F.lit(LIFECYCLE_SOURCE).alias("source")
            ),
            subject.alias("subject"),
            explode_records(
                record(metric=metric, value=F.col(metric).cast("double"))
                for metric in metrics
            ),
        )
        for name, (subject, metrics) in report_specs.items()
    )


def _is_period_column(name: str) -> bool:
    return name.lower() in PERIOD_COLUMN_NAMES


def _parse_date_candidates(table: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Unpivot candidate date columns into one row per value, with the source text and parsed timestamp."""
    candidates = [
        record(
            column_name=field.name,
            kind="period" if _is_period_column(field.name) else "timestamp",
            text=missing_to_null(field).cast("string"),
        )
        for field in table.schema
        if _is_period_column(field.name) or isinstance(field.dataType, StringType)
    ]
    values = table.select(
        *passthrough_cols,
        explode_records(candidates, "column_name string, kind string, text string"),
    )
    parsed_period = F.when(
        F.col("kind") == "period", start_of_day(parse_period("text"))
    )
    return values.withColumn("parsed", parsed_period.otherwise(parse_timestamp("text")))


def _meets_parse_threshold() -> Column:
    return F.count("parsed") * 100 > F.count("text") * MIN_PARSED_PERCENT


def _tenure_values(
    sources: SourceTables, data_type: type, value_type: str
) -> DataFrame:
    def unpivot_source(source: str, table: DataFrame) -> DataFrame:
        outcome = (
            has_churned(F.col("churn"))
            if source == LIFECYCLE_SOURCE
            else F.lit(None).cast("boolean")
        )
        columns = [
            record(
                column_name=field.name, value=missing_to_null(field).cast(value_type)
            )
            for field in find_tenure_columns(table, data_type)
        ]
        cells = explode_records(columns, f"column_name string, value {value_type}")
        return table.select(
            F.lit(source).alias("source"), outcome.alias(OUTCOME_COL), cells
        )

    return union_all(unpivot_source(source, table) for source, table in sources.items())
