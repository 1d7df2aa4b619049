"""Portfolio data profiling. Each profile is a single scan that shuffles only partial aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from riskqueue.functions.history import max_delay
from riskqueue.functions.predicates import has_all_predictors, is_labelled
from riskqueue.operators.cleaning import clean, nan_to_null
from riskqueue.operators.selection import (
    ValueRange,
    unpivot_to_series,
    compute_exact_quantiles,
)
from riskqueue.operators.sizing import create_local_df
from riskqueue.schema import (
    CATEGORICAL_COLUMNS,
    PAYMENT_COLUMNS,
    RAW_PREDICTORS,
    RAW_STATUS_COLUMNS,
    STATUS_COLUMNS,
)

# Documented domains of the raw columns, as SQL predicates on `value`; bills are unconstrained.
DOMAIN_CONSTRAINTS = {
    ("limit_bal", "age"): "value > 0",
    ("sex",): "value IN (1, 2)",
    ("education",): "value BETWEEN 1 AND 4",
    ("marriage",): "value BETWEEN 1 AND 3",
    RAW_STATUS_COLUMNS: "value >= -2",
    PAYMENT_COLUMNS: "value >= 0",
    ("label",): "value IN (0, 1)",
}

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_PERCENTILES = (1, 25, 50, 75, 99)
SKETCH_ACCURACY = 4000


def summarize_accounts(accounts_df: DataFrame) -> DataFrame:
    """Return one row with the table's shape, complete and labelled counts, and default rate."""
    return clean(accounts_df).agg(
        count("*").alias("n_rows"),
        lit(len(accounts_df.columns)).alias("n_columns"),
        count_if(has_all_predictors()).alias("n_complete"),
        count_if(is_labelled()).alias("n_labelled"),
        avg(when(is_labelled(), col("label"))).alias("default_rate"),
    )


def summarize_schema(accounts_df: DataFrame) -> DataFrame:
    """Return one row with the column count and whether `pay_1` and `pay_0` exist after cleaning."""
    cleaned_cols = clean(accounts_df).columns
    return create_local_df(
        accounts_df.sparkSession,
        [(len(accounts_df.columns), "pay_1" in cleaned_cols, "pay_0" in cleaned_cols)],
        "n_columns int, cleaned_has_pay_1 boolean, cleaned_has_pay_0 boolean",
    )


def get_first_accounts(accounts_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` accounts with the lowest ids."""
    return accounts_df.orderBy("id").limit(n)


def count_category_codes(accounts_df: DataFrame) -> DataFrame:
    """Count each label value and each education and marriage code, before and after cleaning."""
    raw_and_clean_df = clean(
        accounts_df.selectExpr(
            "*", "education AS education_raw", "marriage AS marriage_raw"
        )
    ).withColumnsRenamed({"education": "education_clean", "marriage": "marriage_clean"})
    columns = [
        "label",
        "education_raw",
        "marriage_raw",
        "education_clean",
        "marriage_clean",
    ]
    counts_df = (
        raw_and_clean_df.unpivot([], columns, "item", "code")
        .groupBy("item", "code")
        .count()
    )
    item_window = Window.partitionBy("item")
    non_null_count = F.sum(when(col("code").isNotNull(), col("count"))).over(
        item_window
    )
    return counts_df.select(
        "item",
        "code",
        col("count").alias("n_accounts"),
        (col("count") / non_null_count).alias("share"),
        F.sum("count").over(item_window).alias("n_rows"),
    ).filter(col("code").isNotNull())


def profile_columns(accounts_df: DataFrame) -> DataFrame:
    """Return each raw column's missing, distinct and out-of-domain counts, range and mean."""
    columns = [*RAW_PREDICTORS, "label"]
    is_out_of_domain = lit(False)
    for constrained_cols, constraint in DOMAIN_CONSTRAINTS.items():
        is_out_of_domain |= col("column_name").isin(*constrained_cols) & ~expr(
            constraint
        )
    return (
        unpivot_to_series(nan_to_null(accounts_df), columns)
        .groupBy("series", "value")
        .agg(count("*").alias("n"))
        .withColumn("column_name", lit(columns)[col("series")])
        .withColumn("outside", is_out_of_domain)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, 0, n)) AS n_present"),
            expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
            expr("count(value) AS n_distinct"),
            expr("sum(if(outside, n, 0)) AS n_outside"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr(
                "try_divide(sum(value * n), sum(if(value IS NULL, 0, n))) AS mean_value"
            ),
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample stddev, range and exact interpolated quartiles."""
    summaries = df.selectExpr(
        *(
            f"struct(count({name}) AS n, avg({name}) AS mean, stddev_samp({name}) AS deviation, "
            f"double(min({name})) AS low, double(max({name})) AS high) AS {name}"
            for name in columns
        )
    ).first()
    value_ranges = {
        i: ValueRange(i, 0, stats.n, stats.low, stats.high)
        for i, stats in enumerate(summaries)
    }
    quartiles = compute_exact_quantiles(
        unpivot_to_series(df, columns), value_ranges, QUARTILES
    )
    return create_local_df(
        df.sparkSession,
        [
            (
                columns[i],
                stats.n,
                stats.mean,
                stats.deviation,
                stats.low,
                *quartiles[i],
                stats.high,
            )
            for i, stats in enumerate(summaries)
        ],
        "feature string, n bigint, mean_value double, std_value double, min_value double, "
        "q25 double, q50 double, q75 double, max_value double",
    )


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = SKETCH_PERCENTILES,
) -> DataFrame:
    """Estimate each column's percentiles in one scan, with rank error <= 1 / `SKETCH_ACCURACY`."""
    probabilities = [pct / 100 for pct in percentiles]
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            percentile_approx(name, probabilities, SKETCH_ACCURACY).alias("values"),
        )
        for name in columns
    ]
    return (
        df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
        .agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .selectExpr("feature", "pct", "n", "values[position] AS quantile_value")
    )


def explode_segments(
    df: DataFrame, dimensions: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Unpivot `dimensions` into `dimension` and `segment` rows, retaining the `keep` columns."""
    return (
        df.withColumns(dict(dimensions))
        .unpivot(list(keep), list(dimensions), "dimension", "code")
        .selectExpr(*keep, "dimension", "coalesce(string(code), 'missing') AS segment")
    )


def compute_segment_default_rates(accounts_df: DataFrame) -> DataFrame:
    """Return the default rate and mean credit limit by category, age decade and maximum delay."""
    dimensions = {
        **{name: col(name) for name in CATEGORICAL_COLUMNS},
        "age_band": floor(col("age") / 10) * 10,
        "delay_severity": max_delay(),
    }
    return (
        explode_segments(clean(accounts_df), dimensions, ["label", "limit_bal"])
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("n_accounts"),
            count_if(is_labelled()).alias("n_labelled"),
            count_if(col("label") == 1).alias("n_defaults"),
            avg(when(is_labelled(), col("label"))).alias("default_rate"),
            avg("limit_bal").alias("mean_limit"),
        )
    )


def compute_roll_rates(accounts_df: DataFrame) -> DataFrame:
    """Return the month-over-month transition rates between payment statuses, for each month."""
    transitions = [
        f"struct({month} AS to_month, {from_col} AS from_status, {to_col} AS to_status)"
        for month, (to_col, from_col) in enumerate(
            zip(STATUS_COLUMNS, STATUS_COLUMNS[1:]), start=1
        )
    ]
    counts_df = (
        clean(accounts_df)
        .selectExpr(f"inline(array({', '.join(transitions)}))")
        .dropna()
        .groupBy("to_month", "from_status", "to_status")
        .agg(count("*").alias("n_accounts"))
    )
    from_status_total = F.sum("n_accounts").over(
        Window.partitionBy("to_month", "from_status")
    )
    return counts_df.withColumn("roll_rate", col("n_accounts") / from_status_total)


def compute_class_balance(df: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Return the size and default rate of each split in `splits`, including empty ones."""
    split_counts = [
        struct(
            lit(split).alias("split"),
            count_if(col("split") == split).alias("n_accounts"),
            count_if((col("split") == split) & (col("label") == 1)).alias("n_defaults"),
        )
        for split in splits
    ]
    return (
        df.agg(array(*split_counts).alias("sizes"))
        .select(inline("sizes"))
        .withColumn("default_rate", try_divide("n_defaults", "n_accounts"))
    )
