"""Exploratory portfolio analysis, from data profiling to ranking. Publishes no output."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, expr, inline, lit

from riskqueue.operators import profiling
from riskqueue.operators.attributions import summary_bands
from riskqueue.operators.cleaning import build_feature_table
from riskqueue.operators.collinearity import compute_vif
from riskqueue.operators.priority import build_case_study, get_top_priority
from riskqueue.operators.sizing import collect_bounded
from riskqueue.schema import ACCOUNT_COLUMNS, BILL_COLUMNS, DERIVED_FEATURES
from riskqueue.sources import deliveries
from riskqueue.sources.tables import read_table
from riskqueue.training.contest import Explaining, hold_contest
from riskqueue.training.dataset import Design, prepare_dataset
from riskqueue.training.search import GRIDS, Grid
from riskqueue.workspace import stage_as_parquet, temporary_results

# The report contains only summaries, so its row count does not grow with the portfolio.
MAX_REPORT_ROWS = 100_000


class ReportSection(NamedTuple):
    """A report table and its key columns."""

    table: DataFrame
    keys: Sequence[str] = ()


def build_study_report(
    accounts: DataFrame,
    grids: Mapping[str, Grid] = GRIDS,
    design: Design = Design(),
    explaining: Explaining = Explaining(),
) -> dict[str, ReportSection]:
    """Profile raw accounts, tune and explain models, and summarize the ranking.

    Sections are returned in workflow order and can be shown or plotted individually in a notebook.
    """
    features_df = build_feature_table(accounts)
    dataset = prepare_dataset(accounts, design).checkpointed()
    model_selection = hold_contest(dataset, grids, explaining=explaining)
    class_balance_df = profiling.compute_class_balance(
        dataset.rows, list(dataset.sizes)
    )
    summary_plot_df = summary_bands(
        model_selection.explanations, dataset.encoder, explaining.top_n
    ).drop("model")
    return {
        "overview": ReportSection(profiling.summarize_accounts(accounts)),
        "preview": ReportSection(profiling.get_first_accounts(accounts), ["id"]),
        "codes": ReportSection(
            profiling.count_category_codes(accounts).drop("n_rows"), ["item", "code"]
        ),
        "bill_collinearity": ReportSection(
            compute_vif(features_df, BILL_COLUMNS), ["feature"]
        ),
        "derived_features": ReportSection(
            profiling.describe_columns(features_df, DERIVED_FEATURES), ["feature"]
        ),
        "split_balance": ReportSection(class_balance_df, ["split"]),
        "model_metrics": ReportSection(model_selection.metrics, ["model"]),
        "baseline_comparison": ReportSection(model_selection.comparison, ["model"]),
        "winner": ReportSection(
            model_selection.summary.withColumn("n_inputs", lit(dataset.encoder.width))
        ),
        "top_features": ReportSection(model_selection.top_features, ["feature"]),
        "summary_plot": ReportSection(summary_plot_df, ["feature", "value_band"]),
        "top_priority": ReportSection(
            get_top_priority(model_selection.ranking), ["id"]
        ),
        "case_study": ReportSection(
            build_case_study(model_selection.ranking), ["case_group", "id"]
        ),
    }


def unpivot_sections(sections: Mapping[str, ReportSection]) -> DataFrame:
    """Unpivot and union all sections, with one row per section, `subject` and `measure`.

    String measures go in `text`; all others are cast to double and go in `value`.
    """
    section_dfs = [
        df.select(
            lit(section_no).alias("section_no"),
            lit(name).alias("section"),
            (concat_ws(" ", *keys) if keys else lit("portfolio")).alias("subject"),
            inline(
                array(*(_measure_struct(*field) for field in df.drop(*keys).dtypes))
            ),
        )
        for section_no, (name, (df, keys)) in enumerate(sections.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, section_dfs)


def _measure_struct(column: str, kind: str) -> Column:
    value_expr, text_expr = ("NULL", column) if kind == "string" else (column, "NULL")
    fields = f"'{column}' AS measure, double({value_expr}) AS value, string({text_expr}) AS text"
    return expr(f"struct({fields})")


def exploratory_study(
    spark: SparkSession, data_dir: str, grids: Mapping[str, Grid] = GRIDS
) -> DataFrame:
    """Run an exploratory analysis of the archived portfolio without publishing any output.

    Returns every section of `build_study_report` in the long format of `unpivot_sections`: data
    profile, collinearity, split balance, model metrics, explanations and top-ranked accounts.
    Intermediate results are removed from the shared directory.
    """
    with temporary_results(spark):
        validated_df = deliveries.check_archived_lines(
            read_table(spark, data_dir, "account_lines")
        )
        accounts = deliveries.accepted_accounts(
            deliveries.mark_superseded(validated_df)
        )
        report_df = unpivot_sections(
            build_study_report(
                stage_as_parquet(accounts.select(*ACCOUNT_COLUMNS)), grids
            )
        )
        return spark.createDataFrame(
            collect_bounded(report_df, MAX_REPORT_ROWS, "findings")
        )
