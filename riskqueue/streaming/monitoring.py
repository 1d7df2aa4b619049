"""Streaming jobs that compute monitoring metrics from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, greatest, try_divide
from pyspark.sql.streaming import DataStreamWriter

from riskqueue.functions.metrics import (
    CONFUSION_CELLS,
    confusion_cells,
    confusion_measures,
    is_flagged,
    total,
)
from riskqueue.functions.predicates import has_valid_score, is_labelled
from riskqueue.operators.latest import SCORE_KEYS, get_latest_scores
from riskqueue.sources.versioned import UpsertTable, RunningTotalsTable
from riskqueue.streaming.feeds import deduplicate_stream, foreach_batch_writer
from riskqueue.streaming.replay import replay_feed
from riskqueue.workspace import cached, resolve_output_folder

MAX_LATENESS_HOURS = 168


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, failed and flagged score counts and the mean score per model and day."""
    mean_score = try_divide("score_sum", col("n_scores") - col("n_failed"))
    totals_df = _open_daily_totals(spark, folder).read()
    return totals_df.withColumn("mean_score", mean_score).drop("score_sum")


def read_current_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix and F1 of the latest scores per model and split."""
    confusion_df = (
        _open_confusion_totals(spark, folder)
        .read()
        .filter(greatest(*CONFUSION_CELLS) > 0)
    )
    return confusion_df.withColumn("f1", confusion_measures()["f1"])


def activity_writer(score_log: DataFrame, folder: str) -> DataStreamWriter:
    """Incrementally update the totals behind `daily_activity`.

    Late rows are filtered by comparing `received_at` with `scored_at` rather than by a watermark,
    so the counts do not depend on micro-batch boundaries.
    """
    on_time_df = score_log.filter(
        f"received_at <= scored_at + INTERVAL {MAX_LATENESS_HOURS} HOURS"
    )
    events_df = on_time_df.selectExpr(
        "score_id", "model", "risk_score", "date(scored_at) AS score_day"
    )
    totals_table = _open_daily_totals(score_log.sparkSession, folder)
    is_valid = has_valid_score()

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy(*totals_table.keys).agg(
            count("*").alias("n_scores"),
            count_if(~is_valid).alias("n_failed"),
            count_if(is_valid & is_flagged()).alias("n_flagged"),
            total(col("risk_score"), is_valid).alias("score_sum"),
        )
        totals_table.add(increments_df, batch_id)

    return foreach_batch_writer(
        deduplicate_stream(events_df, "score_id"), folder, "activity", update_totals
    )


def confusion_writer(score_log: DataFrame, folder: str) -> DataStreamWriter:
    """Incrementally update the totals behind `read_current_confusion`, with no limit on lateness.

    For the accounts in a micro-batch, superseded scores are retracted from the counts and their
    replacements are added. All other scores are unaffected.
    """
    spark = score_log.sparkSession
    totals_table = _open_confusion_totals(spark, folder)
    scores_table = UpsertTable(
        spark,
        f"{folder}/current_scores",
        "id bigint, model string, score_id bigint, split string, label int, risk_score double",
        SCORE_KEYS,
        ["score_id"],
    )

    def update_confusion(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_scores(batch_df)) as incoming_df:
            changelog_df = _build_score_changelog(
                incoming_df, scores_table.lookup(incoming_df, before=batch_id)
            )
            valid_df = changelog_df.filter(is_labelled() & has_valid_score())
            cells = confusion_cells(expr("sign * label"), expr("sign * (1 - label)"))
            totals_table.add(valid_df.groupBy(*totals_table.keys).agg(*cells), batch_id)
            scores_table.merge(incoming_df, batch_id)

    return foreach_batch_writer(score_log, folder, "confusion", update_confusion)


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the daily activity table by streaming the score log through `activity_writer`.

    For each model and scoring day, it counts all scoring events, those without a valid score and
    those that predict a default. Rows that arrive more than a week late are dropped.
    """
    folder = resolve_output_folder(spark, output_dir)
    replay_feed(spark, data_dir, "model_scores", activity_writer, folder)
    return daily_activity(spark, folder)


def stream_confusion_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill live confusion matrices by streaming the score log through `confusion_writer`.

    A new score for an account replaces the previous one, so the final counts match those of the
    `confusion_metrics` batch job.
    """
    folder = resolve_output_folder(spark, output_dir)
    replay_feed(spark, data_dir, "model_scores", confusion_writer, folder)
    return read_current_confusion(spark, folder)


def _build_score_changelog(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Emit each new or newer score with `sign` 1, and retract the one it replaces with -1."""

    def to_signed_struct(scores_df: DataFrame, alias: str, sign: int) -> DataFrame:
        struct_expr = (
            f"struct(score_id, split, label, risk_score, {sign} AS sign) AS {alias}"
        )
        return scores_df.selectExpr(*SCORE_KEYS, struct_expr)

    return (
        to_signed_struct(incoming_df, "later", 1)
        .join(to_signed_struct(stored_df, "earlier", -1), list(SCORE_KEYS), "left")
        .filter("earlier IS NULL OR later.score_id > earlier.score_id")
        .selectExpr("model", "inline(array(later, earlier))")
    )


def _open_daily_totals(spark: SparkSession, folder: str) -> RunningTotalsTable:
    schema = (
        "model string, score_day date, n_scores bigint, n_failed bigint, n_flagged bigint, "
        "score_sum double"
    )
    return RunningTotalsTable(
        spark, f"{folder}/daily_activity", schema, ["model", "score_day"]
    )


def _open_confusion_totals(spark: SparkSession, folder: str) -> RunningTotalsTable:
    schema = "model string, split string, tn bigint, fp bigint, fn bigint, tp bigint"
    return RunningTotalsTable(spark, f"{folder}/confusion", schema, ["model", "split"])
