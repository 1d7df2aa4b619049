"""The pipeline from raw documents to sequences, and what all corpus jobs have in common."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from riskqueue.llm import __main__ as command_line
from riskqueue.llm import frames, jobs
from riskqueue.operators.sizing import create_local_df
from tests.llm.helpers import (
    make_corpus,
    replace_words,
    random_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = random_text(30, seed=100)


def write_corpus(spark, folder: Path, rows: list[tuple]) -> str:
    make_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    items = create_local_df(spark, [(1, BENCHMARK_ITEM)], jobs.SCHEMAS["benchmark"])
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    rows = [(number, random_text(100, number)) for number in range(10)]
    rows += [
        (10, None),
        (11, "12 34"),
        (12, random_text(100, 0)),
        (13, replace_words(random_text(100, 1), [50])),
    ]
    rows += [
        (2, random_text(100, 2)),
        (None, random_text(50, 20)),
        (14, f"{random_text(50, 21)} {BENCHMARK_ITEM}"),
    ]
    # The address is made up for the test.
    rows += [(15, "write to a@b.example", None, None), (16, random_text(60_000, 22))]
    data_dir = write_corpus(spark, tmp_path, rows)
    docs, kept = with_clashing_columns(jobs.read_corpus_table(spark, data_dir)), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(
            [row.doc_id for row in docs.select("doc_id").orderBy("doc_id").collect()]
        )
    assert kept[0] == [None, 0, 1, 2, *range(2, 10), *range(12, 17)]
    assert kept[1] == [*range(10), 14, 15, 16]
    assert kept[2] == kept[3] == [*range(10), 15, 16]
    assert docs.where("doc_id = 15").select("text", "n_chars").first() == (
        "write to [EMAIL]",
        16,
    )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        packed.collect()
    )


def test_an_empty_corpus_passes_through(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicates, jobs.language_model_scores],
    ids=lambda job: job.__name__,
)
def test_losing_all_shuffle_files_between_steps_changes_nothing(
    spark, tiny_dir, monkeypatch, job
):
    expected = sorted(job(spark, tiny_dir).collect())
    environment = spark._jsc.sc().env()
    table = frames.Scratch.table

    def table_after_loss(scratch, rows):
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
        return table(scratch, rows)

    monkeypatch.setattr(frames.Scratch, "table", table_after_loss)
    for found, wanted in zip(
        sorted(job(spark, tiny_dir).collect()), expected, strict=True
    ):
        assert tuple(found) == pytest.approx(tuple(wanted))


@pytest.mark.parametrize(
    "job",
    [jobs.personal_data_spans, jobs.quality_verdicts, jobs.shard_documents],
    ids=lambda job: job.__name__,
)
def test_jobs_of_plain_expressions_run_no_python_in_tasks(
    spark, tiny_dir, monkeypatch, job
):
    for name in ("mapInArrow", "mapInPandas", "toArrow", "toPandas", "rdd"):
        monkeypatch.setattr(type(spark.range(0)), name, None)
    monkeypatch.setattr(UserDefinedFunction, "__call__", None)
    monkeypatch.setattr(SparkSession, "createDataFrame", None)
    assert (
        len(job(spark, tiny_dir).collect())
        == jobs.read_corpus_table(spark, tiny_dir).count()
    )


def test_the_command_line_stores_the_result_of_a_job(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["license_matches", "--data", tiny_dir, "--output", str(tmp_path)]
    )
    stored = spark.read.parquet(f"{tmp_path}/license_matches.parquet")
    assert stored.count() == jobs.license_matches(spark, tiny_dir).count() > 0


def test_a_corpus_without_labels_keeps_its_texts(spark, tiny_dir):
    rows = [(1, "some words"), (2, "12 34"), (3, None)]
    docs = make_corpus(spark, rows).withColumn("lang", lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, tiny_dir)
    assert kept.columns == docs.columns and [row.doc_id for row in kept.collect()] == [
        1
    ]
