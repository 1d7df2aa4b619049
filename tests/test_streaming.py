"""Streams must give the same result wherever micro-batches end and whenever they are stopped."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskqueue.sources import stores
from riskqueue.sources.model_store import load_encoder, load_model
from riskqueue.sources.tables import SCHEMAS, read_table_stream
from riskqueue.streaming import (
    accounts,
    final_state_sql,
    monitoring,
    priorities,
    replay,
)
from tests.helpers import (
    make_account,
    make_arrow_table,
    assert_same_table,
    read_table_rows,
    run_sql,
    write_tables,
)

START = datetime(2025, 3, 8, 23, 30)

FINAL_STATE_QUERIES = {
    accounts.stream_load_accounts: final_state_sql.LOADED_FEATURES,
    accounts.stream_upsert_accounts: final_state_sql.STORED_ACCOUNTS,
    priorities.stream_score_updates: final_state_sql.SCORE_LOG,
    priorities.stream_top_priority: final_state_sql.TOP_PRIORITY,
    priorities.stream_delay_alerts: final_state_sql.DELAY_ALERTS,
    monitoring.stream_score_monitor: final_state_sql.DAILY_ACTIVITY,
    monitoring.stream_confusion_metrics: final_state_sql.CURRENT_CONFUSION,
}


def at_hour(number: float) -> datetime:
    return START + timedelta(hours=number)


def update(
    update_id: int, account_id: int, status: int | None, true_at: int, arrives: int
) -> dict:
    times = {"updated_at": at_hour(true_at), "received_at": at_hour(arrives)}
    return make_account(account_id, status, update_id=update_id, **times)


def make_score_event(
    score_id: int, account_id: int, risk: float, scored: float, arrives: float
) -> dict:
    times = {"scored_at": at_hour(scored), "received_at": at_hour(arrives)}
    keys = {"score_id": score_id, "model": "live", "id": account_id, "split": "serve"}
    return {**keys, "label": 1, "risk_score": risk, **times}


def run_in_batches(
    spark, folder: Path, table: str, batches: list[list[dict]], job, *arguments
):
    (inbox := folder / "inbox").mkdir(parents=True)
    for number, rows in enumerate(batches):
        pq.write_table(make_arrow_table(table, rows), inbox / f"{number}.parquet")
        replay.drain(
            job(read_table_stream(spark, str(inbox), table), str(folder), *arguments)
        )


@pytest.mark.parametrize("job", FINAL_STATE_QUERIES, ids=lambda job: job.__name__)
def test_a_crash_before_every_commit_loses_and_doubles_nothing(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    drain = replay.drain

    def drain_and_crash(writer) -> None:
        """Spark forgets that it finished the batch, although the batch's output is in place."""
        earlier = set(tmp_path.glob("checkpoints/*/commits/*"))
        writer.trigger(once=True).start().awaitTermination()
        for commit in set(tmp_path.glob("checkpoints/*/commits/*")) - earlier:
            commit.unlink()
        drain(writer)

    monkeypatch.setattr(replay, "drain", drain_and_crash)
    monkeypatch.setattr(replay, "INSTALMENTS", 2)
    expected = run_sql(FINAL_STATE_QUERIES[job], tiny_dir)
    assert_same_table(job(spark, tiny_dir, str(tmp_path)).toArrow(), expected)
    monkeypatch.setattr(replay, "drain", drain)
    assert_same_table(job(spark, tiny_dir, str(tmp_path)).toArrow(), expected)


@pytest.mark.parametrize("job", FINAL_STATE_QUERIES, ids=lambda job: job.__name__)
def test_a_rerun_on_a_grown_feed_takes_in_the_new_rows(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(replay, "INSTALMENTS", 1)
    tables = {name: read_table_rows(tiny_dir, name) for name in SCHEMAS}
    for name in ("account_updates", "model_scores"):
        tables[name] = [
            row for row in tables[name] if row["received_at"] < datetime(2025, 2, 20)
        ]
    tables["account_lines"] = [
        row for row in tables["account_lines"] if row["line_no"] < 12
    ]
    folder = str(tmp_path / "out")
    expected = run_sql(FINAL_STATE_QUERIES[job], tiny_dir)
    job(spark, write_tables(tmp_path / "early", **tables), folder)
    assert_same_table(job(spark, tiny_dir, folder).toArrow(), expected)


def test_rows_count_once_however_disordered_and_despite_a_wrong_clock(
    spark, tiny_dir, tmp_path
):
    arrivals = [
        [(1, 500), (2, 900_000)],
        [(3, 400), (1, 500)],
        [(4, 0), (3, 400), (4, 0)],
    ]
    updates = [
        [update(key, 7, 2, true_at=at, arrives=at) for key, at in own]
        for own in arrivals
    ]
    model = load_encoder(spark, tiny_dir), load_model(spark, tiny_dir, "logistic")
    run_in_batches(
        spark, tmp_path, "account_updates", updates, priorities.score_writer, *model
    )
    log = priorities.read_score_log(spark, str(tmp_path))
    assert sorted(row.update_id for row in log.collect()) == [1, 2, 3, 4]

    scores = [
        [make_score_event(key, 7, 0.9, at, at) for key, at in own] for own in arrivals
    ]
    run_in_batches(
        spark, tmp_path / "b", "model_scores", scores, monitoring.activity_writer
    )
    activity = monitoring.daily_activity(spark, str(tmp_path / "b"))
    assert [row.n_scores for row in activity.collect()] == [1] * 4


@pytest.mark.parametrize("batch_size", [2, 8])
def test_alerts_ignore_stale_and_repeated_updates(spark, tmp_path, batch_size):
    feed = [
        update(1, 7, status=2, true_at=10, arrives=10),
        update(2, 7, status=9, true_at=5, arrives=11),
        update(3, 7, status=None, true_at=99, arrives=12),
        update(4, 7, status=-2, true_at=10, arrives=13),
        update(4, 7, status=-2, true_at=10, arrives=13),
        update(5, 7, status=1, true_at=12, arrives=14),
        update(5, 7, status=1, true_at=12, arrives=14),
        update(6, 7, status=1, true_at=13, arrives=15),
    ]
    batches = [
        feed[start : start + batch_size] for start in range(0, len(feed), batch_size)
    ]
    run_in_batches(spark, tmp_path, "account_updates", batches, priorities.alert_writer)
    alerts = priorities.alert_log(spark, str(tmp_path)).read()
    assert sorted(alerts.collect()) == [(1, 7, 0, 2), (5, 7, 0, 1)]


def test_a_copy_in_a_later_batch_is_not_scored_again(spark, tiny_dir, tmp_path):
    first = update(1, 7, 2, true_at=0, arrives=1)
    months_late = update(2, 7, None, -2000, arrives=1)
    model = load_encoder(spark, tiny_dir), load_model(spark, tiny_dir, "logistic")
    batches = [[first], [first, months_late]]
    run_in_batches(
        spark, tmp_path, "account_updates", batches, priorities.score_writer, *model
    )
    log = sorted(priorities.read_score_log(spark, str(tmp_path)).collect())
    assert [(row.update_id, row.risk_score is None) for row in log] == [
        (1, False),
        (2, True),
    ]


def test_spark_holds_the_seen_keys_and_any_reader_can_open_the_log(
    spark, tiny_dir, tmp_path
):
    first, second = (update(key, 7, 2, true_at=0, arrives=key) for key in (1, 2))
    model = load_encoder(spark, tiny_dir), load_model(spark, tiny_dir, "logistic")
    assert priorities.read_score_log(spark, str(tmp_path)).isEmpty()
    batches = [[first], [{**first, "received_at": at_hour(50)}, second]]
    run_in_batches(
        spark, tmp_path, "account_updates", batches, priorities.score_writer, *model
    )
    log = spark.read.parquet(str(tmp_path / "score_log"))
    assert sorted(row.update_id for row in log.collect()) == [1, 2]
    assert (tmp_path / "checkpoints/score/state").is_dir()


def test_an_update_with_a_placeholder_arrival_time_is_scored(spark, tiny_dir, tmp_path):
    undated = {
        **update(1, 7, 2, true_at=0, arrives=0),
        "received_at": datetime(1970, 1, 1),
    }
    model = load_encoder(spark, tiny_dir), load_model(spark, tiny_dir, "logistic")
    batches = [[undated], [undated, update(2, 7, 2, true_at=1, arrives=1)]]
    run_in_batches(
        spark, tmp_path, "account_updates", batches, priorities.score_writer, *model
    )
    log = priorities.read_score_log(spark, str(tmp_path))
    assert sorted(row.update_id for row in log.collect()) == [1, 2]


def test_an_account_that_recovers_gives_way_on_the_top_list(spark, tiny_dir, tmp_path):
    portfolio = [make_account(number, statuses=3) for number in range(11)]
    feed = [
        update(1, 0, status=9, true_at=0, arrives=0),
        update(2, 0, -1, true_at=1, arrives=90),
    ]
    data_dir = write_tables(tmp_path / "data", accounts=portfolio, account_updates=feed)
    for name in ("saved_encoder.parquet", "saved_trees.parquet"):
        Path(data_dir, name).write_bytes(Path(tiny_dir, name).read_bytes())
    folder = str(tmp_path / "out")
    final = priorities.stream_top_priority(spark, data_dir, folder)
    assert [row.id for row in final.orderBy("priority_rank").collect()] == list(
        range(1, 11)
    )
    first = stores.open_ranking_table(
        spark, folder, priorities.TOP_PRIORITY_TABLE
    ).read(before=1)
    assert first.orderBy("priority_rank").first().id == 0


def test_the_monitor_counts_rows_up_to_exactly_a_week_late(spark, tmp_path):
    batches = [
        [
            make_score_event(1, 1, 0.5, scored=0, arrives=0),
            make_score_event(2, 2, 0.9, scored=9000, arrives=167),
        ],
        [
            make_score_event(3, 3, 0.1, scored=0, arrives=168),
            make_score_event(4, 4, float("nan"), 0.25, arrives=168),
        ],
        [
            make_score_event(3, 3, 0.1, scored=0, arrives=168),
            make_score_event(5, 5, 0.7, scored=0, arrives=168.001),
        ],
    ]
    run_in_batches(spark, tmp_path, "model_scores", batches, monitoring.activity_writer)
    assert sorted(monitoring.daily_activity(spark, str(tmp_path)).collect()) == [
        ("live", date(2025, 3, 8), 3, 1, 1, pytest.approx(0.3)),
        ("live", at_hour(9000).date(), 1, 0, 1, 0.9),
    ]


def test_a_newer_score_withdraws_the_older_even_if_it_is_unusable(spark, tmp_path):
    batches = [
        [
            make_score_event(10, 1, 0.9, 0, arrives=0),
            make_score_event(11, 2, 0.9, 0, arrives=0),
        ],
        [
            make_score_event(12, 1, -1.0, 1, arrives=1),
            make_score_event(13, 2, 0.2, 1, arrives=1),
        ],
        [
            make_score_event(5, 1, 0.9, -900, arrives=2),
            make_score_event(6, 2, 0.9, -900, arrives=2),
        ],
    ]
    run_in_batches(
        spark, tmp_path, "model_scores", batches, monitoring.confusion_writer
    )
    found = monitoring.read_current_confusion(spark, str(tmp_path))
    assert found.collect() == [("live", "serve", 0, 0, 1, 0, 0)]
