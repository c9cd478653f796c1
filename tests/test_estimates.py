"""Test approximate aggregations against exact values and models against held-out data."""

import logging
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from gleanery.jobs import catalog, planning, summaries
from gleanery.operators.summaries import estimate_changed_items
from gleanery.operators.topics import DEFAULT_FEATURES, TopicModel
from gleanery.plans.forecast import fit_weekly_seasonality
from gleanery.plans.sizing import compute_split_points
from tests.support import plain
from tests.support.compare import Tables, assert_same_rows, collect_rows
from tests.support.frames import create_df

APRIL = datetime(2024, 4, 1)


def is_within_rank_tolerance(sorted_values, value, share, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = share * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    items = defaultdict(set)
    for row in tables["record_feed"]:
        repo, identifier, datestamp = plain.pick(row, "repo", "identifier", "datestamp")
        if identifier is not None and datestamp:
            for group in (
                (repo, datestamp.date().replace(day=1)),
                (repo, None),
                (None, None),
            ):
                items[group].add((repo, identifier))
    rows = collect_rows(summaries.approx_distinct_records(spark, tables.folder))
    assert_same_rows([row[:2] for row in rows], items)
    for repo, month, estimate in rows:
        assert estimate == pytest.approx(len(items[repo, month]), rel=0.05, abs=2)


def test_payload_size_quantiles_are_within_one_percent_rank_error(spark, tables):
    payloads = [row for row in tables["record_feed"] if row["content"] is not None]
    groups = plain.group_by(payloads, "repo", "metadataprefix")
    rows = collect_rows(summaries.approx_payload_sizes(spark, tables.folder))
    assert_same_rows([row[:2] for row in rows], groups)
    for repo, prefix, count, max_size, *quantiles in rows:
        sizes = sorted(len(row["content"].encode()) for row in groups[repo, prefix])
        assert (count, max_size, quantiles) == (
            len(sizes),
            sizes[-1],
            sorted(quantiles),
        )
        assert all(
            is_within_rank_tolerance(sizes, v, q, 0.01)
            for v, q in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_split_points_are_within_half_percent_rank_error(spark, tables):
    repos = plain.group_by(
        [row for row in tables["record_feed"] if row["datestamp"]], "repo"
    )
    datestamps = {
        repo: sorted(row["datestamp"] for row in rows)
        for (repo,), rows in repos.items()
    }
    rows = sorted(collect_rows(planning.balanced_windows(spark, tables.folder)))
    expected = [
        (repo, n, len(datestamps[repo])) for repo in datestamps for n in range(1, 16)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        is_within_rank_tolerance(datestamps[repo], split, n / 16, 0.005)
        for repo, n, _, split in rows
    )
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))


def test_sketches_remain_accurate_at_capacity(spark):
    count = 400_000
    feed_df = spark.range(count, numPartitions=40).selectExpr(
        "'repo' AS repo",
        "string(id) AS identifier",
        f"timestampadd(SECOND, id * 7919 % {count}, timestamp_ntz'2024-04-01') AS datestamp",
    )
    estimates = [row[2] for row in collect_rows(estimate_changed_items(feed_df))]
    assert estimates == pytest.approx([count] * 3, rel=0.05)
    for _, split_number, _, split_point in collect_rows(
        compute_split_points(feed_df, 16)
    ):
        assert (split_point - APRIL).total_seconds() == pytest.approx(
            count * split_number / 16, abs=0.005 * count
        )


def test_forecast_includes_actuals_and_baselines(spark, tables):
    records = [
        row
        for row in plain.deduplicate(tables["record_feed"], "feed_id")
        if row["datestamp"]
    ]
    daily_counts = Counter((row["repo"], row["datestamp"].date()) for row in records)
    train_counts = Counter(
        r["repo"] for r in records if datetime(2024, 1, 1) <= r["datestamp"] < APRIL
    )
    days = [date(2024, 4, number) for number in range(1, 31)]
    expected = [
        (repo, day, daily_counts[repo, day], train_counts[repo] / 91)
        for repo in train_counts
        for day in days
    ]
    rows = collect_rows(planning.forecast_daily_changes(spark, tables.folder))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < float("inf") for row in rows)


def test_forecast_outperforms_daily_mean_baseline(spark, data_root):
    rows = collect_rows(
        planning.forecast_daily_changes(spark, str(data_root / "sf0.1"))
    )
    baseline_sse, forecast_sse = (
        sum((row[2] - row[i]) ** 2 for row in rows) for i in (3, 4)
    )
    assert forecast_sse <= 0.8 * baseline_sse


def test_seasonality_is_robust_to_outliers_and_ignores_rows_after_training_period(
    spark,
):
    mondays = [datetime(2024, 1, number) for number in (1, 8, 15, 22)]
    datestamps = (
        mondays * 20 + [datetime(2024, 1, 10)] * 900 + [datetime(2024, 1, 30)] * 500
    )
    rows = [
        {"feed_id": n, "repo": "repo", "datestamp": ts}
        for n, ts in enumerate(datestamps)
    ]
    seasonality_df = fit_weekly_seasonality(
        create_df(spark, "record_feed", rows), date(2024, 1, 1), date(2024, 1, 29)
    )
    assert seasonality_df.first().weekday_rows == pytest.approx(
        [20, 0, 0, 0, 0, 0, 0], abs=2
    )


def get_labelled_records(tables):
    for row in plain.current(tables):
        topics = {
            name for name in row["setspec"] or [] if name and name.startswith("topic:")
        }
        label = topics.pop() if len(topics) == 1 else None
        is_train = label is not None and row["datestamp"] < APRIL
        yield (row["repo"], row["identifier"], label), is_train


def test_predicts_known_topic_for_every_non_training_record(spark, tables):
    records = list(get_labelled_records(tables))
    topics = {record[2] for record, is_train in records if is_train}
    rows = collect_rows(catalog.suggest_topic_sets(spark, tables.folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [record for record, is_train in records if not is_train],
    )
    assert all(row[3] in topics and 0 <= row[4] <= 1 for row in rows)


def test_topic_model_outperforms_majority_class_on_held_out_records(
    spark, data_root, caplog
):
    tables = Tables(data_root / "sf0.1")
    label_counts = Counter(
        record[2] for record, is_train in get_labelled_records(tables) if is_train
    )
    with caplog.at_level(logging.INFO, "gleanery"):
        rows = [
            row
            for row in collect_rows(catalog.suggest_topic_sets(spark, tables.folder))
            if row[2]
        ]
    accuracy = sum(row[2] == row[3] for row in rows) / len(rows)
    majority_class = max(label_counts, key=label_counts.get)
    assert accuracy >= sum(row[2] == majority_class for row in rows) / len(rows) + 0.25
    assert f"{accuracy:.3f}" in caplog.text


def test_labels_do_not_leak_into_predictions(spark):
    schema = "known_set string, words array<string>"
    rng = random.Random(0)
    train_rows = [(topic, [topic, str(rng.random())]) for topic in ("sea", "land") * 10]
    model = TopicModel.fit(create_df(spark, schema, train_rows))
    predictions_df = model.suggest(
        create_df(spark, schema, [("land", ["sea", "unseen"]), (None, ["land"])])
    )
    assert [row.suggested_set for row in predictions_df.collect()] == ["sea", "land"]


def test_feature_count_is_independent_of_topic_count(spark):
    train_rows = [(f"topic {n}", [f"word {n}"]) for n in range(300)]
    model = TopicModel.fit(
        create_df(spark, "known_set string, words array<string>", train_rows)
    )
    assert model.stages.stages[0].getNumFeatures() == DEFAULT_FEATURES


def test_single_topic_is_predicted_with_full_confidence(spark):
    examples_df = create_df(
        spark, "known_set string, words array<string>", [("sea", ["wave"]), (None, [])]
    )
    predictions_df = TopicModel.fit(examples_df).suggest(examples_df)
    assert (
        collect_rows(predictions_df.select("suggested_set", "confidence"))
        == [("sea", 1.0)] * 2
    )
