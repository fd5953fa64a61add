"""The models on held-out data, on odd rows, and against peeking at what they are to predict."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql.functions import col, sign, when

from loadledger.models.duration import build_duration_examples, fit_duration_model
from loadledger.models.error_causes import cluster_errors
from loadledger.models.failure import fit_failure_model
from loadledger.models.forecast import compute_calendar_factors, forecast_volume
from loadledger.queries import predictions
from loadledger.queries.predictions import LAST_HISTORY_DAY, TRAINING_END
from loadledger.queries.stock import FIRST_DAY, SOURCE, read_ledger, tables
from tests.builders import entry, make_df, make_ledger_df, values
from tests.comparison import get_data_dir, run_sql


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failing_items_score_higher(spark, scale):
    scored = (
        predictions.predict_item_failure(spark, str(get_data_dir(scale)))
        .toArrow()
        .to_pandas()
    )
    failed = scored.failed.sum()
    passed = (~scored.failed).sum()
    rank_sum = scored.failure_probability.rank()[scored.failed].sum()
    area_under_curve = (rank_sum - failed * (failed + 1) / 2) / (failed * passed)
    assert area_under_curve >= 0.65


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_durations_beat_the_overall_median(spark, scale):
    folder = str(get_data_dir(scale))
    earlier = build_duration_examples(read_ledger(spark, folder)).where(
        col("job_start_time") < TRAINING_END
    )
    usual = median(values(earlier, "actual_seconds"))
    scored = values(
        predictions.predict_item_duration(spark, folder),
        "actual_seconds",
        "predicted_seconds",
    )
    error = median(abs(actual - predicted) for actual, predicted in scored)
    assert error <= 0.7 * median(abs(actual - usual) for actual, _ in scored)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.2), ("sf0.1", 0.8)])
def test_the_forecast_holds_up_against_each_depots_mean(spark, scale, allowed):
    history = """
        SELECT depot, count(*) / 49 AS mean FROM source_records
        WHERE depot IS NOT NULL AND (ingest_ts AT TIME ZONE 'UTC')::DATE BETWEEN '2025-01-06' AND '2025-02-23'
        GROUP BY ALL"""
    means = {
        row["depot"]: row["mean"]
        for row in run_sql(get_data_dir(scale), history).to_pylist()
    }
    forecast = predictions.forecast_daily_volume(
        spark, str(get_data_dir(scale))
    ).collect()
    assert sorted(row.depot for row in forecast) == sorted(list(means) * 7)
    error = sum(abs(row.actual_rows - row.forecast_rows) for row in forecast)
    assert error <= allowed * sum(
        abs(row.actual_rows - means[row.depot]) for row in forecast
    )


@pytest.mark.parametrize(
    ("query", "column", "most"),
    [
        (predictions.predict_item_failure, "failure_probability", 1),
        (predictions.predict_item_duration, "predicted_seconds", math.inf),
        (predictions.forecast_daily_volume, "forecast_rows", math.inf),
    ],
)
def test_odd_rows_get_finite_predictions(spark, awkward_folder, query, column, most):
    predicted = values(query(spark, str(awkward_folder)), column)
    assert predicted and all(
        math.isfinite(each) and 0 <= each <= most for each in predicted
    )


def test_the_outcomes_of_scored_rows_change_no_prediction(spark, tmp_path):
    folder = str(get_data_dir("sf0.01"))
    later = col("job_start_time") >= TRAINING_END
    flipped = when(later, 1 - sign("error_count").cast("long")).otherwise(
        col("error_count")
    )
    read_ledger(spark, folder).withColumn("error_count", flipped).write.parquet(
        f"{tmp_path}/audit_ledger.parquet"
    )
    before, after = (
        predictions.predict_item_failure(spark, each).drop("failed")
        for each in (folder, str(tmp_path))
    )
    assert values(before) == values(after)


def test_the_forecast_week_changes_no_forecast(spark):
    source = tables(spark, str(get_data_dir("sf0.01"))).read(SOURCE)
    history = source.where("ingest_ts < TIMESTAMP '2025-02-24 00:00:00Z'")
    whole = forecast_volume(source, "depot", "ingest_ts", FIRST_DAY, LAST_HISTORY_DAY)
    cut = forecast_volume(history, "depot", "ingest_ts", FIRST_DAY, LAST_HISTORY_DAY)
    assert values(whole.drop("actual_rows")) == values(cut.drop("actual_rows"))


def test_a_bulk_delivery_and_an_outage_do_not_move_the_forecast(spark):
    first = date(2025, 1, 6)
    week = [100, 100, 100, 100, 100, 50, 20]
    counts = dict(enumerate(week * 5)) | {9: 0, 30: 5000}
    noons = [
        (f"{first + timedelta(day)} 12:00:00Z", rows) for day, rows in counts.items()
    ]
    days = make_df(spark, "day string, rows int", noons)
    source = days.selectExpr(
        "timestamp(day) AS came", "explode(array_repeat('north', rows)) AS depot"
    )
    forecast = forecast_volume(source, "depot", "came", first, first + timedelta(34))
    assert [
        rows for _, rows in values(forecast, "forecast_date", "forecast_rows")
    ] == week


def test_calendar_factors_follow_a_trend():
    assert compute_calendar_factors([100 + day for day in range(28)], 7)[
        31
    ] == pytest.approx(131, rel=0.02)


def test_a_duration_line_ignores_stalls_and_covers_the_unknown(spark):
    columns = "notebook_name string, source_count long"
    examples = [
        ("a", size, 10 + 3 * size + stall)
        for size in (1, 4, 20)
        for stall in (0, 0, 9000)
    ]
    model = fit_duration_model(
        make_df(spark, f"{columns}, actual_seconds long", examples)
    )
    scored = model.score(
        make_df(spark, columns, [("a", 100), ("a", None), ("unseen", 2), (None, -1)])
    )
    assert values(scored) == [
        (None, -1, 22.0),
        ("a", None, 22.0),
        ("a", 100, 310.0),
        ("unseen", 2, 16.0),
    ]


def test_a_history_without_failures_still_gives_probabilities(spark):
    examples = make_df(
        spark,
        "notebook_name string, source_count long, failed boolean",
        [("a", 1, False)] * 8,
    )
    assert values(
        fit_failure_model(examples).score(examples), "failure_probability"
    ) == pytest.approx([0.1] * 8)


def test_errors_are_grouped_by_what_the_ledger_shows(spark):
    # Messages made up for the test, one list per true cause. The first two share no word, but strike the same batches.
    causes = [
        ["Query timed out after 30 s", "Server did not reply in time"],
        ["Invalid credentials for user"],
        ["User lacks privilege on schema sales"],
        ["Request failed with HTTP 403", "HTTP 403 from the gateway"],
        ["Request failed with HTTP 503"],
        [
            "[DIVIDE_BY_ZERO]",
            "Step failed\n  at job.run (line 3)\nCaused by: [DIVIDE_BY_ZERO] in row 4",
        ],
        ["[TABLE_OR_VIEW_NOT_FOUND]"],
        [
            "Box label 12 was printed twice",
            "box  label 99 was scanned twice ",
            "Label was scanned twice for box 3",
        ],
        ["Tape jammed", "Tape jammed again"],
        ["", "4711"],
    ]
    messages = [message for cause in causes for message in cause]
    once = [entry("a", error_message=each, batch_no=0) for each in [*messages, None]]
    outages = [
        entry("a", error_message=each, batch_no=batch)
        for each in causes[0]
        for batch in (3, 8, 9)
    ]
    found = cluster_errors(make_ledger_df(spark, *once, *outages)).collect()
    labels = {row.error_message: row.cause for row in found}
    assert [
        [other for other in messages if labels[other] == labels[cause[0]]]
        for cause in causes
    ] == causes
    sizes = {
        (row.occurrence_count, row.cause_messages, row.cause_occurrences)
        for row in found
        if row[0] in causes[0]
    }
    assert sizes == {(4, 2, 8)}


def test_an_error_in_every_batch_does_not_keep_others_apart(spark):
    # Messages made up for the test.
    pair = ["Query timed out", "Server did not reply in time"]
    hot = "Tape jammed"
    outages = [
        entry("a", error_message=each, batch_no=batch)
        for each in pair
        for batch in (3, 8, 9)
    ]
    jams = [entry("a", error_message=hot, batch_no=batch) for batch in range(20)]
    causes = dict(
        values(
            cluster_errors(make_ledger_df(spark, *outages, *jams)),
            "error_message",
            "cause",
        )
    )
    assert causes[pair[0]] == causes[pair[1]] != causes[hot]


def test_causes_are_those_that_comparing_all_pairs_gives(spark, monkeypatch):
    monkeypatch.setattr("loadledger.operators.graph.PATHS_PER_TASK", 16)
    # Messages made up for the test, each with its code, words and batches.
    chance = random.Random(5)
    vocabulary = [a + b for a in "bcdfghjklm" for b in "aeiou"]
    errors = {}
    for _ in range(150):
        code = chance.choice(["", "", f"ORA-{chance.randrange(100, 160)}"])
        words = chance.sample(vocabulary, chance.randint(2, 6))
        first = chance.randrange(120)
        errors[" ".join([code, *words])] = (
            code,
            words,
            chance.sample(range(first, first + 8), chance.randint(1, 6)),
        )
    errors["HTTP 503 " + " ".join(vocabulary)] = "HTTP 503", vocabulary, range(128)
    holders = {
        kind: Counter(each for error in errors.values() for each in error[kind])
        for kind in (1, 2)
    }

    def alike(one, other, kind, fewest):
        shared = set(one[kind]) & set(other[kind])
        product, *squares = (
            sum(math.log1p(len(errors) / holders[kind][each]) ** 2 for each in features)
            for features in (shared, one[kind], other[kind])
        )
        return len(shared) >= fewest and product >= 0.6 * math.sqrt(math.prod(squares))

    expected = {message: {message} for message in errors}
    for (message, one), (other_message, other) in combinations(errors.items(), 2):
        by_wording = one[0] == other[0] and (
            one[0] or alike(one, other, kind=1, fewest=1)
        )
        if by_wording or (
            not (one[0] and other[0]) and alike(one, other, kind=2, fewest=3)
        ):
            family = expected[message] | expected[other_message]
            expected |= dict.fromkeys(family, family)

    rows = [
        entry("a", error_message=each, batch_no=batch)
        for each, error in errors.items()
        for batch in error[2]
    ]
    causes = dict(
        values(cluster_errors(make_ledger_df(spark, *rows)), "error_message", "cause")
    )
    assert {
        each: {other for other in causes if causes[other] == causes[each]}
        for each in causes
    } == expected
    assert 20 < len(set(causes.values())) < 130


def test_every_error_of_the_sample_ledger_gets_one_of_few_causes(spark):
    folder = str(get_data_dir("sf0.01"))
    found = predictions.cluster_error_messages(spark, folder)
    occurrences = (
        read_ledger(spark, folder)
        .where("error_message IS NOT NULL")
        .groupBy("error_message")
        .count()
    )
    assert values(found, "error_message", "occurrence_count") == values(occurrences)
    assert 5 < len(set(values(found, "cause"))) < 20


def test_wordings_undo_numbers_names_and_stack_frames(spark):
    found = cluster_errors(read_ledger(spark, str(get_data_dir("sf0.1"))))
    # In the sample ledger, each kind of message begins with a word of its own.
    kinds = {
        (message.split()[0].lower(), cause)
        for message, cause in values(found, "error_message", "cause")
    }
    assert (
        len(kinds)
        == len({word for word, _ in kinds})
        == len({cause for _, cause in kinds})
    )
