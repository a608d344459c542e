"""Visits found from a stream, in batches, out of order and over restarts, against a plain loop over sorted times."""

import datetime as dt
from collections import defaultdict

from choicelab.operators.visits import answer_slots, visits
from choicelab.sources.tables import read_responses
from choicelab.streaming.preferences import StreamSettings, run_to_end
from choicelab.streaming.visits import start_visits, visits_result
from tests.helpers import as_bag, response_rows

START = dt.datetime(2018, 5, 1, 12, tzinfo=dt.timezone.utc)


def by_hand(responses, gap=dt.timedelta(minutes=5)):
    rows = defaultdict(list)
    for r in responses.select("UserID", "submitted_at", "ResponseID").collect():
        rows[r.UserID].append((r.submitted_at, r.ResponseID))
    out = []
    for user, answers in rows.items():
        answers.sort()
        runs = [[answers[0]]]
        for a in answers[1:]:
            if a[0] - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append(a)
        for run in runs:
            n = len({r for _, r in run})
            out.append((user, run[0][0], run[-1][0], n, n >= 13))
    return as_bag(out)


def answers(spark, *minutes, user="u1"):
    return response_rows(spark, [
        {"UserID": user, "ResponseID": f"{user}-{m}", "submitted_at": START + dt.timedelta(minutes=m)} for m in minutes])


def settings(scratch, **kw):
    return StreamSettings(f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1, **kw)


def test_whole_survey_with_repeats(spark, data_root):
    rows = read_responses(spark, f"{data_root}/odd")
    assert as_bag(visits(answer_slots(rows)).collect()) == by_hand(rows)


def test_stream_over_shuffled_files_and_a_restart(spark, data_root, scratch):
    rows = read_responses(spark, f"{data_root}/sf0.001")
    first, second, third = rows.randomSplit([1.0, 1.0, 1.0], seed=5)
    s = settings(scratch)
    first.coalesce(1).write.mode("append").parquet(s.source)
    second.coalesce(1).write.mode("append").parquet(s.source)
    run_to_end(start_visits(spark, s))
    third.unionByName(first).coalesce(1).write.mode("append").parquet(s.source)
    run_to_end(start_visits(spark, s))
    run_to_end(start_visits(spark, s))
    assert as_bag(visits_result(spark, s.table_dir).collect()) == by_hand(rows)


def test_late_row_joins_two_visits(spark, scratch):
    s = settings(scratch)
    answers(spark, 0, 1, 9, 10).coalesce(1).write.mode("append").parquet(s.source)
    run_to_end(start_visits(spark, s))
    assert [r.answers for r in visits_result(spark, s.table_dir).collect()] == [2, 2]
    answers(spark, 5).coalesce(1).write.mode("append").parquet(s.source)
    run_to_end(start_visits(spark, s))
    joined = visits_result(spark, s.table_dir).collect()
    assert [(r.first_at, r.last_at, r.answers) for r in joined] == [
        (START.replace(tzinfo=None), (START + dt.timedelta(minutes=10)).replace(tzinfo=None), 5)]


def test_a_limit_to_lateness_leaves_out_older_rows(spark, scratch):
    s = settings(scratch)
    for minutes in ((0,), (600,), (1, 601)):
        answers(spark, *minutes).coalesce(1).write.mode("append").parquet(s.source)
        run_to_end(start_visits(spark, s, lateness="1 hour"))
    assert sorted(r.answers for r in visits_result(spark, s.table_dir).collect()) == [1, 2]


def test_no_rows(spark, scratch):
    s = settings(scratch)
    answers(spark, 0).limit(0).write.parquet(s.source)
    run_to_end(start_visits(spark, s))
    assert visits_result(spark, s.table_dir).count() == 0
