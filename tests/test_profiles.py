"""Attribute history and as-of labels against plain Python, under late, split and repeated deliveries."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from pathlens.plans import jobs, profiles
from pathlens.sources.schemas import PROFILE_CHANGES_SCHEMA, USER_EVENTS_SCHEMA

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BANDS = ((10, 19, "10~19"), (20, 21, "20~21"), (22, 23, "22~23"), (24, 26, "24~26"), (27, 40, "27~40"), (41, 60, "41~60"), (61, 10**9, "기타"))


def made_up_changes():
    """Random changes of a few users: ties, repeats of the value held, cleared values, late shards."""
    rng, out = random.Random(3), []
    for _ in range(400):
        day = rng.randrange(20)
        value = rng.choice(["a", "b", "B", "a ", None])
        at = START + dt.timedelta(days=day, hours=rng.choice([0, 0, 5, 15]), microseconds=rng.choice([0, 1]))
        out.append((f"u{rng.randrange(12)}", rng.choice(["membership_level", "push_opt_in", "Other"]), value, at,
                    (START + dt.timedelta(days=day + rng.choice([0, 0, 0, 4]))).strftime("%Y%m%d")))
    return out + out[:30]


def resolved(changes):
    """Per attribute, its value at each instant of a change, in order of time."""
    at = {}
    for user, key, value, instant, _ in changes:
        at.setdefault((user, key), {}).setdefault(instant, []).append(value)
    best = lambda values: max((v for v in values if v is not None), key=str.encode, default=None)
    return {k: [(t, best(v)) for t, v in sorted(x.items())] for k, x in at.items()}


def periods(changes):
    out = set()
    for (user, key), values in resolved(changes).items():
        starts = [(t, v) for i, (t, v) in enumerate(values) if i == 0 or v != values[i - 1][1]]
        out |= {(user, key, v, t, after[0]) for (t, v), after in zip(starts, [*starts[1:], (None,)])}
    return out


def instants(rows):
    utc = lambda x: None if x is None else x.astimezone(dt.timezone.utc)
    return {(*r[:3], utc(r[3]), utc(r[4])) for r in rows}


def expected_labels(events, changes):
    known, out = resolved(changes), Counter()
    for user, name, us, shard in events:
        labels = []
        for key in ("birthyear", "membership_level", "push_opt_in"):
            held = [v for t, v in known.get((user, key), ()) if us is not None and (t - EPOCH) // dt.timedelta(microseconds=1) <= us]
            labels.append(held[-1] if held else None)
        group = None
        if labels[0] is not None and labels[0].strip().lstrip("-").isdigit():
            age = (EPOCH + dt.timedelta(microseconds=us, hours=9)).year - int(labels[0]) + 1
            group = next((label for low, high, label in BANDS if low <= age <= high), None)
        out[(user, name, us, shard, *labels, group)] += 1
    return out


def test_events_carry_what_held_at_their_moment(spark):
    rng, day = random.Random(4), 86_400_000_000
    changes = made_up_changes() + [("u1", "birthyear", "1990", START, "s"), ("u1", "birthyear", "199x", START + dt.timedelta(days=9), "s"),
                                   ("u2", "birthyear", "2020", START, "s"), ("u2", "birthyear", "1950", START + dt.timedelta(days=3), "s")]
    first = (START - EPOCH) // dt.timedelta(microseconds=1)
    events = [(rng.choice(["u1", "u2", "u3", "u99", None]), "x", first + rng.choice([0, 3, 9, rng.randrange(-2, 25)]) * day + rng.choice([0, 0, -1, 7, day // 3]), "s")
              for _ in range(500)] + [("u1", "x", None, "s")] * 2
    found = profiles.events_profile_as_of(spark.createDataFrame(events, USER_EVENTS_SCHEMA), spark.createDataFrame(changes, PROFILE_CHANGES_SCHEMA))
    assert Counter(map(tuple, found.collect())) == expected_labels(events, changes)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_tables(spark, data_dir, scratch, folder):
    folder = os.path.join(data_dir, folder)
    utc = lambda r: (*r[:3], r[3].astimezone(dt.timezone.utc), r[4])
    changes = [utc(r) for r in spark.read.schema(PROFILE_CHANGES_SCHEMA).parquet(f"{folder}/profile_changes.parquet").collect()]
    assert instants(jobs.profile_history(spark, folder, target=scratch).collect()) == periods(changes)
    events = [tuple(r) for r in spark.read.schema(USER_EVENTS_SCHEMA).parquet(f"{folder}/user_events.parquet").collect()]
    assert Counter(map(tuple, jobs.events_profile_as_of(spark, folder).collect())) == expected_labels(events, changes)
