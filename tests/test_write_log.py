"""Tests that applying the write log with set-based operations matches sequential replay."""

import random

import pytest

from tests.support import to_sorted_tuples
from vicinal import Collection, Schema, scalar_field
from vicinal.loading import resume_log
from vicinal.plans.scratch import local_frame

SCHEMA = Schema(
    [scalar_field("title", "string"), scalar_field("year", "int32", nullable=True)]
)
LOG_COLUMNS = (
    "seq long, op string, pk string, set_fields array<string>, title string, year int"
)
KEYS = [f"k{i}" for i in range(400)]
INITIAL_ROWS = [(key, "stored", 2000) for key in KEYS[:40:2]]


def generate_write_log(seed, length=1500):
    rng = random.Random(seed)
    return [
        (
            seq,
            rng.choice(
                ["insert", "upsert", "update", "update", "delete", "merge", None]
            ),
            rng.choice(rng.choice([["k0"], KEYS[:40], [*KEYS, *["", None] * 20]])),
            rng.choice(
                [
                    None,
                    [],
                    ["title"],
                    ["year", "year", "other"],
                    ["title", "year", None],
                ]
            ),
            rng.choice([None, f"t{seq}", f"t{seq}"]),
            rng.choice([None, seq]),
        )
        for seq in sorted(rng.sample(range(-(10**6), 10**6), length))
    ]


def replay_sequentially(log):
    """Apply the writes one at a time and return the final documents and the rejected writes."""
    state = {key: {"title": title, "year": year} for key, title, year in INITIAL_ROWS}
    rejected = []
    for seq, op, key, set_fields, title, year in log:
        values = {"title": title, "year": year}
        if op in ("update", "delete"):
            set_fields = set_fields if op == "update" and set_fields else ()
            values = {
                name: value for name, value in values.items() if name in set_fields
            }
        if op in ("merge", None) or not key or values.get("title", "") is None:
            rejected.append((seq, "invalid_argument"))
        elif op == "insert" and key in state:
            rejected.append((seq, "already_exists"))
        elif op == "update" and key not in state:
            rejected.append((seq, "not_found"))
        elif op == "delete":
            state.pop(key, None)
        else:
            state[key] = state.get(key, {}) | values
    return (
        sorted((key, doc["title"], doc["year"]) for key, doc in state.items()),
        rejected,
    )


@pytest.fixture
def collection(either, path):
    initial_df = local_frame(either, INITIAL_ROWS, "pk string, title string, year int")
    return Collection.create(either, path, SCHEMA, initial_df)


def test_apply_log_handles_out_of_order_and_duplicate_writes(collection):
    log = generate_write_log(seed=1)
    shuffled_log = random.Random(2).sample(log + log[::9], len(log + log[::9]))
    report = collection.apply_log(
        local_frame(collection.spark, shuffled_log, LOG_COLUMNS), "seq"
    )
    expected_docs, rejected = replay_sequentially(log)
    assert to_sorted_tuples(collection.reopen().documents()) == expected_docs
    assert (
        to_sorted_tuples(report.refused().select("_sequence", "_outcome")) == rejected
    )
    assert (report.success_count, report.error_count) == (
        len(log) - len(rejected),
        len(rejected),
    )


def test_resume_log_applies_each_write_exactly_once(collection):
    log = generate_write_log(seed=3)
    log_snapshots = (
        local_frame(collection.spark, log[:end], LOG_COLUMNS)
        for end in (700, 1500, 1500)
    )
    reports = [
        resume_log(collection.reopen(), log_df, "seq") for log_df in log_snapshots
    ]
    expected_docs, rejected = replay_sequentially(log)
    assert reports[-1] is None
    assert to_sorted_tuples(collection.reopen().documents()) == expected_docs
    assert (
        to_sorted_tuples(collection.reopen().refused().select("_sequence", "_outcome"))
        == rejected
    )
