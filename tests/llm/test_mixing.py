import math
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest

from gleanery.errors import DefinitionError
from gleanery.llm import jobs
from gleanery.llm.mixing import (
    damped_weights,
    mix_sources,
    build_pfair_cycle,
    schedule_sources,
)
from tests.llm.support import collect_dicts
from tests.support.compare import assert_same_rows, executed_plan, collect_rows
from tests.support.frames import create_df

DOC_SOURCE_SCHEMA = "doc_id bigint, source string"


def documents(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_df(spark, DOC_SOURCE_SCHEMA, list(enumerate(sources)))


def cycle_lanes(spark, shares):
    cycle = build_pfair_cycle(
        create_df(spark, "lane int, share bigint", list(enumerate(shares)))
    )
    return [lane for _, lane, _ in sorted(collect_rows(cycle))]


def earliest_deadline_first(shares, num_slots):
    """Yield each slot's lane using a sequential reference implementation of EDF scheduling."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    slot_counts = Counter()
    for slot in range(num_slots):
        _, lane = min(
            (math.ceil((slot_counts[lane] + 1) / weight), lane)
            for lane, weight in enumerate(weights)
            if weight and math.floor(slot_counts[lane] / weight) <= slot
        )
        slot_counts[lane] += 1
        yield lane


def assert_proportionate(rows):
    """Assert slots are contiguous and in their windows, and each source's lag is under a block."""
    blocks = {row["slot"]: row for row in rows if row["position"] is not None}
    assert sorted(blocks) == list(range(len(blocks)))
    weights = {row["source"]: row["weight"] for row in blocks.values()}
    slot_counts = Counter()
    for slot, row in sorted(blocks.items()):
        assert row["release"] <= slot < row["deadline"]
        slot_counts[row["source"]] += 1
        assert all(
            abs(slot_counts[source] - w * (slot + 1)) < 1
            for source, w in weights.items()
        )


@pytest.mark.parametrize(
    "shares", [[1], [3, 0, 2], [50, 1, 1, 1, 1, 1], [7, 11, 13, 2, 40]]
)
def test_repeated_cycle_matches_earliest_deadline_first(spark, shares):
    assert cycle_lanes(spark, shares) * 3 == list(
        earliest_deadline_first(shares, 3 * sum(shares))
    )


def test_distributed_cycle_matches_earliest_deadline_first(spark, as_if_huge):
    shares = [1, 170, 2, 3, 1, 61, 5, 1, 1, 17, 2, 29, 8, 1]
    assert cycle_lanes(spark, shares) == list(
        earliest_deadline_first(shares, sum(shares))
    )


def test_lag_stays_under_one_block_with_many_small_sources(spark):
    sizes = {f"site {n}": 3 + n % 3 for n in range(600)}
    docs = documents(spark, {"hot": 1_200, **sizes})
    rows = collect_dicts(schedule_sources(docs, damped_weights(docs)))
    damped = {"hot": 85, **sizes}
    shares = {source: size / sum(damped.values()) for source, size in damped.items()}
    assert {row["source"]: row["weight"] for row in rows} == pytest.approx(shares)
    assert all(row["position"] is not None for row in rows if row["source"] != "hot")
    assert_proportionate(rows)


def test_schedules_corpus_without_python_udfs(spark, corpus):
    schedule = jobs.source_schedule(spark, str(corpus))
    rows = collect_dicts(schedule)
    assert sorted(row["doc_id"] for row in rows) == list(range(1_000))
    assert_proportionate(rows)
    assert not re.search("Python|Pandas|Arrow", executed_plan(schedule))


def test_mix_stops_when_a_source_is_exhausted(spark, as_if_huge):
    docs = documents(spark, {"hot": 900, "b": 61, "c": 40, "unweighted": 2})
    weights = {"hot": 10, "b": 6, "c": 2, "absent": 9}
    rows = collect_dicts(schedule_sources(docs, weights, block_size=4))
    assert len(rows) == 1_003
    assert_proportionate(rows)
    mixed = [row for row in rows if row["position"] is not None]
    assert len({row["position"] for row in mixed}) == len(mixed)
    assert Counter(row["source"] for row in mixed) == {"b": 61, "c": 20, "hot": 108}
    assert {row["slot"] for row in rows if row["source"] == "unweighted"} == {None}


def test_supports_weighting_by_token_count(spark):
    rows = [(n, "long", 40) for n in range(50)] + [
        (n, "short", n % 4 or None) for n in range(400)
    ]
    docs = create_df(spark, f"{DOC_SOURCE_SCHEMA}, n_tokens int", rows)
    mixed = mix_sources(
        docs, {"long": 1, "short": 1}, size_column="n_tokens", block_size=100
    )
    deltas = [
        (size or 1) * (1 if source == "long" else -1)
        for _, source, size in collect_rows(mixed)
    ]
    assert len(deltas) > 400 and all(
        abs(imbalance) < 100 + 40 for imbalance in accumulate(deltas)
    )


def test_small_sources_repeat_once_per_epoch(spark):
    docs = documents(spark, {"a": 30, "b": 5})
    mixed = collect_rows(mix_sources(docs, {"a": 1, "b": 1}, epochs=3))
    assert [source for _, source in mixed] == ["a", "b"] * 15 + ["a"]
    assert {n for (_, source), n in Counter(mixed).items() if source == "b"} == {3}


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, {"a": 40, "b": 20})
    weights = {"a": 2, "b": 1}
    mixed = collect_rows(mix_sources(docs, weights))
    assert len(mixed) == 60 and mixed == collect_rows(
        mix_sources(docs.repartition(5), weights)
    )
    assert mixed != collect_rows(mix_sources(docs, weights, seed=1))


def test_damped_weights_downweight_only_the_dominant_source(spark):
    docs = documents(spark, {"hot": 800, "a": 100, "b": 92, "tiny": 5, None: 3})
    weights = dict(collect_rows(damped_weights(docs)))
    assert weights == {"hot": 400, "a": 100, "b": 92, "tiny": 5, None: 3}


def test_rare_sources_are_fully_retained_in_large_table(spark):
    sizes = {"rare": 2, None: 1, **{f"site {n}": 1_100 for n in range(20)}}
    docs = documents(spark, sizes)
    mixed = collect_rows(mix_sources(docs, damped_weights(docs)))
    counts = Counter(source for _, source in mixed)
    assert (counts.pop("rare", 0), counts.pop(None, 0)) == (2, 1)
    assert len(counts) == 20 and min(counts.values()) >= math.sqrt(
        1_100 * sum(sizes.values()) / 22
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    schema = f"{DOC_SOURCE_SCHEMA}, text string, slot string, doc int, `lane.x` int"
    rows = [(None, None, None, "s", 1, 2)] * 2 + [
        (1, "a", "long " * 200_000, "s", 1, 2)
    ] * 2
    docs = create_df(spark, schema, rows)
    weights = {"a": 1, None: 1}
    assert collect_rows(mix_sources(docs, weights)) == [rows[2], rows[0]] * 2
    scheduled = collect_dicts(schedule_sources(docs, weights))
    assert sorted((row["slot"], row["lane.x"]) for row in scheduled) == [
        (n, 2) for n in range(4)
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_df(spark, DOC_SOURCE_SCHEMA, [])
    assert collect_rows(mix_sources(empty_df, damped_weights(empty_df))) == []


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}, {"a": 30_001, "b": 2}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(DefinitionError):
        schedule_sources(documents(spark, {"a": 1, "b": 1}), weights)


@pytest.mark.parametrize(
    ("kind", "values"),
    [("int", [-1]), ("int", [None]), ("int", [1, 2]), ("double", [0.5])],
)
def test_rejects_invalid_weight_tables(spark, kind, values):
    weights = create_df(
        spark, f"source string, weight {kind}", [("a", value) for value in values]
    )
    with pytest.raises(DefinitionError):
        schedule_sources(documents(spark, {"a": 1}), weights)


def test_positions_of_duplicate_ids_are_independent_of_input_order(spark):
    rows = [(doc_id, "a", f"text {n}") for doc_id in (None, 7) for n in range(20)]
    forward_df, reversed_df = (
        schedule_sources(
            create_df(spark, "doc_id bigint, source string, text string", docs),
            {"a": 1},
        )
        for docs in (rows, rows[::-1])
    )
    assert_same_rows(collect_rows(forward_df), collect_rows(reversed_df))
