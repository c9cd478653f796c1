"""Interleave sources so that every prefix of the output matches the target weights.

Uses proportionate-fair (Pfair) scheduling. Each source's documents are shuffled and grouped into
blocks. With weight w, block j (0-based) is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Each slot goes to the released block with the earliest deadline. No deadline is
missed, so after any t slots a source's slot count differs from w * t by less than one.

With integer weights, the schedule is periodic and its cycle length is the sum of the weights. One
cycle is computed in parallel, and documents are mapped to slots with arithmetic and a join.
The implementation uses only DataFrame and SQL expressions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gleanery.errors import DefinitionError
from gleanery.functions.text import quoted
from gleanery.operators.ordering import add_distributed_row_number
from gleanery.operators.skew import max_group_rows
from gleanery.workspace import stage

Weights = DataFrame | Mapping[str | None, int]

MAX_CYCLE = 20_000
SCHEDULE_COLUMNS = (
    "weight",
    "epoch",
    "block_no",
    "release",
    "deadline",
    "slot",
    "position",
)

_MIN_STRIPES = 256
# These two control how the cycle computation is partitioned. They do not affect the schedule.
_SLOTS_PER_CHUNK = 512
_SPLIT_FACTOR = 16
# A lane key is a prefixed source name, so it is never null and the default lane sorts last.
_NAMED, _UNNAMED = "0", "1"


def damped_weights(
    docs: DataFrame, source_column: str = "source", exponent: float = 0.5
) -> DataFrame:
    """Compute weights that downweight large sources and preserve the proportions of the rest.

    Returns one row per `source`, including null, with its document count as `weight`. For a source
    with r times the mean count, r > 1, the weight is r ** `exponent` times the mean, rounded up.
    With a block size of one document, the mix contains at least `weight` documents per source.
    """
    counts = docs.groupBy(
        F.col(quoted(source_column)).cast("string").alias("source")
    ).count()
    counts = stage(counts, "source-sizes")
    mean = counts.agg(F.avg("count")).first()[0] or 1.0
    damped = F.least(
        F.col("count"), F.ceil(mean * F.pow(F.col("count") / mean, exponent))
    )
    return counts.select("source", damped.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    source_column: str = "source",
    id_column: str = "doc_id",
    size_column: str | None = None,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mix, adding the `SCHEDULE_COLUMNS`.

    `weights` are relative integers: either a DataFrame of `source` and `weight` with any row count
    and any sum, or a mapping whose values, divided by their GCD, sum to at most `MAX_CYCLE`. Cost
    grows with that sum. The key None covers all unlisted sources as one group, including the null
    source. Weights for sources with no documents are ignored.

    `weight` is the source's normalized weight. `release`, `deadline` and `slot` refer to the
    document's block, and `position` is the 0-based sort key of the mix. Deadline ties are broken by
    source name, with None last.

    A block holds `block_size` documents. If `size_column` is set, for example to a token count,
    block size, weights and positions are measured in those units instead. Each document then counts
    as at least one unit and belongs to the block it starts in, so it can increase the error bound
    by its own size.

    The mix ends at the first slot whose source is exhausted after `epochs` passes; a source's last
    block may be partial. Documents scheduled past the end have a null `position`. All added columns
    are null for sources with no weight. A document gets an extra row for each later `epoch` in
    which it is used.

    Duplicate rows and null ids are treated as ordinary documents. Rows with the same id are
    consecutive within their source, ordered by a hash of all columns; text does not otherwise
    affect the order. Empty input gives an empty result. Existing columns with the same names as
    the added ones are replaced.
    """
    if min(block_size, epochs) < 1:
        raise DefinitionError("block_size and epochs must be at least 1")
    df = docs.select(
        F.struct("*").alias("doc"),
        _source_lane(source_column).alias("source"),
        F.xxhash64(F.lit(seed), quoted(id_column)).alias("draw"),
        _row_size(size_column).alias("units"),
    )
    sources, lanes = _assign_lanes(df, _build_lane_weights(docs.sparkSession, weights))
    cycle_length = _cycle_length(lanes)
    if isinstance(weights, Mapping) and cycle_length > MAX_CYCLE:
        raise DefinitionError(
            f"give weights that add up to more than {MAX_CYCLE} as a table"
        )

    cycle = stage(build_pfair_cycle(lanes), "cycle")
    turn = F.expr("block_no % share")
    slot = F.expr(f"block_no DIV share * {cycle_length} + cycle_slot")
    first_missing_block = F.expr(
        f"(size * {epochs:d} + {block_size - 1:d}) DIV {block_size:d}"
    )
    lane_ends = lanes.withColumn("block_no", first_missing_block).withColumn(
        "turn", turn
    )
    end_slot = lane_ends.join(cycle, ["lane", "turn"]).agg(F.min(slot)).first()[0] or 0

    scheduled = (
        _add_lane_offsets(
            df.join(stage(sources.join(lanes, "lane"), "source-lanes"), "source")
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("number", F.expr("number + epoch * size"))
        .withColumn("block_no", F.expr(f"number DIV {block_size:d}"))
        # Unweighted rows never match. Salt their join key with the block number to avoid skew.
        .withColumn("turn", F.coalesce(turn, "block_no"))
        .join(cycle, ["lane", "turn"], "left")
        .filter((F.col("epoch") == 0) | (slot < end_slot))
    )
    schedule = {
        "weight": F.expr(f"try_divide(share, {cycle_length})"),
        "epoch": F.when(slot.isNotNull(), F.col("epoch")),
        "block_no": F.when(slot.isNotNull(), F.col("block_no")),
        **_release_and_deadline("block_no", cycle_length),
        "slot": slot,
        "position": F.when(
            slot < end_slot, slot * block_size + F.col("number") % block_size
        ),
    }
    doc_columns = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in schedule
    ]
    return scheduled.select(
        *doc_columns, *(schedule[name].alias(name) for name in SCHEDULE_COLUMNS)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    source_column: str = "source",
    id_column: str = "doc_id",
    size_column: str | None = None,
    **options: int,
) -> DataFrame:
    """Return the rows that `schedule_sources` includes in the mix, unchanged and in mix order."""
    packed = docs.select(
        F.struct("*").alias("original"),
        F.col(quoted(source_column)).alias("source"),
        F.col(quoted(id_column)).alias("doc_id"),
        _row_size(size_column).alias("units"),
    )
    scheduled = schedule_sources(packed, weights, size_column="units", **options)
    return (
        scheduled.filter("position IS NOT NULL")
        .orderBy("position")
        .select("original.*")
    )


def build_pfair_cycle(lanes: DataFrame) -> DataFrame:
    """Build one earliest-deadline-first cycle, mapping each `cycle_slot` to a `lane` and `turn`.

    `lanes` holds each `lane` and its `share`. The output row count is the sum of the shares. A turn
    is a block's index within its lane for one cycle.

    Scheduling slot by slot is equivalent to ranking turns by deadline and lane, then assigning each
    the first free slot at or after its release. The set of slots used by a band of consecutive
    ranks is independent of the order within the band. Slots are therefore partitioned into
    progressively smaller bands, and sequential assignment is only needed within the smallest.
    """
    cycle_length = _cycle_length(lanes)
    chunk_size = min(_SLOTS_PER_CHUNK, max_group_rows(lanes))
    turns = stage(_rank_by_deadline(lanes, cycle_length, chunk_size), "turns")
    slots = lanes.sparkSession.range(cycle_length).selectExpr(
        "0L AS band", "id AS time"
    )
    width = chunk_size
    while width < cycle_length:
        width *= _SPLIT_FACTOR
    while width > chunk_size:
        width //= _SPLIT_FACTOR
        slots = stage(_allocate_slots(turns, slots, width, chunk_size), "slots")

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("rank", "release", "lane", "turn"))
    )
    queues = turns.groupBy(F.expr(f"rank DIV {chunk_size}").alias("band")).agg(
        sorted_turns.alias("queue")
    )
    bands = queues.join(
        slots.groupBy("band").agg(F.collect_list("time").alias("free")), "band"
    )
    first_free_slot = "array_min(filter(state.free, time -> time >= release))"
    # Use transform on a single-element array to bind the chosen slot to a variable.
    assign_slot = f"""transform(array({first_free_slot}), chosen -> struct(
        array_remove(state.free, chosen) AS free, concat(state.taken, array(chosen)) AS taken
        ))[0]"""
    initial_state = (
        "CAST(struct(free, array()) AS struct<free array<bigint>, taken array<bigint>>)"
    )
    assigned_slots = f"aggregate(queue.release, {initial_state}, (state, release) -> {assign_slot}).taken"
    assignments = bands.selectExpr("queue", f"{assigned_slots} AS taken").selectExpr(
        "inline_outer(arrays_zip(queue, taken))"
    )
    return assignments.selectExpr("taken AS cycle_slot", "queue.lane", "queue.turn")


def _rank_by_deadline(
    lanes: DataFrame, cycle_length: int, chunk_size: int
) -> DataFrame:
    """Return each `lane` and `turn` in a cycle with its `release` and 0-based deadline `rank`."""
    chunk_starts = F.expr(f"explode(sequence(0L, share - 1L, {chunk_size}L))")
    turns = (
        lanes.filter("share > 0")
        .select("lane", "share", chunk_starts.alias("first"))
        .repartition(
            lanes.sparkSession.sparkContext.defaultParallelism, "lane", "first"
        )
        .withColumn(
            "turn",
            F.expr(f"explode(sequence(first, least(first + {chunk_size}, share) - 1))"),
        )
        .withColumns(_release_and_deadline("turn", cycle_length))
    )
    ranked = add_distributed_row_number(
        turns.drop("share", "first"), [], ["deadline", "lane"]
    )
    return ranked.selectExpr("lane", "turn", "release", "position - 1 AS rank")


def _allocate_slots(
    turns: DataFrame, slots: DataFrame, width: int, chunk_size: int
) -> DataFrame:
    """Split each band into `_SPLIT_FACTOR` sub-bands of `width` ranks and allocate their slots.

    Each split point has a running balance: released turns ranked before the split, minus the band's
    slots so far. Those turns leave a slot free exactly when the balance reaches a new minimum below
    zero. A slot's sub-band index is the number of split points that leave it free. Balances are
    computed within chunks of `chunk_size` slots, and the totals and minimums of preceding chunks
    give the backlog of turns at the start of each chunk.
    """

    def split_exprs(template: str) -> list[Column]:
        return [F.expr(template.format(n=split)) for split in range(1, _SPLIT_FACTOR)]

    def over_clause(partition_by: str, order_by: str, frame_end: str) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    through_current_row = over_clause("band, stretch", "time", "CURRENT ROW")
    prior_rows = over_clause("band, stretch", "time", "1 PRECEDING")
    prior_chunks = over_clause("band", "stretch", "1 PRECEDING")
    releases = turns.selectExpr(
        f"rank DIV {width * _SPLIT_FACTOR} AS band",
        f"rank DIV {width} % {_SPLIT_FACTOR} AS part",
        "release AS time",
    )
    balances = (
        releases.unionByName(slots, allowMissingColumns=True)
        .groupBy("band", "time")
        .agg(
            F.expr("any(part IS NULL) AS is_slot"),
            *split_exprs("count_if(part < {n}) - count_if(part IS NULL) AS step{n}"),
        )
        .withColumn("stretch", F.expr(f"time DIV {chunk_size}"))
        .select(
            "*", *split_exprs(f"sum(step{{n}}) {through_current_row} AS balance{{n}}")
        )
    )
    backlog_template = f"start{{n}} - least(0, min(start{{n}} + low{{n}}) {prior_chunks}) AS waiting{{n}}"
    backlogs = (
        balances.groupBy("band", "stretch")
        .agg(
            *split_exprs("sum(step{n}) AS total{n}"),
            *split_exprs("min(balance{n}) AS low{n}"),
        )
        .select(
            "*",
            *split_exprs(f"coalesce(sum(total{{n}}) {prior_chunks}, 0) AS start{{n}}"),
        )
        .select("band", "stretch", *split_exprs(backlog_template))
    )
    sub_band = sum(split_exprs("int(balance{n} < least(low{n}, -waiting{n}))"))
    return (
        balances.select(
            "*", *split_exprs(f"min(balance{{n}}) {prior_rows} AS low{{n}}")
        )
        .filter("is_slot")
        .join(backlogs, ["band", "stretch"])
        .select((F.col("band") * _SPLIT_FACTOR + sub_band).alias("band"), "time")
    )


def _release_and_deadline(block_column: str, cycle_length: int) -> dict[str, Column]:
    # Use decimal because the product can overflow 64 bits when the cycle is as long as the corpus.
    numerator = f"CAST({block_column} AS decimal(19, 0)) * {cycle_length}"
    return {
        "release": F.expr(f"{numerator} DIV share"),
        "deadline": F.expr(f"({numerator} + {cycle_length} + share - 1) DIV share"),
    }


def _cycle_length(lanes: DataFrame) -> int:
    return lanes.agg(F.sum("share")).first()[0] or 0


def _source_lane(source_column: str) -> Column:
    named_lane = F.concat(F.lit(_NAMED), F.col(quoted(source_column)).cast("string"))
    return F.coalesce(named_lane, F.lit(_UNNAMED))


def _build_lane_weights(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return them as a DataFrame of `lane` and `weight`."""
    validation_error = DefinitionError(
        "weights must be whole numbers, not negative, and one per source"
    )
    if isinstance(weights, Mapping):
        if any(
            not isinstance(weight, int) or weight < 0 for weight in weights.values()
        ):
            raise validation_error
        names = F.lit(list(weights)).cast("array<string>")
        values = F.lit(list(weights.values())).cast("array<bigint>")
        entries = spark.range(1, numPartitions=1).select(
            F.inline(F.arrays_zip(names, values))
        )
        return entries.toDF("source", "weight").select(
            _source_lane("source").alias("lane"), "weight"
        )
    lane_weights = weights.select(_source_lane("source").alias("lane"), "weight")
    if not isinstance(lane_weights.schema[1].dataType, IntegralType):
        raise validation_error
    is_invalid = F.expr("count(*) > 1 OR coalesce(min(weight), -1) < 0")
    if (
        not lane_weights.groupBy("lane")
        .agg(is_invalid.alias("is_bad"))
        .filter("is_bad")
        .isEmpty()
    ):
        raise validation_error
    return lane_weights


def _assign_lanes(df: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each `source`'s `lane`, and each lane's row `count`, `size` in units and `share`.

    Shares are the weights divided by their GCD, or null for a lane with no weight.
    """
    source_stats = df.groupBy("source").agg(
        F.count("*").alias("count"), F.sum("units").alias("size")
    )
    with_lane = source_stats.join(
        weights.select("lane"), F.col("source") == F.col("lane"), "left"
    )
    sources = stage(with_lane.fillna({"lane": _UNNAMED}), "sources")
    totals = sources.groupBy("lane").agg(
        *(F.sum(name).alias(name) for name in ("count", "size"))
    )
    lanes = stage(totals.join(weights.filter("weight > 0"), "lane", "left"), "lanes")
    # Safe to collect: positive integers that sum to n have fewer than sqrt(2 * n) distinct values.
    divisor = math.gcd(*lanes.agg(F.collect_set("weight")).first()[0]) or 1
    shares = lanes.selectExpr("lane", "count", "size", f"weight DIV {divisor} AS share")
    return sources.select("source", "lane"), shares


def _row_size(size_column: str | None) -> Column:
    min_size = F.lit(1).cast("bigint")
    return (
        F.greatest(F.col(quoted(size_column)).cast("bigint"), min_size)
        if size_column
        else min_size
    )


def _add_lane_offsets(df: DataFrame) -> DataFrame:
    """Add `number`, the exclusive prefix sum of `units` within each lane, ordered by `draw`.

    Each lane is partitioned into hash ranges (stripes) small enough for one task. A stripe's offset
    is the total of the preceding stripes, which is computed without reading any wide columns.
    """
    n_stripes = f"greatest({_MIN_STRIPES}, count DIV {max_group_rows(df)})"
    striped = df.withColumn("stripe", F.expr(f"floor(draw / pow(2, 64) * {n_stripes})"))
    totals = striped.groupBy("lane", "stripe").agg(F.sum("units").alias("units"))
    offsets = totals.select(
        "lane", "stripe", _exclusive_prefix_sum(["lane"], "stripe").alias("offset")
    )
    joined = striped.join(stage(offsets, "offsets"), ["lane", "stripe"], "left")
    # Rows with the same id tie on `draw`. A content hash keeps their order stable on task retries.
    with_hash = joined.withColumn("content", F.xxhash64(F.col("doc").cast("string")))
    offset_in_stripe = _exclusive_prefix_sum(["lane", "stripe"], "draw", "content")
    return with_hash.withColumn("number", F.col("offset") + offset_in_stripe)


def _exclusive_prefix_sum(partition_by: Sequence[str], *order_by: str) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("units")
