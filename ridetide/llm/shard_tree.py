"""Randomly assign blocks from several sources to shards, in pure Spark SQL and without a global sort.

The root of a binary tree holds all shards and every source's block quota. Each node assigns half of its shards
to each child and splits its quotas by multivariate hypergeometric sampling, which is equivalent to a uniform
random shuffle. Each leaf therefore gets a count and a range of sample indices per source. A keyed permutation
maps those indices to blocks, so no block is assigned twice, and each shard then orders its own blocks randomly.

All randomness is derived by hashing the seed, so reruns and recomputed tasks produce the same assignment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetide.operators.relational import with_non_inlined_columns
from ridetide.runtime import spread

# Outcomes more than _TAIL_CUTOFF * (stddev + 1) from the mean have negligible probability at double precision.
_TAIL_CUTOFF = 10

_PERMUTATION_ROUNDS = 48

# Number of tree levels a task expands before the nodes are repartitioned.
_LEVELS_PER_STAGE = 6


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def hypergeometric_sql(population: str, successes: str, draws: str, key: str) -> str:
    """Build SQL that samples the number of successes in `draws` draws from a population without replacement.

    Each outcome's log-probability is computed from the previous one. Adding Gumbel noise, hashed from
    `key`, and taking the argmax gives an exact sample (the Gumbel-max trick).
    """
    success_rate = f"({successes}) / greatest({population}, 1)"
    variance = f"({draws}) * {success_rate} * (1 - {success_rate}) * ({population} - ({draws})) / greatest({population} - 1, 1)"
    margin = f"{_TAIL_CUTOFF} * (sqrt({variance}) + 1)"
    low = f"greatest(0, {draws} + {successes} - {population}, floor(double({draws}) * {success_rate} - {margin}))"
    high = f"least({draws}, {successes}, ceil(double({draws}) * {success_rate} + {margin}))"
    pmf_ratio = f"({successes} - k + 1) / k * ({draws} - k + 1) / ({population} - {successes} - {draws} + k)"
    noise = f"-ln(-ln((shiftrightunsigned(xxhash64({key}, k), 12) + 0.5D) / {2**52}))"
    step = _let_sql(
        "chance",
        f"if(run.best.k < 0, 0D, run.chance + ln({pmf_ratio}))",
        f"named_struct('chance', chance, 'best', greatest(run.best, named_struct('value', chance + {noise}, 'k', k)))",
    )
    initial_state = "named_struct('chance', 0D, 'best', named_struct('value', double('-inf'), 'k', -1L))"
    return f"aggregate(sequence({low}, {high}), {initial_state}, (run, k) -> {step}, run -> run.best.k)"


def permutation_sql(index: str, size: str, key: str) -> str:
    """Build SQL for a keyed permutation of [0, `size`) using swap-or-not (Hoang, Morris and Rogaway, 2012)."""
    partner = f"pmod(pmod(xxhash64({key}, step), {size}) - x, {size})"
    swapped = f"if(xxhash64({key}, step, greatest(x, {partner})) < 0, {partner}, x)"
    return f"aggregate(sequence(1, {_PERMUTATION_ROUNDS}), {index}, (x, step) -> {swapped})"


def _split_nodes(
    nodes: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each node, covering shards [`low`, `high`), into its children. A leaf becomes its own right child."""

    def block_count_sql(end_shard: str) -> str:
        blocks_per_shard, remainder = divmod(n_blocks, n_shards)
        return f"(({end_shard} - low) * {blocks_per_shard}L + least({end_shard}, {remainder}) - least(low, {remainder}))"

    middle = "((low + high) div 2)"
    population = block_count_sql("high")
    draws = block_count_sql(middle)
    initial_state = f"named_struct('population', {population}, 'draws', {draws}, 'taken', array_repeat(0L, 0))"
    step = _let_sql(
        "drawn",
        hypergeometric_sql(
            "urn.population",
            "quota",
            "urn.draws",
            f"{seed}, low, high, size(urn.taken)",
        ),
        "struct(urn.population - quota AS population, urn.draws - drawn AS draws, urn.taken || array(drawn) AS taken)",
    )
    left_child = f"struct(low, {middle} AS high, firsts, taken AS quotas)"
    right_child = (
        f"struct({middle} AS low, high, zip_with(firsts, taken, (a, b) -> a + b) AS firsts,"
        " zip_with(quotas, taken, (a, b) -> a - b) AS quotas)"
    )
    sampled = with_non_inlined_columns(
        nodes, taken=f"aggregate(quotas, {initial_state}, (urn, quota) -> {step}).taken"
    )
    return sampled.selectExpr(f"inline(array({left_child}, {right_child}))").where(
        "low < high"
    )


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return each block's `source_number`, `block`, `shard` and `position`, given `source_number` and `n_blocks` rows.

    Sources must be numbered consecutively from 0. Shard sizes are at most `shard_blocks` and differ by at most one.
    """
    n_blocks = quotas.agg(F.sum("n_blocks")).first()[0] or 0
    n_shards = max(-(-n_blocks // shard_blocks), 1)
    root = quotas.agg(
        F.expr(
            "sort_array(collect_list(struct(source_number, n_blocks))).n_blocks AS quotas"
        )
    )
    nodes = root.selectExpr(
        "0L AS low",
        f"{n_shards}L AS high",
        "array_repeat(0L, size(quotas)) AS firsts",
        "quotas",
    )
    for level in range((n_shards - 1).bit_length()):
        should_repartition = level and not level % _LEVELS_PER_STAGE
        nodes = _split_nodes(
            spread(nodes, "low") if should_repartition else nodes,
            n_blocks,
            n_shards,
            seed,
        )
    ranges = nodes.selectExpr(
        "low AS shard",
        "posexplode(arrays_zip(firsts, quotas)) AS (source_number, share)",
    )
    ranges = ranges.where("share.quotas > 0").join(
        quotas.select("source_number", "n_blocks"), "source_number"
    )
    draw_sql = (
        "explode(sequence(share.firsts, share.firsts + share.quotas - 1)) AS draw"
    )
    block_sql = permutation_sql("draw", "n_blocks", f"{seed}, source_number")
    blocks = (
        spread(ranges, "shard")
        .selectExpr("*", draw_sql)
        .selectExpr("source_number", f"{block_sql} AS block", "shard")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "shard", "source_number", "block")
    )
    return blocks.withColumn("position", F.row_number().over(shard_window) - 1)
