"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are sampled in a seeded random order, over repeated passes, until its target
is met. The samples are grouped into blocks, which gives the source an exact quota. A binary tree
over the output shards then splits the quotas: each node assigns its left child a random sample of
its blocks, without replacement. The shards thus get the composition that a global shuffle of all
blocks would give, and disjoint ranges of each source's permuted blocks, which they shuffle locally.
Only built-in Spark functions are used, and all randomness comes from hashing the seed.

Sources may be of any size and number. A node is stored as rows of at most ``GROUP_SIZE`` sources.
Its sample is first split among these groups, recursively if needed, and then within each group.

Null text has size 0, and a null source is treated as a separate source. Rows with a null id are
dropped and the rest are deduplicated by id. Documents are never truncated, so a source misses its
target by at most half a document. Input with no rows or no words produces an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_count, struct

from hubsync.llm.corpus import WORD_PATTERN, deduplicate_by_doc_id
from hubsync.llm.scans import prefix_scan
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.numbering import number_rows
from hubsync.session import MAX_PARTITIONS, create_report_df, stage

GROUP_SIZE = 64

# A prime larger than any quota, so that multiplying by it permutes a source's blocks.
_STRIDE = 1_000_000_000_039
_LEVELS_PER_STAGE = 4
_SHARD_POSITIONS_TYPE = "array<struct<shard:bigint,position:int>>"
_GROUP_KEYS = ["low", "high", "group"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for weighting, sampling and sharding sources.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence cycled
    over the sorted sources, nulls last. The total target is ``volume`` times the corpus word count.
    Each source is capped at ``max_passes`` times its own word count, and the excess is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_passes: int = 2
    block_documents: int = 16
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or not all(
            0 <= value < inf for value in (*weights, self.volume)
        ):
            raise ValueError(
                "Weights and volume must be finite, not negative, and one weight > 0."
            )
        if min(self.max_passes, self.block_documents, self.shard_blocks) < 1:
            raise ValueError(
                "max_passes, block_documents and shard_blocks must be at least 1."
            )


def mix_documents(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix with one row per sample, partitioned by shard and sorted by position.

    All columns are kept, and three are added or replaced: ``shard``, ``position`` and ``places``.
    On a document's first sample, ``places`` lists the shard and position of all its samples; on the
    others it is empty.
    """
    docs = deduplicate_by_doc_id(docs).drop("shard", "position", "places")
    sizes = _stage_document_sizes(docs)
    plan = plan_mix(sizes, compute_source_targets(sizes, recipe), recipe)
    positions_sql = "sort_array(collect_list(struct(shard, position))) AS places"
    shard_positions = stage(aggregate_by(plan, ["doc_id"], positions_sql), "plan")
    doc_structs = docs.select("doc_id", struct("*").alias("row"))
    samples = doc_structs.join(
        shard_positions.hint("shuffle_hash"), "doc_id"
    ).selectExpr("row", "places", "posexplode(places) AS (repeat, place)")
    mix = samples.selectExpr(
        "row.*", "place.*", "IF(repeat = 0, places, array()) AS places"
    )
    return _partition_and_sort_by_shard(
        mix, shard_positions.selectExpr("max(element_at(places, -1).shard)").first()[0]
    )


def get_sampled_documents(mix: DataFrame) -> DataFrame:
    """Return each sampled document once, so that expensive work runs before ``inline(places)``.

    Rows that don't come from a mix are all kept, each with a single null shard and position.
    """
    default_sql = f"CAST(array(struct(NULL, NULL)) AS {_SHARD_POSITIONS_TYPE})"
    positions_sql = (
        f"coalesce(places, {default_sql})"
        if ("places", _SHARD_POSITIONS_TYPE) in mix.dtypes
        else default_sql
    )
    return mix.withColumn("places", expr(positions_sql)).filter("size(places) > 0")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a materialized mix to a new directory as Parquet, sorted by ``position`` per shard.

    File N holds ``shard`` N. Beyond ``MAX_PARTITIONS`` shards, consecutive shards share a file.
    """
    _partition_and_sort_by_shard(
        df, df.selectExpr("max(shard)").first()[0]
    ).write.parquet(path)


def _partition_and_sort_by_shard(df: DataFrame, last_shard: int | None) -> DataFrame:
    num_shards = (last_shard or 0) + 1
    num_partitions = min(num_shards, MAX_PARTITIONS)
    partitioned = df.repartitionById(
        num_partitions, expr(f"int(shard * {num_partitions} DIV {num_shards})")
    )
    return partitioned.sortWithinPartitions("shard", "position")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words per document, ignoring other columns."""
    return _stage_document_sizes(
        deduplicate_by_doc_id(docs.select("doc_id", "text", "source"))
    )


def _stage_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return stage(docs.select("doc_id", "source", word_count.alias("size")), "sizes")


def compute_source_targets(
    sizes: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return each source's ``number``, ``documents``, ``source_size`` and ``target`` in words.

    Sources reach their caps in order of cap / weight. Each gives an estimate of the words per unit
    of weight by assuming that only the sources before it are capped; the maximum is the true value.
    Weights are summed as decimals so that the result doesn't depend on summation order.
    """
    sources = aggregate_by(
        sizes, ["source"], "count(*) AS documents", "sum(size) AS source_size"
    )
    keyed = sources.selectExpr("*", "0 AS corpus", "source IS NULL AS unnamed")
    numbered = number_rows(keyed, ["corpus"], ["unnamed", "source"], "number")
    weighted = _with_weight(numbered, recipe.weights).selectExpr(
        *sources.columns,
        "int(number) AS number",
        "CAST(weight AS decimal(38, 18)) AS weight",
        f"IF(weight > 0, {recipe.max_passes} * source_size, 0) AS cap",
        "-try_divide(source_size, weight) AS last_capped_first",
    )
    weighted = stage(weighted, "sources")
    aggregations = ("coalesce(sum(source_size), 0)", "coalesce(sum(cap), 0)")
    total_words, total_cap = aggregate_by(weighted, [], *aggregations).first()
    cumulative = prefix_scan(
        weighted, [], ["last_capped_first", "number"], sums=["cap", "weight"]
    )
    remaining_words_sql = (
        f"{float(recipe.volume)}D * {total_words} - ({total_cap} - cap_before - cap)"
    )
    estimate_sql = f"try_divide({remaining_words_sql}, double(weight_before + weight))"
    words_per_weight = cumulative.selectExpr(
        f"coalesce(max({estimate_sql}), 0)"
    ).first()[0]
    target_sql = f"least(double(cap), double(weight) * {words_per_weight}D) AS target"
    return weighted.selectExpr(*sources.columns, "number", target_sql)


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if not isinstance(weights, Mapping):
        weight_array = lit([float(weight) for weight in weights])
        return sources.withColumn("weight", weight_array[col("number") % len(weights)])
    records = (
        {"named": source, "weight": float(weight)} for source, weight in weights.items()
    )
    source_weights = create_report_df(
        sources.sparkSession, records, "named string, weight double"
    )
    return sources.join(source_weights, expr("source <=> named"), "left").fillna(
        0.0, "weight"
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return each sample's ``doc_id``, ``size`` and 0-based ``pass``, ``shard`` and ``position``."""
    samples = stage(_sample_documents(sizes, targets, recipe), "draws")
    quotas = aggregate_by(samples, ["number"], "max(block) + 1 AS quota")
    slot_ranges = split_quotas(quotas, recipe.shard_blocks, recipe.seed)
    slots = slot_ranges.selectExpr(
        "*", "explode(sequence(first, first + blocks - 1)) AS slot"
    )
    permutation_sql = (
        f"CAST(slot AS decimal(19)) * {_STRIDE} + xxhash64({recipe.seed}, number)"
    )
    shard_assignments = slots.selectExpr(
        "shard", "number", f"CAST(pmod({permutation_sql}, quota) AS long) AS block"
    )
    window_sql = f"PARTITION BY shard ORDER BY xxhash64({recipe.seed}, pass, doc_id), doc_id, pass"
    return samples.join(
        shard_assignments.hint("shuffle_hash"), ["number", "block"]
    ).selectExpr(
        "doc_id",
        "size",
        "pass",
        "shard",
        f"row_number() OVER ({window_sql}) - 1 AS position",
    )


def _sample_documents(
    sizes: DataFrame, targets: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Sample a document in each pass where its cumulative midpoint is below the source's target."""
    keyed = sizes.selectExpr(
        "*", f"xxhash64({recipe.seed}, doc_id) AS lot", "1 AS rows"
    )
    cumulative = prefix_scan(
        keyed, ["source"], ["lot", "doc_id"], sums=["size", "rows"]
    )
    joined = cumulative.join(
        targets.withColumnRenamed("source", "named"), expr("source <=> named")
    )
    num_passes_sql = (
        "CAST(ceil(try_divide(target - size_before - size / 2, source_size)) AS int)"
    )
    samples = joined.selectExpr(
        "*", f"posexplode(array_repeat(true, {num_passes_sql})) AS (pass, drawn)"
    )
    block_sql = (
        f"(pass * documents + rows_before) DIV {recipe.block_documents} AS block"
    )
    return samples.selectExpr("doc_id", "size", "pass", "number", block_sql)


def split_quotas(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Distribute each source's ``quota`` over balanced shards of at most ``shard_blocks`` blocks.

    Sources are identified by ``number``. Returns one row per shard and source in it: ``shard``,
    ``number``, ``quota``, and the start (``first``) and length (``blocks``) of its slot range.
    """
    full_range_sql = (
        "named_struct('number', number, 'quota', quota, 'first', 0L, 'blocks', quota)"
    )
    parts_sql = f"sort_array(collect_list({full_range_sql})) AS parts"
    root = aggregate_by(
        quotas, [f"number DIV {GROUP_SIZE} AS group"], parts_sql, "sum(quota) AS total"
    )
    root = stage(root, "quotas")
    totals = root.selectExpr("coalesce(sum(total), 0)", "coalesce(max(group), 0) + 1")
    num_blocks, num_groups = totals.first()
    num_shards = max(1, -(-num_blocks // shard_blocks))
    left_blocks_sql = f"(low + high) DIV 2 * {num_blocks} DIV {num_shards} - low * {num_blocks} DIV {num_shards}"
    shuffle_partitions = int(
        quotas.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    nodes = root.selectExpr("0L AS low", f"{num_shards}L AS high", "group", "parts")
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(
            _sample_left_blocks(nodes, num_groups, left_blocks_sql, str(seed))
        )
        # Always stage nodes with multiple groups, because they are read once per tier.
        if num_groups > 1 or level % _LEVELS_PER_STAGE == 0:
            nodes = stage(
                nodes.repartition(
                    min(num_groups << level, shuffle_partitions), *_GROUP_KEYS
                ),
                "quotas",
            )
    return nodes.selectExpr("low AS shard", "inline(parts)")


def _sample_left_blocks(
    nodes: DataFrame, num_groups: int, left_blocks_sql: str, seed: str
) -> DataFrame:
    """Add ``drawn``: the number of blocks each of a group's ``parts`` assigns to the left child.

    A node covers the shards in ``[low, high)``. Its groups form the parts of the next tier, which
    determines the sample size of each group. That sample is then drawn part by part from the
    remaining unassigned blocks.
    """
    nodes = nodes.selectExpr(
        "*", "aggregate(parts, 0L, (sum, part) -> sum + part.blocks) AS pool"
    )
    if num_groups == 1:
        nodes = nodes.selectExpr("*", f"{left_blocks_sql} AS wanted")
    else:
        parent_tier = aggregate_by(
            nodes.selectExpr(
                "low", "high", "struct(group AS number, pool AS blocks) AS part"
            ),
            ["low", "high", f"part.number DIV {GROUP_SIZE} AS group"],
            "sort_array(collect_list(part)) AS parts",
        )
        parent_tier = _sample_left_blocks(
            parent_tier,
            -(-num_groups // GROUP_SIZE),
            left_blocks_sql,
            f"{seed}, 'tier'",
        )
        sample_sizes_sql = "zip_with(parts, drawn, (part, n) -> struct(part.number AS group, n AS wanted))"
        sample_sizes = parent_tier.selectExpr(
            "low", "high", f"inline({sample_sizes_sql})"
        )
        nodes = nodes.join(sample_sizes.hint("merge"), _GROUP_KEYS)
    draw_sql = _hypergeometric_sample_sql(
        "s.pool", "part.blocks", "s.wanted", f"{seed}, low, high, part.number"
    )
    sample_sql = f"""aggregate(
        parts,
        named_struct('pool', pool, 'wanted', wanted, 'drawn', CAST(array() AS array<long>)),
        (s, part) -> transform(array({draw_sql}), n -> named_struct(
            'pool', s.pool - part.blocks, 'wanted', s.wanted - n, 'drawn', s.drawn || array(n)))[0],
        s -> s.drawn)"""
    return nodes.selectExpr(*_GROUP_KEYS, "parts", f"{sample_sql} AS drawn")


def _split_nodes(sampled_nodes: DataFrame) -> DataFrame:
    """Split each group between its node's left and right children, dropping empty results."""
    midpoint_sql = "(low + high) DIV 2"
    left_sql = _child_node_sql("low", midpoint_sql, "part.first", "n")
    right_sql = _child_node_sql(
        midpoint_sql, "high", "part.first + n", "part.blocks - n"
    )
    children_sql = (
        f"filter(array({left_sql}, {right_sql}), half -> size(half.parts) > 0)"
    )
    return sampled_nodes.selectExpr(f"inline({children_sql})")


def _child_node_sql(low: str, high: str, first_slot: str, num_blocks: str) -> str:
    source_fields = "part.number AS number, part.quota AS quota"
    part_sql = f"struct({source_fields}, {first_slot} AS first, {num_blocks} AS blocks)"
    parts_sql = f"filter(zip_with(parts, drawn, (part, n) -> {part_sql}), part -> part.blocks > 0)"
    return f"named_struct('low', {low}, 'high', {high}, 'group', group, 'parts', {parts_sql})"


def _hypergeometric_sample_sql(
    population: str, successes: str, draws: str, seed: str
) -> str:
    """Build SQL that samples how many ``successes`` occur in ``draws`` from a ``population``.

    Uses the Gumbel-max trick: pick the count with the highest log probability after adding Gumbel
    noise. By Hoeffding's bound, the counts not evaluated have a total probability below 1e-21.
    """
    mean = f"{successes} / {population} * {draws}"
    max_deviation = f"5 * sqrt(least({successes}, {draws}))"
    lower_bound = f"greatest(0, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {max_deviation}))"
    remaining_failures = f"{population} - {successes} - {draws} + k"
    pmf_ratio = (
        f"({successes} - k) / (k + 1) * ({draws} - k) / ({remaining_failures} + 1)"
    )
    uniform = f"(shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {2**52}"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log', 0D, 'best', named_struct('noisy', double('-inf'), 'k', 0L)),
        (a, k) -> named_struct(
            'log', a.log + ln({pmf_ratio}),
            'best', greatest(a.best, named_struct('noisy', a.log - ln(-ln({uniform})), 'k', k))),
        a -> a.best.k)"""
