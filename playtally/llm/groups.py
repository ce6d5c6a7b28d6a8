"""Skew-tolerant group aggregation, tiling and connected components, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, pmod, xxhash64

from playtally.operators.joins import Lookup, shuffle_join
from playtally.scratch import materialize
from playtally.session import num_shuffle_partitions

TILE_PAIR_KEYS = ("group", "low_tile", "high_tile")


def with_group_aggregates(
    df: DataFrame, key: str, salt_col: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add per-group aggregates to each row, specified as ``name=(function, SQL expression)``.

    The function must be ``sum``, ``min`` or ``max``. Groups are salted by ``salt_col`` so that skewed
    keys are aggregated and joined across many tasks. ``key`` must not be null, and the input is read twice.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_col), num_shuffle_partitions(df.sparkSession))
    )
    partial_aggs = (
        F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in aggs.items()
    )
    partial_df = salted_df.groupBy(key, "_salt").agg(*partial_aggs)
    final_aggs = (
        f"{func}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (func, _) in aggs.items()
    )
    return shuffle_join(
        salted_df.drop(*aggs),
        partial_df.selectExpr(key, "_salt", *final_aggs),
        [key, "_salt"],
    ).drop("_salt")


def assign_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Hash-partition each ``group`` by ``id`` into ``n_tiles`` tiles.

    ``load`` is the fraction of a tile's capacity that a row uses.
    """
    oversized_df = (
        members.groupBy("group")
        .agg(ceil(F.sum(load)).cast("int").alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    tiled_df = Lookup.of(oversized_df, "group").join(members).fillna({"n_tiles": 1})
    return tiled_df.withColumn("tile", F.expr("int(pmod(xxhash64(id), n_tiles))"))


def assign_tiles_by_core(members: DataFrame, load: Column) -> DataFrame:
    """Assign tiles like :func:`assign_tiles` when rows with the same ``core`` do not need to be compared.

    ``core`` is null for rows without one. In a multi-tile group, the last tiles are reserved for the
    largest core and are paired only with the tiles holding the remaining rows.
    """
    loads_df = members.groupBy("group", "core").agg(F.sum(load).alias("load"))
    largest = F.expr(
        "max(struct(load, core)) FILTER (WHERE core IS NOT NULL) AS largest"
    )
    oversized_df = (
        loads_df.groupBy("group")
        .agg(F.sum("load").alias("load"), largest)
        .filter("load > 1")
        .selectExpr(
            "group",
            "largest.core AS largest",
            "int(ceil(coalesce(largest.load, 0))) AS n_inner",
            "int(ceil(load - coalesce(largest.load, 0))) AS n_outer",
        )
    )
    tiled_df = (
        Lookup.of(oversized_df, "group")
        .join(members)
        .fillna({"n_inner": 0, "n_outer": 1})
        .selectExpr(
            *members.columns,
            "if(core = largest, n_outer, n_outer + n_inner) AS n_tiles",
            "int(if(core = largest, n_outer + pmod(xxhash64(id), n_inner), pmod(xxhash64(id), n_outer))) AS tile",
        )
    )
    return tiled_df.filter("n_tiles > 0")


def replicate_to_tile_pairs(tiled_df: DataFrame) -> DataFrame:
    """Replicate each row to pair its tile with each of the first ``n_tiles`` tiles in its group.

    Two rows whose tiles are paired appear together with different ``side`` values in exactly one tile pair.
    """
    return tiled_df.withColumn(
        "other", F.expr("explode(sequence(0, n_tiles - 1))")
    ).selectExpr(
        "* EXCEPT (tile, n_tiles, other)",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
        "if(tile = other, id, tile) AS side",
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "id", "other", least=("min", "other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for the nodes of the (id, other) edge list, labelling each component by its smallest id.

    Large-star and small-star steps alternate until the edges form stars (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). A path of length n converges in about log2(n) iterations.
    """
    directed_edges = edges.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    while True:
        directed_edges = materialize(directed_edges.distinct())
        symmetric_edges = directed_edges.union(directed_edges.select("other", "id"))
        nodes = symmetric_edges.groupBy("id").agg(
            F.min("other").alias("least"), count("*").alias("degree")
        )
        if nodes.filter("least < id AND degree > 1").isEmpty():
            return nodes.selectExpr("id", "least(id, least) AS component")
        large_star = _with_min_neighbour(symmetric_edges).filter("other > id")
        small_star = _with_min_neighbour(
            materialize(
                large_star.selectExpr("other AS id", "least(id, least) AS other")
            )
        )
        directed_edges = small_star.selectExpr(
            "if(other = least, id, other) AS id", "least AS other"
        )
