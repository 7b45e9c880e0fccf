"""Audit replicas of a WARC collection with Merkle trees.

A file's leaves are its record hashes. A level-0 node hashes, in order, the leaves that start in one offset
range; each higher node hashes ``fan_out`` consecutive ranges; the root hashes all remaining nodes.
Nodes are addressed by offset, so a corrupt record does not renumber those after it. The audit descends
from the roots to the records, following only the branches where the replicas disagree.
"""

import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from shelfpulse.llm.warc import hash_records
from shelfpulse.sources.scratch import materialize


@dataclass(frozen=True)
class TreeShape:
    """Tree dimensions: level-0 nodes span ``range_bytes``, and ``levels`` includes the root. Defaults cover 1 GiB."""

    range_bytes: int = 2**15
    fan_out: int = 32
    levels: int = 4

    def parent(self, level: int) -> Column:
        """Map a node's ``position`` (the offset, for a leaf) to the position of its parent at ``level``."""
        if level == self.levels - 1:
            return lit(0).cast("bigint")
        return expr(f"position div {self.fan_out if level else self.range_bytes}")


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized trees for every file in the ``replicas``: the ``leaves`` and all ``levels`` up to the roots."""

    replicas: list[str]
    shape: TreeShape
    leaves: DataFrame
    levels: list[DataFrame]


def _build_parent_level(children: DataFrame, level: int, shape: TreeShape) -> DataFrame:
    sorted_children = sort_array(collect_list(struct("position", "digest")))
    serialized = transform(
        sorted_children,
        lambda child: concat_ws(":", child["position"], F.hex(child["digest"])),
    )
    nodes = children.groupBy(
        "replica", "file", shape.parent(level).alias("parent")
    ).agg(
        unhex(sha2(concat_ws(" ", lit(f"level {level}"), serialized), 256)).alias(
            "digest"
        ),
        bool_and("intact").alias("intact"),
    )
    return materialize(
        nodes.withColumnRenamed("parent", "position"), f"merkle-level-{level}"
    )


def build_trees(
    spark: SparkSession, replicas: Mapping[str, str], shape: TreeShape = TreeShape()
) -> MerkleTrees:
    """Build Merkle trees, reading each WARC file once. ``replicas`` maps names to folders, most trusted first."""
    scans = [
        hash_records(spark, folder).withColumn("replica", lit(name))
        for name, folder in replicas.items()
    ]
    leaves = materialize(functools.reduce(DataFrame.union, scans), "merkle-leaves")
    levels = [leaves.withColumn("position", col("offset"))]
    for level in range(shape.levels):
        levels.append(_build_parent_level(levels[-1], level, shape))
    return MerkleTrees(list(replicas), shape, levels[0], levels[1:])


def suspect_leaves(trees: MerkleTrees) -> DataFrame:
    """Return the leaves under branches that are missing, different or flagged as corrupt in any replica."""
    is_consistent = (
        (count("*") == len(trees.replicas))
        & (F.min("digest") == F.max("digest"))
        & bool_and("intact")
    )
    nodes = trees.levels[-1]
    for level, child_level in reversed(
        list(enumerate([trees.leaves, *trees.levels[:-1]]))
    ):
        comparison = nodes.groupBy("file", col("position").alias("parent")).agg(
            is_consistent.alias("agreed")
        )
        children = child_level.withColumn("parent", trees.shape.parent(level))
        nodes = children.join(
            comparison.filter("NOT agreed"), ["file", "parent"], "left_semi"
        )
    return nodes.drop("parent", "position")


def _compare_replicas(trees: MerkleTrees) -> DataFrame:
    """Match suspect leaves across replicas by record id and compare each replica with the trusted version."""
    leaves = materialize(suspect_leaves(trees), "suspect-leaves")
    replica_names = lit(trees.replicas)
    record_key = coalesce("record_id", col("offset").cast("string"))
    occurrence = row_number().over(
        Window.partitionBy("file", "identity", "replica").orderBy("offset")
    )
    version = struct(
        "replica", "offset", "length", "digest", "intact", "record_id", "target_uri"
    )
    versions = col("versions")

    def score_version(candidate: Column) -> Column:
        def count_votes(field: str) -> Column:
            return size(
                F.filter(versions, lambda other: other[field] == candidate[field])
            )

        rank = array_position(replica_names, candidate["replica"])
        return struct(
            candidate["intact"],
            count_votes("digest"),
            count_votes("offset"),
            -rank,
            candidate.alias("version"),
        )

    actual, trusted = col("own"), col("trusted")
    finding = (
        when(actual.isNull(), "missing")
        .when(~actual["intact"] | (actual["digest"] != trusted["digest"]), "altered")
        .when(actual["offset"] != trusted["offset"], "moved")
    )
    record_findings = (
        leaves.filter("readable")
        .withColumn("identity", record_key)
        .withColumn("occurrence", occurrence)
        .groupBy("file", "identity", "occurrence")
        .agg(collect_list(version).alias("versions"))
        .withColumn("trusted", array_max(transform(versions, score_version))["version"])
        .withColumn("replica", explode(replica_names))
        .withColumn(
            "own",
            get(
                F.filter(versions, lambda other: other["replica"] == col("replica")), 0
            ),
        )
        .select(
            "file",
            "replica",
            finding.alias("finding"),
            *(
                coalesce(actual, trusted)[name].alias(name)
                for name in ("offset", "length")
            ),
            "trusted.record_id",
            "trusted.target_uri",
            when(trusted["intact"], trusted["replica"]).alias("repair_from"),
        )
        .dropna(subset="finding")
    )
    unreadable = leaves.filter("NOT readable").select(
        "file", "replica", "offset", "length"
    )
    return record_findings.unionByName(
        unreadable.withColumn("finding", lit("unreadable")), allowMissingColumns=True
    )


def audit_replicas(trees: MerkleTrees) -> DataFrame:
    """Return the ``root`` and one row per ``finding`` (or one ``intact`` row) for each ``file`` and ``replica``.

    - ``unreadable``: the ``length`` bytes at ``offset`` cannot be parsed as a record.
    - ``missing``: another replica has the record at that offset, but this one has no readable copy.
    - ``altered``: the record's bytes do not match the trusted version or its own block digest.
    - ``moved``: the record is unchanged but at a different offset.

    The trusted version of a record is one that matches its own digest, with ties broken by majority vote and
    then replica order. ``repair_from`` names its replica, and ``record_id`` and ``target_uri`` come from
    that version. Records that share an id are matched in order of occurrence, and those without one by
    offset. A file that is absent or empty in a replica has no root there, and all its records are missing.
    """
    roots = trees.levels[-1].select(
        "file", "replica", lower(F.hex("digest")).alias("root")
    )
    expected_files = (
        roots.select("file")
        .distinct()
        .withColumn("replica", explode(lit(trees.replicas)))
    )
    replica_files = expected_files.join(roots, ["file", "replica"], "left")
    return replica_files.join(
        _compare_replicas(trees), ["file", "replica"], "left"
    ).fillna({"finding": "intact"})
