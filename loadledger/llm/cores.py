"""Link large clusters of near-duplicates in linear time, using each set's distance from a shared centre.

Suppose two sets are missing m1 and m2 of a centre's c shingles and have e1 and e2 extra shingles. Their intersection
has at least c - m1 - m2 shingles and their union at most c + e1 + e2. At Jaccard threshold t, all sets with
m + t * e <= (1 - t) * c / 2 therefore match each other and need no pairwise comparison. These sets form the centre's
core. The bound holds for any centre: a poor choice shrinks the core but never causes false positives.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import holds
from loadledger.llm import ragged
from loadledger.llm.workers import prepare_executors
from loadledger.skew import skew_join

# Each centre is replicated to at most this many salt buckets, and its cell's sets are distributed across them.
_MAX_SALT_BUCKETS = 4096


def mark_cores(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add an ``in_core`` flag indicating whether each set is in the core of its ``cell``.

    Each row has ``shingles``, their count as ``size``, and a ``part`` index into the cell's ``parts`` bounded-size
    partitions. The centre consists of the shingles present in a majority of the sets in the first part.
    """

    def compute_centre(part: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            part["shingles"].combine_chunks().flatten().to_numpy(), return_counts=True
        )
        centre = shingles[2 * counts > len(part)]
        return part.select(["cell", "parts"])[:1].append_column(
            "centre", ragged.to_lists(centre, [0, len(centre)])
        )

    prepare_executors(shingle_sets.sparkSession)
    samples_by_cell = (
        shingle_sets.where(F.col("part") == 0)
        .select("cell", "parts", "shingles")
        .groupBy("cell")
    )
    centres = samples_by_cell.applyInArrow(
        compute_centre, "cell BIGINT, parts BIGINT, centre ARRAY<BIGINT>"
    )
    salts = F.sequence(F.lit(0), F.least("parts", F.lit(_MAX_SALT_BUCKETS)) - 1)
    centres = centres.select("cell", F.explode(salts).alias("salt"), "centre")
    joined = shingle_sets.withColumn("salt", F.col("part") % _MAX_SALT_BUCKETS).join(
        centres, ["cell", "salt"], "left"
    )
    joined = joined.withColumn(
        "common", F.size(F.array_intersect("shingles", "centre"))
    )

    centre_size = F.size("centre").cast("bigint")
    overlap = F.col("common")
    distance = threshold.denominator * (centre_size - overlap) + threshold.numerator * (
        F.col("size") - overlap
    )
    in_core = holds(
        2 * distance <= (threshold.denominator - threshold.numerator) * centre_size
    )
    return joined.withColumn("in_core", in_core).drop("salt", "centre", "common")


def links_within_cores(nodes: DataFrame) -> DataFrame:
    """Return each core ``node``, its core's smallest node (``root``) and its peers' total ``copies`` (``links``)."""
    members = nodes.where("in_core").select("node", "cell", "copies")
    cores = members.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = F.col("rows") - F.col("copies")
    return skew_join(members, cores, ["cell"], "inner").select(
        "node", "root", link_count.alias("links")
    )
