"""Data-driven attribution using each medium's removal effect in a per-site Markov chain.

Every path converts, so the removal effect is the probability that a random walk from the start
state visits the medium. The walk's expected visit count equals the mean over observed paths.
Dividing it by the expected visits of a walk starting at the medium gives that probability. These
divisors are the diagonal of the chain's fundamental matrix, which covers walks of any length. The
diagonal is computed with sparse linear solves, one task per site and block of mediums, so
high-cardinality sites are distributed across the cluster.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.operators.groups import with_group_totals
from pathspan.operators.skew import null_safe_join, task_count
from pathspan.plans.marketing.routes import explode_path_transitions
from pathspan.workspace import checkpoint

_TRANSITION_KEYS = ("from_node", "to_node")


def compute_markov_attribution(
    paths: DataFrame, targets_per_block: int = 64
) -> DataFrame:
    """Allocate each site's conversions to mediums in proportion to their ``removal_effect``."""
    transitions = explode_path_transitions(paths, "medium")
    counts = checkpoint(transitions.groupBy("website", "from_node", "to_node").count())
    node_visits = counts.groupBy("website", "from_node").agg(
        F.sum("count").alias("visits")
    )
    nodes = checkpoint(
        with_group_totals(
            node_visits,
            ["website"],
            mediums=F.count("from_node"),
            paths=F.sum(F.when(F.isnull("from_node"), F.col("visits"))),
        ).dropna()
    )
    chains = null_safe_join(counts, nodes, ["website", "from_node"])
    self_visits = _compute_expected_self_visits(chains, targets_per_block)

    effect = F.col("visits") / F.col("paths") / F.col("visits_from_self")
    effects = checkpoint(
        nodes.join(self_visits, ["website", "from_node"], "left").select(
            "website",
            F.col("from_node").alias("medium"),
            F.least(effect, F.lit(1.0)).alias("removal_effect"),
            "paths",
        )
    )
    share = F.col("removal_effect") / F.col("all_effects")
    return with_group_totals(
        effects, ["website"], all_effects=F.sum("removal_effect")
    ).select(
        "website",
        "medium",
        "removal_effect",
        (F.col("paths") * share).alias("conversions"),
    )


def _compute_expected_self_visits(
    chains: DataFrame, targets_per_block: int
) -> DataFrame:
    """Compute the expected number of visits to each medium for a random walk starting there."""
    max_basis_size, tolerance = 24, 1e-13

    # Nested functions are pickled by value, so executors do not need to import this package.
    def solve(matvec: Callable, residuals: np.ndarray) -> np.ndarray:
        """Solve ``matvec(x) = row`` per row by restarted generalized conjugate residual (GCR)."""
        solutions, basis = np.zeros_like(residuals), []
        while np.abs(residuals).max() > tolerance:
            unconverged = np.abs(residuals).max(1, keepdims=True) > tolerance
            direction = residuals * unconverged
            image = matvec(direction)
            for prev_direction, prev_image in basis:
                beta = (image * prev_image).sum(1, keepdims=True)
                direction = direction - beta * prev_direction
                image = image - beta * prev_image
            norm = np.where(
                unconverged, np.linalg.norm(image, axis=1, keepdims=True), 1
            )
            direction, image = direction / norm, image / norm
            step_size = (residuals * image).sum(1, keepdims=True)
            solutions = solutions + step_size * direction
            residuals = residuals - step_size * image
            basis = [*basis, (direction, image)] if len(basis) < max_basis_size else []
        return solutions

    def solve_block(chain: pa.Table) -> pa.Table:
        mediums = chain["from_node"].unique().sort()
        visits = (
            chain["visits"].take(pc.index_in(mediums, chain["from_node"])).to_numpy()
        )
        transitions = chain.drop_null()
        src, dst = (
            pc.index_in(transitions[key], mediums).to_numpy()
            for key in _TRANSITION_KEYS
        )
        # Each medium's inflow equals its outflow. Normalizing transitions by the visit counts of
        # both endpoints preserves the diagonal and makes the system positive definite, which
        # guarantees that GCR converges.
        weights = (
            transitions["count"].to_numpy()
            / np.sqrt(visits[src])
            / np.sqrt(visits[dst])
        )

        def matvec(rows: np.ndarray) -> np.ndarray:
            return rows - [
                np.bincount(src, weights * row[dst], len(row)) for row in rows
            ]

        offset = chain["first_target"][0].as_py()
        targets = mediums[offset : offset + targets_per_block]
        self_visits = solve(
            matvec, np.eye(len(targets), len(mediums), offset)
        ).diagonal(offset)
        website = pa.repeat(chain["website"][0], len(targets))
        return pa.table(
            {"website": website, "from_node": targets, "visits_from_self": self_visits}
        )

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("mediums") - 1, F.lit(targets_per_block))
    )
    blocks = chains.select(
        "website", *_TRANSITION_KEYS, "count", "visits", offsets.alias("first_target")
    )
    block_keys = ["website", "first_target"]
    grouped = blocks.repartition(task_count(chains.sparkSession), *block_keys).groupBy(
        *block_keys
    )
    schema = "website string, from_node string, visits_from_self double"
    return grouped.applyInArrow(solve_block, schema)
