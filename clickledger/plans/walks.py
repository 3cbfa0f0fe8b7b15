"""Absorbing Markov chains estimated from observed paths, solved using only joins and partially aggregated group-bys.

``moves`` has one row per distinct transition, with the columns ``source``, ``target``, ``to_goal`` and the count
``moves``. A null target is an absorbing state: the goal if ``to_goal``, otherwise the exit. Every observed path
terminates, so every random walk is eventually absorbed.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs
from clickledger.plans.checkpoints import release_checkpoints, settle_sized

# Relative residual at which the solver has converged, and the probability below which transitions are not expanded.
_TOLERANCE = 1e-14
_NEGLIGIBLE_THRESHOLD = 1e-17

_STEPS_PER_PASS = 4
_PASSES_PER_CYCLE = 32
# States whose transition counts differ by up to this factor are eliminated together.
_TIER_FACTOR = 64
_PROBE_TIER, _GOAL_TIER = -1, -2


def goal_chance(moves: DataFrame) -> DataFrame:
    """Return each ``state`` with its transition count (``moves``) and goal absorption probability (``goal_chance``).

    Chains of low-degree states, such as a crawler's path or a rarely exited loop, are first compressed exactly, in a
    logarithmic number of passes. The rest mixes well, so GMRES (Saad and Schultz, 1986) converges in about a dozen
    passes. Only its coefficients are collected. A state that cannot reach the goal stays at exactly 0 throughout.

    Every join is hinted to shuffle. Otherwise Spark would broadcast any side it estimates to be small, sending the
    transitions or a value for each state through the driver at every step of every pass.
    """
    moves = settle_sized(moves)
    totals = moves.groupBy("source").agg(*exprs("sum(moves) AS total"))
    states = settle_sized(
        totals.selectExpr(
            "source AS state", "total", "monotonically_increasing_id() AS id"
        )
    )
    weights = (
        moves.join(
            states.selectExpr("state AS source", "id AS from_id").hint("merge"),
            "source",
        )
        .join(
            states.selectExpr("state AS target", "id AS to_id").hint("merge"),
            "target",
            "left",
        )
        .selectExpr(
            "from_id AS source", "to_id AS target", "to_goal", "double(moves) AS chance"
        )
    )
    probabilities = _solve_absorption_probabilities(
        _compress_chains(_normalise_transitions(weights))
    ).hint("shuffle_hash")
    return states.join(probabilities, "id").selectExpr(
        "state", "total AS moves", "least(greatest(x, 0), 1) AS goal_chance"
    )


def _normalise_transitions(weights: DataFrame) -> DataFrame:
    """Return each transition's probability (``chance``) and its source's out-degree to transient states (``ways``).

    Self-loops do not affect absorption probabilities. Dropping them needs no subtraction and so loses no precision.
    """
    outgoing = weights.filter("source IS DISTINCT FROM target").groupBy(
        "source", "target", "to_goal"
    )
    outgoing = outgoing.agg(*exprs("sum(chance) AS weight"))
    totals = outgoing.groupBy("source").agg(
        *exprs("sum(weight) AS total", "count(target) AS ways")
    )
    with_totals = outgoing.join(totals.hint("shuffle_hash"), "source")
    return settle_sized(
        with_totals.selectExpr("* EXCEPT (weight, total)", "weight / total AS chance")
    )


def _compress_chains(transitions: DataFrame) -> DataFrame:
    """Compose each transition between two states of out-degree at most two with its successors, until none remain.

    Every pass halves the length of all chains, one-way or two-way, and never raises an out-degree above four.
    """
    while True:
        next_hops = transitions.filter("ways <= 2").selectExpr(
            "source AS via", "struct(target, to_goal, chance) AS onward"
        )
        chain_predicate = (
            f"ways <= 2 AND target IS NOT NULL AND chance > {_NEGLIGIBLE_THRESHOLD}"
        )
        two_hop_paths = (
            transitions.filter(chain_predicate)
            .selectExpr("*", "target AS via")
            .join(next_hops.hint("merge"), "via", "left")
        )
        if two_hop_paths.filter("onward IS NOT NULL").isEmpty():
            return transitions
        compressed = two_hop_paths.selectExpr(
            "source",
            "IF(onward IS NULL, target, onward.target) AS target",
            "coalesce(onward.to_goal, false) AS to_goal",
            "chance * coalesce(onward.chance, 1) AS chance",
        )
        transitions, previous = (
            _normalise_transitions(
                _union_by_name(
                    transitions.filter(f"NOT ({chain_predicate})"), compressed
                )
            ),
            transitions,
        )
        release_checkpoints(previous)


def _solve_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Solve ``x = direct + P @ x`` by restarted GMRES, where ``direct`` is each ``id``'s one-step goal probability."""
    vectors = transitions.groupBy("source").agg(
        *exprs("sum(IF(to_goal, chance, 0)) AS direct")
    )
    vectors = vectors.selectExpr("source AS id", "direct", "0D AS x")
    restart_length = _PASSES_PER_CYCLE
    previous_residual = np.inf
    while True:
        vectors = _apply_transitions(
            vectors, transitions, "x", reward="direct"
        ).selectExpr("* EXCEPT (next)", "next - x AS residual")
        residual, solution_norm = np.sqrt(
            _compute_dot_products(vectors, [("residual", "residual"), ("x", "x")])
        )
        has_stalled = residual > previous_residual / 2
        # Close to the tolerance, a cycle without progress means that only rounding errors are left.
        if residual <= _TOLERANCE * solution_norm * (1000 if has_stalled else 1):
            return vectors
        restart_length = restart_length * (2 if has_stalled else 1)
        previous_residual = residual
        initial_vectors = vectors.selectExpr(
            "* EXCEPT (residual)", f"residual / {residual}D AS v0"
        )
        vectors = _run_gmres_cycle(
            initial_vectors,
            transitions,
            residual,
            _TOLERANCE / 4 * max(solution_norm, residual),
            restart_length,
        )


def _run_gmres_cycle(
    vectors: DataFrame,
    transitions: DataFrame,
    residual: float,
    tolerance: float,
    restart_length: int,
) -> DataFrame:
    """Extend an orthonormal Krylov basis from ``v0`` until its least-squares residual is within ``tolerance``."""
    basis = ["v0"]
    hessenberg = np.eye(restart_length + 1, restart_length)
    checkpoint = None
    gram = np.zeros((restart_length, restart_length))
    while True:
        checkpoint, previous = (
            _apply_transitions(vectors, transitions, basis[-1]),
            checkpoint,
        )
        release_checkpoints(previous)
        k = len(basis)
        pairs = [(name, other) for other in (basis[-1], "next") for name in basis]
        dot_products = _compute_dot_products(checkpoint, [*pairs, ("next", "next")])
        # Projecting with the computed Gram matrix keeps rounding errors from accumulating.
        gram[:k, k - 1] = gram[k - 1, :k] = dot_products[:k]
        projection = np.linalg.lstsq(gram[:k, :k], dot_products[k:-1])[0]
        orthogonal_norm = np.sqrt(
            max(0, dot_products[-1] - projection @ dot_products[k:-1])
        )
        hessenberg[: k + 1, k - 1] -= [*projection, orthogonal_norm]

        rhs = residual * np.eye(k + 1)[0]
        coefficients = np.linalg.lstsq(hessenberg[: k + 1, :k], rhs)[0]
        is_breakdown = orthogonal_norm**2 <= 1e-12 * dot_products[-1]
        if (
            np.linalg.norm(hessenberg[: k + 1, :k] @ coefficients - rhs) <= tolerance
            or is_breakdown
            or k == restart_length
        ):
            return checkpoint.selectExpr(
                "id",
                "direct",
                f"x + {_linear_combination_expr(coefficients, basis)} AS x",
            )
        vectors = checkpoint.selectExpr(
            "* EXCEPT (next)",
            f"(next - {_linear_combination_expr(projection, basis)}) / {orthogonal_norm}D AS v{k}",
        )
        basis.append(f"v{k}")


def _apply_transitions(
    vectors: DataFrame, transitions: DataFrame, column: str, reward: str | None = None
) -> DataFrame:
    """Add ``next``: the expected value of a column after ``_STEPS_PER_PASS`` steps, plus any accumulated ``reward``."""
    contributions = vectors.selectExpr("id", f"{column} AS next")
    for _ in range(_STEPS_PER_PASS):
        # Grouping by a struct stops the join from reusing this partitioning, so Spark can split a skewed target key.
        values = contributions.groupBy(*exprs("struct(id) AS state")).agg(
            *exprs("sum(next) AS value")
        )
        joined = transitions.join(
            values.selectExpr("state.id AS target", "value").hint("shuffle_hash"),
            "target",
        )
        contributions = joined.selectExpr("source AS id", "chance * value AS next")
        if reward:
            contributions = contributions.union(vectors.select("id", reward))
    combined = _union_by_name(vectors, contributions)
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in combined.columns
        if name != "id"
    )
    return settle_sized(
        combined.groupBy("id")
        .agg(*exprs(f"struct({', '.join(sum_exprs)}) AS sums"))
        .select("id", "sums.*")
    )


def _compute_dot_products(
    vectors: DataFrame, pairs: list[tuple[str, str]]
) -> np.ndarray:
    return np.array(
        vectors.selectExpr(*(f"coalesce(sum({a} * {b}), 0)" for a, b in pairs)).first()
    )


def _linear_combination_expr(coefficients: np.ndarray, columns: list[str]) -> str:
    return (
        "("
        + " + ".join(
            f"{coefficient}D * {column}"
            for coefficient, column in zip(coefficients, columns)
        )
        + ")"
    )


def goal_chance_and_revisits(moves: DataFrame) -> DataFrame:
    """Compute ``goal_chance`` plus ``revisits``: a walk's expected visits to its start state, including the first.

    Each state gets an auxiliary probe node that links to it and counts its visits. The states are then eliminated
    exactly, in tiers of increasing transition count, until each probe links only to the goal and to itself. This suits
    chains whose traffic runs through a few hubs: the many low-traffic states rarely link to each other, and are
    removed before eliminating the hubs would make the graph dense.
    """
    totals = moves.groupBy("source").agg(*exprs("sum(moves) AS total"))
    node_expr = (
        f"struct(int(log({_TIER_FACTOR}, total)) AS tier, source AS name) AS node"
    )
    states = settle_sized(totals.selectExpr("*", node_expr))
    probe_expr = f"struct({_PROBE_TIER} AS tier, source AS name)"
    goal_expr = f"struct({_GOAL_TIER} AS tier, '' AS name)"
    transitions = settle_sized(
        moves.filter("target IS NOT NULL OR to_goal")
        .join(states, "source")
        .join(states.selectExpr("source AS target", "node AS next"), "target", "left")
        .selectExpr(
            "node AS source",
            f"coalesce(next, {goal_expr}) AS target",
            "moves / total AS chance",
        )
        .union(states.selectExpr(probe_expr, "node", "1D"))
        .union(states.selectExpr("node", probe_expr, "1D"))
    )
    for (tier,) in sorted(states.select("node.tier").distinct().collect()):
        transitions, previous = _eliminate_tier(transitions, tier), transitions
        release_checkpoints(previous)
    outcomes = transitions.groupBy(*exprs("source.name AS state")).agg(
        *exprs(
            f"sum(IF(target.tier = {_GOAL_TIER}, chance, 0)) AS goal_chance",
            f"sum(IF(target.tier = {_PROBE_TIER}, chance, 0)) AS revisits",
        )
    )
    return outcomes.join(
        states.selectExpr("source AS state", "total AS moves"), "state"
    )


def _eliminate_tier(transitions: DataFrame, tier: int) -> DataFrame:
    """Replace every path through a tier with a single transition. Each pass doubles the path length covered."""
    outgoing = transitions.filter(f"source.tier = {tier}")
    while not (
        intra_tier := outgoing.filter(
            f"target.tier = {tier} AND chance > {_NEGLIGIBLE_THRESHOLD}"
        )
    ).isEmpty():
        outgoing, previous = (
            _sum_transitions(
                outgoing.filter(f"target.tier != {tier}"),
                _compose_transitions(intra_tier, outgoing),
            ),
            outgoing,
        )
        release_checkpoints(previous)
    entries = transitions.filter(f"source.tier != {tier} AND target.tier = {tier}")
    exits = outgoing.filter(f"target.tier != {tier}")
    from_probes = f"source.tier = {_PROBE_TIER}"
    to_probes = f"target.tier = {_PROBE_TIER}"
    # Paths between different probes are not needed, and would produce a row for every pair of states.
    probe_loops = entries.filter(from_probes).join(
        exits.toDF("target", "source", "back"), ["source", "target"]
    )
    result = _sum_transitions(
        transitions.filter(f"source.tier != {tier} AND target.tier != {tier}"),
        _compose_transitions(entries.filter(f"NOT {from_probes}"), exits),
        _compose_transitions(
            entries.filter(from_probes), exits.filter(f"NOT {to_probes}")
        ),
        probe_loops.selectExpr("source", "source AS target", "chance * back AS chance"),
    )
    release_checkpoints(outgoing)
    return result


def _compose_transitions(first: DataFrame, second: DataFrame) -> DataFrame:
    joined = first.toDF("source", "via", "there").join(
        second.toDF("via", "target", "onward"), "via"
    )
    return joined.selectExpr("source", "target", "there * onward AS chance")


def _sum_transitions(*transitions: DataFrame) -> DataFrame:
    return settle_sized(
        _union_by_name(*transitions)
        .groupBy("source", "target")
        .agg(*exprs("sum(chance) AS chance"))
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
