"""Reference Markov chain solver that uses a single dense matrix."""

from collections import Counter

import numpy as np
import pandas as pd


def count_transitions(paths: list[tuple[list[str], bool]]) -> list[tuple]:
    transitions = (
        (a, b, converted and b is None)
        for states, converted in paths
        for a, b in zip(states, [*states[1:], None])
    )
    return [(*transition, count) for transition, count in Counter(transitions).items()]


def solve_dense(transitions: list[tuple]) -> pd.DataFrame:
    states = pd.Index(sorted({transition[0] for transition in transitions}))
    counts = np.zeros((len(states),) * 2)
    conversions = np.zeros(len(states))
    totals = np.zeros(len(states))
    for source, target, is_conversion, count in transitions:
        row = states.get_loc(source)
        totals[row] += count
        conversions[row] += count * is_conversion
        if target is not None:
            counts[row, states.get_loc(target)] = count
    fundamental_matrix = np.linalg.inv(np.eye(len(states)) - counts / totals[:, None])
    solution = {
        "moves": totals,
        "goal_chance": fundamental_matrix @ (conversions / totals),
        "revisits": fundamental_matrix.diagonal(),
    }
    return pd.DataFrame(solution, states)
