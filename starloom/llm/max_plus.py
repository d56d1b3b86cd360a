"""Viterbi decoding over a chain of transfer matrices, using an associative max-plus scan."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the max-plus matrix product.

    Each element is the best score from an entry state of ``left`` to an exit state of ``right``.
    """
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_decode(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the highest-scoring path: its initial state, then the state after each matrix.

    The up-sweep multiplies adjacent matrices until one remains. The down-sweep then recovers the
    intermediate state of each product from its entry and exit states.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [reduce(product, level[i : i + 2]) for i in range(0, len(level), 2)]
        )
    (root,) = levels.pop()
    states = np.unravel_index(root.argmax(), root.shape)
    for level in reversed(levels):
        refined_states = [states[0]]
        for i, (entry_state, exit_state) in enumerate(pairwise(states)):
            if 2 * i + 1 < len(level):
                refined_states.append(
                    (
                        level[2 * i][entry_state] + level[2 * i + 1][:, exit_state]
                    ).argmax()
                )
            refined_states.append(exit_state)
        states = refined_states
    return [int(state) for state in states]
