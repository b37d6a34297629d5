"""BagMinHash signatures: MinHash for sets whose members have weights.

Two bags agree in one register of their signatures with a probability equal to
their weighted Jaccard similarity, the sum of the smaller weights over the sum
of the larger ones.

Each member throws points on a time line, as a Poisson process, and each point
falls into a random register; a register keeps its earliest point.  Weights are
cut into cells of one.  The processes form a hierarchy over the cells: one for
cell 0, one for cell 1, one for cells 2 and 3, one for cells 4 to 7, and so on,
each as fast as it has cells.  A point of a process picks one of its cells, and
counts only if the member's weight reaches that cell.  Equal members of two
bags share their processes, hence also the points in the cells that both reach.

Points are made in order of time and only up to a limit at which, most likely,
every register has one; the few bags that are left start again with twice the
limit.  So the work hardly depends on the weights.
"""

from __future__ import annotations

import numpy as np

from skyfare.llm.word_codes import mixed

_STEP, _LEVEL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def bag_signatures(member: np.ndarray, weight: np.ndarray, bag: np.ndarray, bags: int, registers: int) -> np.ndarray:
    """One row of ``registers`` 64-bit values per bag.

    ``member`` holds 64-bit codes, ``weight`` positive whole numbers and ``bag``
    the number of each member's bag; a bag lists a member once.  Bags without
    members get zeros.
    """
    earliest = np.full(bags * registers, np.inf)
    total = np.bincount(bag, weight, bags)
    limit = registers * (np.log(registers) + 4) / np.maximum(total, 1)
    todo = total > 0
    # One entry per member and level that its weight reaches; level 0 has cell 0, level j the 2^(j-1) cells from 2^(j-1) on.
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    entry = np.repeat(np.arange(len(member)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = mixed(member[entry] + level.astype(np.uint64) * _LEVEL)
    cells = 1 << np.maximum(level - 1, 0)
    reached = weight[entry] - np.where(level > 0, cells, 0)
    bag = bag[entry]
    while todo.any():
        at = np.flatnonzero(todo[bag])
        state, time = seed[at], np.zeros(len(at))
        while len(at):
            state = mixed(state + _STEP)
            chance = ((state >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53
            time -= np.log(chance) / cells[at]
            kept = np.flatnonzero(time <= limit[bag[at]])
            at, state, time = at[kept], state[kept], time[kept]
            place = mixed(state ^ _LEVEL)
            register = bag[at] * registers + (place >> np.uint64(32)).astype(np.int64) % registers
            inside = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % cells[at] < reached[at]
            np.minimum.at(earliest, register[inside], time[inside])
        todo &= np.isinf(earliest.reshape(bags, registers)).any(axis=1)
        limit[todo] *= 2
    earliest[np.isinf(earliest)] = 0
    return earliest.view(np.uint64).reshape(bags, registers)
