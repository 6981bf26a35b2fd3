"""Pointer doubling over the task-local part of a drainage forest."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa

CYCLE_ERROR_MESSAGE = "flow runs in a circle"
NO_PARENT = -1


def find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the sorted, non-empty ``keys``, or ``NO_PARENT`` if missing."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, NO_PARENT)


class Forest:
    """A forest of nodes 0 to n - 1, each draining to ``parent[node]`` (``NO_PARENT`` for roots)."""

    def __init__(self, parent: np.ndarray):
        self.parent = parent
        # Jump table for 1, 2, 4, ... steps: nodes with an ancestor that far away, and the ancestors.
        self._jumps: list[tuple[np.ndarray, np.ndarray]] = []
        jump = parent.copy()
        active = np.flatnonzero(jump != NO_PARENT)
        while active.size:
            if len(self._jumps) > len(parent).bit_length():
                raise ValueError(CYCLE_ERROR_MESSAGE)
            ancestors = jump[active]
            self._jumps.append((active, ancestors))
            jump[active] = next_ancestors = jump[ancestors]
            active = active[next_ancestors != NO_PARENT]

    def roots(self) -> np.ndarray:
        """Return the root of each node's tree."""
        root = np.arange(len(self.parent))
        for active, ancestors in self._jumps:
            root[active] = root[ancestors]
        return root

    def upstream_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each node and all nodes upstream of it."""
        totals = weights.astype(np.int64)
        for active, ancestors in self._jumps:
            np.add.at(totals, ancestors, totals[active])
        return totals

    def downstream_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights along the path from each node to its root, including both ends."""
        totals = weights.astype(np.int64)
        for active, ancestors in self._jumps:
            totals[active] += totals[ancestors]
        return totals

    def within(self, nodes: np.ndarray) -> Forest:
        """Return the subforest induced by ``nodes``, reindexed by position in ``nodes``."""
        # The trailing sentinel maps NO_PARENT (-1) to itself, so it needs no special case.
        new_index = np.full(len(self.parent) + 1, NO_PARENT)
        new_index[nodes] = np.arange(len(nodes))
        return Forest(new_index[self.parent[nodes]])

    def marks_passed(self, is_marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the marked nodes on each node's path as list offsets and flattened values."""
        nearest = Forest(np.where(is_marked, NO_PARENT, self.parent)).roots()
        nearest = np.append(np.where(is_marked[nearest], nearest, NO_PARENT), NO_PARENT)
        padded_parent = np.append(self.parent, NO_PARENT)
        columns = [nearest[:-1]]
        while (columns[-1] != NO_PARENT).any():
            columns.append(nearest[padded_parent[columns[-1]]])
        table = np.column_stack(columns)
        is_valid = table != NO_PARENT
        return np.append(0, is_valid.sum(axis=1).cumsum()), table[is_valid]


@dataclass(frozen=True)
class Paths:
    """A columnar batch of flow paths.

    A path ends at the cell ``anchor`` after ``hops`` steps, of which ``diagonals`` are diagonal.
    ``mouths`` lists the cells on the path that drain into a larger river, each with the steps
    remaining after the confluence.
    """

    SCHEMA: ClassVar[str] = (
        "anchor long, hops long, diagonals long, "
        "mouths array<struct<cell: long, hops: long, diagonals: long>>"
    )

    anchor: np.ndarray
    hops: np.ndarray
    diagonals: np.ndarray
    mouths: pa.ListArray

    @classmethod
    def of_table(cls, table: pa.Table) -> Paths:
        numeric_columns = (
            table[name].to_numpy() for name in ("anchor", "hops", "diagonals")
        )
        return cls(*numeric_columns, table["mouths"].combine_chunks())

    @classmethod
    def of_steps(
        cls,
        cell: np.ndarray,
        hops: np.ndarray,
        diagonals: np.ndarray,
        is_mouth: np.ndarray,
    ) -> Paths:
        """Build paths of at most one step.

        Each anchor is set to the cell itself, since only zero-step paths use their anchor.
        """
        zeros = np.zeros(is_mouth.sum(), np.int64)
        mouths = _build_mouths_array(
            np.append(0, is_mouth.cumsum()), cell[is_mouth], zeros, zeros
        )
        return cls(cell, hops.astype(np.int64), diagonals.astype(np.int64), mouths)

    def columns(self) -> dict:
        return dict(vars(self))

    def take(self, indices: np.ndarray) -> Paths:
        return Paths(
            self.anchor[indices],
            self.hops[indices],
            self.diagonals[indices],
            self.mouths.take(indices),
        )

    def followed_by(self, other: Paths) -> Paths:
        """Concatenate the rows of this batch and ``other``."""
        return Paths(
            np.append(self.anchor, other.anchor),
            np.append(self.hops, other.hops),
            np.append(self.diagonals, other.diagonals),
            pa.concat_arrays([self.mouths, other.mouths.cast(self.mouths.type)]),
        )

    def chained(self, forest: Forest) -> Paths:
        """Extend each path with the paths of its ancestors in ``forest``, through to the root."""
        hops = forest.downstream_sums(self.hops)
        diagonals = forest.downstream_sums(self.diagonals)
        n_mouths = self.mouths.value_lengths().to_numpy()
        offsets, marked_rows = forest.marks_passed(n_mouths > 0)
        flat_mouths = self.mouths.take(marked_rows).flatten()
        source_rows = np.repeat(marked_rows, n_mouths[marked_rows])
        mouths = _build_mouths_array(
            np.append(0, n_mouths[marked_rows].cumsum())[offsets],
            flat_mouths.field("cell"),
            flat_mouths.field("hops").to_numpy() + (hops - self.hops)[source_rows],
            flat_mouths.field("diagonals").to_numpy()
            + (diagonals - self.diagonals)[source_rows],
        )
        return Paths(self.anchor[forest.roots()], hops, diagonals, mouths)


def _build_mouths_array(offsets: np.ndarray, *fields) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(fields, names=["cell", "hops", "diagonals"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
