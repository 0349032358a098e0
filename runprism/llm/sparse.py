"""Count matrices in compressed sparse row (CSR) format, multiplied with Gustavson's algorithm."""

from dataclasses import dataclass

import numpy as np

from runprism.llm.ragged import (
    lengths_to_bounds,
    row_indices,
    concat_ranges,
    reduce_rows,
)


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row i holds the positive `values[bounds[i]:bounds[i + 1]]` at the matching, ascending `columns`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> "Csr":
        """Build the incidence matrix of contiguous ranges: row i has ones in columns `bounds[i]:bounds[i + 1]`."""
        return cls(
            bounds,
            np.arange(bounds[-1]),
            np.ones(bounds[-1], np.int32),
            int(bounds[-1]),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return row_indices(self.bounds)

    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        bounds = lengths_to_bounds(np.bincount(self.columns, minlength=self.width))
        return Csr(bounds, self.rows[order], self.values[order], len(self.bounds) - 1)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply by `other`: output row i is the sum of the rows of `other`, weighted by row i of this matrix.

        Each row is summed in a dense accumulator spanning only its minimum to maximum column. All accumulators
        are concatenated and filled in one pass, so this works best for banded matrices. Accumulation is skipped if
        no row of this matrix has more than one nonzero.
        """
        starts = other.bounds[self.columns]
        counts = other.bounds[self.columns + 1] - starts
        gather_indices = concat_ranges(starts, counts)
        columns = other.columns[gather_indices]
        terms = other.values[gather_indices] * np.repeat(self.values, counts)
        term_bounds = lengths_to_bounds(counts)[self.bounds]
        if np.diff(self.bounds).max(initial=0) <= 1:
            return Csr(term_bounds, columns, terms, other.width)

        min_cols = reduce_rows(np.minimum, columns, term_bounds)
        spans = reduce_rows(np.maximum, columns + 1, term_bounds) - min_cols
        acc_bounds = lengths_to_bounds(spans)
        sums = np.bincount(
            columns + np.repeat(acc_bounds[:-1] - min_cols, np.diff(term_bounds)),
            terms,
            acc_bounds[-1],
        )
        nonzero = sums > 0
        return Csr(
            lengths_to_bounds(nonzero)[acc_bounds],
            concat_ranges(min_cols, spans)[nonzero],
            sums[nonzero].astype(np.int32),
            other.width,
        )
