"""A small, fixed grid of cells: the Cartesian product of a few dimensions with known values."""

from collections.abc import Mapping, Sequence
from itertools import product

from cohortlens.functions.literals import Constant, literal_map


class Grid:
    """Cells in a fixed order, so that a whole grid can be packed into the bits, columns or arrays of one row.

    ``dimensions`` maps each column to its values. ``rollups`` adds derived labels to the cells, each
    defined by a source dimension and a mapping from that dimension's values to coarser ones.
    """

    def __init__(
        self,
        dimensions: Mapping[str, Sequence[Constant]],
        rollups: Mapping[str, tuple[str, Mapping[Constant, Constant]]] | None = None,
    ):
        self.dimensions = dict(dimensions)
        self.cells = [
            dict(zip(dimensions, values)) for values in product(*dimensions.values())
        ]
        for label, (dimension, rollup_map) in (rollups or {}).items():
            for cell in self.cells:
                cell[label] = rollup_map[cell[dimension]]

    def __len__(self) -> int:
        return len(self.cells)

    @property
    def position(self) -> str:
        """SQL expression for the zero-based index of a row's cell in ``cells``; null for rows outside the grid."""
        terms, stride = [], len(self)
        for column, values in self.dimensions.items():
            stride //= len(values)
            offsets = {value: index * stride for index, value in enumerate(values)}
            terms.append(f"try_element_at({literal_map(offsets)}, {column})")
        return f"({' + '.join(terms)})"

    def groups(self, labels: Sequence[str]) -> list[dict[str, Constant]]:
        """Return the distinct combinations of values for ``labels`` across all cells."""
        combinations = dict.fromkeys(
            tuple(cell[label] for label in labels) for cell in self.cells
        )
        return [dict(zip(labels, values)) for values in combinations]

    def mask_of(
        self, group: Mapping[str, Constant], labels: Sequence[str] | None = None
    ) -> int:
        """Return the bitmask of cells that match ``group`` on ``labels`` (by default, all keys of ``group``)."""
        labels = list(group) if labels is None else labels
        return sum(
            1 << i
            for i, cell in enumerate(self.cells)
            if all(cell[label] == group[label] for label in labels)
        )

    def indicators(self) -> list[list[float]]:
        """Return a one-hot matrix with one row per cell and one column per value of each dimension."""
        levels = [
            (column, value)
            for column, values in self.dimensions.items()
            for value in values
        ]
        return [
            [float(cell[column] == value) for column, value in levels]
            for cell in self.cells
        ]
