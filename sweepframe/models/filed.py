"""File-backed matrices on a shared mount, so Spark can send tasks row indices instead of row data."""

import mmap
import os
import uuid
from dataclasses import dataclass, replace
from typing import Self

import numpy as np


def write_matrix(directory: str, matrix: np.ndarray) -> str:
    """Write a matrix as raw bytes and return the path. Paths are unique, so task retries do not affect readers."""
    path = os.path.join(directory, uuid.uuid4().hex)
    matrix.tofile(path)
    return path


@dataclass(frozen=True, eq=False)
class FileBackedRows:
    """A lazy view of a ``size``-row matrix from :func:`write_matrix`, optionally limited to the ``picked`` indices."""

    path: str
    dtype: type
    size: int
    picked: np.ndarray | None = None

    def pick(self, indices: np.ndarray) -> Self:
        """Select rows by their index in the file without reading them."""
        return replace(self, picked=indices.astype(np.min_scalar_type(self.size)))

    def read(self) -> np.ndarray:
        """Read the selected rows. The file is memory-mapped to avoid copying unselected rows."""
        with open(self.path, "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        matrix = np.frombuffer(buffer, self.dtype).reshape(self.size, -1)
        return matrix if self.picked is None else matrix.take(self.picked, 0)


def load_matrix(rows: np.ndarray | FileBackedRows) -> np.ndarray:
    """Return in-memory or file-backed rows as a NumPy array."""
    return rows.read() if isinstance(rows, FileBackedRows) else rows
