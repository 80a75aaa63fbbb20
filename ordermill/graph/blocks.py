"""Array representation of a graph partition: the edges of one block of nodes, used by one task."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRAY_TYPES = {
    **dict.fromkeys(["nodes", "degree", "weight", "baskets", "products"], np.int64),
    **dict.fromkeys(["source", "mate", "basket", "member"], np.int32),
}
BLOCK_SCHEMA = ", ".join(["block int", *(f"{name} binary" for name in ARRAY_TYPES)])


@dataclass(frozen=True)
class Block:
    """A graph partition with the sorted `nodes` it references. `degree` is 0 unless it owns a node.

    Each edge runs from an owned `source` to a neighbour, `mate`, and has a `weight`. Wide `baskets`
    that contain an owned node are stored in full, with a count of `products` per `basket` and
    `member`. `source`, `mate` and `member` index into `nodes`; `basket` indexes into `baskets`.
    """

    nodes: np.ndarray
    degree: np.ndarray
    source: np.ndarray
    mate: np.ndarray
    weight: np.ndarray
    baskets: np.ndarray
    basket: np.ndarray
    member: np.ndarray
    products: np.ndarray

    @classmethod
    def of_links(cls, edges: pa.Table, block_id: int, num_blocks: int) -> "Block":
        """Build a block from an edge list in which a negative `node` denotes a wide basket."""
        edges = edges.sort_by([("node", "ascending"), ("mate", "ascending")])
        node, mate, weight = (
            edges[name].to_numpy() for name in ("node", "mate", "weight")
        )
        num_wide_rows = np.searchsorted(node, 0)
        nodes, indices = np.unique(
            np.concatenate([mate, node[num_wide_rows:]]), return_inverse=True
        )
        member, mate, source = np.split(indices, [num_wide_rows, len(node)])
        baskets, basket = np.unique(node[:num_wide_rows], return_inverse=True)
        products, weight = np.split(weight, [num_wide_rows])
        basket_degree = products * (
            scatter_add(basket, products, num_wide_rows)[basket] - 1
        )
        degree = scatter_add(source, weight, len(nodes)) + scatter_add(
            member, basket_degree, len(nodes)
        )
        degree[nodes % num_blocks != block_id] = 0
        return cls(
            nodes, degree, source, mate, weight, baskets, basket, member, products
        )

    @classmethod
    def of_row(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize a block from a row produced by `columns`."""
        return cls(
            **{
                name: unpack_array(row[name], dtype)
                for name, dtype in ARRAY_TYPES.items()
            }
        )

    def columns(self) -> dict[str, pa.Array]:
        """Serialize the arrays as the binary columns of a single row."""
        return {
            name: pack_array(getattr(self, name), dtype)
            for name, dtype in ARRAY_TYPES.items()
        }


def pack_array(values: np.ndarray, dtype: type) -> pa.Array:
    """Serialize a NumPy array into a single-element Arrow binary array."""
    return pa.array([values.astype(dtype).tobytes()], pa.binary())


def unpack_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize and concatenate the non-null values written by `pack_array`."""
    return np.frombuffer(
        b"".join(value.as_buffer() for value in column if value.is_valid), dtype
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(offset, 1) for batch in batches for offset in range(len(batch)))


def scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` by index, preserving their dtype so that integer sums stay exact."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, indices, values)
    return sums
