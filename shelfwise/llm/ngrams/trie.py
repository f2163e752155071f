"""A trie of word ids stored in a single memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level consists of two Elias-Fano sequences: pointers to each parent's first child, and
the child ids. Ids are offset by the last value before their sibling group, which makes the whole
level monotonic. Looking up a child is then a successor search for its id plus that offset.
"""

import mmap
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyarrow.fs import LocalFileSystem

from shelfwise.llm.ngrams.elias_fano import EliasFano, PackedInts
from shelfwise.llm.support.arrays import lengths_to_offsets, mark_run_starts
from shelfwise.llm.support.scratch import locate, published

MISSING = -1


class TrieLevel(NamedTuple):
    """One trie level: the sorted, distinct prefixes of a given length.

    Attributes:
        parents: Index of each node's parent in the previous level; 0 for the first level.
        ids: Last word id of each node's prefix.
        node_of: Index of the node that each input path passes through.
    """

    parents: np.ndarray
    ids: np.ndarray
    node_of: np.ndarray


def build_levels(*columns: np.ndarray) -> Iterator[TrieLevel]:
    """Yield the levels of the trie whose paths are the rows of ``columns``."""
    node_indices = np.zeros(len(columns[0]), np.int64)
    for ids in columns:
        radix = int(ids.max(initial=0)) + 1
        node_keys, node_indices = np.unique(
            node_indices * radix + ids, return_inverse=True
        )
        yield TrieLevel(*np.divmod(node_keys, radix), node_indices)


def write_trie(
    path: str, levels: Sequence[TrieLevel], values: Sequence[np.ndarray]
) -> None:
    """Write the trie levels and their per-node arrays of small integers to ``path``."""
    sections, parent_count = [], 1
    for parents, ids, _ in levels:
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        deltas = np.where(mark_run_starts(parents), ids + 1, np.diff(ids, prepend=0))
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(lengths_to_offsets(deltas)),
        ]
        parent_count = len(ids)
    sections += map(PackedInts.encode, values)
    header = np.array([len(levels), len(sections), *map(len, sections)], "<i8")
    with published(path) as file:
        file.writelines([header.tobytes(), *sections])


class Trie:
    """Memory-mapped reader that queries a ``write_trie`` file without decompressing it.

    Attributes:
        values: The stored integer arrays, in the order they were passed to ``write_trie``.
    """

    def __init__(self, path: str):
        buffer = _memory_map(path)
        depth, num_sections = buffer[:16].view("<i8").tolist()
        header_size = 16 + 8 * num_sections
        sections = np.split(
            buffer[header_size:],
            lengths_to_offsets(buffer[16:header_size].view("<i8"))[1:-1],
        )
        sequences = [EliasFano(section) for section in sections[: 2 * depth]]
        self._levels = list(zip(sequences[::2], sequences[1::2]))
        self.values = [PackedInts(section) for section in sections[2 * depth :]]

    def find(self, *columns: np.ndarray) -> Iterator[np.ndarray]:
        """For each level, yield the node index of every query path, or ``MISSING`` if absent."""
        nodes = np.zeros(1, np.int64)
        for (pointers, stored_ids), query_level in zip(
            self._levels, build_levels(*columns)
        ):
            is_found = nodes != MISSING
            parent_nodes = nodes[is_found]
            bases = stored_ids[pointers[parent_nodes]]
            ends = pointers[parent_nodes + 1]

            active_paths = np.flatnonzero(is_found[query_level.parents])
            parent_indices = (np.cumsum(is_found) - 1)[
                query_level.parents[active_paths]
            ]
            positions, is_match = stored_ids.successors(
                bases[parent_indices] + query_level.ids[active_paths] + 1
            )
            nodes = np.full(len(query_level.ids), MISSING)
            nodes[active_paths] = np.where(
                is_match & (positions <= ends[parent_indices]), positions - 1, MISSING
            )
            yield nodes[query_level.node_of]


def _memory_map(path: str) -> np.ndarray:
    """Memory-map a local file directly, or a remote file via a temporary local copy."""
    file_system, location = locate(path)
    is_local = isinstance(file_system, LocalFileSystem)
    with open(location, "rb") if is_local else tempfile.TemporaryFile() as file:
        if not is_local:
            with file_system.open_input_stream(location) as remote:
                shutil.copyfileobj(remote, file)
            file.flush()
        return np.frombuffer(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.uint8
        )
