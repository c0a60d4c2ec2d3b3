"""The prefix trie of a table of conversations: which openings are shared, by whom, and what sharing them saves.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns, so those that share an opening are neighbours, and each pair of
neighbours is an edge as deep as their common opening. Taking the edges from
the deepest up, a union-find structure joins neighbours to components; every
merge makes a branching node or adds a child to one of the same depth.

Sorted rows are cut into blocks, each with a forest of its own. Nodes on the
path of a block's first or last conversation may go on in the next block. They
leave the block as partial sums, a few per block, and are put together last.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import saved
from cohortflow.operators.lookup import sized_broadcast

BLOCK_TURNS = 1 << 18

_NO_ENDS = hashlib.sha256().hexdigest()
_PARTS = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("key", pa.binary()), ("parent_key", pa.binary()), ("size", pa.int64()),
    ("first_end", pa.int64()), ("ends", pa.string())])
_PARTS_TYPE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
               "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary, size bigint, "
               "first_end bigint, ends string")
NODE_COLUMNS = _PARTS.names[:8]


def turn_lists(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each as two hashes and the text's bytes.

    A null turn number comes first; turns of equal number are ordered by their
    hashes. Null roles and texts are empty ones. Rows without a conversation
    id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                    F.octet_length(text).alias("size"))
    return (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["size"])).alias("turns")))


class _Block:
    """Consecutive sorted conversations: ids, and per turn two hashes and a size."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, paths, sizes = (c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns)
        self.ids = ids.to_numpy()
        self.starts = np.concatenate(([0], np.cumsum(sizes.value_lengths().to_numpy()))).astype(np.int64)
        self.hashes = paths.flatten().to_numpy().reshape(-1, 2)
        self.sums = np.concatenate(([0], np.cumsum(sizes.flatten().to_numpy(), dtype=np.int64)))

    def common(self) -> np.ndarray:
        """Turns that each conversation shares with the one before it; 0 for the first."""
        lengths = np.diff(self.starts)
        shorter = np.minimum(lengths[1:], lengths[:-1])
        ends = np.cumsum(shorter)
        turn = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - shorter, shorter)
        a, b = (np.repeat(start, shorter) + turn for start in (self.starts[:-2], self.starts[1:-1]))
        differ = np.flatnonzero((self.hashes[a] != self.hashes[b]).any(axis=1))
        first = np.append(differ, len(turn))[np.searchsorted(differ, ends - shorter)]
        return np.concatenate(([0], np.minimum(first - (ends - shorter), shorter)))

    def bytes(self, row: int, above: int, depth: int) -> int:
        """Bytes of a conversation's turns number ``above + 1`` to ``depth``."""
        return int(self.sums[self.starts[row] + depth] - self.sums[self.starts[row] + above])

    def keys(self, row: int, depth: int) -> list[bytes]:
        """Digests that name the openings of 0, 1, ... ``depth`` turns."""
        state, out = hashlib.blake2b(digest_size=16), []
        for turn in range(self.starts[row], self.starts[row] + depth):
            out.append(state.digest())
            state.update(self.hashes[turn].tobytes())
        return [*out, state.digest()]


class _Node:
    """A branching node, or the end of a conversation; ``row`` is one of its members.

    Children and what lies below them are counted without those on the block's edges.
    """

    __slots__ = ("above", "below", "children", "depth", "ends", "least", "leaves", "members", "open", "row")

    def __init__(self, depth: int, row: int, is_open: bool = False):
        self.depth, self.row, self.open = depth, row, is_open
        self.members = self.children = self.leaves = self.below = 0
        self.least: int | None = None
        self.ends: tuple[int, int] = (0, 0)
        self.above: _Node | None = None

    def add(self, child: _Node, block: _Block) -> None:
        child.above = self
        self.members += child.members
        self.least = child.least if self.least is None else min(self.least, child.least)
        self.open |= child.open
        if not child.open:
            self.children += 1
            self.leaves += child.leaves or 1
            self.below += child.below + (child.members - 1) * block.bytes(child.row, self.depth, child.depth)


def _forest(block: _Block) -> list[_Node]:
    """The block's nodes, linked to their parents, from the merges of neighbouring conversations."""
    lengths, common = np.diff(block.starts), block.common()
    new = np.ones(len(lengths), bool)
    new[1:] = (common[1:] < lengths[1:]) | (common[1:] < lengths[:-1])
    rows = np.flatnonzero(new)
    tops = []
    for row, end in zip(rows.tolist(), [*rows[1:].tolist(), len(lengths)], strict=True):
        node = _Node(int(lengths[row]), row, row == 0 or end == len(lengths))
        node.members, node.least, node.ends = end - row, int(block.ids[row]), (row, end)
        tops.append(node)
    nodes, component = list(tops), list(range(len(tops)))

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = i = component[component[i]]
        return i

    depths = common[rows]
    for right in (1 + np.argsort(-depths[1:], kind="stable")).tolist():
        left, depth = find(right - 1), int(depths[right])
        top = tops[left]
        if top.depth > depth:
            tops[left] = _Node(depth, top.row)
            tops[left].add(top, block)
            nodes.append(tops[left])
        # The right component was joined by deeper edges alone, so it hangs below this depth.
        tops[left].add(tops[right], block)
        component[right] = left
    if tops[0].depth:
        root = _Node(0, 0)
        root.add(tops[0], block)
        nodes.append(root)
    return nodes


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_PARTS)
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, _PARTS, strict=True)], schema=_PARTS)


def _block_nodes(block: _Block) -> pa.RecordBatch:
    """All nodes of a block, those between branching nodes too; those on its edges have a ``key`` and partial sums."""
    last = len(block.ids) - 1
    first_keys, last_keys = (block.keys(row, int(block.starts[row + 1] - block.starts[row])) for row in (0, last))

    def keys(node: _Node) -> list[bytes]:
        return last_keys if node.row else first_keys

    out = []
    for node in _forest(block):
        above = node.above
        top = above.depth if above else -1
        ids = block.ids[slice(*node.ends)].tolist()
        ends = ",".join(map(str, ids))
        for depth in range(node.depth, top, -1):
            deepest = depth == node.depth
            if node.open:
                closed = (node.children, node.leaves, node.below) if deepest else (0, 0, 0)
                out.append((node.least, depth, None, node.members, *closed, None, keys(node)[depth],
                            keys(node)[depth - 1] if depth else None, block.bytes(node.row, depth - 1, depth) if depth else 0,
                            ids[0] if deepest and ids else None, ends if deepest and ids else None))
                continue
            parent = node if depth > top + 1 else above
            saved_tokens = node.below + (node.members - 1) * block.bytes(node.row, depth - 1, node.depth)
            out.append((node.least, depth, None if parent.open else parent.least, node.members, node.children if deepest else 1,
                        node.leaves or 1, saved_tokens, hashlib.sha256(ends.encode()).hexdigest() if deepest and ids else _NO_ENDS,
                        None, keys(parent)[top] if parent.open else None, None, None, None))
    return _table(out)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch) + len(batch.column(2).flatten())
        if turns >= BLOCK_TURNS:
            yield _block_nodes(_Block(held))
            held, turns = [], 0
    if sum(map(len, held)):
        yield _block_nodes(_Block(held))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the partial ones of all blocks, which come deepest first, then by key and first end."""
    below: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0])
    rows = (row for batch in batches for row in batch.to_pylist())
    out = []
    for key, parts in groupby(rows, lambda row: row["key"]):
        members, least, (children, leaves, saved_tokens), ends = 0, None, below.pop(key, (0, 0, 0)), hashlib.sha256()
        any_ends = False
        for part in parts:
            members += part["n_convs"]
            least = part["conv_id"] if least is None else min(least, part["conv_id"])
            children += part["n_children"]
            leaves += part["n_leaves"]
            saved_tokens += part["saved_tokens"]
            if part["ends"] is not None:
                ends.update(f"{',' if any_ends else ''}{part['ends']}".encode())
                any_ends = True
        leaves = leaves or 1
        saved_tokens += (members - 1) * part["size"]
        if part["parent_key"] is not None:
            above = below[part["parent_key"]]
            for i, n in enumerate((1, leaves, saved_tokens)):
                above[i] += n
        out.append((least, part["depth"], None, members, children, leaves, saved_tokens, ends.hexdigest(), key,
                    part["parent_key"], None, None, None))
        if len(out) == 10_000:
            yield _table(out)
            out = []
    yield _table(out)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row per node of the trie of all ``conversations`` (see ``turn_lists``; ``turns`` may be empty).

    ``conv_id`` is the smallest id among the node's members, the conversations
    that begin with its turns; ``depth`` is their number and ``parent_conv_id``
    the parent's ``conv_id`` (null for the root). ``n_convs`` counts members,
    ``n_children`` children, ``n_leaves`` childless nodes at or below it.
    ``saved_tokens`` adds up, over the node and all below, the bytes of the
    last text for every member but one: what encoding shared openings once
    saves. ``ends_sha256`` digests the ascending ids, joined by commas, of the
    members that end here. An empty table has no nodes.
    """
    rows = conversations.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"),
                                F.transform("turns", lambda t: t["size"]).alias("sizes"))
    order = ["path", "conv_id"]
    parts = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_forests, _PARTS_TYPE), "trie-parts")
    # A block leaves two openings at most: as many rows as its first and last conversation have turns.
    edges = (parts.where("key is not null").repartition(1)
             .sortWithinPartitions(F.desc("depth"), "key", "first_end"))
    joined = saved(edges.mapInArrow(_joined, _PARTS_TYPE), "trie-edges")
    parents = sized_broadcast(joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")))
    return (parts.where("key is null").union(joined).join(parents, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")).select(*NODE_COLUMNS))


def conversation_trie(turns: DataFrame, **columns: str) -> DataFrame:
    """The prefix trie of a table with one turn per row; see ``turn_lists`` for its columns."""
    return prefix_trie(turn_lists(turns, **columns))
