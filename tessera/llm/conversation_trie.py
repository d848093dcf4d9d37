"""Which beginnings conversations share, found with a z-fast trie.

Conversations are sequences of turns, and conversations that begin alike can share the work
of reading their beginning.  A compacted trie keeps one node for each place where sequences
part or end.  Each node is filed under the prefix at its handle, the depth between its parent
and itself that is divisible by the highest power of two.  A new conversation then finds the
node where it leaves the trie with a number of look-ups that grows only with the logarithm
of its length.

Conversations are dealt to tasks in the order of their turns, so a task holds whole branches.
Branches that cross the border between two tasks give one partial row in each, and only those
are merged.  A large group of equal conversations, or of conversations that begin alike, is
therefore shared by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import deal_in_order, slices
from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut

# Bytes that stand for a turn's role and text.
TURN = 16
# Ids of one row that are listed for a merge.
LISTED = 10_000
# Conversations inserted together.
BATCH = 1_000


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """A place where sequences part or end; its edge comes from the parent."""

    __slots__ = ("turns", "words", "depth", "parent", "children", "ends", "count", "least", "leaves", "saved", "begun", "going_on")

    def __init__(self, turns: bytes, words: list[int], depth: int, parent: Node | None):
        self.turns, self.words, self.depth, self.parent = turns, words, depth, parent
        self.children: dict[bytes, Node] = {}
        self.ends: list[int] = []
        # Totals of the branch from here on, and how deep the neighbouring tasks share the node.
        self.count = self.leaves = self.saved = self.begun = self.going_on = 0
        self.least: int | None = None


class ZFastTrie:
    """Compacted trie of sequences of turns, with a dictionary of handles."""

    def __init__(self):
        self.root = Node(b"", [], 0, None)
        self.handles: dict[bytes, Node] = {}

    def file(self, node: Node) -> None:
        self.handles[node.turns[:TURN * fattest(node.parent.depth, node.depth)]] = node

    def exit_node(self, turns: bytes) -> tuple[Node, int]:
        """The node on whose edge, or at which, a sequence leaves the trie, and the depth where it does."""
        top, low, high = self.root, 0, len(turns) // TURN
        while low < high:
            middle = fattest(low, high)
            node = self.handles.get(turns[:TURN * middle])
            if node is None:
                high = middle - 1
            elif turns.startswith(node.turns[:TURN * node.depth]):
                top, low = node, node.depth
            else:
                return node, self.shared(turns, node)
        node = top.children.get(turns[TURN * top.depth:TURN * (top.depth + 1)])
        return (top, top.depth) if node is None else (node, self.shared(turns, node))

    @staticmethod
    def shared(turns: bytes, node: Node) -> int:
        """How many turns a sequence shares with a node, from its parent's depth on by halving."""
        low, high = node.parent.depth, min(len(turns) // TURN, node.depth)
        while low < high:
            middle = (low + high + 1) // 2
            if turns[TURN * low:TURN * middle] == node.turns[TURN * low:TURN * middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, batch: list[tuple[int, bytes, list[int]]]) -> None:
        """Add conversations (id, turns, words of each turn)."""
        for number, turns, words in batch:
            node, depth = self.exit_node(turns)
            if depth < node.depth:
                node = self.divide(node, depth)
            if TURN * depth < len(turns):
                leaf = Node(turns, words, len(turns) // TURN, node)
                node.children[turns[TURN * depth:TURN * (depth + 1)]] = leaf
                self.file(leaf)
                node = leaf
            node.ends.append(number)

    def divide(self, node: Node, depth: int) -> Node:
        """Put a new node on the edge to ``node``."""
        above = node.parent
        middle = Node(node.turns, node.words, depth, above)
        above.children[node.turns[TURN * above.depth:TURN * (above.depth + 1)]] = middle
        middle.children[node.turns[TURN * depth:TURN * (depth + 1)]] = node
        node.parent = middle
        self.file(middle)
        self.file(node)
        return middle

    def from_leaves(self) -> Iterator[Node]:
        """All nodes, children before their parents."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        return reversed(order)


def shared_depth(a: bytes | None, b: bytes) -> int:
    """How many turns two sequences begin with alike; -1 if there is no ``a``."""
    if a is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[TURN * low:TURN * middle] == b[TURN * low:TURN * middle] else (low, middle - 1)
    return low


def prefix_names(turns: bytes | None) -> list[bytes]:
    """A digest of each prefix of a sequence, by depth."""
    running = hashlib.sha256()
    names = [running.digest()[:TURN]]
    for start in range(0, len(turns or b""), TURN):
        running.update(turns[start:start + TURN])
        names.append(running.digest()[:TURN])
    return names


def ids_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


# A prefix as one task knows it.  ``node`` and ``parent`` name open prefixes, ``listed`` has ids
# that end at one, and ``place`` brings the parts of such a list in order.
PART = {"node": "binary", "parent": "binary", "depth": "long", "least": "long", "parent_least": "long", "n_convs": "long",
        "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string", "listed": "string",
        "place": "long"}
KINDS = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
PARTS = ", ".join(f"{name} {kind}" for name, kind in PART.items())


def as_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 5_000)):
        yield pa.record_batch([pa.array(column, KINDS[kind]) for column, kind in zip(zip(*some), PART.values())], list(PART))


def prefixes_of(trie: ZFastTrie, before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """A row for every prefix in a task's trie, with the edges expanded.

    ``before`` and ``after`` are the neighbouring tasks' nearest sequences.  A prefix that one
    of them has too is open: its row holds this task's part, and the parts add up.  What
    counts once for each prefix counts in the task where the prefix begins, and a leaf counts
    where it ends.
    """
    names_before, names_after = prefix_names(before), prefix_names(after)
    for node in trie.from_leaves():
        node.begun = shared_depth(before, node.turns[:TURN * node.depth])
        node.going_on = shared_depth(after, node.turns[:TURN * node.depth])
        node.ends.sort()
        children = node.children.values()
        node.count = len(node.ends) + sum(child.count for child in children)
        node.least = min([*node.ends[:1], *(child.least for child in children)])
        node.leaves = sum(child.leaves for child in children) if children else int(node.going_on < node.depth)
    for node in trie.from_leaves():
        children, above = node.children.values(), node.parent.depth if node.parent else -1
        node.saved = sum(child.saved for child in children)
        born, ends = sum(child.begun <= node.depth for child in children), node.ends

        def name(depth: int) -> bytes | None:
            return names_before[depth] if depth <= node.begun else names_after[depth] if depth <= node.going_on else None

        for depth in range(node.depth, above, -1):
            if depth:
                node.saved += (node.count - (node.begun < depth)) * node.words[depth - 1]
            parent = name(depth - 1) if depth else None
            parent_least = None if parent or not depth else (node if depth - 1 > above else node.parent).least
            own = name(depth)
            head = (own, parent, depth, node.least, parent_least)
            if own is None:
                yield *head, node.count, born, node.leaves, node.saved, ids_digest(ends), None, None
            else:
                yield *head, node.count, born, node.leaves, node.saved, None, None, None
                for start in range(0, len(ends), LISTED):
                    some = ends[start:start + LISTED]
                    yield *head, 0, 0, 0, 0, None, ",".join(map(str, some)), some[0]
            born, ends = int(node.begun < depth), []


def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes of a task's conversations, which come in order with both neighbours."""
    trie, near = ZFastTrie(), {}
    for batch in slices(batches, BATCH):
        rows = [(number, bytes.fromhex(key.partition(" ")[0]), words, role)
                for key, number, words, role in zip(*(column.to_pylist() for column in batch.columns))]
        near |= {role: turns for _, turns, _, role in rows if role}
        trie.insert([row[:3] for row in rows if not row[3]])
    if trie.root.ends or trie.root.children:
        yield from as_batches(prefixes_of(trie, near.get(-1), near.get(1)))


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each open prefix from its parts, which come in order."""

    def merged() -> Iterator[tuple]:
        parts = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for node, own in groupby(parts, itemgetter(0)):
            running, comma, total, least = hashlib.sha256(), b"", [0, 0, 0, 0], None
            for _, parent, depth, smallest, _, *counts, _, listed, _ in own:
                total = [a + b for a, b in zip(total, counts)]
                least = smallest if least is None else min(least, smallest)
                if listed:
                    running.update(comma + listed.encode())
                    comma = b","
            yield node, parent, depth, least, None, *total, running.hexdigest(), None, None

    return as_batches(merged())


def shared_prefixes(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, tokens: Column,
                    ids: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in a table of turns.

    A beginning is the sequence of role and text of a conversation's first turns, null
    counting as empty; the empty sequence is the beginning of all.  Turns are ordered by
    ``turn_col``, null first, and equally numbered ones by a digest of their content.
    ``tokens`` is what a turn costs.  ``ids`` may name conversations that have no turns.

    Result, one row for each beginning: ``id_col``, the smallest id of a conversation that
    begins so; ``depth`` in turns; ``parent_`` and ``id_col``, that of the beginning one turn
    shorter; ``n_convs``; ``n_children``, the beginnings one turn longer; ``n_leaves``, those
    from here on that no conversation continues; ``saved_tokens``, what is spared from here
    on if each beginning is read once instead of once for each conversation; and
    ``ends_sha256``, a digest of the ids of the conversations that end here, ascending.

    Ids must be whole numbers; turns without one belong to no conversation.  No conversations
    give no rows.  A conversation takes about 50 bytes for each turn in its task.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    content = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 2 * TURN))
    rows = turns.select(F.col(id_col).cast("long").alias("id"),
                        F.struct(F.col(turn_col).alias("turn"), content.alias("content"), tokens.cast("long").alias("words")).alias("turn"))
    if ids is not None:
        rows = rows.unionAll(ids.select(F.col(id_col).cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    found = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # In the order of this key, a conversation comes before those that go on after it.
    above_zero = F.col("id").cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")
    key = F.concat(F.array_join(F.transform("turns", lambda turn: F.hex(turn["content"])), ""), F.lit(" "),
                   F.lpad(above_zero.cast("string"), 20, "0"))
    sequences = cut(found.select(key.alias("key"), "id", F.transform("turns", lambda turn: turn["words"]).alias("words")))
    parts = cut(deal_in_order(sequences, "key", before=True, after=True).mapInArrow(build, PARTS))
    opened = cut(parts.where("node is not null").repartition("node").sortWithinPartitions("node", "place")
                 .mapInArrow(merge, PARTS))
    every = parts.where("node is null").unionAll(opened)
    parents = sized_for_broadcast(opened.select(F.col("node").alias("parent"), F.col("least").alias("known")))
    inner = every.where("parent is not null").join(parents, "parent").withColumn("parent_least", F.col("known"))
    columns = ["least", "depth", "parent_least", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return (every.where("parent is null").select(columns).unionAll(inner.select(columns))
            .withColumnsRenamed({"least": id_col, "parent_least": f"parent_{id_col}"}))
