"""The prefix trie of conversations: which openings many of them share.

Every conversation is a path of turns from the root. The distinct paths, in
order, are split over the tasks. Each task encodes its part of the trie as
balanced parentheses: a node opens, holds its subtree, and closes. The excess of
opening over closing ones, kept with the least value of every block, finds where
a node closes, and with that its subtree is a range: running totals give its
conversations, leaves and savings.

A path at the edge of a task can go on in the next one. The nodes on such spines
leave the task with the totals of what hangs off them; the spines of all tasks
merge into one small trie, which is summed in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch

#: Bytes that stand for a turn in a path.
TURN_BYTES = 16
#: Symbols of a block whose least excess is kept.
BLOCK = 64
#: Conversations that one task holds.
SHARD_ROWS = 200_000
#: Bytes of joined ids that go into one row.
LIST_BYTES = 1 << 20

_NO_ID = np.iinfo(np.int64).max


class LeastBlocks:
    """The least value of every block of an array, and of every pair of blocks, and so on."""

    def __init__(self, values: np.ndarray):
        width = BLOCK << int(np.ceil(np.log2(max(-(-len(values) // BLOCK), 1))))
        self.values = np.full(width, np.iinfo(values.dtype).max, values.dtype)
        self.values[:len(values)] = values
        self.levels = [self.values.reshape(-1, BLOCK).min(axis=1)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].reshape(-1, 2).min(axis=1))

    def first_below(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """For each start, the first place from there on with a value under the limit; there must be one."""
        found = np.full(len(start), -1)
        block, open_ = start // BLOCK, np.arange(len(start))
        # In the start's own block.
        for at in range(0, len(start), 1 << 16):
            part = slice(at, at + (1 << 16))
            inside = self.values.reshape(-1, BLOCK)[block[part]] < limit[part, None]
            inside &= np.arange(BLOCK) >= (start[part] % BLOCK)[:, None]
            found[part] = np.where(inside.any(axis=1), block[part] * BLOCK + inside.argmax(axis=1), -1)
        open_ = open_[found < 0]
        node, level = block[open_] + 1, np.zeros(len(open_), int)
        # Up, until a block to the right holds a value under the limit, and down into it.
        going_up, waiting = np.arange(len(open_)), limit[open_]
        for k, least in enumerate(self.levels):
            if not len(going_up):
                break
            here = node[going_up]
            hit = np.zeros(len(here), bool)
            valid = here < len(least)
            hit[valid] = least[here[valid]] < waiting[going_up[valid]]
            level[going_up[hit]] = k
            going_up = going_up[~hit]
            # An odd block's right neighbour belongs to the next pair.
            node[going_up] = (node[going_up] + 1) // 2
        for k in range(len(self.levels) - 1, 0, -1):
            down = np.flatnonzero(level == k)
            left = node[down] * 2
            node[down] = left + (self.levels[k - 1][left] >= waiting[down])
            level[down] = k - 1
        inside = self.values.reshape(-1, BLOCK)[node] < waiting[:, None]
        found[open_] = node * BLOCK + inside.argmax(axis=1)
        return found


class Trie:
    """The nodes of sorted paths, each before its children; node 0 is the root."""

    def __init__(self, paths: list[bytes]):
        sizes = np.array([len(p) for p in paths]) // TURN_BYTES
        turns = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
        begins = sizes.cumsum() - sizes
        path = np.repeat(np.arange(len(paths)), sizes)
        place = np.arange(len(path)) - begins[path]
        # A turn is shared if the path before has the same one there, and so far no other.
        can_share = (path > 0) & (place < sizes[path - 1])
        before = np.where(can_share, begins[path - 1] + place, 0)
        differs = ~can_share
        differs[can_share] = (turns[can_share] != turns[before[can_share]]).any(axis=1)
        shared = sizes.copy()
        np.minimum.at(shared, path[differs], place[differs])
        new = place >= shared[path]
        self.sizes = sizes
        self.depth = np.r_[0, place[new] + 1]
        self.chars = np.r_[0, (turns[new, 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        # Nodes opened by a path and those before it.
        self.opened = np.r_[0, path[new]].searchsorted(np.arange(len(paths)), "right")
        self._by_depth = np.argsort(self.depth, kind="stable")
        self._keys = self.depth[self._by_depth] * (len(self.depth) + 1) + self._by_depth
        self.parent = self.last_at(self.depth[1:] - 1, np.arange(1, len(self.depth)))
        self._find_ends()

    def last_at(self, depth: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The last node of a depth among the first ``before`` nodes."""
        return self._by_depth[self._keys.searchsorted(depth * (len(self.depth) + 1) + before) - 1]

    def chain(self, path: int) -> np.ndarray:
        """The nodes from the root to the end of a path."""
        depths = np.arange(self.sizes[path] + 1)
        return self.last_at(depths, np.full(len(depths), self.opened[path]))

    def _find_ends(self) -> None:
        """For each node, the first one after its subtree, from the balanced parentheses."""
        n = len(self.depth)
        opening = 2 * np.arange(n) - self.depth
        symbols = np.full(2 * n, -1, np.int32)
        symbols[opening] = 1
        excess = symbols.cumsum(dtype=np.int32)
        close = LeastBlocks(excess).first_below(opening + 1, (self.depth + 1).astype(np.int32))
        self.is_leaf = close == opening + 1
        self.end = (close + 1 + excess[close]) // 2

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = np.r_[0, values.cumsum()]
        return totals[self.end] - totals[:-1]

    def subtree_least(self, values: np.ndarray) -> np.ndarray:
        """The least value of each subtree, from the least values of 1, 2, 4, ... neighbours."""
        size = self.end - np.arange(len(values))
        level, found, width = np.frexp(size)[1] - 1, np.empty_like(values), 1
        for k in range(level[0] + 1):
            here = np.flatnonzero(level == k)
            found[here] = np.minimum(values[here], values[self.end[here] - width])
            values = np.minimum(values, np.r_[values[width:], np.full(min(width, len(values)), _NO_ID)])
            width *= 2
        return found


#: What is known of a node besides its children in the same trie.
_OWN = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")


def _totals(trie: Trie, own: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    children = own["n_children"] + np.bincount(trie.parent, minlength=len(trie.depth))
    convs = trie.subtree_sums(own["n_convs"])
    leaf = trie.is_leaf & (own["n_children"] == 0)
    return {"n_convs": convs, "conv_id": trie.subtree_least(own["conv_id"]), "n_children": children,
            "n_leaves": trie.subtree_sums(own["n_leaves"] + leaf),
            "saved_tokens": trie.subtree_sums(own["saved_tokens"] + (convs - 1) * trie.chars)}


def _nothing(n: int) -> dict[str, np.ndarray]:
    return {name: np.full(n, _NO_ID if name == "conv_id" else 0) for name in _OWN}


def _gather(into: dict[str, np.ndarray], at: np.ndarray, values: dict[str, np.ndarray]) -> None:
    for name in _OWN:
        (np.minimum if name == "conv_id" else np.add).at(into[name], at, values[name])


_NODE = pa.struct([(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
                  + [("ends_sha256", pa.string()), ("spine_node", pa.string())])
_SPINE = pa.struct([("path", pa.binary()), *[(c, pa.list_(pa.int64())) for c in _OWN]])
_IDS = pa.struct([("spine_node", pa.string()), ("first_id", pa.int64()), ("ids", pa.string())])
_ENCODED = pa.schema([("node", _NODE), ("spine", _SPINE), ("list", _IDS)])
_BATCH = 20_000


def _names(path: bytes) -> list[str]:
    """A name for each node on a path, the same in every task."""
    running = hashlib.md5()
    names = [running.hexdigest()]
    for k in range(0, len(path), TURN_BYTES):
        running.update(path[k:k + TURN_BYTES])
        names.append(running.hexdigest())
    return names


def _node_rows(trie: Trie, totals: dict[str, np.ndarray], at: np.ndarray, ends: list, spine_nodes: list) -> pa.StructArray:
    parent = np.r_[0, totals["conv_id"][trie.parent]]
    columns = {c: pa.array(values[at]) for c, values in (totals | {"depth": trie.depth}).items()}
    columns |= {"parent_conv_id": pa.array(parent[at], mask=at == 0), "ends_sha256": pa.array(ends, pa.string()),
                "spine_node": pa.array(spine_nodes, pa.string())}
    return pa.StructArray.from_arrays([columns[f.name] for f in _NODE], fields=list(_NODE))


def _encoded(name: str, values: pa.Array) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(values), _BATCH):
        part = values[k:k + _BATCH]
        yield pa.RecordBatch.from_arrays([part if f.name == name else pa.nulls(len(part), f.type) for f in _ENCODED], schema=_ENCODED)


def _encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes, the two spines, and the ids of conversations that end on them."""
    rows = [(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for batch in batches]
    paths, ids = [p for part, _ in rows for p in part], [i for _, part in rows for i in part]
    if not paths:
        return
    begins = [0] + [k for k in range(1, len(paths)) if paths[k] != paths[k - 1]] + [len(paths)]
    trie = Trie([paths[k] for k in begins[:-1]])
    n = len(trie.depth)
    last = trie.last_at(trie.sizes, trie.opened)
    own = _nothing(n)
    own["n_convs"][last] = np.diff(begins)
    own["conv_id"][last] = [ids[k] for k in begins[:-1]]
    totals = _totals(trie, own)

    spines = [(paths[0], trie.chain(0)), (paths[-1], trie.chain(len(begins) - 2))]
    names: list[str | None] = [None] * n
    for path, spine in spines:
        for node, name in zip(spine.tolist(), _names(path)):
            names[node] = name
    ends: list[str | None] = [None] * n
    lists, step = [], LIST_BYTES // 20
    for node, begin, end in zip(last.tolist(), begins, begins[1:]):
        if names[node]:
            lists += [{"spine_node": names[node], "first_id": ids[k], "ids": ",".join(map(str, ids[k:min(k + step, end)]))}
                      for k in range(begin, end, step)]
        else:
            ends[node] = hashlib.sha256(",".join(map(str, ids[begin:end])).encode()).hexdigest()
    yield from _encoded("list", pa.array(lists, _IDS))
    on_spine = np.array([name is not None for name in names])
    done = np.flatnonzero(~on_spine)
    # The parent's smallest id may come from another task, so these nodes name the parent.
    above = [names[k] for k in trie.parent[done - 1]]
    yield from _encoded("node", _node_rows(trie, totals, done, [ends[k] for k in done], above))

    hanging = done[on_spine[trie.parent[done - 1]]]
    known = {name: values[hanging] for name, values in totals.items()}
    known["n_children"] = np.ones(len(hanging), np.int64)
    _gather(own, trie.parent[hanging - 1], known)
    out = []
    for k, (path, spine) in enumerate(spines):
        # What both spines share counts once.
        seen = np.isin(spine, spines[0][1]) if k else np.zeros(len(spine), bool)
        if not seen.all():
            out.append({"path": path, **{c: np.where(seen, _NO_ID if c == "conv_id" else 0, own[c][spine]) for c in _OWN}})
    yield from _encoded("spine", pa.array(out, _SPINE))


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all spines, with the totals of everything below them."""
    spines = sorted((s for batch in batches for s in batch.to_pylist()), key=lambda s: s["path"])
    if not spines:
        return
    trie = Trie([s["path"] for s in spines])
    own, names = _nothing(len(trie.depth)), [""] * len(trie.depth)
    for k, spine in enumerate(spines):
        chain = trie.chain(k)
        _gather(own, chain, {c: np.array(spine[c]) for c in _OWN})
        for node, name in zip(chain.tolist(), _names(spine["path"])):
            names[node] = name
    every = np.arange(len(names))
    yield pa.RecordBatch.from_struct_array(_node_rows(trie, _totals(trie, own), every, [None] * len(names), names))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each sorted list of ids, read piece by piece."""
    schema = pa.schema([("spine_node", pa.string()), ("sha256", pa.string())])
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("spine_node").to_pylist(), batch.column("ids").to_pylist()):
            if node != current:
                done += [(current, digest.hexdigest())] if current else []
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
    if current:
        yield pa.RecordBatch.from_pylist([{"spine_node": current, "sha256": digest.hexdigest()}], schema)


def ordered_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its turns, an array of role and text, in order.

    ``turns`` holds conv_id, turn, role and text. A null turn comes first; equal
    ones are ordered by role and text.
    """
    row = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, with what sharing it saves.

    ``conversations`` holds conv_id and turns, an array of role and text; other
    columns are ignored. Null turns, roles and texts count as empty. A node is a
    distinct sequence of first turns, the empty one included. Returns for each:

    - conv_id, the smallest one that starts with it; depth, its number of turns;
      parent_conv_id, the conv_id of the sequence without its last turn;
    - n_convs, conversations that start with it, repeated rows included;
      n_children, n_leaves (sequences below it, or itself, that nothing follows);
    - saved_tokens: code points saved in its subtree if every turn that several
      conversations share is stored once;
    - ends_sha256: hash of the ids of conversations that end here, in order and
      joined by commas (of an empty text if there are none).

    An empty table gives no rows. A turn is known by 96 bits of its MD5 and its
    length.
    """
    spark = conversations.sparkSession
    scratch = Scratch(spark, "prefix-trie")

    def turn_key(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        name = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
        return F.concat(F.substring(name, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))

    paths = F.unhex(F.array_join(F.transform(F.coalesce("turns", F.array()), turn_key), ""))
    keyed = scratch.save(conversations.select(paths.alias("path"), F.col("conv_id").cast("bigint")), "paths")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), keyed.count() // SHARD_ROWS + 1)
    # The id is part of the order, so that copies of one conversation spread over shards.
    encoded = scratch.save(keyed.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _encode_shard, _ddl(_ENCODED)), "encoded")
    merged = scratch.save(encoded.where("spine is not null").select("spine.*").coalesce(1).mapInArrow(
        _merge_spines, _ddl(_NODE)), "spines")
    lists = (encoded.where("list is not null").select("list.*").repartition("spine_node")
             .sortWithinPartitions("spine_node", "first_id").mapInArrow(_hash_lists, "spine_node string, sha256 string"))
    columns = [f.name for f in _NODE][:-2]
    parents = merged.select("spine_node", F.col("conv_id").alias("parent"))
    nodes = encoded.where("node is not null").select("node.*").join(parents, "spine_node", "left").withColumn(
        "parent_conv_id", F.coalesce("parent", "parent_conv_id")).select(*columns, "ends_sha256")
    spines = merged.join(lists, "spine_node", "left").select(*columns, F.col("sha256").alias("ends_sha256"))
    return nodes.unionByName(spines).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def _ddl(fields) -> str:
    """The Arrow fields as Spark writes them."""
    from pyspark.sql.pandas.types import from_arrow_schema
    schema = from_arrow_schema(pa.schema(list(fields)))
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
