"""Near duplicates by SimHash, linked by a self-join of binary tries.

Fingerprints that differ in at most ``k`` bits agree in one of ``k + 1`` blocks, so each is
sent once per block to the task that holds its block value.  There the sorted fingerprints
form a binary trie; pairs of nodes are walked down together, each step adds the bits in which
they differ, and a pair is dropped once it exceeds ``k``.  A task reports the links it finds as
trees, not as all pairs, which keeps every connection and bounds its output by its input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icurisk.llm.components import connected_components
from icurisk.llm.frames import keep_keys, map_batches, map_stream, row_key

SEED = 42
PAIRS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, ASCII letters lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    hashed = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    hashes, ones = np.array(hashed, dtype=">u8"), np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, carried: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, simhash long)`` of every whole text, the 64 bits read as a signed number; null counts as empty.

    The string columns ``carried`` follow unchanged.
    """

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(text or b"", shingle) for text in batch.column(1).to_pylist()], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]], ["id", "simhash", *carried])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), *carried)
    return map_batches(rows, measure, "id long, simhash long" + "".join(f", {name} string" for name in carried)).withColumnRenamed("id", id_col)


def close_pairs(values: np.ndarray, fixed: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the sorted distinct 64-bit ``values`` that agree in the top ``fixed`` bits and differ in ``budget`` or fewer.

    A trie node is a range of the sorted values.  Node pairs wait on a stack in blocks of at
    most ``PAIRS_AT_ONCE``, deepest first, so memory stays bounded for any number of links.
    """
    top = values >> np.uint64(64 - fixed)
    edges = np.concatenate(([0], np.flatnonzero(top[1:] != top[:-1]) + 1, [len(values)]))
    roots = np.stack((edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, dtype=np.int64)))
    waiting = [(fixed, roots)]
    ones = {}
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            waiting += [(depth, part) for part in np.array_split(nodes, 2, axis=1)]
            continue
        lo1, hi1, lo2, hi2, spent = nodes
        leaves = (hi1 - lo1 == 1) & (hi2 - lo2 == 1)
        a, b = lo1[leaves], lo2[leaves]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= budget)
        if near.any():
            yield a[near], b[near]
        lo1, hi1, lo2, hi2, spent = nodes[:, ~leaves]
        if not len(lo1) or depth == 64:
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int64))))
        mid1, mid2 = hi1 - (ones[depth][hi1] - ones[depth][lo1]), hi2 - (ones[depth][hi2] - ones[depth][lo2])
        other = lo1 != lo2
        children = np.concatenate((
            np.stack((lo1, mid1, lo2, mid2, spent)), np.stack((mid1, hi1, mid2, hi2, spent)),
            np.stack((lo1, mid1, mid2, hi2, spent + 1)), np.stack((mid1, hi1, lo2, mid2, spent + 1))[:, other]), axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        same_leaf = (children[0] == children[2]) & (children[1] - children[0] == 1)
        waiting.append((depth + 1, children[:, alive & ~same_leaf]))


def _trees(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index connected to each of ``count`` indexes."""
    parent = np.arange(count)

    def flatten() -> None:
        while not np.array_equal(above := parent[parent], parent):
            parent[:] = above

    for a, b in pairs:
        while True:
            flatten()
            x, y = parent[a], parent[b]
            if (x == y).all():
                break
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
    return parent


def linked_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(u, v)`` between ids of distinct ``(simhash, id)`` rows that connect all pairs within ``max_distance`` bits."""
    cuts = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    narrowest = min(b - a for a, b in zip(cuts, cuts[1:]))
    turned = F.array(*[
        F.struct(F.lit(i).alias("block"), F.expr(f"(simhash << {a}) | shiftrightunsigned(simhash, {(64 - a) % 64})" if a else "simhash").alias("bits"))
        for i, a in enumerate(cuts[:-1])])
    rows = prints.select("id", F.explode(turned).alias("t")).select("t.block", "t.bits", "id")
    group = F.expr(f"shiftrightunsigned(bits, {64 - narrowest})")
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def join(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        block, bits, ids = (table.column(i).to_numpy() for i in range(3))
        us, vs = [], []
        for i in np.unique(block):
            own = np.flatnonzero(block == i)
            own = own[np.argsort(bits[own].view(np.uint64))]
            roots = _trees(len(own), close_pairs(bits[own].view(np.uint64), narrowest, max_distance))
            smallest = ids[own].copy()
            np.minimum.at(smallest, roots, ids[own])
            far = ids[own] != smallest[roots]
            us.append(ids[own][far])
            vs.append(smallest[roots][far])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gather whole groups up to about ``ROWS_AT_ONCE`` rows, then join them."""
        held, rows_held = [], 0
        for batch in batches:
            if rows_held >= ROWS_AT_ONCE:
                keys = list(zip(batch.column(0).to_pylist(), (batch.column(1).to_numpy().view(np.uint64) >> np.uint64(64 - narrowest)).tolist()))
                last = held[-1].slice(held[-1].num_rows - 1)
                before = (last.column(0)[0].as_py(), int(last.column(1).to_numpy().view(np.uint64)[0] >> np.uint64(64 - narrowest)))
                cut = next((i for i, key in enumerate(keys) if key != before), None)
                if cut is not None:
                    yield join([*held, batch.slice(0, cut)])
                    held, rows_held, batch = [], 0, batch.slice(cut)
            held.append(batch)
            rows_held += batch.num_rows
        if rows_held:
            yield join(held)

    sent = rows.withColumn("value", group).repartition("block", "value").sortWithinPartitions("block", "value").select("block", "bits", "id")
    return map_stream(sent, run, "u long, v long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2,
) -> DataFrame:
    """One row per input row: ``(id, fingerprint, component_id)``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, empty texts
    (fingerprint zero) like any other; ``component_id`` is the smallest id reachable.  A row
    without an id links nothing itself but reports the component of its fingerprint, or null.
    """
    marked = fingerprints(docs, id_col, text_col, shingle).select(F.col(id_col).alias("id"), "simhash").checkpoint()
    prints = marked.groupBy("simhash").agg(F.min("id").alias("id")).where("id is not null")
    components = connected_components(linked_pairs(prints, max_distance))
    named = prints.join(components, "id", "left").select("simhash", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "simhash", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2,
) -> DataFrame:
    """Exactly one row of each group of near duplicates, with all its columns: one with the smallest id, if any has one.

    Fingerprints are linked, not ids, and rows are told apart by id and text, so ids may repeat or be missing.
    """
    key = row_key(F.col(id_col), F.sha2(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")), 256))
    marked = fingerprints(docs.select(id_col, text_col, key.alias("_key")), id_col, text_col, shingle, ("_key",)).checkpoint()
    prints = marked.select(F.col("simhash").alias("id"), "simhash").distinct()
    components = connected_components(linked_pairs(prints, max_distance)).withColumnRenamed("id", "simhash")
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("_key")))
    groups = marked.join(components, "simhash", "left").groupBy(F.coalesce("component", "simhash")).agg(first.alias("first"))
    return keep_keys(docs, key, groups.select("first._key"))
