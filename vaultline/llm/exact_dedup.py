"""Exact duplicates, settled by comparing whole texts in compressed radix tries.

Length and content hash deal the texts that share both with another one out to
tasks. Each task inserts the full bytes of all its texts into one Patricia trie
whose terminal nodes hold the smallest id. When the trie outgrows its bound, its
largest subtrees are written out as owners and dropped, so memory stays bounded
whatever a task receives. A key with many copies is dealt to many tasks. Owners
of one text from several subtrees or tasks are merged in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import BLANK, bound_batches, saved, table

#: Copies of one text that one task takes at most, on average.
COPIES_PER_TASK = 500
#: Bytes that the trie of one task holds before subtrees are written out.
TRIE_BYTES = 64 << 20
#: What a node takes beside its label, roughly.
_NODE = 400
_OWNERS = pa.schema([("text_sha256", pa.string()), ("owner", pa.int64()), ("copies", pa.int64())])


class RadixTrie:
    """Byte strings with the smallest id and the count of each."""

    def __init__(self):
        self.root: list = [{}, None]  # children by first byte: (label, node); (smallest id, count)
        self.held = 0

    def insert(self, key: bytes, owner: int | None, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            if (branch := node[0].get(key[at])) is None:
                leaf: list = [{}, None]
                node[0][key[at]] = (key[at:], leaf)
                self.held += len(key) - at + _NODE
                node, at = leaf, len(key)
                break
            label, below = branch
            if key.startswith(label, at):
                node, at = below, at + len(label)
                continue
            low, high = 1, min(len(label), len(key) - at)
            while low < high:  # length of what both have in common
                middle = (low + high + 1) // 2
                low, high = (middle, high) if key.startswith(label[:middle], at) else (low, middle - 1)
            fork: list = [{label[low]: (label[low:], below)}, None]
            node[0][key[at]] = (label[:low], fork)
            self.held += _NODE
            node, at = fork, at + low
        first, seen = node[1] or (None, 0)
        ids = [x for x in (first, owner) if x is not None]
        node[1] = (min(ids, default=None), seen + count)

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Each string with its smallest id and count."""
        return _below(b"", self.root)

    def spill(self, upto: int) -> Iterator[tuple[bytes, int | None, int]]:
        """Give out and drop the largest subtrees until at most ``upto`` bytes are held."""
        prefix, node = b"", self.root
        while len(node[0]) == 1 and not node[1]:  # what all strings begin with
            ((label, node),) = node[0].values()
            prefix += label
        sizes = {first: _size(*branch) for first, branch in node[0].items()}
        for first in sorted(sizes, key=lambda f: (-sizes[f], f)):
            if self.held <= upto:
                return
            label, below = node[0].pop(first)
            self.held -= sizes[first]
            yield from _below(prefix + label, below)
        if self.held > upto:  # only the common beginning is left
            if node[1]:
                yield prefix, *node[1]
            self.root, self.held = [{}, None], 0


def _below(prefix: bytes, node: list) -> Iterator[tuple[bytes, int | None, int]]:
    stack = [(prefix, node)]
    while stack:
        key, (children, end) = stack.pop()
        if end:
            yield key, *end
        stack += [(key + label, node) for label, node in children.values()]


def _size(label: bytes, node: list) -> int:
    total, stack = 0, [(label, node)]
    while stack:
        label, (children, _) = stack.pop()
        total += len(label) + _NODE
        stack += children.values()
    return total


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the owners of the different texts; a text may come more than once."""

    def written(found: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        while rows := [(hashlib.sha256(text).hexdigest(), owner, n) for text, owner, n in islice(found, 10_000)]:
            yield pa.RecordBatch.from_pylist([dict(zip(_OWNERS.names, r, strict=True)) for r in rows], schema=_OWNERS)

    trie = RadixTrie()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            trie.insert(text.as_py().encode(), doc_id.as_py())
            if trie.held > TRIE_BYTES:
                yield from written(trie.spill(TRIE_BYTES // 2))
    yield from written(trie.items())


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the row that stands for its text.

    Texts are equal when identical after each run of white space became one
    space; null counts as empty. Returns ``doc_id``, ``keep_id`` (smallest id
    of the equal texts; null only if all their ids are), ``group_size``,
    ``kept`` and ``text_sha256``. Repeated rows of the kept id are all kept.
    """
    bound_batches(docs.sparkSession)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), f"[{BLANK}]+", " ")
    rows = docs.select("doc_id", text.alias("text"))
    key = [F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("hash")]
    keys = saved(rows.select("doc_id", *key, F.sha2("text", 256).alias("text_sha256")), "text-keys")
    shared = keys.groupBy("bytes", "hash").agg(F.count("*").alias("n")).where("n > 1")
    members = (keys.join(shared, ["bytes", "hash"]).groupBy(F.col("doc_id").alias("member"))
               .agg(F.max(F.ceil(F.col("n") / COPIES_PER_TASK)).alias("parts")))
    dealt = (docs.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("member")))
             .select("doc_id", text.alias("text"), "parts")
             .select("doc_id", "text", *key, F.pmod(F.xxhash64("doc_id"), "parts").alias("part")))
    owners = (dealt.repartition("bytes", "hash", "part").select("doc_id", "text")
              .mapInArrow(_owners, "text_sha256 string, owner long, copies long")
              .groupBy("text_sha256").agg(F.min("owner").alias("owner"), F.sum("copies").alias("copies")))
    alone = F.col("copies").isNull()
    return (keys.join(owners, "text_sha256", "left")
            .withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("owner")))
            .select("doc_id", "keep_id", F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(table(spark, folder, "documents"))
