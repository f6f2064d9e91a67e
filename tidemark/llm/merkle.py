"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each row is a leaf. The leaves of a group, ordered by key, are hashed in runs of 16, run
upon run, to the group's subroot; the subroots, ordered by group, lead to the root in the
same way. A row's proof holds the other members of its run at every level. Whoever
trusts the root can check one row with it, without the rest of the data.

Proofs are found by pointer jumping. A node starts with the siblings that its parent
needs, and a pointer to that parent. Each self-join appends what the node pointed to has
gathered and takes over its pointer, so the distance doubles until all point past the
root. The leaves of a run share everything above them and travel with it as one row.

NULL values are told apart from empty ones, and NULL is a group of its own, the first.
Rows that repeat a key are leaves of their own, ordered by digest. An empty table gives
no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import stored

#: Nodes hashed together.
FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the subroots. Names of groups are empty or start with another sign.
TOP = "/"
#: Siblings level by level; ``top`` marks those above a subroot.
PATH = "array<struct<left:string,right:string,top:boolean>>"


def digest(*parts: Column) -> Column:
    """SHA-256, in lower-case hex, of texts one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(values: list[Column]) -> Column:
    """Digest of a record; lengths keep neighbouring values apart."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, a row's place in its ``tree`` from 0, and ``size``, the rows of the tree.

    Rows are sorted by range and counted within their range; one row for each tree and
    range then says how many are ahead. So no task holds a whole tree.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(sorted_rows.withColumn("id", F.monotonically_increasing_id()), "merkle")
    placed = placed.withColumn("range", F.shiftright("id", 33))
    ranges = placed.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    ahead = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(
        "tree", "range", (F.coalesce(ahead, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    return placed.join(ranges, ["tree", "range"]).withColumn("at", F.col("id") + F.col("shift")).drop("id", "range", "shift")


def _node(level: Column) -> Column:
    return F.struct("tree", level.cast("int").alias("level"), "at").alias("node")


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Runs of neighbours: ``tree, at, size`` of the level above and their ``members`` in order."""
    run = F.floor(F.col("at") / FANOUT).alias("run")
    members = F.sort_array(F.collect_list(F.struct("at", "digest", *carried))).alias("members")
    grouped = nodes.groupBy("tree", run, "size").agg(members)
    return grouped.select("tree", F.col("run").alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"), "members")


def _siblings(members: Column, place: Column) -> Column:
    """What the digest of a run needs beside that of the member at ``place``."""
    digests = members["digest"]
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"),
        F.array_join(F.slice(digests, place + 2, F.lit(FANOUT)), "").alias("right"),
        (F.col("tree") == TOP).alias("top"),
    )


def fold(leaf: Column, path: Column) -> Column:
    """The digest that ``leaf`` and its siblings along ``path`` lead to."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["left"], below, s["right"]))


def _climb(nodes: DataFrame, level: int, links: list[DataFrame]) -> DataFrame:
    """Hash each tree of ``node, tree, at, size, digest`` to its last node; add the links from node to parent."""
    nodes, ends = nodes.select("node", "tree", "at", "size", "digest"), []
    longest = nodes.agg(F.max("size")).first()[0] or 0
    while longest > 0:
        ends.append(nodes.where("size = 1"))
        if longest == 1:
            break
        level += 1
        runs = stored(_runs(nodes.where("size > 1"), "node").withColumn("up", _node(F.lit(level))), "merkle")
        member = runs.select("tree", "up", "members", F.posexplode("members").alias("place", "member"))
        siblings = F.array(_siblings(F.col("members"), F.col("place"))).cast(PATH)
        links.append(member.select("member.node", "up", siblings.alias("path")))
        nodes = runs.select(F.col("up").alias("node"), "tree", "at", "size", _run_digest().alias("digest"))
        longest = -(-longest // FANOUT)
    return reduce(DataFrame.unionByName, ends) if ends else nodes


def _run_digest() -> Column:
    return digest(F.array_join(F.col("members.digest"), ""))


def _jump(links: list[DataFrame]) -> DataFrame:
    """``node, path``: all siblings from each node to the root."""
    paths, reach = stored(reduce(DataFrame.unionByName, links), "merkle"), 1
    while reach < len(links):
        ahead = paths.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        # A node that points to the root finds nothing ahead of it and is done.
        moved = paths.where("up IS NOT NULL").join(ahead, "up", "left")
        moved = moved.select("node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.array().cast(PATH))).alias("path"))
        paths, reach = stored(paths.where("up IS NULL").unionByName(moved), "merkle"), reach * 2
    return paths.select("node", "path")


def manifest(
    docs: DataFrame,
    fields: tuple[str, ...] = FIELDS,
    group: str = "source",
    key: str = "doc_id",
    received: dict[str, Column] | None = None,
) -> DataFrame:
    """``key, leaf, subroot, root, path`` of each row, and ``received_leaf``.

    ``received`` names fields for which a copy of the row has other values, and
    what they are; ``received_leaf`` is the digest of that copy.
    """
    copy = received or {}
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = docs.select(
        name.alias("tree"),
        F.col(key).alias("key"),
        record_digest([F.col(f) for f in fields]).alias("digest"),
        record_digest([copy.get(f, F.col(f)) for f in fields]).alias("received"),
    )
    runs = _runs(numbered(stored(leaves, "merkle"), "key", "digest"), "key", "received")
    # A leaf that is alone in its group is the subroot itself.
    alone = (F.col("size") == 1) & (F.size("members") == 1)
    run_digest = F.when(alone, F.col("members")[0]["digest"]).otherwise(_run_digest())
    runs = stored(runs.select("*", _node(F.lit(1)), alone.alias("alone"), run_digest.alias("digest")), "merkle")
    links: list[DataFrame] = []
    subroots = _climb(runs.select("node", "tree", "at", "size", "digest"), 1, links)
    _climb(numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "node", "digest"), "group"), 1, links)
    runs = runs.join(_jump(links), "node", "left") if links else runs.withColumn("path", F.lit(None).cast(PATH))
    nothing = F.array().cast(PATH)
    above = runs.withColumn("above", F.coalesce("path", nothing))
    tops = above.withColumn("subroot", fold(F.col("digest"), F.filter("above", lambda s: ~s["top"])))
    tops = tops.withColumn("root", fold(F.col("subroot"), F.filter("above", lambda s: s["top"])))
    rows = tops.select("*", F.posexplode("members").alias("place", "member"))
    own = F.when(F.col("alone"), nothing).otherwise(F.array(_siblings(F.col("members"), F.col("place"))).cast(PATH))
    return rows.select(
        F.col("member.key").alias(key),
        F.col("member.digest").alias("leaf"),
        "subroot",
        "root",
        F.concat(own, "above").alias("path"),
        F.col("member.received").alias("received_leaf"),
    )


def audit(docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Check a copy of the documents against the root of the originals, row by row.

    ``folded_root`` is where the copy's digest and the siblings of the original lead;
    the copy is ``verified`` if that is the root.
    """
    rows = manifest(docs, received=received).withColumn("folded_root", fold(F.col("received_leaf"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        digest(siblings).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
