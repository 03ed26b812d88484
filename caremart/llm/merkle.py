"""A manifest of the corpus as a Merkle tree, with a proof for every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.store import sized, stored

#: Nodes that are hashed together.
FANOUT = 8
#: What a document's digest covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the roots of all languages; a language's own tree is named "=" and the language, or "" for null.
TOP = "top"
#: Rows that are sent to every executor, by width: places and roots are short, proofs are a few kilobytes each.
SHORT_ROWS, PROOFS = 500_000, 10_000


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes, a colon and the value, or as ``-`` if null."""

    def spelled(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, fields)), 256)


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their group's order and its number of ``members``.

    Rows are dealt out by ranges of the order, so a group of any size is numbered by many tasks; only the row counts
    of each group and task are added up.
    """
    keys = [F.asc_nulls_first(name) for name in [*group, *order]]
    dealt = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "numbered")
    whole = Window.partitionBy(*group)
    counts = dealt.groupBy(*group, "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    counts = counts.select(*group, "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("members"))
    return dealt.join(sized(stored(counts, "counts"), SHORT_ROWS), [*group, "part"]).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("place"), "members")


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of a ``level``: runs of FANOUT ``children`` and the digest of each; a lone child keeps its own."""
    children = F.array_sort(F.collect_list(F.struct("place", "child")))
    runs = nodes.groupBy("tree", "members", F.floor(F.col("place") / FANOUT).alias("run")).agg(children.alias("children"))
    digest = F.when(F.col("members") > 1, F.sha2(F.array_join("children.child.digest", ""), 256)).otherwise(
        F.col("children")[0]["child"]["digest"])
    return stored(runs.select(F.struct("tree", F.lit(level).alias("level"), F.col("run").alias("place")).alias("node"),
                              "members", "children", digest.alias("digest")), "tree-level")


def _children(runs: DataFrame) -> DataFrame:
    """Each ``child`` of the ``runs`` with its parent's columns and the digests ``beside`` it: none around a lone child."""
    digests = lambda first, count: F.array_join(F.slice("children.child.digest", first, count), "")
    beside = F.struct(digests(F.lit(1), F.col("at")).alias("left"), digests(F.col("at") + 2, F.lit(FANOUT)).alias("right"))
    return runs.select("*", F.posexplode("children").alias("at", "one")).select(
        *runs.drop("children").columns, "one.child",
        F.when(F.col("members") > 1, F.array(beside)).otherwise(F.array()).alias("beside"))


def _links(runs: DataFrame) -> DataFrame:
    """From each child node ``up`` to its parent, with the ``path`` between them."""
    return _children(runs).select("child.node", F.col("node").alias("up"), F.col("beside").alias("path"))


def _grown(runs: DataFrame, level: int, most: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Builds trees upwards from their lowest runs, the largest of which has ``most`` children in all.

    Returns the roots, the links from nodes to their parents with what stands beside them, and the last level.
    """
    roots, links = [], []
    while True:
        nodes = runs.select("node", "digest", F.ceil(F.col("members") / FANOUT).alias("members"))
        roots.append(nodes.where("members = 1"))
        most = -(-most // FANOUT)
        if most <= 1:
            return roots, links, level
        level += 1
        runs = _runs(nodes.where("members > 1").select("node.tree", "node.place", "members",
                                                       F.struct("digest", "node").alias("child")), level)
        links.append(_links(runs))


def _united(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def _paths(links: DataFrame, root) -> DataFrame:
    """Every linked ``node`` with the siblings on its ``path`` to the root.

    Each round joins the paths with themselves: a node takes over the path of the ancestor that it has reached, which
    doubles the distance. Paths that have reached the root rest.
    """
    arrived = F.col("up") == F.struct(F.lit(root["tree"]).alias("tree"), F.lit(root["level"]).alias("level"),
                                      F.lit(root["place"]).alias("place"))
    distance = 1
    while not links.where(~arrived).isEmpty():
        # An ancestor at this distance is that many levels up, or in the tree over all languages.
        ancestors = links.where((F.col("node.level") > distance) | (F.col("node.tree") == TOP)).select(
            F.col("node").alias("up"), F.col("up").alias("further"), F.col("path").alias("more"))
        joined = links.where(~arrived).join(sized(ancestors, PROOFS), "up").select(
            "node", F.col("further").alias("up"), F.concat("path", "more").alias("path"))
        links, distance = stored(links.where(arrived).unionByName(joined), "paths"), 2 * distance
    return links


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``subroot`` of their language, the ``root`` of all, and the ``path`` that proves them.

    ``leaves`` has ``doc_id``, ``lang`` and the document's digest ``leaf``. In each language the leaves stand by
    ``doc_id``, and every FANOUT neighbours are hashed to a node until one is left; the languages' nodes are joined to
    the root likewise. ``path`` has the digests left and right of the leaf's ancestors, level by level.

    A null id or language comes first. Rows with the same id stand by digest, repeated rows are leaves of their own,
    and no leaves give no rows. Other columns are kept, but for those named ``subroot``, ``root`` and ``path``.
    """
    leaves = leaves.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    rows = stored(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("row")), "leaves")
    placed = numbered(rows, ["tree"], ["doc_id", "digest"])
    lowest = _runs(placed.select("tree", "place", "members", F.struct("digest", "row").alias("child")), 1)
    roots, links, level = _grown(lowest, 1, lowest.agg(F.max("members")).first()[0] or 0)
    subroots = numbered(_united(roots).select("node.tree", "digest", "node"), [], ["tree"])
    subroots = stored(subroots, "subroots")
    over = _runs(subroots.select(F.lit(TOP).alias("tree"), "place", "members", F.struct("digest", "node").alias("child")), level + 1)
    top, more, _ = _grown(over, level + 1, subroots.count())
    root = _united(top).first()
    paths = stored(_united([*links, _links(over), *more]), "links")
    if root is not None:
        paths = _paths(paths, root["node"])
    proofs = _children(lowest.join(paths.select("node", "path"), "node")).select(
        "node.tree", "child.row", F.concat("beside", "path").alias("path"))
    named = sized(subroots.select("tree", F.col("digest").alias("subroot")), SHORT_ROWS)
    return proofs.join(named, "tree").select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def verify_received(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """Checks copies of documents, as a reader has received them, against the manifest of the originals.

    ``received`` maps fields to the columns of ``docs`` that hold them as received; the other fields are taken as they
    are. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all digests on the path), the
    ``folded_root`` that the copy leads to, and ``verified``: whether it is the root. Nulls, repeats and empty tables are
    treated as in ``merkle_proofs``; other columns are ignored.
    """
    own = leaf_digest([F.col(field) for field in FIELDS])
    copy = leaf_digest([F.col(received.get(field, field)) for field in FIELDS])
    same = F.lit(True)
    for field, column in received.items():
        same &= F.col(field).eqNullSafe(F.col(column))
    proofs = merkle_proofs(docs.select("doc_id", "lang", own.alias("leaf"), F.when(~same, copy).alias("received")))
    proofs = proofs.withColumn("folded_root", folded(F.coalesce("received", "leaf"), F.col("path")))
    digests = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
