"""Conversation prefix trie: which openings do conversations share, and what would sharing save?

Every distinct opening of ``d`` turns is a node of depth ``d``. Only nodes where conversations
part or end are stored, each with the edge of turns above it (a compacted trie). A z-fast
dictionary finds a conversation's exit from the trie: each stored node is filed under the
digest of its opening at one depth, the one of its edge that the largest power of two divides,
and a binary search over such depths needs a look-up a step. So a conversation of ``n`` turns
takes about log2(n) joins and never a walk turn by turn.

Conversations are inserted in batches. All that are not in the trie yet look up their exits
together; edges are cut where one leaves, and of those that go on alike from there one is
inserted. The others search again. Each batch parts what is left as a random pivot does, so few
batches are needed. At the end the edges are expanded into one row a node.

An opening is known by two 64-bit hashes, each the exclusive or of a hash of every turn and its
place, which a window computes without gathering texts. A task must hold about 30 bytes for
each turn of one conversation.

Defined cases: turns are ordered by ``turn``, null first, equal ones by their content; a null
role or text is empty; a null id is an id like any other, but names no node that has other
members; repeated rows are repeated turns; other columns are ignored; without any conversation
there is no node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import work_dir

KEY = "struct<a:bigint,b:bigint>"
NODE = (f"key {KEY}, parent {KEY}, top int, depth int, before bigint, "
        f"edge array<struct<key:{KEY},total:bigint>>")
ROOT = (0, 0)


def root_key() -> Column:
    return F.struct(*[F.lit(v).cast("bigint").alias(name) for name, v in zip("ab", ROOT)])


def openings(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
             role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(id, path)``: per turn the digest of the opening it ends and that opening's text bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).alias("size"))
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = said.withColumn("depth", F.row_number().over(order)).select(
        "id", "depth", *[F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in "ab"],
        F.sum("size").over(so_far).alias("total"))
    step = F.struct("depth", F.struct("a", "b").alias("key"), "total")
    return steps.groupBy("id").agg(F.array_sort(F.collect_list(step)).alias("path")).select(
        "id", F.transform("path", lambda s: F.struct(s["key"], s["total"])).alias("path"))


def fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that the largest power of two divides."""
    parted = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1), parted))


def at(depth: Column, path: str = "path") -> Column:
    """The step of a path or edge at a place counted from one; null outside of it."""
    return F.get(F.col(path), depth - 1)


def find_exits(pending: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Where conversations ``(key, path)`` leave the trie: ``leaves``, the turns that they share
    with it, and ``cut``, the stored node within whose edge that is (null at a stored node)."""
    below, low, high = nodes.where("depth > 0"), F.col("low"), F.col("high")
    handle = at(fattest(F.col("top"), F.col("depth")) - F.col("top"), "edge")["key"]
    handles = below.select(handle.alias("handle"), F.struct("key", "top", "depth").alias("hit"))
    state = pending.withColumns({"low": F.lit(0), "high": F.size("path")})
    for _ in range(longest.bit_length() + 1):
        # An ended search goes on with its own digest, so that rows stay evenly spread.
        searches, middle = low < high, fattest(low, high)
        hit = searches & F.col("hit").isNotNull()
        whole = hit & F.coalesce(at(F.col("hit.depth"))["key"] == F.col("hit.key"), F.lit(False))
        state = (state.withColumn("probe", F.when(searches, at(middle)["key"]).otherwise(F.col("key")))
                 .join(handles, F.col("probe") == F.col("handle"), "left")
                 .select("key", "path",
                         F.when(whole, F.col("hit.depth")).when(hit, F.col("hit.top"))
                         .otherwise(low).alias("low"),
                         F.when(hit & ~whole, F.lit(0)).when(searches & ~hit, middle - 1)
                         .otherwise(high).alias("high")))
    edges = below.select(F.col("edge")[0]["key"].alias("name"),
                         F.struct("key", "top", "depth", "edge").alias("met"))
    follows = F.coalesce(at(low + 1)["key"], F.col("key"))
    shared = F.size(F.filter("met.edge", lambda s, i: F.coalesce(
        F.get("path", F.col("met.top") + i)["key"] == s["key"], F.lit(False))))
    goes_on = (low < F.size("path")) & F.col("met").isNotNull()
    found = (state.withColumn("next", follows).join(edges, F.col("next") == F.col("name"), "left")
             .withColumn("leaves", F.when(goes_on, F.col("met.top") + shared).otherwise(low)))
    return found.select("key", "path", "leaves", F.when(
        goes_on & (F.col("leaves") < F.col("met.depth")), F.col("met.key")).alias("cut"))


def with_cuts(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """The stored nodes, their edges cut wherever a conversation leaves them."""
    cuts = (found.where(F.col("cut").isNotNull()).groupBy("cut")
            .agg(F.collect_set("leaves").alias("depths")))
    ends = F.array_sort(F.concat(F.coalesce("depths", F.array().cast("array<int>")),
                                 F.array("depth")))
    starts = F.concat(F.array("top"), F.slice("ends", 1, F.size("ends") - 1))
    piece = F.explode(F.arrays_zip(F.col("starts"), F.col("ends"))).alias("piece")
    start, end, top = F.col("piece.starts"), F.col("piece.ends"), F.col("top")
    step = at(start - top, "edge")
    return (nodes.join(cuts, F.col("key") == F.col("cut"), "left")
            .withColumn("ends", ends).withColumn("starts", starts).select("*", piece)
            .select(at(end - top, "edge")["key"].alias("key"),
                    F.when(start == top, F.col("parent")).otherwise(step["key"]).alias("parent"),
                    start.alias("top"), end.alias("depth"),
                    F.when(start == top, F.col("before")).otherwise(step["total"]).alias("before"),
                    F.slice("edge", start - top + 1, end - start).alias("edge")))


def compacted_trie(paths: DataFrame, folder: str) -> DataFrame:
    """The stored nodes of the trie of ``paths`` (key, path), a row each, the root included."""
    spark = paths.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    nodes = spark.createDataFrame([(ROOT, None, -1, 0, 0, [(ROOT, 0)])], NODE)
    pending = saved(paths, "pending-0")
    longest = pending.agg(F.max(F.size("path"))).first()[0]
    batch = 0
    while longest and not pending.isEmpty():
        found = saved(find_exits(pending, nodes, longest), f"found-{batch}")
        leaves, size = F.col("leaves"), F.size("path")
        ahead = found.where(leaves < size)
        chosen = saved(ahead.groupBy(at(leaves + 1)["key"].alias("next"))
                       .agg(F.min("key").alias("key")).select("key"), f"chosen-{batch}")
        added = ahead.join(chosen, "key", "left_semi").select(
            "key", F.coalesce(at(leaves)["key"], root_key()).alias("parent"), leaves.alias("top"),
            size.alias("depth"), F.coalesce(at(leaves)["total"], F.lit(0)).alias("before"),
            F.slice("path", leaves + 1, size - leaves).alias("edge"))
        nodes = saved(with_cuts(nodes, found).unionByName(added), f"nodes-{batch}")
        batch += 1
        pending = saved(ahead.join(chosen, "key", "left_anti").select("key", "path"),
                        f"pending-{batch}")
    return nodes


def subtree_values(values: DataFrame, parents: DataFrame, merge: dict, folder: str) -> DataFrame:
    """Each node's ``values`` merged with those of all nodes below it.

    Every pass doubles the distance covered, so their number is the logarithm of the depth.
    """
    spark, step, above = values.sparkSession, 0, parents
    merged = [how(name).alias(name) for name, how in merge.items()]
    while not above.isEmpty():
        passed = above.join(values, "key").select(F.col("above").alias("key"), *merge)
        values.unionByName(passed).groupBy("key").agg(*merged).write.parquet(f"{folder}/sums-{step}")
        higher = above.select(F.col("key").alias("above"), F.col("above").alias("next"))
        (above.where(F.col("above") != root_key()).join(higher, "above")
         .select("key", F.col("next").alias("above")).write.parquet(f"{folder}/above-{step}"))
        values = spark.read.parquet(f"{folder}/sums-{step}")
        above = spark.read.parquet(f"{folder}/above-{step}")
        step += 1
    return values


def build(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
          turn_col: str = "turn", role_col: str = "role",
          text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which every conversation ends.

    ``conversations`` lists further ids in ``id_col``, whose conversations may have no turns.
    The first table has a row for each node: ``opening`` (its digest), ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: the text bytes that its subtree need not store again, as every turn that
    ``n`` conversations share is stored once instead of ``n`` times. The second has ``conv_id``
    and ``opening``.
    """
    spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "prefix-trie")
    paths = openings(turns, id_col, turn_col, role_col, text_col)
    if conversations is not None:
        ids = conversations.select(F.col(id_col).alias("other")).distinct()
        paths = (paths.join(ids, F.col("id").eqNullSafe(F.col("other")), "full")
                 .select(F.coalesce("id", "other").alias("id"), "path"))
    last = F.element_at("path", -1)["key"]
    (paths.withColumn("opening", F.when(F.size("path") > 0, last).otherwise(root_key()))
     .write.parquet(f"{folder}/ends"))
    ends = spark.read.parquet(f"{folder}/ends")
    distinct = (ends.where(F.size("path") > 0).groupBy(F.col("opening").alias("key"))
                .agg(F.any_value("path").alias("path")))
    nodes = compacted_trie(distinct, folder)

    parents = nodes.where("depth > 0").select("key", F.col("parent").alias("above"))
    children = parents.groupBy(F.col("above").alias("key")).agg(F.count("*").alias("children"))
    own = ends.groupBy(F.col("opening").alias("key")).agg(F.count("*").alias("n"),
                                                          F.min("id").alias("least"))
    local = (nodes.join(own, "key", "left").join(children, "key", "left")
             .select("key", F.coalesce("n", F.lit(0)).alias("n"), "least",
                     F.col("children").isNull().cast("bigint").alias("leaves")))
    members = subtree_values(local, parents, {"n": F.sum, "least": F.min, "leaves": F.sum},
                             f"{folder}/members").where("n > 0")
    bytes_here = F.element_at("edge", -1)["total"] - F.col("before")
    spared = nodes.join(members, "key").select("key", ((F.col("n") - 1) * bytes_here).alias("saved"))
    spared = subtree_values(spared, parents, {"saved": F.sum}, f"{folder}/saved")

    step, first = F.col("step"), F.col("place") == 0
    ends_edge = F.col("place") == F.size("edge") - 1
    passed = F.coalesce(F.get("edge", F.col("place") - 1)["total"] - F.col("before"), F.lit(0))
    table = (nodes.join(members, "key").join(spared, "key").join(children, "key", "left")
             .join(members.select(F.col("key").alias("parent"), F.col("least").alias("parent_least")),
                   "parent", "left")
             .select("*", F.posexplode("edge").alias("place", "step")))
    return table.select(
        step["key"].alias("opening"), F.col("least").alias("conv_id"),
        (F.col("top") + 1 + F.col("place")).cast("bigint").alias("depth"),
        F.when(first, F.col("parent_least")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(ends_edge, F.coalesce("children", F.lit(0))).otherwise(1).cast("bigint")
        .alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - (F.col("n") - 1) * passed).alias("saved_tokens"),
    ), ends.select(F.col("id").alias("conv_id"), "opening")
