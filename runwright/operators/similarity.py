"""Documents that are nearly the same, by exact comparison of their lines.

Comparing all pairs is out of the question.  Two alike sets differ in few lines, so
each is reduced to its cores: what is left of it without so few lines that it can
still be alike to another set.  Alike sets meet in the core that is all they share,
and its size alone tells which of them are alike, so nothing is compared and the
work follows the number of documents, however many resemble each other.  Lines that
are always found together stay or go together, which keeps the cores few.

Long sets have too many cores.  They are compared with the sets that share a rare
line with them.  Lines are ranked by how many documents hold them.  Two sets that
share enough must share one of the first lines of each, and the smaller set needs
to offer even fewer (a prefix filter).  Documents with the same set are one node.

A line that is rare in no document, because a whole family shares nearly all of
its text, would pair up the family.  Its documents are compared with one of them
first; pairs are made only where that leaves more than one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwright.operators.graph import components
from runwright.session import durable

PAIRED = 64
CORES = 1 << 15


def distinct_lines(text: Column) -> Column:
    """The different lines of a text as hashes: without white space at both ends, empty lines and comments."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    kept = F.filter(lines, lambda line: (line != "") & ~F.startswith(line, F.lit("#")))
    return F.array_distinct(F.transform(kept, lambda line: F.xxhash64(line)))


def rare_first(sets: DataFrame) -> DataFrame:
    """(id, n, ranked): the members of every set, those in the fewest sets first."""
    members = sets.select("id", F.explode("members").alias("member"))
    held = members.groupBy("member").agg(F.count("*").alias("held"))
    return (members.join(held.hint("merge"), "member").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("held", "member"))).alias("ranked"))
            .select("id", F.size("ranked").alias("n"), F.col("ranked.member").alias("ranked")))


def alike_pairs(pairs: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose common members are at least ``share`` of all members of both."""
    num, den = share
    both = (pairs.distinct().join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * (num + den) >= (F.size("x") + F.size("y")) * num).select("a", "b")


def parted_sets(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """(id, n, mark, parts, cores) for sets (id, members): size, hash and number of cores of each.

    Parts are the members that no set holds without each other, as (size, mark),
    without those too large to be missing from a core.
    """
    num, den = share
    members = sets.select("id", F.explode("members").alias("member"))
    holders = members.groupBy("member").agg(F.count("*").alias("held"), F.bit_xor(F.xxhash64("id")).alias("holders"))
    together = (members.join(holders.hint("merge"), "member").groupBy("id", "held", "holders")
                .agg(F.count("*").cast("int").alias("size"), F.bit_xor(F.xxhash64("member")).alias("mark")))
    whole = together.groupBy("id").agg(F.sum("size").cast("int").alias("n"), F.bit_xor("mark").alias("mark"), F.collect_list(F.struct("size", "mark")).alias("parts"))
    spare = F.floor(F.col("n") * (den - num) / den).cast("int")
    loose = whole.withColumn("spare", spare).withColumn("parts", F.expr("filter(parts, p -> p.size <= spare)"))
    ways = F.expr("""aggregate(parts, transform(sequence(0, spare), gone -> if(gone = 0, 1D, 0D)), (ways, p) ->
        transform(ways, (w, gone) -> w + if(gone >= p.size, ways[greatest(gone - p.size, 0)], 0D)), ways -> aggregate(ways, 0D, (a, w) -> a + w))""")
    return loose.select("id", "n", "spare", "mark", "parts", ways.alias("cores"))


def core_links(parted: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Links (a, b) that connect all alike sets of ``parted_sets``: in every core, to the set that has lost the fewest members."""
    num, den = share
    cores = F.expr("""aggregate(parts, cast(array(struct(0, mark)) as array<struct<gone:int,mark:bigint>>), (found, p) ->
        concat(found, transform(filter(found, c -> c.gone + p.size <= spare), c -> named_struct('gone', c.gone + p.size, 'mark', c.mark ^ p.mark))))""")
    left = parted.select("id", "n", F.explode(cores).alias("core")).select("id", "core.*", (F.col("n") - F.col("core.gone")).alias("common"))
    nearest = F.min(F.struct("gone", "id")).over(Window.partitionBy("mark", "common"))
    return (left.withColumn("nearest", nearest)
            .where((F.col("id") != F.col("nearest.id")) & (F.col("common") * (den - num) >= (F.col("gone") + F.col("nearest.gone")) * num))
            .select(F.col("nearest.id").alias("a"), F.col("id").alias("b")).distinct())


def connected_sets(sets: DataFrame, share: tuple[int, int], paired: int = PAIRED, most: int = CORES) -> DataFrame:
    """(node, root) for sets (id, members) linked by a chain of alike ones; sets alike to none are missing.

    Sets with more than ``most`` cores are long.  The result depends neither on
    that nor on ``paired``, see ``compared_links``.
    """
    parted = durable(parted_sets(sets, share))
    links = durable(core_links(parted.where(F.col("cores") <= most), share))
    long = parted.where(F.col("cores") > most).select("id")
    return components(links if long.isEmpty() else links.union(compared_links(sets, long, share, paired)))


def compared_links(sets: DataFrame, long: DataFrame, share: tuple[int, int], paired: int) -> DataFrame:
    """Links (a, b) that connect the sets named in ``long`` to all sets alike to them.

    ``paired`` bounds the number of sets with a common rare member that are
    compared pair by pair at once; the result doesn't depend on it.
    """
    num, den = share
    ranked = rare_first(sets).join(long.withColumn("long", F.lit(True)), "id", "left").withColumn("long", F.coalesce("long", F.lit(False)))
    n = F.col("n")
    asked = n - F.ceil(n * num / den).cast("int") + 1
    offered = n - F.ceil(n * (2 * num) / (num + den)).cast("int") + 1
    near = (ranked.select("id", "n", "long", F.posexplode(F.slice("ranked", F.lit(1), asked)).alias("at", "member"), offered.alias("offered"))
            .select("id", "n", "long", "member", (F.col("at") < F.col("offered")).alias("offers")))
    meets = (near.groupBy("member").agg(F.count("*").alias("many"), F.min(F.struct("n", "id")).alias("first"), F.max("long").alias("any_long"))
             .where("many > 1 and any_long").drop("any_long"))
    near = durable(near.join(meets.hint("merge"), "member"))

    def pairs(rows: DataFrame, *more: Column) -> DataFrame:
        x, y = rows.where("offers").alias("x"), rows.alias("y")
        order = F.struct("x.n", "x.id") < F.struct("y.n", "y.id")
        fits = F.col("x.n") * den >= F.col("y.n") * num
        return (x.join(y.hint("merge"), [F.col("x.member") == F.col("y.member"), order, fits, F.col("x.long") | F.col("y.long"), *more])
                .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))

    large = near.where(F.col("many") > paired)
    stars = large.select(F.col("first.id").alias("a"), F.col("id").alias("b")).where("a <> b")
    links = durable(alike_pairs(pairs(near.where(F.col("many") <= paired)).union(stars), sets, share))
    if not large.isEmpty():
        grouped = large.join(components(links), large.id == F.col("node"), "left").withColumn("part", F.coalesce("root", "id")).drop("node", "root")
        split = grouped.groupBy("member").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("member")
        rest = durable(grouped.join(split, "member"))
        links = links.union(alike_pairs(pairs(rest, F.col("x.part") != F.col("y.part")), sets, share))
    return links


def document_families(docs: DataFrame, key: str, text: str, owner: str, share: tuple[int, int] = (9, 10), paired: int = PAIRED,
                      most: int = CORES) -> DataFrame:
    """(key, family_id, members, owners) for every document.

    A family holds all documents that a chain of alike ones connects; its id is
    its smallest key.  Documents without lines are alike to none.
    """
    lined = docs.select(F.col(key).alias("key"), F.col(owner).alias("owner"), distinct_lines(F.col(text)).alias("members"))
    same = [F.xxhash64(F.array_sort("members")).alias("high"), F.xxhash64(F.lit(1), F.array_sort("members")).alias("low")]
    marked = durable(lined.select("key", "owner", "members", *same))
    full = marked.where(F.size("members") > 0)
    sets = durable(full.groupBy("high", "low").agg(F.min("key").alias("id"), F.first("members").alias("members")))
    roots = (sets.select("high", "low", "id").join(connected_sets(sets, share, paired, most), F.col("id") == F.col("node"), "left")
             .select("high", "low", F.coalesce("root", "id").alias("family_id")))
    named = marked.drop("members").join(roots, ["high", "low"], "left").select("key", "owner", F.coalesce("family_id", "key").alias("family_id"))
    sizes = (named.groupBy("family_id", "owner").agg(F.count("*").alias("n")).groupBy("family_id")
             .agg(F.sum("n").alias("members"), F.count("owner").alias("owners")))
    return named.join(sizes, "family_id").select(F.col("key").alias(key), "family_id", "members", "owners")
