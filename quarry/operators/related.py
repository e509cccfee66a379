"""Pages that are linked from the same places, and how far members of shared groups lie apart.

:func:`related_pages` finds for every page those with the most similar sets of linkers,
without forming all pairs that a linker has in common:

* Pages with the same linkers are compared once, as one set.
* If two sets share a single linker, only the smallest sets of that linker can be
  among the most similar ones, so a short list for each linker covers them.
* If they share more, the rarest shared linker is the most common linker of neither.
  So pairs are formed without each set's most common linker, which for the members of
  a huge list is that list.
* The short lists give every set a least similarity, which bounds the size of its partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import BucketedStore, partitions
from quarry.operators.ordering import top_k_per_group, with_position
from quarry.session import RunFolder
from quarry.sources.files import publish

#: Sets of one linker that meet in a task are at most about this many from each side.
BLOCK_ROWS = 2_000
_ROOM = 1 - 1e-9


def _similarity(common, a, b):
    return F.col(common) / (F.col(a) + F.col(b) - F.col(common))


def _pairs(sets: DataFrame, block_rows: int) -> DataFrame:
    """Ordered pairs of different sets with a linker in common, each linker's sets being cut into blocks."""
    sizes = sets.groupBy("linker").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    cut = (sets.join(sizes, "linker").withColumn("own", F.pmod(F.xxhash64("page"), F.col("blocks")).cast("int"))
           .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    a, b = cut.alias("a"), cut.alias("b")
    fits = (F.col("b.n") >= F.col("a.n") * F.col("a.floor")) & (F.col("b.n") * F.col("a.floor") <= F.col("a.n"))
    return a.join(b, (F.col("a.linker") == F.col("b.linker")) & (F.col("a.met") == F.col("b.own"))
                  & (F.col("a.own") == F.col("b.met")) & (F.col("a.page") != F.col("b.page")) & fits)


def _similar_sets(links: DataFrame, k: int, run: RunFolder, block_rows: int) -> DataFrame:
    """The ``k`` most similar sets of each: ``page, other, common, similarity``, from distinct ``page, linker``."""
    spread = links.groupBy("linker").agg(F.count(F.lit(1)).alias("spread"))
    pages = publish(links.join(spread, "linker").groupBy("page").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("spread", "linker")).alias("most"))
        .select("page", "n", F.col("most.linker").alias("most")), f"{run.path}/pages")
    sets = links.join(pages, "page")
    order = [F.col("similarity").desc(), F.col("other")]
    shortest = top_k_per_group(sets, k + 1, "linker", ["n", "page"]).select(
        "linker", F.col("page").alias("other"), F.col("n").alias("other_n"))
    single = (sets.join(shortest, "linker").filter(F.col("page") != F.col("other")).select("page", "other", "n", "other_n")
              .distinct().withColumn("common", F.lit(1).cast("long"))
              .withColumn("similarity", _similarity("common", "n", "other_n")))
    single = publish(top_k_per_group(single, k, "page", order).select("page", "other", "common", "similarity"),
                     f"{run.path}/single")
    floors = single.groupBy("page").agg(F.when(F.count(F.lit(1)) == k, F.min("similarity") * _ROOM).alias("floor"))
    rarer = sets.filter(F.col("linker") != F.col("most")).join(floors, "page", "left").fillna(0.0, ["floor"])
    met = _pairs(rarer, block_rows).groupBy(
        F.col("a.page").alias("page"), F.col("b.page").alias("other"), F.col("a.n").alias("n"), F.col("b.n").alias("other_n"),
        F.col("a.most").alias("most"), F.col("b.most").alias("other_most")).agg(F.count(F.lit(1)).alias("met"))
    # Their most common linkers, left out so far, may be shared as well.
    held = links.withColumn("one", F.lit(1))
    met = met.join(held.select(F.col("page").alias("other"), F.col("linker").alias("most"), F.col("one").alias("first")),
                   ["other", "most"], "left")
    met = met.join(held.select("page", F.col("linker").alias("other_most"), F.col("one").alias("second")),
                   ["page", "other_most"], "left")
    second = F.when(F.col("most") != F.col("other_most"), F.col("second"))
    several = met.withColumn("common", F.col("met") + F.coalesce("first", F.lit(0)) + F.coalesce(second, F.lit(0))).select(
        "page", "other", "common", _similarity("common", "n", "other_n").alias("similarity"))
    best = single.union(several).groupBy("page", "other").agg(
        F.max("common").alias("common"), F.max("similarity").alias("similarity"))
    return top_k_per_group(best, k, "page", order).select("page", "other", "common", "similarity")


def related_pages(edges: DataFrame, k: int = 10, src: str = "src", dst: str = "dst", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every page the ``k`` others with the most similar sets of linkers: ``page, rank, related, common, similarity``.

    Similarity is the number of common linkers divided by that of all linkers of
    the two; ties go to the smaller id. Repeated links and links of a page to
    itself don't count. Pages that share no linker with another have no rows.
    """
    spark = edges.sparkSession
    run = RunFolder(spark, "related_pages")
    named = edges.filter(F.col(src) != F.col(dst)).select(F.col(dst).alias("page"), F.col(src).alias("linker"))
    # Numbers in the order of the ids take their place until the end, as most rows on the way only hold ids.
    names = publish(with_position(named.select(F.explode(F.array("page", "linker")).alias("name")).distinct(), "name", out="id"),
                    f"{run.path}/names")
    links = publish(named.distinct().join(names.select(F.col("name").alias("page"), F.col("id").alias("to")), "page")
                    .join(names.select(F.col("name").alias("linker"), F.col("id").alias("from")), "linker")
                    .select(F.col("to").alias("page"), F.col("from").alias("linker")), f"{run.path}/links")
    # Sets are equal if their size and two independent 64-bit hashes are.
    marks = [F.bit_xor(F.xxhash64("linker", F.lit(seed))).alias(f"mark{seed}") for seed in (1, 2)]
    signed = links.groupBy("page").agg(F.count(F.lit(1)).alias("n"), *marks)
    same = ["n", "mark1", "mark2"]
    members = publish(signed.join(signed.groupBy(*same).agg(F.min("page").alias("set")), same).select("page", "set", "n"),
                      f"{run.path}/members")
    sets = publish(links.join(members.filter("page = set").select("page"), "page", "left_semi"), f"{run.path}/sets")
    similar = _similar_sets(sets, k, run, block_rows).withColumnRenamed("page", "for")
    own = members.filter("page = set").select(F.col("set").alias("for"), F.col("set").alias("other"), F.col("n").alias("common"),
                                              F.lit(1.0).alias("similarity"))
    # One page more than needed, as a page finds itself among those of its own set.
    first = top_k_per_group(members, k + 1, "set", ["page"]).select(F.col("set").alias("other"), F.col("page").alias("related"))
    order = [F.col("similarity").desc(), F.col("related")]
    offered = top_k_per_group(similar.select("for", "other", "common", "similarity").union(own).join(first, "other"),
                              k + 1, "for", order, out="place")
    found = members.select("page", F.col("set").alias("for")).join(offered, "for").filter(F.col("page") != F.col("related"))
    best = top_k_per_group(found, k, "page", order)
    result = publish(best.join(names.select(F.col("id").alias("related"), F.col("name").alias("other_name")), "related")
                     .join(names.select(F.col("id").alias("page"), F.col("name").alias("page_name")), "page")
                     .select(F.col("page_name").alias("page"), F.col("rank").cast("int"), F.col("other_name").alias("related"),
                             "common", "similarity"), f"{run.path}/result")
    for label in ("names", "links", "members", "sets", "pages", "single"):
        run.delete(label)
    return result


def distances(members: DataFrame, centre: str, member: str = "member", group: str = "group") -> DataFrame:
    """How many shared groups lie between ``centre`` and every member: ``member, distance``.

    Members of one group are 1 apart; without a chain of groups the distance is
    null. Each step goes from the members reached last to their groups and on to
    all members of these, so pairs of members are never formed.
    """
    spark = members.sparkSession
    buckets = partitions(members)
    store = BucketedStore(spark, buckets, "distances")
    pairs = members.select(F.col(member).alias("member"), F.col(group).alias("group")).distinct()
    # Dealt by the same key first, each task writes one bucket instead of a file for every bucket.
    by_member = store.save(pairs.repartition(buckets, "member"), "member", "by_member")
    by_group = store.save(by_member.repartition(buckets, "group"), "group", "by_group")
    reached = store.save(by_member.filter(F.col("member") == centre).select("member", F.lit(0).alias("distance")).distinct(),
                         "member", "reached0")
    step = 0
    while True:
        step += 1
        last = reached.filter(F.col("distance") == step - 1)
        groups = by_member.join(last, "member", "left_semi").select("group").distinct()
        near = by_group.join(groups, "group", "left_semi").select("member").distinct()
        further = near.join(reached, "member", "left_anti").withColumn("distance", F.lit(step))
        grown = store.save(reached.union(further), "member", f"reached{step}")
        done = grown.filter(F.col("distance") == step).isEmpty()
        store.delete(f"reached{step - 1}")
        reached = grown
        if done:
            break
    result = publish(by_member.select("member").distinct().join(reached, "member", "left").select("member", "distance"),
                     f"{store.folder.path}/result")
    for label in ("by_member", "by_group", f"reached{step}"):
        store.delete(label)
    return result
