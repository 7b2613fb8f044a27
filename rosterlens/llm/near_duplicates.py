"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; groups are the connected sets of links.

1. Every whole text is reduced to 128 registers. Bands of four registers are
   hashed; texts that share a band are candidates. At a similarity of 0.75 a
   pair shares none of the 32 bands with a probability of 5 in a million.
2. Within a band's bucket each text is first compared with the bucket's most
   central text only, so a bucket of n copies makes n pairs, not n * n.
3. Texts that this leaves outside the main group of their candidates are then
   compared with every candidate, block by block, so no link is lost.
4. A pair counts only once its full sets are compared; the registers' joint
   likelihood estimate merely rules out pairs far below the threshold.

Equal texts are compared once, as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.common import components, in_small_batches, key_bitmap, marked_in_bitmap, thrifty, written
from rosterlens.llm.setsketch import REGISTERS, registers, shingle_sets, similarity

#: Links need at least this share of common shingles, in percent of the union.
PERCENT = 75
BAND = 4
#: Pairs estimated below this are ruled out: over four standard errors under the threshold.
ESTIMATE_FLOOR = 0.60
#: Bytes of shingles in a block of candidates that is compared at once.
BLOCK = 2 << 20


def _texts(column: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in column]


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in thrifty(batches):
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            sets = shingle_sets(_texts(part["text"]))
            out = part.drop(columns="text")
            out["n_shingles"] = [len(s) for s in sets]
            out["registers"] = [r.tobytes() for r in registers(sets)]
            yield out


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in thrifty(batches):
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            sets = shingle_sets(_texts(part["text"]))
            yield pd.DataFrame({"key": part["text_key"].to_numpy(), "registers": [r.tobytes() for r in registers(sets)],
                                "shingles": [s.tobytes() for s in sets]})


def common_sizes(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Number of members that the sorted set ``own`` shares with each of ``others`` (none empty)."""
    members = np.concatenate(others)
    at = np.minimum(np.searchsorted(own, members), len(own) - 1)
    return np.add.reduceat((own[at] == members).astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))


def linked(own: np.ndarray, others: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Which of ``others`` share at least ``percent`` of the union with ``own``."""
    shared = common_sizes(own, others)
    union = len(own) + np.array([len(o) for o in others]) - shared
    return 100 * shared >= percent * union


def _registers(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in thrifty(batches):
        if not len(batch):
            continue
        a = [np.frombuffer(s, np.uint64) for s in batch["shingles_a"]]
        b = [np.frombuffer(s, np.uint64) for s in batch["shingles_b"]]
        guess = similarity(_registers(batch["registers_a"]), _registers(batch["registers_b"]),
                           np.array([len(s) for s in a]), np.array([len(s) for s in b]))
        sure = np.array([g >= ESTIMATE_FLOOR and bool(linked(x, [y])[0]) for g, x, y in zip(guess, a, b, strict=True)])
        yield batch.loc[sure, ["src", "dst"]]


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the texts of one block and those of another, one for each other group."""
    for batch in thrifty(batches):
        for some, others in zip(batch["some"], batch["others"], strict=True):
            keys = np.array([o["key"] for o in others])
            groups = np.array([o["component"] for o in others])
            sets = [np.frombuffer(o["shingles"], np.uint64) for o in others]
            sizes = np.array([len(s) for s in sets])
            regs = _registers([o["registers"] for o in others])
            bands = regs.view(np.uint64)
            found = []
            for one in some:
                own, mine = np.frombuffer(one["shingles"], np.uint64), _registers([one["registers"]])
                may = np.flatnonzero((groups != one["component"]) & (bands == mine.view(np.uint64)).any(1))
                guess = similarity(np.broadcast_to(mine, (len(may), REGISTERS)), regs[may], np.full(len(may), len(own)), sizes[may])
                may = may[guess >= ESTIMATE_FLOOR]
                if len(may):
                    may = may[linked(own, [sets[i] for i in may])]
                    found += [(one["key"], keys[i]) for i in may[np.unique(groups[may], return_index=True)[1]]]
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def _candidate_pairs(reps: DataFrame) -> DataFrame:
    """Each text with the most central text of every bucket that it shares (src > dst)."""
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                                    lambda i: F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND)))).alias("band", "part")
    rows = reps.select("key", band).select("key", F.xxhash64("band", "part").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = written(rows.join(shared, "bucket"), "near-buckets")
    central = members.groupBy("key").agg(F.sum("n").alias("weight"))
    leaders = members.join(central, "key").groupBy("bucket").agg(F.max(F.struct("weight", "key")).alias("top"))
    pairs = members.join(leaders.select("bucket", F.col("top.key").alias("leader")), "bucket").filter("key != leader")
    return pairs.select(F.greatest("key", "leader").alias("src"), F.least("key", "leader").alias("dst")).distinct()


def _labelled(keys: DataFrame, links: DataFrame, name: str) -> DataFrame:
    labels = components(links, "near-groups").select(F.col("node").alias("key"), F.col("label").alias(name))
    return keys.join(labels, "key", "left").withColumn(name, F.coalesce(name, "key"))


def _remaining_links(pairs: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between groups of candidates that the comparison with central texts left apart."""
    keys = _labelled(_labelled(sets.select("key"), pairs, "family"), links, "component")
    keys = written(keys, "near-families")
    groups = keys.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("family").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"),
                                        F.count(F.lit(1)).alias("groups")).filter("groups > 1 and n > 2")
    rows = keys.join(main.select("family", F.col("main.component").alias("main")), "family").join(sets, "key")
    rows = written(rows, "near-open")
    size = rows.groupBy("family").agg(F.ceil(F.sum(F.length("shingles") + 2 * REGISTERS) / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(size, "family").withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int"))
    packed = F.collect_list(F.struct("key", "component", "registers", "shingles"))
    others = rows.groupBy("family", "block").agg(packed.alias("others"))
    some = rows.filter("component != main").groupBy("family", "blocks", F.col("block").alias("part")).agg(packed.alias("some"))
    some = some.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return some.join(others, ["family", "block"]).select("some", "others").mapInPandas(_compare_blocks, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the documents whose word shingles are nearly the same.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id of the group), ``kept`` (whether this
    is that document) and ``group_key`` (names the group; null where there is
    nothing to compare) and ``text_key`` (a hash of the text).

    A null or wordless text has no shingles and stands alone. Repeated rows
    keep a row each and fall into one group. Null doc_ids are passed over when
    a group is named; a group without any other has a null component_id and
    its rows count as kept. Columns other than doc_id and text are ignored.
    """
    # ids pass through pandas as text: next to a null, it would turn whole numbers into floats
    text = in_small_batches(docs).select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = text.mapInPandas(_sketch, "doc_id string, text_key bigint, n_shingles bigint, registers binary")
    sketches = written(sketches.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "near-sketches")
    reps = sketches.filter("n_shingles > 0").dropDuplicates(["text_key"]).select(F.col("text_key").alias("key"), "registers")
    pairs = written(_candidate_pairs(reps), "near-pairs")

    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("text_key")).distinct()
    near = marked_in_bitmap(text.select("text_key", "text"), "text_key", key_bitmap(wanted, "text_key"), "maybe").filter("maybe")
    near = near.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"]).select("text_key", "text")
    sets = written(near.mapInPandas(_sets, "key bigint, registers binary, shingles binary"), "near-sets")

    def side(key: str, end: str) -> DataFrame:
        return sets.select(F.col("key").alias(key), F.col("registers").alias(f"registers_{end}"), F.col("shingles").alias(f"shingles_{end}"))

    links = written(pairs.join(side("src", "a"), "src").join(side("dst", "b"), "dst").mapInPandas(_confirm, "src bigint, dst bigint"),
                    "near-links")
    links = links.unionByName(written(_remaining_links(pairs, links, sets), "near-links"))

    labels = components(links, "near-groups").select(F.col("node").alias("text_key"), F.col("label").alias("group_key"))
    rows = sketches.drop("registers").join(labels, "text_key", "left")
    rows = rows.withColumn("group_key", F.when(F.col("n_shingles") > 0, F.coalesce("group_key", "text_key")))
    first = rows.filter("group_key is not null").groupBy("group_key").agg(F.min("doc_id").alias("first_id"))
    rows = rows.join(first, "group_key", "left")
    component = F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key", "text_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` for each group of near duplicates: that of the smallest doc_id.

    Rows without words have nothing to compare and all stay. Columns are those
    of ``docs``.
    """
    groups = near_duplicate_groups(docs).filter("n_shingles > 0")
    chosen = groups.groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select(
        F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__key"))
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    same = [F.col("__text_key") == F.col("__key"), F.col("doc_id").eqNullSafe(F.col("__id"))]
    first = keyed.join(chosen, same, "left_semi").dropDuplicates(["__text_key", "doc_id"]).drop("__text_key")
    return first.unionByName(docs.filter(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in a table folder."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("group_key", "text_key")
