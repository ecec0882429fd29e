"""Near-duplicate texts: a Jaccard join on word shingles with PartEnum signatures.

The hashed shingle domain is cut into parts, the same ones for all sets of a size
band. Two sets that differ in few shingles differ in few parts, so they agree on the
content of at least one part. The content of each single part is a signature, and
only texts that share one are compared. A set near its band's upper end also signs
for the next band, where larger partners look for it.

Texts that share signatures gather around hubs: each signature belongs to the text whose
signatures are most widely shared, and each text goes to the hubs that own most of
its own. Texts of one hub are compared exactly, in blocks of bounded size. That joins large groups early.

Links between texts that never met in a block are found by their rarest shingles: with all shingles in one fixed order, the first one
that two similar sets share stands near the start of both.

Whole texts are sent only where a link is likely: each set has a small sketch, and sketches that differ too much rule a pair out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.bloom import block_count, with_membership
from ratelens.llm.components import connected_components
from ratelens.llm.stored import stored
from ratelens.llm.words import U64, WHITE_SPACE, hashed_words, in_parts, mix, word_sets
from ratelens.operators.ranking import top_k_per_group
from ratelens.tables import read_table

SHINGLE_WORDS = 5
# Links: 100 * shared >= 75 * union.
SHARED, UNION = 4, 3
# Parts that sign for a set. At a similarity of 0.75 each one is equal with a chance of 0.3 or more, so all 64 differ once in 10^10 pairs.
SIGNED_PARTS = 64
# A set this small has few parts with any content, so each of its shingles signs for it as well. Larger linked sets share at least six
# shingles, and the chance that none of them has a part to itself is below one in 10^8.
SMALL_SET = 7
SHINGLES_PER_PART = 4
HUBS_PER_TEXT = 2
# Shingles compared in one task, and how many of a hub's most central texts every one of its blocks holds.
BLOCK_SHINGLES = 1_000_000
ANCHORS = 32
# Texts that tell which shingles are common, about, and how many of those come last in the order, at most. Every order finds all
# links; common shingles at the end keep the number of pairs to compare low.
SAMPLED_TEXTS = 20_000
COMMON_SHINGLES = 200_000
# Bits of the smallest sketch; one of a larger set has a bit for each shingle, or up to twice as many.
SKETCH_BITS = 512
# Texts of up to so many shingles are sent without a look at their sketches.
SHORT_TEXT = 64


def linked(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    return SHARED * shared >= UNION * (size_a + size_b - shared)


def sketches(sets: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A sketch of each set: a bit for each part of the shingle domain, set if the part holds an odd number of its shingles.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    sizes = np.diff(offsets)
    bits = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, SKETCH_BITS))).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = starts[owner] + (sets & (bits[owner] - 1).astype(U64)).astype(np.int64)
    odd = np.packbits(np.bincount(place, minlength=starts[-1]).astype(np.uint8) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(odd)])


def _as_rows(some: pa.Array, width: int) -> np.ndarray:
    """Sketches of one length as rows of ``width`` bytes; longer ones are folded, as if they had been made with fewer parts."""
    rows = np.frombuffer(b"".join(some.to_pylist()), U64).reshape(len(some), -1)
    while 8 * rows.shape[1] > width:
        half = rows.shape[1] // 2
        rows = rows[:, :half] ^ rows[:, half:]
    return rows


def may_link(differ: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similar sets differ in at most a seventh of their summed sizes."""
    return (SHARED + UNION) * differ.astype(np.int64) <= (SHARED - UNION) * (size_a + size_b)


def signatures(sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set (ascending hashes, as in :func:`word_sets`), with the index of their set."""
    sizes = np.diff(offsets)
    band = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    owners, values = [], []
    for up in (0, 1):
        tops = np.left_shift(1, band + up)
        # A set signs for the next band if a partner of that size can be similar enough.
        signs = sizes > 0 if up == 0 else (sizes > 0) & (SHARED * sizes >= UNION * (tops // 2 + 1))
        n_parts = np.maximum(SIGNED_PARTS, tops // SHINGLES_PER_PART)
        owner = np.repeat(np.arange(len(sizes)), np.where(signs, sizes, 0))
        chosen = sets[np.repeat(signs, sizes)]
        part = ((chosen >> U64(32)) * n_parts.astype(U64)[owner]) >> U64(32)
        inside = part < SIGNED_PARTS
        owner, chosen, part = owner[inside], chosen[inside], part[inside]
        if not len(owner):
            continue
        # Hashes ascend, so the shingles of a part stand together.
        first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])]))
        content = np.add.reduceat(mix(chosen), first)
        owner = owner[first]
        owners.append(owner)
        values.append(mix(content + mix(part[first] * U64(64) + (band + up).astype(U64)[owner])))
    alone = np.repeat(sizes <= SMALL_SET, sizes)
    owners.append(np.repeat(np.arange(len(sizes)), sizes)[alone])
    values.append(mix(sets[alone] ^ U64(0x2545F4914F6CDD1D)))
    return np.concatenate(owners), np.concatenate(values)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        sets, at = word_sets(*hashed_words(batch.column(1), WHITE_SPACE), SHINGLE_WORDS)
        sizes = np.diff(at)
        sums = np.concatenate([[0], np.cumsum(mix(sets ^ U64(0x5DEECE66D)), dtype=U64)]).astype(U64)
        content = mix(sums[at[1:]] - sums[at[:-1]] + sizes.astype(U64))
        owners, values = signatures(sets, at)
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(len(sizes) + 1))
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array(sizes.astype(np.int64)),
                pa.array(content.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[order].view(np.int64))),
                sketches(sets, at),
            ],
            names=["doc_id", "n_shingles", "content", "signatures", "sketch"],
        )


def compare(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets: pairs that are connected already are not compared again."""
    sizes = np.array([len(s) for s in sets])
    n_parts = int(min(1024, max(64, sizes.max(initial=1))))
    parts = np.zeros((len(sets), n_parts), np.uint8)
    for i, s in enumerate(sets):
        place = ((s >> U64(32)) * U64(n_parts) >> U64(32)).astype(np.int64)
        parts[i] = np.bincount(place, (s & U64(0xFFFFF)).astype(float), n_parts).astype(np.int64) % 251
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        other = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        small, large = np.minimum(sizes[other], sizes[i]), np.maximum(sizes[other], sizes[i])
        other = other[SHARED * small >= UNION * large]
        # Similar sets differ in at most a seventh of their summed sizes, and so in no more parts.
        differ = (parts[other] != parts[i]).sum(axis=1)
        for j in other[7 * differ <= sizes[other] + sizes[i]]:
            if group[i] != group[j]:
                at = np.searchsorted(sets[i], sets[j])
                shared = int((sets[i][np.minimum(at, sizes[i] - 1)] == sets[j]).sum())
                if linked(shared, sizes[i], sizes[j]):
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def _with_partners(table: pa.Table) -> pa.Table:
    """The texts of a block whose sketches allow a link with another one of them, and all short ones."""
    nodes, sizes = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
    column = table.column("sketch").combine_chunks()
    widths = pc.binary_length(column).to_numpy()
    found = sizes <= SHORT_TEXT
    for width in np.unique(widths):
        # Similar sets have sketches of the same length, or one twice as long.
        own, longer = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        near = np.concatenate([own, longer])
        rows = np.concatenate([_as_rows(column.take(pa.array(some)), width) for some in (own, longer) if len(some)])
        for i in np.flatnonzero(~found[near]):
            others = slice(None) if i < len(own) else slice(len(own))
            differ = np.bitwise_count(rows[others] ^ rows[i]).sum(axis=1)
            some = near[others]
            partners = some[may_link(differ, sizes[some], sizes[near[i]]) & (nodes[some] != nodes[near[i]])]
            if len(partners):
                found[partners] = found[near[i]] = True
    _, first = np.unique(nodes[found], return_index=True)
    return table.select(["hub", "block", "node", "is_anchor"]).take(pa.array(np.flatnonzero(found)[first]))


def _compare_block(table: pa.Table) -> pa.Table:
    table = table.sort_by([("is_anchor", "descending"), ("node", "ascending")])
    sets, at = word_sets(*hashed_words(table.column("text").combine_chunks(), WHITE_SPACE), SHINGLE_WORDS)
    nodes = table.column("node").to_numpy()
    links = np.array(compare([sets[a:b] for a, b in zip(at[:-1], at[1:])]), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})


def shared_signatures(signed: DataFrame) -> DataFrame:
    """The rows of ``node``, ``signature`` whose signature has more than one node, with their number ``n``."""
    # Dealt once, with both columns, for the count and for the join.
    signed = signed.repartition("signature")
    shared = signed.groupBy("signature").agg(F.count("node").alias("n")).where("n > 1")
    return stored(signed.join(shared, "signature"), "signature-members")


def hub_blocks(members: DataFrame, node_sizes: DataFrame) -> DataFrame:
    """``hub``, ``block``, ``node`` and ``is_anchor``: which texts to compare first, from :func:`shared_signatures` and rows of ``node``, ``n_shingles``."""
    centrality = members.groupBy("node").agg(F.sum("n").alias("centrality"))
    central = members.join(centrality, "node")
    hubs = central.groupBy("signature").agg(F.max(F.struct("centrality", "node")).alias("hub"))
    votes = members.join(hubs, "signature").groupBy("node", F.col("hub.node").alias("hub")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    chosen = top_k_per_group(votes, ["node"], [F.desc("votes"), F.asc("hub")], HUBS_PER_TEXT)
    chosen = stored(chosen.join(node_sizes, "node"), "hubs")
    sizes = chosen.groupBy("hub").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES)
    # Dealt anew by text, so that the join can be split at a hot hub and each task sends on only its own best anchors.
    placed = chosen.join(sizes, "hub").select("hub", "node", "votes", blocks.alias("blocks")).repartition("hub", "node")
    by_node = F.pmod(F.xxhash64("node"), F.col("blocks"))
    anchors = top_k_per_group(placed.where("blocks > 1"), ["hub"], [F.desc("votes"), F.asc("node")], ANCHORS)
    everywhere = anchors.select("hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node", F.lit(True).alias("is_anchor"))
    own = placed.select("hub", by_node.alias("block"), "node", (F.col("hub") == F.col("node")).alias("is_anchor"))
    return own.union(everywhere).groupBy("hub", "block", "node").agg(F.max("is_anchor").alias("is_anchor"))


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        sets, _ = word_sets(*hashed_words(batch.column("text"), WHITE_SPACE), SHINGLE_WORDS)
        values, counts = np.unique(sets, return_counts=True)
        yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], names=["shingle", "n"])


def common_shingles(texts: DataFrame, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that occur again and again in a sample of the ``n_texts`` texts, ascending, and how often they do."""
    sample = texts.where(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(max(1, n_texts // SAMPLED_TEXTS))) == 0).select("text")
    counts = sample.mapInArrow(_shingle_counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counts.where("n > 2").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    values = table.column("shingle").to_numpy().view(U64)
    order = np.argsort(values)
    return values[order], table.column("n").to_numpy()[order]


def rarest_first(sets: np.ndarray, offsets: np.ndarray, common: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set, as many as can hold the first one shared with a similar set, with their offsets."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    often = np.zeros(len(sets), np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, sets), len(common) - 1)
        often = np.where(common[place] == sets, counts[place], 0)
    ordered = sets[np.lexsort((sets, often, owner))]
    # What follows the first shared shingle must be enough for a link with a set of the smallest size possible.
    left = offsets[1:][owner] - np.arange(len(sets))
    keep = SHARED * left >= UNION * sizes[owner]
    return ordered[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = [batch.column(c) for c in ("sketch_a", "sketch_b")]
        widths = np.stack([pc.binary_length(e).to_numpy(zero_copy_only=False) for e in ends])
        differ = np.zeros(len(batch), np.int64)
        for pair in np.unique(widths, axis=1).T:
            of_widths = np.flatnonzero((widths == pair[:, None]).all(axis=0))
            for low in range(0, len(of_widths), 1024):
                some = of_widths[low : low + 1024]
                a, b = (_as_rows(e.take(pa.array(some)), pair.min()) for e in ends)
                differ[some] = np.bitwise_count(a ^ b).sum(axis=1)
        possible = may_link(differ, batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(possible))


def _linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, lambda b: b.column("text_a")):
        (x, x_at), (y, y_at) = (word_sets(*hashed_words(batch.column(c), WHITE_SPACE), SHINGLE_WORDS) for c in ("text_a", "text_b"))
        shared = [len(np.intersect1d(x[i:j], y[k:m], assume_unique=True)) for i, j, k, m in zip(x_at[:-1], x_at[1:], y_at[:-1], y_at[1:])]
        similar = linked(np.array(shared, np.int64), np.diff(x_at), np.diff(y_at))
        yield batch.select(["a", "b"]).filter(pa.array(similar))


def among(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``node`` is in ``nodes``, and a few more."""
    return with_membership(texts, "node", nodes, block_count(nodes.count()), "_wanted").where("_wanted").drop("_wanted")


def remaining_links(texts: DataFrame, components: DataFrame, n_texts: int) -> DataFrame:
    """Every link ``a``, ``b`` between texts (``node``, ``text``) of different components (``node``, ``component``)."""
    sent = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, n_texts))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets, at = word_sets(*hashed_words(batch.column("text"), WHITE_SPACE), SHINGLE_WORDS)
            first, ends = rarest_first(sets, at, *sent.value)
            shingles = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(first.view(np.int64)))
            yield pa.record_batch([batch.column("node"), pa.array(np.diff(at)), shingles, sketches(sets, at)], names=["node", "size", "first", "sketch"])

    first = texts.select("node", "text").mapInArrow(first_shingles, "node long, size long, first array<long>, sketch binary")
    first = stored(first.join(components, "node"), "first-shingles")
    rows = first.select("node", "component", "size", F.posexplode("first").alias("place", "shingle"))
    rows = rows.select("shingle", "node", "component", F.col("size").cast("int").alias("size"), (F.col("size") - F.col("place")).cast("int").alias("left"))
    larger = rows.select("shingle", *[F.col(c).alias(f"{c}_a") for c in rows.columns[1:]])
    # The smaller set of a pair shares more of its own shingles, so fewer of them can come first.
    smaller = rows.where((SHARED + UNION) * F.col("left") >= 2 * UNION * F.col("size"))
    smaller = smaller.select("shingle", *[F.col(c).alias(f"{c}_b") for c in rows.columns[1:]])
    similar = (SHARED + UNION) * F.least("left_a", "left_b") >= UNION * (F.col("size_a") + F.col("size_b"))
    met = larger.join(smaller, "shingle").where((F.col("size_a") >= F.col("size_b")) & (F.col("component_a") != F.col("component_b")) & similar)
    pairs = stored(met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct(), "pairs")
    for end in ("a", "b"):
        pairs = pairs.join(first.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    pairs = stored(pairs.mapInArrow(_possible_pairs, "a long, b long").distinct(), "possible-pairs")
    texts = among(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    pairs = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    pairs = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_linked_pairs, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (columns ``doc_id`` and ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included. Texts link if at least three quarters of
    their distinct five-word shingles are shared; a text of fewer words has its whole word sequence as its one shingle. Null
    and empty texts have none and link with nothing. Rows of one id count as one document. A row without an id links with nothing and has no component.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    profiles = stored(
        docs.mapInArrow(_profiles, "doc_id long, n_shingles long, content long, signatures array<long>, sketch binary"), "shingle-profiles"
    )
    with_words = profiles.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node, named by their smallest id.
    classes = stored(with_words.groupBy("content").agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = with_words.join(classes.withColumnRenamed("node", "doc_id"), ["content", "doc_id"])
    sizes = nodes.select(F.col("doc_id").alias("node"), "n_shingles")
    signed = nodes.select(F.col("doc_id").alias("node"), F.explode("signatures").alias("signature"))
    members = shared_signatures(signed)
    sketched = hub_blocks(members, sizes).join(nodes.select(F.col("doc_id").alias("node"), "n_shingles", "sketch"), "node")
    likely = sketched.groupBy("hub", "block").applyInArrow(_with_partners, "hub long, block long, node long, is_anchor boolean")
    blocks = stored(likely, "hub-blocks")

    wanted = stored(members.select("node").distinct(), "signature-nodes")
    n_wanted = wanted.count()
    maybe = with_membership(docs, "doc_id", wanted, block_count(n_wanted), "_wanted").where("_wanted")
    maybe = maybe.select(F.col("doc_id").alias("node"), "text")
    links = blocks.join(among(maybe, blocks.select("node")), "node").groupBy("hub", "block").applyInArrow(_compare_block, "a long, b long")
    # Rows of one id with different texts belong together too.
    same_id = with_words.join(classes, "content").select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a <> b")
    repeated = with_words.groupBy("doc_id").agg(F.count_distinct("content").alias("n")).where("n > 1").select(F.col("doc_id").alias("a"))
    components = connected_components(links.union(same_id.join(repeated, "a")))
    joined = stored(wanted.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "joined")
    missed = remaining_links(maybe, joined, n_wanted)
    component_of = lambda end: joined.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}"))
    missed = missed.join(component_of("a"), "a").join(component_of("b"), "b")
    merged = connected_components(missed.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    merged = merged.select(F.col("node").alias("component_id"), F.col("component").alias("merged"))
    found = classes.join(components, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    found = found.join(merged, "component_id", "left").select("content", F.coalesce("merged", "component_id").alias("component_id"))
    return profiles.join(found, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component.

    Of rows that share id and text one stays; rows that share an id only all stay. Rows without an id stay, but for equal texts; null and
    empty texts count as equal.
    """
    found = near_duplicates(docs)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_dropped")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"].alias("_id"))
    rows = rows.join(dropped, F.col("_id") == F.col("_dropped"), "left_anti")
    return rows.withColumn("_text", F.xxhash64(F.coalesce("doc.text", F.lit("")))).dropDuplicates(["_id", "_text"]).select("doc.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
