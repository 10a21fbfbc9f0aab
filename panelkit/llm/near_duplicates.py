"""Near-duplicate documents by Order Min Hash and banded alignment.

A text is a sequence of words. Each sketch samples the four least of its five-word runs
(a run that recurs counts by occurrence) and keeps them in text order, so texts agree in
a sketch when they share runs in the same order. Texts that have only a passage in common
rarely agree in all four. Documents that agree in any sketch are compared with the leader
of that bucket. Those that stay apart from it get another leader, until no link is found.
A banded alignment measures the share of five-word runs that both texts keep in place.

Sketches and leaders find most links cheaply, not surely all. An exact search ends the work:
texts that are near share one of their rarest runs, so every two texts of different groups
that share such a run, and may be near by their lengths, are aligned as well. Runs of their
own come first in that order. So versions of one text that differ too much to be near have
used up their rarest runs before they come to what they share, and are not paired.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.rows import ROW_KEY, likely_rows, only_rows, with_row_key, without_rows, written
from panelkit.llm.textbytes import WORD_TABLE, grouped_sum, mixed, text_runs, word_hashes
from panelkit.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
SKETCH_RUNS = 4
FIRST_SKETCHES = 2  # sketches whose buckets are compared first; the others then skip what is linked
RUN_COUNTERS = 1 << 21  # hashed counters that tell common runs from rare ones
COUNTER_BLOCKS = 64
SIZE_STEP = 1.05  # lengths within this ratio share a bucket in the exact search
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACE_BITS = np.uint64(32)


def run_hashes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``RUN_WORDS`` words, each text's first run and each run's text.

    A text of one to four words has one run, the whole text.
    """
    n = np.diff(first)
    runs = np.where(n > 0, np.maximum(n - RUN_WORDS + 1, 1), 0)
    start = np.concatenate([[0], np.cumsum(runs)])
    doc = np.repeat(np.arange(len(n)), runs)
    at = np.arange(start[-1]) - start[doc] + first[doc]
    end = first[doc + 1]
    h = np.zeros(len(at), np.uint64)
    for i in range(RUN_WORDS):
        word = np.where(at + i < end, words[np.minimum(at + i, max(len(words) - 1, 0))], np.uint64(i))
        h = h * np.uint64(0x9E3779B97F4A7C15) + word
    return mixed(h), start, doc


def labelled_runs(h: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The run hashes ``h`` of the texts ``doc``, each labelled with its occurrence in its text."""
    own = h ^ (doc.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    place = np.arange(len(ranked))
    label = np.empty(len(ranked), np.uint64)
    label[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mixed(h + label * np.uint64(0xE7037ED1A0B428DB))


def word_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labelled runs of all texts and each text's first run."""
    h, start, doc = run_hashes(words, first)
    return labelled_runs(h, doc), start


def order_sketches(runs: np.ndarray, start: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """A (texts, sketches) array: the ``SKETCH_RUNS`` least runs under each hash, in text order."""
    full = np.flatnonzero(np.diff(start) > 0)
    out = np.zeros((len(start) - 1, sketches), np.uint64)
    if not len(full):
        return out
    begin = start[:-1][full]
    place = (np.arange(len(runs)) - np.repeat(begin, np.diff(start)[full])).astype(np.uint64)
    place &= (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    for s in range(sketches):
        salt = mixed(np.array([s + 1], np.uint64))
        value = (((runs ^ salt) * np.uint64(0xD6E8FEB86659FD93)) >> _PLACE_BITS << _PLACE_BITS) | place
        picked = []
        for _ in range(SKETCH_RUNS):
            least = np.minimum.reduceat(value, begin)
            at = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
            at = begin + np.where(least == _TOP, 0, at)  # a text of fewer runs gives its first one again
            picked.append(at)
            value[at] = _TOP
        found = np.broadcast_to(salt, len(full))
        for at in np.sort(picked, axis=0):
            found = mixed(found * np.uint64(3) + runs[at])
        out[full, s] = found
    return out


def signatures(keyed: DataFrame) -> DataFrame:
    """Per document: row_key, doc_id, n_words, a 128-bit hash of its word sequence, sketches."""
    def sign(batches):
        for batch in batches:
            parts = []
            for data, starts in text_runs(batch.column("text"), WORD_TABLE):
                words, first = word_hashes(data, starts)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                place = (np.arange(first[0], first[-1]) - first[doc]).astype(np.uint64)
                whole = [grouped_sum(mixed(words + place * np.uint64(c)), first).astype(np.int64)
                         for c in (0x9E3779B97F4A7C15, 0xA0761D6478BD642F)]
                parts.append((np.diff(first), *whole, order_sketches(*word_runs(words, first))))
            n, a, b, sketches = (np.concatenate(x) for x in zip(*parts)) if parts else (
                [], [], [], np.zeros((0, SKETCHES), np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW_KEY), batch.column("doc_id"), pa.array(n, pa.int64()),
                 pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(n) + 1) * SKETCHES, pa.int32()),
                     pa.array(sketches.astype(np.int64).ravel(), pa.int64()))],
                ["row_key", "doc_id", "n_words", "whole_a", "whole_b", "sketches"])

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.select(ROW_KEY, "doc_id", "text").mapInArrow(
        sign, f"row_key string, doc_id {kind}, n_words bigint, whole_a bigint, whole_b bigint, "
              "sketches array<bigint>")


def bucket_members(texts: DataFrame) -> DataFrame:
    """Every document under each sketch that it shares: bucket, sketch, row_key, n_words, agreement.

    ``agreement`` counts the documents met in all its buckets. An original agrees with more
    of its edited copies than any of these does.
    """
    members = texts.select("row_key", "n_words", F.posexplode("sketches").alias("sketch", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(members.join(sizes, "bucket"), "buckets")
    return (shared.join(shared.groupBy("row_key").agg(F.sum("n").alias("agreement")), "row_key")
            .select("bucket", "sketch", "row_key", "n_words", "agreement"))


def in_components(members: DataFrame, linked: DataFrame | None) -> DataFrame:
    """``members`` plus the ``component`` of each document and its size, ``linked``."""
    if linked is None:
        return members.withColumns({"component": F.col("row_key"), "linked": F.lit(1).cast("bigint")})
    sizes = linked.groupBy("component").agg(F.count("*").alias("linked"))
    return (members.join(linked.join(sizes, "component").withColumnRenamed("node", "row_key"), "row_key", "left")
            .withColumns({"component": F.coalesce("component", "row_key"), "linked": F.coalesce("linked", F.lit(1))}))


def leaders_of(members: DataFrame) -> DataFrame:
    """The leader of each bucket: bucket, lead, lead_words, lead_component.

    It belongs to the bucket's largest component, so that few members are left to compare,
    and agrees with more documents than others there.
    """
    first = F.struct((-F.col("linked")).alias("size"), (-F.col("agreement")).alias("rank"),
                     F.xxhash64("row_key").alias("h"), F.col("row_key").alias("lead"),
                     F.col("n_words").alias("lead_words"), F.col("component").alias("lead_component"))
    return (members.groupBy("bucket").agg(F.min(first).alias("first"))
            .select("bucket", "first.lead", "first.lead_words", "first.lead_component"))


def candidate_pairs(members: DataFrame, leaders: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Distinct pairs (a, b) of a leader and a member of its bucket that may be near.

    Leaves out pairs that are linked already and pairs whose lengths rule out ``least``.
    """
    runs = lambda n: F.greatest(F.col(n) - (RUN_WORDS - 1), F.lit(1))
    able = (F.least(runs("n_words"), runs("lead_words"))
            >= F.lit(least - 1e-9) * F.greatest(runs("n_words"), runs("lead_words")))
    return (members.join(leaders, "bucket").where((F.col("component") != F.col("lead_component")) & able)
            .select(F.least("row_key", "lead").alias("a"), F.greatest("row_key", "lead").alias("b"))
            .distinct())


def text_run_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of consecutive texts, as ``run_hashes`` gives them."""
    for data, starts in text_runs(column, WORD_TABLE):
        yield run_hashes(*word_hashes(data, starts))


def run_counts(keyed: DataFrame) -> np.ndarray:
    """How often the runs of each of ``RUN_COUNTERS`` hash values occur, about.

    They only set the order in which runs are looked at. Any order finds the same links;
    a good one compares fewer texts. So a task counts to 255 at most, and all to 65,535.
    """
    def count(batches):
        total = np.zeros(RUN_COUNTERS, np.uint8)
        for batch in batches:
            for runs, _, _ in text_run_hashes(batch.column("text")):
                at, n = np.unique(runs & np.uint64(RUN_COUNTERS - 1), return_counts=True)
                total[at] = np.minimum(total[at] + n, 255)
        if total.any():
            for i, block in enumerate(np.split(total, COUNTER_BLOCKS)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), pa.array([block.tobytes()], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(RUN_COUNTERS // COUNTER_BLOCKS, np.uint64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint8)
        return pa.table({"block": table.column("block")[:1],
                         "counts": pa.array([np.minimum(total, 65535).astype(np.uint16).tobytes()], pa.binary())})

    schema = "block int, counts binary"
    counts = np.zeros((COUNTER_BLOCKS, RUN_COUNTERS // COUNTER_BLOCKS), np.uint16)
    for r in keyed.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect():
        counts[r.block] = np.frombuffer(r.counts, np.uint16)
    return counts.ravel()


def rarest_runs(texts: DataFrame, keyed: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rarest runs of each text, as many as it takes to share one with every near text.

    Of n runs a near text keeps at least ``least`` * n, so it has one of any n - least * n + 1.
    Columns: run, row_key, n_runs and the run's place in the order from rare to common.
    """
    counts = run_counts(keyed)

    def rare(batches):
        for batch in batches:
            done = 0
            for plain, start, doc in text_run_hashes(batch.column("text")):
                n = np.diff(start)
                often = counts[plain & np.uint64(RUN_COUNTERS - 1)].astype(np.uint64)
                name = labelled_runs(plain, doc) >> np.uint64(17) | often << np.uint64(47)
                name = name[np.lexsort((name, doc))]
                place = np.arange(len(name)) - start[doc]
                chosen = place <= (n - np.ceil(least * n - 1e-9))[doc]
                doc, place = doc[chosen], place[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[chosen].view(np.int64)), batch.column(ROW_KEY).take(pa.array(doc + done)),
                     pa.array(n[doc].astype(np.int32)), pa.array(place.astype(np.int32))],
                    ["run", "row_key", "n_runs", "place"])
                done += len(n)

    heads = texts.select(F.col("row_key").alias(ROW_KEY))
    return likely_rows(keyed.select(ROW_KEY, "text"), heads).mapInArrow(
        rare, "run bigint, row_key string, n_runs int, place int")


def longest_partner(least: float) -> Column:
    """The most runs of a text that can be near and shares its first run at ``place``.

    Of ``n_runs`` runs only those from ``place`` on can be shared.
    """
    n = F.col("n_runs")
    return F.floor((n - F.col("place")) * F.lit((1 + least) / least) - n + 1e-6)


def between_components(shared: DataFrame, least: float) -> DataFrame:
    """The rows of ``shared`` whose run is in another component too, in a text short enough."""
    met = shared.groupBy("run").agg(F.min("component").alias("one"), F.max("component").alias("other"),
                                    F.min("n_runs").alias("shortest")).where("one <> other")
    return (shared.join(met.select("run", "shortest"), "run")
            .where(longest_partner(least) >= F.col("shortest")).drop("shortest"))


def by_size(shared: DataFrame, least: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The rows of ``shared`` as the shorter and as the longer text of a pair, with its ``size``.

    ``size`` is the class of the shorter text's length. A row is listed only under sizes at
    which the two texts can still be near.
    """
    size = lambda n: F.floor(F.log(n.cast("double")) / F.log(F.lit(SIZE_STEP)))
    n, most = F.col("n_runs"), longest_partner(least)
    fewest = F.ceil(n * F.lit(least) - 1e-6)
    side = lambda rows, s: rows.select("run", "size", *(F.col(c).alias(to + s) for c, to in (
        ("component", "c"), ("row_key", "key_"), ("n_runs", "n"), ("place", "p"))))
    return (side(shared.where(most >= n).withColumn("size", size(n)), "a"),
            side(shared.where(most >= fewest).withColumn(
                "size", F.explode(F.sequence(size(fewest), size(F.least(most, n))))), "b"))


def pairs_between(texts: DataFrame, keyed: DataFrame, linked: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """All pairs (a, b) of texts in different components that may be near.

    In the order of their runs, two near texts have enough runs left at the first that they
    share. Pairs within a component are never listed.
    """
    rare = written(rarest_runs(texts, keyed, least), "rare-runs")
    recurring = written(rare.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "recurring")
    shared = rare.join(recurring, "run").join(texts.select("row_key"), "row_key", "left_semi")
    shared = written(in_components(shared, linked).drop("linked"), "shared-runs")
    for _ in range(2):  # rows that the first turn leaves out can free others
        shared = written(between_components(shared, least), "mixed-runs")
    shorter, longer = by_size(shared, least)
    across = written(shorter.select("run", "size", "ca").distinct()
                     .join(longer.select("run", "size", "cb").distinct(), ["run", "size"]).where("ca <> cb"), "across")
    need = F.lit(least / (1 + least)) * (F.col("na") + F.col("nb")) - 1e-6
    return (across.join(shorter, ["run", "size", "ca"]).join(longer, ["run", "size", "cb"])
            .where((F.col("na") <= F.col("nb")) & (F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) >= need))
            .select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct())


def linked_texts(texts: DataFrame, keyed: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Components (node, component) of all texts that are near another one.

    Those found by sketches come first; then every pair between them that may be near is
    compared, so that no link between two components is left out.
    """
    linked = linked_by_sketches(texts, keyed, least)
    pairs = written(pairs_between(texts, keyed, linked, least), "pairs-between")
    words = written(word_arrays(keyed, pairs.select(F.explode(F.array("a", "b")).alias("row_key"))), "pair-texts")
    near = written(verified(pairs, words, least), "links-between")
    if near.isEmpty():
        return linked
    return written(components(near.unionByName(
        linked.select(F.col("node").alias("a"), F.col("component").alias("b")))), "linked")


def linked_by_sketches(texts: DataFrame, keyed: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Components (node, component) of texts that agree in a sketch and are near.

    A member is compared with its bucket's leader only, so the work grows with the members of
    a bucket, not with their pairs. Members that stay apart from the leader go on under a
    leader of their own, until a turn finds no new link.
    """
    members = written(bucket_members(texts), "bucket-members")
    words = written(word_arrays(keyed, members), "bucket-words")
    rest, linked = members.where(F.col("sketch") < FIRST_SKETCHES), None
    for turn in itertools.count():
        state = written(in_components(rest, linked), "open-members")
        if turn > 1 and state.isEmpty():
            return linked
        leaders = written(leaders_of(state), "leaders")
        near = written(verified(written(candidate_pairs(state, leaders, least), "pairs"), words, least), "links")
        if turn > 1 and near.isEmpty():
            return linked
        if linked is not None:
            near = near.unionByName(linked.select(F.col("node").alias("a"), F.col("component").alias("b")))
        linked = written(components(near), "linked")
        if turn == 0:
            rest = members.where(F.col("sketch") >= FIRST_SKETCHES)
            continue
        led = in_components(leaders.select("bucket", F.col("lead").alias("row_key")), linked).select(
            "bucket", F.col("component").alias("lead_component"))
        rest = (in_components(state.select(members.columns), linked).join(led, "bucket")
                .where(F.col("component") != F.col("lead_component")).select(members.columns))


def shared_runs(a: np.ndarray, b: np.ndarray, most_edits: int) -> int:
    """Runs of ``RUN_WORDS`` words that an alignment of two texts keeps in place.

    Greedy furthest-reaching alignment in the band of diagonals that ``most_edits``
    inserted and deleted words can reach; 0 if the texts need more.
    """
    na, nb = len(a), len(b)
    reach = {1: (0, 0)}
    for edits in range(most_edits + 1):
        for k in range(-edits, edits + 1, 2):
            down, right = reach.get(k + 1, (-1, 0)), reach.get(k - 1, (-2, 0))
            x, kept = down if down[0] > right[0] else (right[0] + 1, right[1])
            y = x - k
            if x < 0 or y < 0 or x > na or y > nb:
                reach[k] = (-3, 0)
                continue
            begin, step = x, 16
            while x < na and y < nb:
                size = min(step, na - x, nb - y)
                other = a[x:x + size] != b[y:y + size]
                stop = int(other.argmax())
                if other[stop]:
                    x, y = x + stop, y + stop
                    break
                x, y, step = x + size, y + size, step * 4
            kept += max(0, x - begin - RUN_WORDS + 1)
            if x >= na and y >= nb:
                return kept
            reach[k] = (x, kept)
    return 0


def runs_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """The most runs that two texts share in the same order, whatever lies between them.

    The longest common subsequence of their run hashes. Bit j of ``free`` is set while run j
    of ``b`` adds nothing to it, so one addition moves all places of ``b`` at once.
    """
    places: dict[int, int] = {}
    for j, run in enumerate(b.tolist()):
        places[run] = places.get(run, 0) | 1 << j
    free = every = (1 << len(b)) - 1
    for run in a.tolist():
        met = free & places.get(run, 0)
        if met:
            free = (free + met | free - met) & every
    return len(b) - free.bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared runs over all runs of two word sequences, 0 if surely below ``least``.

    The alignment takes the fewest edits, which can break more runs than need be. Where it
    falls short of ``least``, the runs shared in order are counted exactly.
    """
    if len(a) < RUN_WORDS or len(b) < RUN_WORDS:
        return float(len(a) == len(b) > 0 and (a == b).all())
    na, nb = len(a) - RUN_WORDS + 1, len(b) - RUN_WORDS + 1
    if min(na, nb) < least * max(na, nb):
        return 0.0
    need = least * (na + nb) / (1 + least)
    first = np.array([0, len(a), len(a) + len(b)])
    runs, start = word_runs(np.concatenate([a, b]).astype(np.uint64), first)
    if len(np.intersect1d(runs[:start[1]], runs[start[1]:], assume_unique=True)) < need - 1e-9:
        return 0.0
    shared = shared_runs(a, b, int(na + nb - 2 * need) + RUN_WORDS)
    if shared < need - 1e-9:
        plain, start, _ = run_hashes(np.concatenate([a, b]).astype(np.uint64), first)
        shared = runs_in_order(plain[:start[1]], plain[start[1]:])
    return shared / (na + nb - shared)


def word_arrays(keyed: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of ``members`` as arrays of 32-bit word hashes: row_key, words."""
    def encode(batches):
        for batch in batches:
            done = 0
            for data, starts in text_runs(batch.column("text"), WORD_TABLE):
                hashes, first = word_hashes(data, starts)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                words = [short[i:j].tobytes() for i, j in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(ROW_KEY).slice(done, len(words)), pa.array(words, pa.binary())], [ROW_KEY, "words"])
                done += len(words)

    asked = written(members.select(F.col("row_key").alias(ROW_KEY)).distinct(), "asked")
    return only_rows(keyed.select(ROW_KEY, "text"), asked).mapInArrow(encode, f"{ROW_KEY} string, words binary")


def verified(pairs: DataFrame, words: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs whose aligned similarity reaches ``least``."""
    def compare(batches):
        for batch in batches:
            near = [aligned_similarity(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32),
                                       least) >= least for x, y in zip(batch.column("wa"), batch.column("wb"))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    asked = written(pairs.select(F.explode(F.array("a", "b")).alias(ROW_KEY)).distinct(), "asked")
    own = written(only_rows(words, asked), "pair-words")
    both = (pairs.join(own.select(F.col(ROW_KEY).alias("a"), F.col("words").alias("wa")), "a")
            .join(own.select(F.col(ROW_KEY).alias("b"), F.col("words").alias("wb")), "b"))
    return both.select("a", "b", "wa", "wb").mapInArrow(compare, "a string, b string")


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Groups of documents linked by an aligned similarity of at least ``least``.

    Needs ``doc_id`` and ``text``. One row per document: row_key, doc_id, group_id (doc_id
    of the member that stays), group_size, kept. Texts with the same words are one class
    and compared once. A text without words (null, empty, only signs) is a group of its
    own; an empty table gives no rows.
    """
    keyed = docs if ROW_KEY in docs.columns else with_row_key(docs.select("doc_id", "text"))
    signed = written(signatures(keyed), "signatures")
    same = ["n_words", "whole_a", "whole_b"]
    classes = signed.where("n_words > 0").groupBy(*same).agg(F.min("row_key").alias("class"))
    classes = written(classes, "classes")
    heads = signed.join(classes.select(F.col("class").alias("row_key")), "row_key", "left_semi")
    linked = linked_texts(heads, keyed, least)

    member = (signed.drop("sketches").join(classes, same, "left")
              .join(linked.withColumnRenamed("node", "class"), "class", "left")
              .select("row_key", "doc_id", F.coalesce("component", "class", "row_key").alias("component")))
    member = written(member, "members")
    stays = member.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("best"),
        F.count("*").alias("group_size"))
    return member.join(stays, "component").select(
        "row_key", "doc_id", F.col("best.doc_id").alias("group_id"), "group_size",
        (F.col("row_key") == F.col("best.row_key")).alias("kept"))


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; columns stay as they are."""
    keyed = with_row_key(docs)
    groups = near_duplicate_groups(keyed, least)
    dropped = groups.where("not kept").select(F.col("row_key").alias(ROW_KEY))
    return without_rows(keyed, written(dropped, "near-copies"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents`` and the row that stays."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents")).drop("row_key")
