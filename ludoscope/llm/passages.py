"""Find passages that stand in several documents, word for word or nearly so.

Documents are sequences of five-word shingles. Under a hash function, every stretch of
shingles is named by its least hash. A Cartesian tree over the hashes gathers all stretches
with the same least hash into one compact window, so a text has few of them and none is
left out. An interval join of two functions' windows finds the stretches that agree on both
least hashes; several such pairs find passages that differ a little. For passages that are the
same word for word, names also cover most of the passage's own words beside its least hash:
whoever has such a name holds nearly the whole passage, not just a common line of it.

A name leads to the least document that has it, so a passage in a thousand documents
gives about a thousand comparisons and not a million. That document may hold a little less
than the passage, so stretches that reach beyond what two texts share are matched once more
by all their words. Names are matched within each batch of
documents first and only their first bearers are shuffled, once. At last both texts are aligned where
their names stand and the exact passage is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.shingles import SIZE, mix, shingles, whole_groups, word_hashes
from ludoscope.session import stored
from ludoscope.sinks.buckets import save_in_buckets

MIN_WORDS = 50
SIMILARITY = 0.8
#: Hash functions. Each is paired with the next one, and the last with the first.
FUNCTIONS = 5
#: Shingles that a change inside a passage may spoil: two neighbouring words
#: and the shingles around them.
GAP = 2 * SIZE
#: Names of a shorter stretch leave out at most this share of a passage.
LEFT_OUT = 5
#: Of a name's places in one text, one in so many shingles is looked at.
APART = 16
#: Texts are aligned in blocks of so many shingles around their names.
BLOCK = 2048
#: Longer chains of equal runs are parted at their widest gap before their parts are looked at.
MANY_RUNS = 200
#: Documents compared with one source in one task.
PER_TASK = 200

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of at least ``width`` in which one hash is the least (the first of equal ones).

    Texts stand end to end in ``hashes`` with a zero around each. Returns the places of the
    least hashes and, for each, the first and last start of the stretches of just ``width``
    that it names. A node's subtree in the Cartesian tree ends at the nearest smaller hashes,
    which pointer jumping finds for all nodes at once. Only the top of the tree is built: a
    node with a wide subtree is the least of half a stretch to its left or right, and so are
    the nodes where that subtree ends, as theirs are wider still.
    """
    half = width // 2 + 1
    least_of, size = hashes, 1
    while size < half:  # the least of the ``size`` hashes from each place on
        step = min(size, half - size)
        least_of, size = np.minimum(least_of[:-step], least_of[step:]), size + step
    top = hashes == 0
    top[:len(least_of)] |= hashes[:len(least_of)] == least_of
    top[half - 1:] |= hashes[half - 1:] == least_of
    place = np.flatnonzero(top)
    hashes = hashes[place]
    before, after = np.arange(len(hashes)) - 1, np.arange(len(hashes)) + 1
    live = np.flatnonzero(hashes)
    left = live[hashes[before[live]] > hashes[live]]
    while len(left):
        before[left] = before[before[left]]
        left = left[hashes[before[left]] > hashes[left]]
    right = live[hashes[after[live]] >= hashes[live]]
    while len(right):
        after[right] = after[after[right]]
        right = right[hashes[after[right]] >= hashes[right]]
    least, before, after = place[live], place[before[live]], place[after[live]]
    wide = after - before > width
    least, before, after = least[wide], before[wide], after[wide]
    return least, np.maximum(before + 1, least - width + 1), np.minimum(least, after - width)


def _agreeing(one: tuple, two: tuple, hashes: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Interval join: a name for each run of stretches with the same two least hashes, and its place."""
    starts = np.sort(np.concatenate([one[1], two[1]]), kind="stable")  # merges two sorted lists
    starts = starts[np.diff(starts, prepend=-1) > 0]
    first, second = (np.searchsorted(w[1], starts, side="right") - 1 for w in (one, two))
    names = mix(hashes[0][one[0][first]] * ODD + hashes[1][two[0][second]])
    return names, one[0][first]


def _names(values: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(name, row, place) of all rows; the place is the same in all bearers of a name."""
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    slot = np.arange(len(values)) + row + 1
    place = np.zeros(len(values) + len(ends), np.int64)
    place[slot] = np.arange(len(values))
    seeds = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * ODD)
    hashed, windows = [], []
    for seed in seeds:
        padded = np.zeros(len(place), np.uint64)
        padded[slot] = mix(values ^ seed) | np.uint64(1)
        hashed.append(padded)
        windows.append(compact_windows(padded, width))
    names, places = [], []
    for k in range(FUNCTIONS):
        after = (k + 1) % FUNCTIONS
        name, at = _agreeing(windows[k], windows[after], (hashed[k], hashed[after]))
        names.append(name ^ seeds[k]), places.append(place[at])
    # The words around the least hash: one of these stretches lies within every passage.
    short = width - max(1, width // LEFT_OUT)
    powers = np.cumprod(np.full(len(values) + 1, ODD)) * ODD_INVERSE
    inverse = np.cumprod(np.full(len(values) + 1, ODD_INVERSE)) * ODD
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:-1])])
    least = place[windows[0][0]]
    for offset in sorted({*range(0, short, width - short), short - 1}):
        at = least - offset
        at = at[(at >= ends[row[least]]) & (at + short <= ends[row[least] + 1])]
        names.append(mix((sums[at + short] - sums[at]) * inverse[at]))
        places.append(at)
    names, places = map(np.concatenate, (names, places))
    return names, row[places], places - ends[row[places]]


LINK = ["id", "source_id", "shift", "block"]


def _first_bearers(width: int):
    """Names with their first bearer in each batch of texts, and links to it from the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 1000):
                values, ends = shingles(batch["words"].slice(at, 1000))
                if len(values):
                    name, row, place = _names(values, ends, width)
                    if len(name):  # else all these texts are short
                        found.append((name, row + at, place))
            if not found:
                continue
            name, row, place = map(np.concatenate, zip(*found))
            ids = batch["id"]
            rank = np.empty(len(ids), np.int64)
            rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            order = np.argsort(name)
            name, row, place = name[order], row[order], place[order]
            same = name[1:] == name[:-1]
            # Most names have one bearer; only the bearers of the others are put in order.
            shared = np.flatnonzero(np.append(same, False) | np.append(False, same))
            order = shared[np.lexsort((place[shared], rank[row[shared]], name[shared]))]
            row[shared], place[shared] = row[order], place[order]
            # A text that repeats itself bears a name in several places.
            again = (name[1:] == name[:-1]) & (row[1:] == row[:-1]) & (place[1:] // APART == place[:-1] // APART)
            kept = np.flatnonzero(np.concatenate([[True], ~again]))
            name, row, place = name[kept], row[kept], place[kept]
            new = np.concatenate([[True], name[1:] != name[:-1]])
            leader = np.maximum.accumulate(np.where(new, np.arange(len(name)), 0))
            linked = np.flatnonzero(rank[row] != rank[row[leader]])
            source = leader[linked]
            links = np.stack([row[linked], row[source], place[source] - place[linked], place[linked] // BLOCK])
            code = np.zeros(len(linked), np.uint64)
            for part in links:
                code = mix(code * ODD + part.view(np.uint64))
            links = links[:, np.unique(code, return_index=True)[1]]
            first = np.flatnonzero(rank[row] == rank[row[leader]])
            spread = mix(np.arange(links.shape[1], dtype=np.uint64) + name[0])
            none = np.zeros(len(first), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([name[first], spread]).view(np.int64)),
                ids.take(pa.array(np.concatenate([row[first], links[0]]))),
                ids.take(pa.array(np.concatenate([none, links[1]]),
                                  mask=np.arange(len(first) + links.shape[1]) < len(first))),
                pa.array(np.concatenate([none, links[2]])), pa.array(np.concatenate([place[first], links[3]]))],
                ["name", *LINK])
    return run


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links to the first bearer of each name; rows come sorted by name and id."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        known = table["source_id"].is_valid().to_numpy()
        name, place = table["name"].to_numpy(), table["block"].to_numpy()
        new = np.concatenate([[True], name[1:] != name[:-1]]) | known
        leader = np.maximum.accumulate(np.where(new, np.arange(len(name)), 0))
        own = np.flatnonzero(~known & (leader != np.arange(len(name))) & ~known[leader])
        ids = table["id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([
            ids.take(pa.array(own)), ids.take(pa.array(leader[own])), pa.array(place[leader[own]] - place[own]),
            pa.array(place[own] // BLOCK)], LINK)
        done = table.filter(pa.array(known)).select(LINK).combine_chunks()
        yield from done.to_batches()
        last = int(leader[-1])
        held = table.slice(last, 1).to_batches()[0] if not known[last] else None


def _equal_runs(a: np.ndarray, b: np.ndarray, spots: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(first, last, shift) of runs of shingles in ``a`` that stand ``shift`` further on in ``b``."""
    runs = []
    for shift in sorted({s for s, _ in spots}):
        for block in sorted({k for s, k in spots if s == shift}):
            start = max(0, -shift, block * BLOCK - BLOCK // 2)
            stop = min(len(a), len(b) - shift, (block + 1) * BLOCK + BLOCK // 2)
            if stop <= start:
                continue
            edge = np.diff(np.concatenate([[0], a[start:stop] == b[start + shift:stop + shift], [0]]).astype(np.int8))
            for first, end in zip(np.flatnonzero(edge == 1) + start, np.flatnonzero(edge == -1) + start):
                if runs and runs[-1][2] == shift and first <= runs[-1][1] + 1:
                    runs[-1] = runs[-1][0], max(runs[-1][1], int(end) - 1), shift
                else:
                    runs.append((int(first), int(end) - 1, shift))
    return sorted(runs)


def _similarity(chain: np.ndarray) -> np.ndarray:
    """Share of equal shingles among all shingles, from each run of a chain (row) to each (column)."""
    first, last, shift = chain.T
    total = np.cumsum(last - first + 1)
    equal = total - (total - (last - first + 1))[:, None]
    ours, theirs = last - first[:, None] + 1, last + shift - (first + shift)[:, None] + 1
    return np.where(equal > 0, equal / np.maximum(ours + theirs - equal, 1), 0)


def common_passages(a: np.ndarray, b: np.ndarray, spots: list[tuple[int, int]], width: int,
                    similarity: float) -> list[tuple[int, int, int]]:
    """(first and last shingle in ``a``, first in ``b``) of their common passages.

    ``spots`` are shifts between the texts and blocks of ``a`` where they hold.
    """
    return _passages(_equal_runs(a, b, spots), width, similarity)


def _passages(equal: list[tuple[int, int, int]], width: int, similarity: float) -> list[tuple[int, int, int]]:
    """The passages that two texts' equal runs make up.

    Runs with short gaps between them are chained, and the longest parts of a chain count in
    which both texts are alike.
    """
    chains: list[list[tuple[int, int, int]]] = []
    live: list[list[tuple[int, int, int]]] = []
    for run in equal:
        live = [c for c in live if c[-1][1] + GAP + 1 >= run[0]]
        for chain in live:
            if run[1] > chain[-1][1] and 0 <= run[0] + run[2] - chain[-1][1] - chain[-1][2] - 1 + GAP <= 2 * GAP:
                chain.append(run)
                break
        else:
            live.append([run])
            chains.append(live[-1])
    found = []
    while chains:
        chain = chains.pop()
        if chain[-1][1] - chain[0][0] + 1 < width:
            continue
        if len(chain) > MANY_RUNS:
            cut = 1 + int(np.argmax([y[0] - x[1] for x, y in zip(chain, chain[1:])]))
            chains += [chain[:cut], chain[cut:]]
            continue
        runs = np.array(chain)
        length = np.where(_similarity(runs) >= similarity, runs[:, 1] - runs[:, :1] + 1, 0)
        one, end = np.unravel_index(int(np.argmax(length)), length.shape)
        if length[one, end] >= width:
            found.append((chain[one][0], chain[end][1], chain[one][0] + chain[one][2]))
            chains += [part for part in (chain[:one], chain[end + 1:]) if part]
    whole: list[tuple[int, int, int]] = []
    for passage in sorted(found, key=lambda p: (p[0], -p[1])):  # leave out passages within others
        if not whole or passage[1] > whole[-1][1]:
            whole.append(passage)
    return whole


def _beyond(runs: list[tuple[int, int, int]], width: int, size: int, side: int) -> np.ndarray:
    """Starts of stretches that hold most of an equal run's words and others beside it.

    ``size`` is the text's number of shingles; ``side`` is 0 for the first text and 1 for the second.
    """
    edge = max(1, width // LEFT_OUT)
    starts = {s + side * shift for first, last, shift in runs if last - first + 1 >= width - edge
              for s in (*range(first - edge, first), *range(max(first, last - width + 2), last - width + edge + 2))}
    return np.array(sorted(s for s in starts if 0 <= s <= size - width), np.int64)


def _stretch_names(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A name for each stretch of ``width`` shingles that tells all of them."""
    if not len(starts):
        return np.zeros(0, np.int64)
    powers = np.cumprod(np.full(width, ODD))
    return mix((values[starts[:, None] + np.arange(width)] * powers).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _compare(width: int, similarity: float):
    """Passages of each pair of texts; rows with a name are stretches to be matched by all their words.

    Those that no passage covers yet are open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 2_000):
            values, ends = shingles(table["words"].combine_chunks())
            task, is_source = table["task"].to_numpy(), table["spots"].is_null().to_numpy()
            row, start, words, source, source_start = [], [], [], [], []
            name, named, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            is_open = [np.zeros(0, bool)]
            at: dict[tuple, list[int]] = {}
            for s in np.flatnonzero(is_source).tolist():
                at.setdefault((task[s], table["id"][s]), []).append(s)
            for k in np.flatnonzero(~is_source).tolist():
                spots = [(p["shift"], p["block"]) for p in table["spots"][k].as_py()]
                for s in at[task[k], table["source_id"][k]]:
                    a, b = values[ends[k]:ends[k + 1]], values[ends[s]:ends[s + 1]]
                    runs = _equal_runs(a, b, spots)
                    passages = _passages(runs, width, similarity)
                    for text, of, side in ((a, k, 0), (b, s, 1)):
                        starts = _beyond(runs, width, len(text), side)
                        name.append(_stretch_names(text, starts, width))
                        named.append(np.full(len(starts), of)), place.append(starts)
                        # The source's own stretches are looked for where it is compared with its source.
                        left = np.full(len(starts), side == 0)
                        for first, last, _ in passages:
                            left &= (starts < first) | (starts + width - 1 > last)
                        is_open.append(left)
                    for first, last, there in passages:
                        row.append(k), source.append(s), start.append(first)
                        words.append(last - first + SIZE), source_start.append(there)
            ids = table["id"].combine_chunks()
            columns = ["id", "start_word", "n_words", "source_id", "source_start_word", "name", "is_open"]
            none = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(words, pa.int64()),
                 ids.take(pa.array(source, pa.int64())), pa.array(source_start, pa.int64()), none,
                 none.cast(pa.bool_())], columns)
            name, named, place, is_open = map(np.concatenate, (name, named, place, is_open))
            none = pa.nulls(len(name), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(named)), pa.array(place), none, ids.take(none), none, pa.array(name),
                 pa.array(is_open)], columns)
    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in an earlier document.

    Returns the id, start_word and n_words of each such passage, and source_id
    and source_start_word of its match in a document with a smaller id that
    shares it. Words are runs of letters, marks and digits, counted from 0. The
    equal five-word shingles are at least the share ``similarity`` of all in both passages. Null and short texts have none; rows with a null id can't be
    named and are left out; rows that share an id are not compared with each other. Other
    columns are not read.
    """
    width = min_words - SIZE + 1
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where("id IS NOT NULL")
    id_type = named.schema["id"].dataType.simpleString()
    link = f"id {id_type}, source_id {id_type}, shift long, block long"
    links = named.select("id", word_hashes(F.col("text")).alias("words")) \
        .mapInArrow(_first_bearers(width), f"name long, {link}") \
        .repartition("name").sortWithinPartitions("name", "id").mapInArrow(_links, link)
    pairs = stored(links.where("id != source_id").groupBy("id", "source_id")
                   .agg(F.collect_set(F.struct("shift", "block")).alias("spots")), "pairs")

    # Both comparisons look texts up by id, so the texts are shuffled once for the two of them.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = save_in_buckets(named, "texts", "id", partitions)
    found = stored(_compared(texts, pairs, width, similarity), "passages")

    # Texts with an open stretch are linked to the first that holds it, where they weren't compared yet.
    stretches = found.where("name IS NOT NULL").select("name", "id", F.col("start_word").alias("at"), "is_open")
    first = stretches.groupBy("name").agg(F.min(F.struct("id", "at")).alias("first"))
    links = stretches.where("is_open").join(first, "name").where("id != first.id").select(
        "id", F.col("first.id").alias("source_id"),
        F.struct((F.col("first.at") - F.col("at")).alias("shift"),
                 F.floor(F.col("at") / BLOCK).alias("block")).alias("spot"))
    more = links.join(pairs, ["id", "source_id"], "left") \
        .where(~F.coalesce(F.array_contains("spots", F.col("spot")), F.lit(False))) \
        .groupBy("id", "source_id").agg(F.collect_set("spot").alias("spots"))
    return found.unionByName(_compared(texts, stored(more, "more-pairs"), width, similarity)) \
        .where("name IS NULL").drop("name", "is_open").withColumnRenamed("id", id_col)


def _compared(texts: DataFrame, pairs: DataFrame, width: int, similarity: float) -> DataFrame:
    """What ``_compare`` finds in ``pairs`` (id, source_id, spots) of ``texts`` (id, text)."""
    parts = pairs.groupBy("source_id").agg(F.ceil(F.count("*") / PER_TASK).alias("parts"))
    dealt = pairs.join(parts, "source_id").withColumn(
        "task", F.xxhash64("source_id", F.pmod(F.xxhash64("id"), "parts"))).drop("parts")
    sources = dealt.select(F.col("source_id").alias("id"), "task").distinct()
    rows = dealt.unionByName(sources, allowMissingColumns=True)
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.join(rows, "id").repartition("task").sortWithinPartitions("task") \
        .select("task", "id", "source_id", "spots", word_hashes(F.col("text")).alias("words")) \
        .mapInArrow(_compare(width, similarity),
                    f"id {id_type}, start_word long, n_words long, "
                    f"source_id {id_type}, source_start_word long, name long, is_open boolean")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
