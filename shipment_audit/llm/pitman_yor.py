"""Language-model scores from a hierarchical Pitman-Yor model of word sequences and spelling.

A word is drawn in the restaurant of the word before it, whose customers are the
training tokens after that word.  When a customer opens a new table, its dish is
drawn from the parent, the restaurant of all words without context, and new
tables there are spelled out by letter restaurants, one for each context of up to
three preceding letters; each context's parent is the context without its first
letter.  Gibbs sweeps alternate between seating the tokens and seating the
letters of all tables, and the predictive probabilities of several sweeps are
averaged.  All words that training has not seen count as one unknown word: it
gets what new tables give to other words than the known ones.

Preceding words are dealt by hash to `CONTEXTS` restaurants, so a frequent word
has nearly one of its own and rare words share.  That bounds what one word can
hold: at most one count for each restaurant, however large the corpus is.

Texts are counted in blocks.  A block asks for each of its distinct words once,
so frequent words do not gather in one task, and the words are dealt into shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.batches import share_package, slices
from shipment_audit.plans.storage import materialize

BLOCK_BYTES = 8 << 20
#: Letters of a context fall into 32 classes of bytes: word start, a to z, digits, other ASCII, and three of UTF-8.
CLASSES = np.full(256, 28, np.int32)
CLASSES[ord("a") : ord("z") + 1] = np.arange(1, 27)
CLASSES[ord("0") : ord("9") + 1] = 27
CLASSES[0x80:0xC0:2], CLASSES[0x81:0xC0:2], CLASSES[0xC0:] = 29, 30, 31
#: Contexts of 0 to 3 letters, by the bits of a context number that each level keeps.
LEVELS = (0, 5, 10, 15)
END = b" "  # closes every spelled word
DISCOUNT, STRENGTH = 0.7, 10.0
#: Restaurants for the word before a word; a power of two of at most 65,536.
CONTEXTS = 4096
LETTER_KEYS = 1 << (LEVELS[-1] + 8)


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end of the text, an empty word."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), b""]


def letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each spelled letter of all words: its context number, its byte, and where each word begins."""
    data = np.frombuffer(END.join(words) + END, np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])[:-1]])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    context = np.zeros(len(data), np.int32)
    for back in (1, 2, 3):
        before = np.zeros(len(data), np.int32)
        before[back:] = CLASSES[data[:-back]]
        context |= np.where(place >= back, before, 0) << (5 * (back - 1))
    return context, data, starts


def seat(customers: np.ndarray, pull: np.ndarray, random: np.random.Generator, discount: float = DISCOUNT) -> np.ndarray:
    """Sample how many tables serve each dish when its customers sit down one after another.

    `pull` is the weight of a new table for the dish.  The first 32 customers
    are seated singly; after that, the new tables among each doubling of the
    customers follow a Poisson law.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    if (more := np.flatnonzero(customers > 1)).size < len(customers):
        if more.size:
            tables[more] = seat(customers[more], pull[more], random, discount)
        return tables
    for seated in range(1, 32):
        some = np.flatnonzero(customers > seated)
        chance = pull[some] / (pull[some] + seated - discount * tables[some])
        tables[some] += random.random(len(some)) < chance
    seated = 32
    while (some := np.flatnonzero(customers > seated)).size:
        more = np.minimum(customers[some], 2 * seated) - seated
        chance = pull[some] / (pull[some] + 1.4 * seated - discount * tables[some])
        tables[some] += np.minimum(random.poisson(more * chance), more)
        seated *= 2
    return tables


@dataclass
class Sweep:
    """What one sweep leaves behind, of bounded size: totals, and the letter restaurants of 32,768 contexts at most.

    `own` holds, for each level, the discounted share of a letter in a context,
    and `rest` what the context leaves to its parent.  `guests` and `served`
    are the customers and tables after each preceding word; the tables are the
    customers of the restaurant without context, which has `tables` of its own.
    `known` is the share of its new tables that serve a word of the training
    texts.  `discounts` are those of the restaurants with and without context.
    """

    number: int = 0
    tables: float = 0.0
    known: float = 0.0
    discounts: tuple[float, float] = (DISCOUNT, DISCOUNT)
    guests: np.ndarray = field(default_factory=lambda: np.zeros(CONTEXTS))
    served: np.ndarray = field(default_factory=lambda: np.zeros(CONTEXTS))
    own: list[np.ndarray] = field(default_factory=list)
    rest: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self) -> dict:
        """Few letters follow each context, so tables travel without their zeros."""
        return self.__dict__ | {"own": [(len(t), np.flatnonzero(t), t[t != 0]) for t in self.own]}

    def __setstate__(self, state: dict) -> None:
        own = []
        for contexts, places, values in state["own"]:
            table = np.zeros((contexts, 256), np.float32)
            table.ravel()[places] = values
            own.append(table)
        self.__dict__.update(state | {"own": own})

    @property
    def new(self) -> float:
        """Weight of a new table for any word in the restaurant without context."""
        return STRENGTH + self.discounts[1] * self.tables

    @property
    def new_after(self) -> np.ndarray:
        """The same for the restaurant of each preceding word."""
        return STRENGTH + self.discounts[0] * self.served

    def without_context(self, customers: np.ndarray, tables: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Probability of words in the restaurant without context."""
        return (customers - self.discounts[1] * tables + self.new * spelled) / (self.served.sum() + STRENGTH)

    def letter(self, context: np.ndarray, byte: np.ndarray, levels: int = len(LEVELS)) -> np.ndarray:
        found = np.full(len(byte), 1 / 256)
        for bits, own, rest in list(zip(LEVELS, self.own, self.rest))[:levels]:
            at = context & ((1 << bits) - 1)
            found = own[at, byte] + rest[at] * found
        return found

    def words(self, words: list[bytes]) -> np.ndarray:
        """Probability that a new table serves each of the words."""
        context, byte, starts = letters(words)
        return np.exp(np.add.reduceat(np.log(self.letter(context, byte)), starts))


def seat_letters(keys: np.ndarray, counts: np.ndarray, last: Sweep, random: np.random.Generator) -> Sweep:
    """Seat the letters of all word tables, from the longest contexts to the shortest.

    `keys` are `context << 8 | letter`.  Tables of a context are the customers
    of its parent.
    """
    levels = []
    for level in reversed(range(len(LEVELS))):
        contexts = 1 << LEVELS[level]
        table = np.bincount(keys & (contexts * 256 - 1), counts, contexts * 256)
        keys = np.flatnonzero(table)
        counts, context, byte = table[keys], keys >> 8, keys & 255
        parent = last.letter(context, byte, level)
        served = np.bincount(context, minlength=contexts).astype(float)  # dishes: the least number of tables
        tables = seat(counts, (STRENGTH + DISCOUNT * served[context]) * parent, random)
        total = np.bincount(context, counts, contexts) + STRENGTH
        own = np.zeros((contexts, 256), np.float32)
        own[context, byte] = (counts - DISCOUNT * tables) / total[context]
        levels.append((own, ((STRENGTH + DISCOUNT * np.bincount(context, tables, contexts)) / total).astype(np.float32)))
        counts = tables
    return Sweep(own=[x[0] for x in levels[::-1]], rest=[x[1] for x in levels[::-1]])


@dataclass
class Shard:
    """The training words of one shard in order, and how often each came after which preceding words."""

    number: int
    words: list[bytes]
    word: np.ndarray
    context: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Shard:
        words, uses = unpack_words(row["words"]), unpack(row["uses"], np.uint16)
        context, counts = unpack(row["contexts"], np.uint16), unpack(row["counts"], np.int64)
        return cls(row["shard"], words, np.repeat(np.arange(len(words)), uses), context.astype(np.int64), counts)

    def seat(self, last: Sweep, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Seat all tokens, given what the last sweep left.

        Returns the tables of each word after each preceding word, and each
        word's customers and tables without context.  The same arguments give
        the same seats.
        """
        random = np.random.default_rng([seed, last.number, self.number])
        spelled = last.words(self.words)
        customers = np.bincount(self.word, minlength=len(self.words))  # at first, one table after each preceding word
        tables = seat(customers, last.new * spelled, random, last.discounts[1])
        chance = last.without_context(customers, tables, spelled)
        after = seat(self.counts, last.new_after[self.context] * chance[self.word], random, last.discounts[0])
        customers = np.bincount(self.word, after, len(self.words))
        return after, customers, seat(customers, last.new * spelled, random, last.discounts[1])


def pack(numbers: np.ndarray) -> bytes:
    """Short codes for frequent bytes only, as unsorted numbers hold no longer repeats worth searching for."""
    coder = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)
    return coder.compress(numbers.tobytes()) + coder.flush()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), kind)


def pack_words(words: list[bytes]) -> bytes:
    return zlib.compress(b"\n".join([*words, b""]), 1)


def unpack_words(packed: bytes) -> list[bytes]:
    return zlib.decompress(packed).split(b"\n")[:-1]


def count_blocks(docs: DataFrame, held_out: Column, shards: int) -> DataFrame:
    """One row for each block of texts: its documents, their tokens, and its distinct words by shard.

    A token is a word after a preceding word's context.  Each document's tokens
    are sorted, as only their sum counts, and stored as differences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            held = batch.column("held_out").to_pylist()
            shares: list[list[bytes]] = [[] for _ in range(shards)]
            for word in sorted(set(chain.from_iterable(texts))):
                shares[zlib.crc32(word) % shards].append(word)
            places = {word: i for i, word in enumerate(chain.from_iterable(shares))}
            words = np.fromiter(map(places.__getitem__, chain.from_iterable(texts)), np.int64)
            sizes = [len(t) for t in texts]
            del texts
            # The end of a text comes before the first word of the next one.
            before = np.fromiter((zlib.crc32(w) % CONTEXTS for w in places), np.int64, len(places))[words]
            before = np.append(zlib.crc32(b"") % CONTEXTS, before[:-1])
            pairs, tokens = np.unique(words * CONTEXTS + before, return_inverse=True)
            trained = np.bincount(tokens[~np.repeat(np.array(held, bool), sizes)], minlength=len(pairs)).astype(np.uint32)
            uses = np.bincount(pairs // CONTEXTS, minlength=len(places))
            tokens = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 32 | tokens).astype(np.uint32)
            cuts = np.cumsum([len(s) for s in shares])[:-1]
            parts = np.append(0, np.cumsum(uses))[cuts]
            split = zip(shares, np.split(uses.astype(np.uint16), cuts), np.split((pairs % CONTEXTS).astype(np.uint16), parts), np.split(trained, parts))
            row = {
                "block": partition << 32 | number, "ids": batch.column("doc_id").to_pylist(), "held": held, "sizes": sizes,
                "tokens": pack(np.diff(tokens, prepend=np.uint32(0))),
                "asked": [{"words": pack_words(s), "uses": pack(u), "contexts": pack(c), "trained": t.tobytes()} for s, u, c, t in split],
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    asked = pa.list_(pa.struct([(c, pa.binary()) for c in ("words", "uses", "contexts", "trained")]))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ids = pa.list_(pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64())
    schema = pa.schema([("block", pa.int64()), ("ids", ids), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())), ("tokens", pa.binary()), ("asked", asked)])
    ddl = f"block bigint, ids array<{kind}>, held array<boolean>, sizes array<int>, tokens binary, asked array<struct<words: binary, uses: binary, contexts: binary, trained: binary>>"
    return rows.mapInArrow(run, ddl)


COUNTED = "shard bigint, words binary, uses binary, contexts binary, counts binary, n bigint, size bigint, once array<bigint>, twice array<bigint>"


def _merge_counts(key: tuple, block: pa.Table) -> pa.Table:
    """All trained words of one shard with their counts after each preceding word."""
    place: dict[bytes, int] = {}
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(len(block)):
        row = {c: block.column(c)[i].as_py() for c in ("words", "uses", "contexts", "trained")}
        words = unpack_words(row["words"])
        at = np.fromiter((place.setdefault(w, len(place)) for w in words), np.int64, len(words))
        trained = np.frombuffer(row["trained"], np.uint32)
        pairs = np.repeat(at, unpack(row["uses"], np.uint16)) * CONTEXTS + unpack(row["contexts"], np.uint16)
        keys.append(pairs[trained > 0])
        counts.append(trained[trained > 0].astype(np.int64))
    pairs, rows = np.concatenate(keys), np.concatenate(counts)
    trained = np.zeros(len(place), bool)
    trained[pairs // CONTEXTS] = True
    words = sorted(w for w, i in place.items() if trained[i])
    order = np.zeros(len(place), np.int64)
    order[[place[w] for w in words]] = np.arange(len(words))
    pairs, at = np.unique(order[pairs // CONTEXTS] * CONTEXTS + pairs % CONTEXTS, return_inverse=True)
    total = np.bincount(at, rows, len(pairs)).astype(np.int64)
    uses = np.bincount(pairs // CONTEXTS, minlength=len(words))
    found = {
        "shard": key[0].as_py(), "words": pack_words(words), "uses": pack(uses.astype(np.uint16)),
        "contexts": pack((pairs % CONTEXTS).astype(np.uint16)), "counts": pack(total), "n": int(total.sum()), "size": len(words),
        "once": [int((x == 1).sum()) for x in (total, uses)], "twice": [int((x == 2).sum()) for x in (total, uses)],
    }
    return pa.Table.from_pylist([found])


def _sums(counted: DataFrame, values: Callable[[Shard], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and numbers that `values` returns for each shard, added up by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = Shard.read({c: batch.column(c)[i].as_py() for c in ("shard", "words", "uses", "contexts", "counts")})
                if shard.words:
                    keys, numbers = values(shard)
                    yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(numbers, pa.float64())], ["key", "n"])

    sums = counted.mapInArrow(run, "key bigint, n double").groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toArrow()
    return sums["key"].to_numpy(), sums["n"].to_numpy()


def sample_sweeps(counted: DataFrame, sweeps: int, kept: int, seed: int) -> list[Sweep]:
    """Run the Gibbs sweeps; return the last `kept` ones and the one before them, or nothing without training words."""
    spark = counted.sparkSession
    size, *seen = counted.agg(F.sum("size"), *(F.sum(F.col(c)[i]) for i in (0, 1) for c in ("once", "twice"))).first()
    if not size:
        return []
    # The usual estimate from what was seen once and twice.
    discounts = tuple(min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.05 for once, twice in (seen[:2], seen[2:]))

    def totals(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        guests, pairs = np.bincount(shard.context, shard.counts, CONTEXTS), np.bincount(shard.context, minlength=CONTEXTS)
        return np.arange(2 * CONTEXTS), np.append(guests, pairs)

    guests, served = np.split(_sums(counted, totals)[1], 2)
    found = [Sweep(tables=size, discounts=discounts, guests=guests, served=served)]
    for number in range(1, sweeps + 1):
        shared = spark.sparkContext.broadcast(found[-1])

        def seated(shard: Shard, shared=shared) -> tuple[np.ndarray, np.ndarray]:
            after, _, tables = shard.seat(shared.value, seed)
            context, byte, starts = letters(shard.words)
            weights = np.repeat(tables, np.diff(np.append(starts, len(byte))))
            keys, place = np.unique(context << 8 | byte, return_inverse=True)
            served = np.bincount(shard.context, after, CONTEXTS)
            return np.concatenate([keys, LETTER_KEYS + np.arange(CONTEXTS + 1)]), np.concatenate([np.bincount(place, weights), served, [tables.sum()]])

        # At most 32,768 contexts of 256 letters and one number for each preceding word, whatever the corpus.
        keys, counts = _sums(counted, seated)
        spelled = keys < LETTER_KEYS
        new = seat_letters(keys[spelled], counts[spelled], found[-1], np.random.default_rng([seed, number]))
        new.number, new.discounts, new.guests = number, discounts, guests
        new.served, new.tables = counts[~spelled][:-1], float(counts[-1])
        found.append(new)
    found = found[-kept - 1 :]
    shared = spark.sparkContext.broadcast(found)
    known = _sums(counted, lambda shard: (np.arange(len(found)), np.array([sweep.words(shard.words).sum() for sweep in shared.value])))[1]
    for sweep, share in zip(found, known):
        sweep.known = min(float(share), 1.0)
    return found


class Predictions:
    """Predictive probabilities of one shard's words, averaged over sweeps."""

    def __init__(self, shard: Shard, sweeps: list[Sweep], seed: int):
        self.place = {w: i for i, w in enumerate(shard.words)}
        self.pairs = np.append(shard.word * CONTEXTS + shard.context, -1)
        self.counts = np.append(np.bincount(shard.word, shard.counts, len(shard.words)), 0).astype(np.int64)
        self.own, self.rest, self.parent = np.zeros(len(self.pairs)), [], []
        for last, sweep in zip(sweeps, sweeps[1:]):
            after, customers, tables = shard.seat(last, seed) if shard.words else (np.zeros(0),) * 3
            spelled = sweep.words(shard.words) if shard.words else np.zeros(0)
            total = sweep.guests + STRENGTH
            self.own[:-1] += (shard.counts - sweep.discounts[0] * after) / total[shard.context] / (len(sweeps) - 1)
            self.rest.append(sweep.new_after / total / (len(sweeps) - 1))
            # The last place is that of the unknown word.
            self.parent.append(sweep.without_context(np.append(customers, 0), np.append(tables, 0), np.append(spelled, 1 - sweep.known)))

    def of(self, words: list[bytes], uses: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each word, and its probability after each of its preceding words."""
        at = np.fromiter((self.place.get(w, -1) for w in words), np.int64, len(words))
        word = np.repeat(at, uses)
        if not self.parent:
            return self.counts[at], np.ones(len(word))
        pairs = word * CONTEXTS + context
        found = np.searchsorted(self.pairs[:-1], pairs)
        chance = np.where((self.pairs[found] == pairs) & (word >= 0), self.own[found], 0.0)
        for rest, parent in zip(self.rest, self.parent):
            chance += rest[context] * parent[word]
        return self.counts[at], chance


def score_documents(docs: DataFrame, held_out: Column, sweeps: int = 5, kept: int = 3, seed: int = 0) -> DataFrame:
    """Log10 probability of every whole text under a model trained on the texts that are not held out.

    Returns doc_id, held_out, n_tokens (words and the text's end), n_known
    (tokens seen in training), train_tokens, base_score (add-one unigram
    score) and score: one row for each input row.  A null text holds only its
    end.  Without training texts every word is the unknown one, with probability 1.
    """
    spark = docs.sparkSession
    share_package(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(count_blocks(docs, F.coalesce(held_out, F.lit(False)), shards), "text-blocks")
    asked = blocks.select("block", F.posexplode("asked").alias("shard", "one")).select("block", F.col("shard").cast("long").alias("shard"), "one.*")
    counted = materialize(asked.groupBy("shard").applyInArrow(_merge_counts, COUNTED), "word-counts")
    n, distinct = (int(x or 0) for x in counted.agg(F.sum("n"), F.sum("size")).first())
    models = spark.sparkContext.broadcast(sample_sweeps(counted, sweeps, kept, seed))

    def answer(key: tuple, wanted: pa.Table, known: pa.Table) -> pa.Table:
        predictions = Predictions(Shard.read(known.to_pylist()[0]), models.value, seed)
        counts, logs = [], []
        for i in range(len(wanted)):
            words, uses, contexts = (wanted.column(c)[i].as_py() for c in ("words", "uses", "contexts"))
            count, chance = predictions.of(unpack_words(words), unpack(uses, np.uint16), unpack(contexts, np.uint16))
            counts.append(pack(count))
            logs.append(np.log10(chance).astype(np.float32).tobytes())
        columns = [wanted["block"], wanted["shard"], wanted["uses"], pa.array(counts, pa.binary()), pa.array(logs, pa.binary())]
        return pa.table(columns, ["block", "shard", "uses", "counts", "logs"])

    answers = asked.drop("trained").groupBy("shard").cogroup(counted.groupBy("shard")).applyInArrow(answer, "block bigint, shard bigint, uses binary, counts binary, logs binary")
    listed = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "uses", "counts", "logs"))).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                answers = row["answers"].as_py()
                uses = np.concatenate([unpack(a["uses"], np.uint16) for a in answers])
                counts = np.repeat(np.concatenate([unpack(a["counts"], np.int64) for a in answers]), uses)
                logs = np.frombuffer(b"".join(a["logs"] for a in answers), np.float32).astype(np.float64)
                tokens = np.cumsum(unpack(row["tokens"].as_py(), np.uint32), dtype=np.uint32)
                sizes = row["sizes"].values.to_numpy()
                starts = np.cumsum(sizes) - sizes
                base = np.log10((counts + 1) / (n + distinct + 1))
                sums = [np.add.reduceat(values[tokens], starts) for values in ((counts > 0).astype(np.int64), base, logs)]
                columns = [row["ids"].values, row["held"].values, sizes.astype(np.int64), sums[0], np.full(len(sizes), n), sums[1], sums[2]]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return blocks.drop("asked").join(listed, "block").drop("block").mapInArrow(run, ddl)
