"""A hidden Markov language model over words, trained by Baum-Welch and scored exactly.

Every distinct word has its own probability in each state.  Expected counts by word and state are added up in buckets
of words after each pass and sent back to the blocks of text that have the word, so no task holds the vocabulary.
Texts are scored by the scaled forward recursion over their whole length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from premia.llm.bytewords import BLANKS, Words, mix, text_bytes, words_of
from premia.llm.stored import released_shuffles, remove
from premia.llm.wordblocks import Block, from_bytes, look_up, pack, reassemble, to_bytes, unpack
from premia.session import new_run_dir

#: Words are dealt to buckets by their hash modulo this number.
SLOTS = 1 << 12
STATES = 8
PASSES = 6
#: Training counts texts in stretches of so many words, which read so many more on either side: by then the states
#: hardly depend on where the reading began.  Scores are computed over whole texts.
STRETCH, OVERLAP = 512, 32


@dataclass
class Model:
    """Start, transition (from, to) and emission (word, state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Counts:
    """What a pass has counted in all texts: transitions, starts, ends and all tokens by state."""

    start: np.ndarray
    move: np.ndarray
    end: np.ndarray
    state: np.ndarray
    tokens: int
    distinct: int

    def model(self, words: np.ndarray) -> Model:
        """Probabilities for a block with these counts by word and state; the end of a text is its last row.

        Each known word, and one for all others, counts once more, dealt to the states by their shares; so the states
        together give a word its smoothed share of the corpus.
        """
        share = np.maximum(self.state, 1e-9) / max(self.tokens, 1)
        emit = (np.concatenate([words, self.end[None]]) / share + 1) / (self.tokens + self.distinct + 1)
        start, move = self.start + 0.1, self.move + 0.1
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit)


def _first_guess(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts dealt to the states by shares that depend on the word's hash."""
    with np.errstate(over="ignore"):
        seeds = mix(hashes[:, None] + np.arange(1, STATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    shares = np.exp((seeds >> np.uint64(11)) / 2.0**53 * 1.7)
    return counts[:, None] * shares / shares.sum(axis=1, keepdims=True)


def _by_state(counts: np.ndarray) -> dict[str, pa.Array]:
    """Counts of each word by state, as shares of the word's count in steps of 1/65535; the last state has the rest."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-30)
    return {f"s{k}": pa.array(np.rint(shares[:, k] * 65535).astype(np.uint16)) for k in range(STATES - 1)}


def _matrix(table: pa.Table) -> np.ndarray:
    """The counts by state of the words of a table, which has their counts as ``n``."""
    shares = np.empty((STATES, table.num_rows))
    for k in range(STATES - 1):
        np.divide(table.column(f"s{k}").to_numpy(), 65535, out=shares[k])
    shares[-1] = np.maximum(1 - shares[:-1].sum(axis=0), 0)
    shares *= table.column("n").to_numpy()
    return shares.T


def _with_ends(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words with an end after each text, and each text's first place."""
    first = block.first + np.arange(len(block.counts) + 1)
    tokens = np.full(first[-1], len(block.hashes), np.int64)
    inner = np.ones(first[-1], dtype=bool)
    inner[first[1:] - 1] = False
    tokens[inner] = block.tokens
    return tokens, first


def _stretches(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, length, lead and core of the stretches of some texts, longest first; lead 0 begins a text.

    The core is what a stretch counts; up to ``OVERLAP`` words before and after it only bring the states up to date.
    """
    cuts = -(-size // STRETCH)
    text = np.repeat(np.arange(len(size)), cuts)
    shift = (np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * STRETCH
    lead, core = np.minimum(shift, OVERLAP), np.minimum(STRETCH, size[text] - shift)
    length = lead + np.minimum(core + OVERLAP, size[text] - shift)
    order = np.argsort(-length, kind="stable")
    return (first[text] + shift - lead)[order], length[order], lead[order], core[order]


def _expected(tokens: np.ndarray, start: np.ndarray, size: np.ndarray, lead: np.ndarray, core: np.ndarray, model: Model,
              totals: dict[str, np.ndarray]) -> None:
    """Add the expected counts of some stretches, longest first.  Arrays have a row for each state."""
    alive = np.searchsorted(-size, -np.arange(int(size[0])), side="left")  # stretches longer than t
    at = np.concatenate([[0], np.cumsum(alive)])
    seen = np.concatenate([tokens[start[:n] + t] for t, n in enumerate(alive)])
    move = model.move.astype(np.float32)
    onto, before = np.ascontiguousarray(move.T), model.start.astype(np.float32)[:, None]
    chance = np.ascontiguousarray(model.emit.T).take(seen, axis=1)
    states = np.empty_like(chance)
    for t, n in enumerate(alive):
        now, emit = states[:, at[t]: at[t + 1]], chance[:, at[t]: at[t + 1]]
        np.multiply(onto @ states[:, at[t - 1]: at[t - 1] + n] if t else before, emit, out=now)
        scale = 1 / now.sum(axis=0)
        now *= scale
        emit *= scale
    back = np.ones((STATES, alive[-1]), np.float32)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        if back.shape[1] < n:
            back = np.concatenate([back, np.ones((STATES, n - back.shape[1]), np.float32)], axis=1)
        now, onward = states[:, at[t]: at[t + 1]], chance[:, at[t]: at[t + 1]]
        now *= back
        onward *= back
        back = move @ onward
        counted = (lead[:n] <= t) & (t < lead[:n] + core[:n])
        if not counted.all():
            now *= counted
            onward *= counted
        if t:
            totals["move"] += states[:, at[t - 1]: at[t - 1] + n] @ onward.T
    totals["start"] += states[:, : alive[0]][:, lead == 0].sum(axis=1)
    for k in range(STATES):
        totals["emit"][:, k] += np.bincount(seen, weights=states[k], minlength=len(model.emit))


def _gather(block: Block, answers: dict[int, tuple[np.ndarray, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a block its number in its bucket, its count and its counts by state."""
    word, count, states = np.zeros(len(block.hashes), np.int64), np.zeros(len(block.hashes), np.int64), np.zeros((len(block.hashes), STATES))
    for numbers, data in answers.values():
        table = from_bytes(data)
        word[numbers], count[numbers], states[numbers] = table.column("word").to_numpy(), table.column("n").to_numpy(), _matrix(table)
    return word, count, states


def _one_pass(blocks: DataFrame, answers: DataFrame, counts: Counts, buckets: int) -> DataFrame:
    """New answers for all blocks, with the sums over all texts as a summary."""
    shared = blocks.sparkSession.sparkContext.broadcast(counts)

    def count(block: Block, found) -> pa.Table:
        word, _, states = _gather(block, found)
        model = shared.value.model(states)
        model.emit = model.emit.astype(np.float32)
        totals = {"start": np.zeros(STATES), "move": np.zeros((STATES, STATES)), "emit": np.zeros(model.emit.shape)}
        tokens, first = _with_ends(block)
        learn = np.flatnonzero(block.kept.column(0).to_numpy(zero_copy_only=False))
        stretches = _stretches(first[learn], first[learn + 1] - first[learn])
        for i in range(0, len(stretches[0]), 2048):
            _expected(tokens, *(x[i: i + 2048] for x in stretches), model, totals)
        emit = totals["emit"]
        sums = np.concatenate([totals["start"], (totals["move"] * model.move).ravel(), emit[-1], emit.sum(axis=0)])
        learned = np.repeat(block.kept.column(0).to_numpy(zero_copy_only=False), np.diff(first))
        own = np.bincount(tokens[learned], minlength=len(emit))
        packs = [(b, to_bytes({"word": pa.array(word[at]), "n": pa.array(own[at]), **_by_state(emit[at])})) for b, (at, _) in found.items()]
        packs.append((-1, to_bytes({"sum": pa.array(sums)})))
        kind = pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())]))
        return pa.table({"block": pa.array([block.id], pa.int64()), "packs": pa.array([[{"bucket": b, "words": data} for b, data in packs]], kind)})

    def add(packs: list[pa.Table]) -> list[bytes]:
        if packs[0].column_names == ["sum"]:
            return [b""] * len(packs) + [to_bytes({"sum": pa.array(np.sum([p.column("sum").to_numpy() for p in packs], axis=0))})]
        words = np.concatenate([p.column("word").to_numpy() for p in packs])
        own = np.concatenate([_matrix(p) for p in packs])
        states = np.stack([np.bincount(words, weights=own[:, k]) for k in range(STATES)], axis=1)
        n = np.bincount(words, weights=np.concatenate([p.column("n").to_numpy() for p in packs])).astype(np.int64)
        numbers = [p.column("word").combine_chunks() for p in packs]
        return [to_bytes({"word": x, "n": pa.array(n[x.to_numpy()]), **_by_state(states[x.to_numpy()])}) for x in numbers]

    return look_up(reassemble(blocks, answers, buckets, count, "block long, packs array<struct<bucket: int, words: binary>>"), add)


def _text_scores(tokens: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """log10 probability of each word sequence, all texts in step, longest first."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    onto, chance = np.ascontiguousarray(model.move.T), np.ascontiguousarray(model.emit.T)
    scores, now = np.zeros(len(order)), None
    alive = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    for t, n in enumerate(alive):
        now = (model.start[:, None] if now is None else onto @ now[:, :n]) * chance.take(tokens[begin[:n] + t], axis=1)
        sums = now.sum(axis=0)
        now /= sums
        scores[:n] += np.log10(sums)
    out = np.empty(len(order))
    out[order] = scores
    return out


def score_texts(docs: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", passes: int = PASSES) -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` holds.

    Words end at ASCII blanks, with A-Z as a-z; the end of a text counts as one more token.  Columns: the key;
    ``learned``; ``n_tokens``; ``n_known``, tokens that the training texts have; ``train_tokens``; ``base_score``,
    the log10 probability under smoothed word counts alone; ``score``, that under the hidden Markov model.

    Null and empty texts are an end alone.  Repeated rows are scored, and learned, each time.  Without training
    texts all words are equally unknown and ``base_score`` is 0.
    """
    spark = docs.sparkSession
    buckets = min(SLOTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.coalesce(learn, F.lit(False)).alias("learned"), F.col(key).alias("key"), F.col(text).alias("body"))

    def split(column: pa.Array) -> tuple[np.ndarray, Words]:
        raw, offsets = text_bytes(column)
        return raw, words_of(raw, offsets, BLANKS)

    def spell(raw, words: Words, at, which, batch) -> dict[str, pa.Array]:
        known = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), np.diff(words.first))
        return {"hash": pa.array(words.hash[at]), "n": pa.array(np.bincount(which[known], minlength=len(at)).astype(np.int64))}

    def answer(packs: list[pa.Table]) -> list[bytes]:
        hashes = np.concatenate([p.column("hash").to_numpy() for p in packs])
        counts = np.concatenate([p.column("n").to_numpy() for p in packs])
        distinct, which = np.unique(hashes, return_inverse=True)
        total = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
        states = _first_guess(distinct, total).astype(np.float32)
        summary = to_bytes({"n": pa.array([total.sum()]), "distinct": pa.array([np.count_nonzero(total)]), **_by_state(states.sum(axis=0, dtype=float)[None])})
        back = np.split(which, np.cumsum([p.num_rows for p in packs])[:-1])
        return [to_bytes({"word": pa.array(x), "n": pa.array(total[x]), **_by_state(states[x])}) for x in back] + [summary]

    store = new_run_dir(spark, "word-model")
    # the words lie apart from the texts, since they are needed only once
    kinds = F.array(F.struct(F.lit("texts").alias("kind"), "block", "rows", F.expr("CAST(NULL AS ARRAY<STRUCT<bucket: INT, words: BINARY>>)").alias("packs")),
                    F.struct(F.lit("words").alias("kind"), "block", F.lit(None).cast("binary").alias("rows"), "packs"))
    packed = pack(rows, "body", ["learned", "key"], split, buckets, spell, SLOTS).select(F.inline(kinds))
    packed.write.option("compression", "none").partitionBy("kind").parquet(f"{store}/blocks")
    both = spark.read.schema(packed.schema).parquet(f"{store}/blocks")
    blocks = both.where("kind = 'texts'").select("block", "rows")
    with released_shuffles(spark):
        look_up(both.where("kind = 'words'"), answer).write.option("compression", "none").parquet(f"{store}/counts")
    counts = spark.read.parquet(f"{store}/counts")
    remove(spark, f"{store}/blocks/kind=words")  # written above

    texts = rows.where("learned").count()
    n, v, state = texts, int(texts > 0), np.full(STATES, texts / STATES)
    for row in counts.where("block IS NULL").toLocalIterator():
        table = from_bytes(row.answer)
        n, v, state = n + table.column("n")[0].as_py(), v + table.column("distinct")[0].as_py(), state + _matrix(table)[0]
    stay = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(stay, 0.9)
    sums = Counts(np.full(STATES, texts / STATES), stay * max(n, 1), np.full(STATES, texts / STATES), state, n, v)
    for turn in range(passes if texts else 0):
        with released_shuffles(spark):
            _one_pass(blocks, counts.where("block IS NOT NULL AND bucket >= 0"), sums, buckets).write.option("compression", "none").parquet(f"{store}/pass-{turn}")
        counts = spark.read.parquet(f"{store}/pass-{turn}")
        remove(spark, f"{store}/pass-{turn - 1}" if turn else f"{store}/counts")  # made above, and replaced by this pass
        total = from_bytes(counts.where("block IS NULL AND bucket < 0").first().answer).column("sum").to_numpy()
        start, move, end, state = np.split(total, np.cumsum([STATES, STATES * STATES, STATES]))
        sums = Counts(start, move.reshape(STATES, STATES), end, state, n, v)
    shared = spark.sparkContext.broadcast(sums)
    key_field = StructField(key, docs.schema[key].dataType)
    schema = StructType([key_field, StructField("learned", BooleanType()), StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                         StructField("train_tokens", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())])

    def finish(block: Block, answers) -> pa.Table:
        _, count, states = _gather(block, answers)
        log = np.log10(count + 1)
        tokens, first = block.tokens, block.first

        def sums(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0.0], np.cumsum(values[tokens])])[first])

        size = np.diff(first) + 1
        base = sums(log) + np.log10(texts + 1) - size * np.log10(n + v + 1)
        score = _text_scores(*_with_ends(block), shared.value.model(states))
        known = np.rint(sums((count > 0).astype(float))).astype(np.int64) + (texts > 0)
        return pa.Table.from_arrays([block.kept.column(1), block.kept.column(0), pa.array(size), pa.array(known),
                                     pa.array(np.full(len(size), int(n))), pa.array(base), pa.array(score)], names=schema.fieldNames())

    return reassemble(blocks, counts.where("block IS NOT NULL AND bucket >= 0"), buckets, finish, schema)
