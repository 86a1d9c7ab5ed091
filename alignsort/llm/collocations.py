"""Mine collocations: word sequences that occur far more often than their parts suggest.

Phrases are counted level by level.  A phrase can only be frequent if its beginning is, so
the frequent phrases of one level are the only ones worth extending by a word.  They are
laid out as double-array tries of a bounded size and broadcast.  A task walks all text positions
through a trie at the same time, one word at a time, with numpy.  The positions that end in an accepting state are
extended by their next word, numbered and bin-counted, and Spark sums the counts of all
tasks.

Candidates are extended where they occur rather than by joining phrases with phrases: a common word
ends thousands of frequent pairs and begins thousands more, and such a join would list
every combination.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from alignsort.llm.text import text_of
from alignsort.operators.ordering import pin

LONGEST = 5
LEAST = 100
TOP = 2000
PHRASES_PER_TRIE = 100_000
_SPREAD = 64
_SEARCHED = 4096  # states searched at once for a gap
_AT_ONCE = 8_000_000  # bytes of text whose words a task holds in memory, or one text

# What each byte of a text is: part of a word, a gap between words, or the end of a piece.
_WORD, _GAP, _END = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class PhraseTrie:
    """A double-array trie of phrases, each a language followed by words.

    State ``s`` goes on with symbol ``c`` to ``base[s] + c`` if ``check`` there names ``s``.
    Symbols are the places of a word in ``words``; a language's symbol leads from the root.
    """

    def __init__(self, phrases: list[Row]):
        langs = sorted({p.lang for p in phrases})
        words = sorted({w for p in phrases for w in p.phrase.split(" ") if w})
        self.langs, self.words = pa.array(langs, pa.string()), pa.array(words, pa.string())
        lang_symbol, symbol = {x: k for k, x in enumerate(langs)}, {x: k for k, x in enumerate(words)}
        children: list[dict[int, int]] = [{}]
        ends = {}
        for p in phrases:
            node = 0
            for c in (lang_symbol[p.lang], *(symbol[w] for w in p.phrase.split(" ") if w)):
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends[node] = p.id
        self._lay_out(children, ends, max(len(langs), len(words)))

    def _lay_out(self, children: list[dict[int, int]], ends: dict[int, int], n_symbols: int) -> None:
        """Give every node a state: large sets of children first, in the first gaps that fit, single children last.

        A state's ``base`` may be negative; ``check`` then still tells its children from other states.
        """
        used = np.zeros(2 * len(children) + 2 * n_symbols + 2 * _SEARCHED, bool)
        used[0] = True
        base, state = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
        several = sorted((k for k, x in enumerate(children) if len(x) > 1), key=lambda k: -len(children[k]))
        full = 0
        for node in several:
            symbols = sorted(children[node])
            while used[full : full + _SEARCHED].all():
                full += _SEARCHED
            start, found = full, ()
            while not len(found):
                if start + _SEARCHED + n_symbols > len(used):
                    used = np.append(used, np.zeros(len(used), bool))
                found = np.flatnonzero(~used[start : start + _SEARCHED]) + start - symbols[0]
                for c in symbols:
                    found = found[~used[found + c]]
                    if not len(found):
                        break
                start += _SEARCHED
            base[node] = found[0]
            used[found[0] + np.array(symbols)] = True
            for c, child in children[node].items():
                state[child] = found[0] + c
        single = [(k, *next(iter(x.items()))) for k, x in enumerate(children) if len(x) == 1]
        if single:
            nodes, symbols, only = np.array(single).T
            used = np.append(used, np.zeros(len(single), bool))
            state[only] = np.flatnonzero(~used)[: len(single)]
            base[nodes] = state[only] - symbols
        size = int(state.max()) + 2 * n_symbols + 2
        self.base, self.check, self.accepts = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int64)
        self.base[state] = base
        for node, below in enumerate(children):
            for child in below.values():
                self.check[state[child]] = state[node]
        self.accepts[state[[*ends]]] = [*ends.values()]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Every state's next one; -1 where there is none, and for symbol or state -1."""
        reached = self.base[states] + symbols
        return np.where((states >= 0) & (symbols >= 0) & (self.check[reached] == states), reached, -1)


def _symbols(values: pa.Array, known: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def words_and_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order with A-Z lower-cased, each word's piece and its text.

    Words in the same piece have the same number, and numbers ascend.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kinds = _KIND[data]
    in_word = kinds == _WORD
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    starts[first] = in_word[first]
    at = np.flatnonzero(starts)
    text = np.searchsorted(ends, at, "right") - 1
    piece = np.searchsorted(np.flatnonzero(kinds == _END), at) + text
    kept = _LOWER[data[in_word]]
    cuts = np.append(np.flatnonzero(starts[in_word]), len(kept)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(cuts), pa.py_buffer(kept))
    return words.cast(pa.string()).dictionary_encode(), piece, text


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``_AT_ONCE`` bytes of text."""
    sizes = pc.binary_length(batch.column("text")).to_numpy()
    portion = np.cumsum(sizes, dtype=np.int64) // _AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(batch)]
    return (batch.slice(lo, hi - lo) for lo, hi in pairwise(cuts))


def _extended(docs: DataFrame, trie: PhraseTrie, n_words: int) -> DataFrame:
    """``id, word, n``: how often each phrase of ``trie`` (of ``n_words`` words) is followed by each word."""
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for batch in (part for whole in batches for part in _portions(whole)):
            words, piece, text = words_and_pieces(batch.column("text"))
            symbols = _symbols(words.dictionary, trie.words)[words.indices.to_numpy()] if n_words else None
            langs = _symbols(batch.column("lang"), trie.langs)
            last = len(text) - n_words
            if last <= 0:
                continue
            at = np.flatnonzero(piece[:last] == piece[n_words:])
            states = trie.step(np.zeros(len(at), np.int64), langs[text[at]])
            for depth in range(n_words):
                alive = states >= 0
                at, states = at[alive], states[alive]
                states = trie.step(states, symbols[at + depth])
            at, states = at[states >= 0], states[states >= 0]
            n_distinct = len(words.dictionary)
            phrases, numbers = np.unique(
                states * n_distinct + words.indices.to_numpy()[at + n_words], return_inverse=True
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(trie.accepts[phrases // n_distinct]),
                    words.dictionary.take(pa.array(phrases % n_distinct)),
                    pa.array(np.bincount(numbers, minlength=len(phrases)), pa.int64()),
                ],
                ["id", "word", "n"],
            )

    return docs.mapInArrow(run, "id bigint, word string, n bigint")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases ``lang, phrase, k, f`` of up to ``longest`` words, and all words per language ``lang, n``.

    Phrases that occur fewer than ``least`` times are left out.  Each level reads the texts once
    for every trie, and a trie holds at most ``PHRASES_PER_TRIE`` phrases.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_of("text").alias("text"))
    known = pin(docs.select("lang", F.lit("").alias("phrase")).distinct().withColumn("id", F.monotonically_increasing_id()), "phrases")
    levels, sizes = [], None
    for k in range(1, longest + 1):
        tries = (PhraseTrie(list(rows)) for rows in batched(known.toLocalIterator(), PHRASES_PER_TRIE))
        parts = [_extended(docs, trie, k - 1) for trie in tries]
        if not parts:
            break
        counts = reduce(DataFrame.union, parts).groupBy("id", "word").agg(F.sum("n").alias("f"))
        if k == 1:
            counts = pin(counts, "words")
            sizes = counts.groupBy("id").agg(F.sum("f").alias("n")).join(known, "id").select("lang", "n")
        known = pin(
            counts.filter(F.col("f") >= least)
            .join(known.select("id", "lang", "phrase"), "id")
            .select("lang", F.ltrim(F.concat_ws(" ", "phrase", "word")).alias("phrase"), F.lit(k).alias("k"), "f")
            .withColumn("id", F.monotonically_increasing_id()),
            "phrases",
        )
        levels.append(known.drop("id"))
    if not levels:
        empty = docs.limit(0)
        return empty.selectExpr("lang", "text phrase", "0 k", "0L f"), empty.selectExpr("lang", "0L n")
    return reduce(DataFrame.union, levels), sizes


def scored_phrases(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for the phrases of two or more words.

    ``score`` is ``1000 * a * n / (l * r)``, rounded down, of the cut that makes it smallest; ``l`` and
    ``r`` count the two parts there.  Products are exact, in 38 digits.
    """
    cuts = phrases.filter("k > 1").select(
        "lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut")
    )
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    parts = phrases.select("lang", "phrase", "f")
    both = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(sizes, "lang")
    )
    score = F.expr("(1000BD * cast(a AS decimal(17,0)) * cast(n AS decimal(17,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    return (
        both.groupBy("lang", "phrase", "a", "n").agg(least.alias("m")).select("lang", "phrase", "a", "m.l", "m.r", "n", "m.score")
    )


def whole_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase`` of those that also occur outside every longer frequent phrase.

    A phrase that always occurs inside a longer one also always occurs inside one that is
    a single word longer, so comparing neighbouring lengths is enough.
    """
    longer = phrases.filter("k > 2")
    inner = longer.select("lang", "f", F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)").alias("phrase"))
    outer = longer.select("lang", "f", F.expr("substring_index(phrase, ' ', k - 1)").alias("phrase"))
    return phrases.filter("k > 1").join(inner.union(outer), ["lang", "phrase", "f"], "left_anti").select("lang", "phrase")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's best ``top`` collocations: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  A null language is ``und``, a null
    text is empty, and repeated rows count each time.  Higher scores come first, then more frequent
    phrases, then the phrase's bytes.  An empty table gives no rows.
    """
    phrases, sizes = phrase_counts(docs, longest, least)
    phrases = pin(phrases, "counted-phrases")
    found = scored_phrases(phrases, sizes).join(whole_phrases(phrases), ["lang", "phrase"])
    best = [F.desc("score"), F.desc("a"), "phrase"]
    spread = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD))
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", spread).orderBy(*best)))
    ranked = first.filter(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")
    )
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
