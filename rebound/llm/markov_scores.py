"""Score whole texts with a hidden Markov language model, next to a unigram baseline.

Words fall into classes by their last three bytes. Latent states emit classes, and within its class a
word has its smoothed share of the training words. States, transitions and class emissions are trained
by Baum-Welch: a bounded sample of shorter texts gives the starting point, then every round's expected counts come
from all training texts, added up across partitions, until their likelihood settles. The
score of a text is its exact probability under the model, from the scaled forward recursion over the whole text.

Texts are scored in blocks. A block gets the corpus counts of just the words in it, so no task ever
holds the whole vocabulary.

Tokens are the lower-cased (A-Z) words of a text and one end. Defined cases: a NULL or empty text is
only an end; a document with a NULL id counts as training text; without any training text all counts
are 0 and the scores are those of the smoothing alone; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.partials import combine_arrays
from rebound.llm.tables import bounded_sample, stored
from rebound.llm.words import lower_case, span_hashes, text_chunks, word_spans

STATES = 6
CLASS_BITS = 14
END_CLASS = 1 << CLASS_BITS
CLASSES = END_CLASS + 1
END_WORD = 0
#: The starting point comes from so many training texts, none above so many bytes, in so many rounds.
START_TEXTS, START_TEXT_BYTES, START_ROUNDS = 1_000, 20_000, 12
#: Training ends when a round over all texts gains less than this a token, in natural log likelihood.
SETTLED = 0.005
#: Training reads long texts in stretches of so many tokens, each with so many more on both sides, which
#: tell the state at its ends.
STRETCH, CONTEXT = 1_000, 50
#: Text bytes worked on at once; a longer text is worked on alone.
WORK_BYTES = 4_000_000
#: Text bytes in one block of documents.
BLOCK_BYTES = 12_000_000


class HiddenMarkovModel(NamedTuple):
    start: np.ndarray  # by state
    moves: np.ndarray  # from state, to state
    emits: np.ndarray  # by class, state


def model_from_counts(counts: np.ndarray) -> HiddenMarkovModel:
    """The model that expected counts give, with a few pseudo-counts so that nothing is impossible.

    The pseudo-counts of emissions follow how often each class occurs in all texts. They are the same in
    every round, so that rounds can only improve the likelihood weighted with them.
    """
    start, moves, emits, _ = np.split(counts, [STATES, STATES + STATES**2, -1])
    moves, emits = moves.reshape(STATES, STATES) + 0.1, emits.reshape(-1, STATES)
    background = (emits.sum(axis=1, keepdims=True) + 0.5) / (emits.sum() + 0.5 * len(emits))
    emits = emits + background * (1 + 0.001 * emits.sum() / STATES)
    return HiddenMarkovModel((start + 0.1) / (start + 0.1).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def first_model() -> HiddenMarkovModel:
    """States that tend to stay, with slightly different random emissions."""
    random = np.random.default_rng(7)
    emits = 1 + random.random((CLASSES, STATES))
    moves = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(moves, 0.9)
    return HiddenMarkovModel(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))


def token_classes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens with an end after each row's words, each row's first token, and word spans."""
    starts, ends, bounds = word_spans(data, offsets)
    low = lower_case(data)
    code = np.zeros(len(ends), np.uint32)
    for back in (1, 2, 3):
        at = ends - back
        code = code * np.uint32(257) + np.where(at >= starts, low[np.maximum(at, 0)], 0).astype(np.uint32)
    classes = (code * np.uint32(2654435761)) >> np.uint32(32 - CLASS_BITS)
    return np.insert(classes.astype(np.int32), bounds[1:], END_CLASS), bounds + np.arange(len(bounds)), starts, ends


def _in_step(first: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For sequences sorted by falling length: at each step the places of the tokens of all that still run."""
    for step in range(int(lengths[0]) if len(lengths) else 0):
        yield first[: np.searchsorted(-lengths, -step, side="left")] + step


def log_likelihoods(model: HiddenMarkovModel, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each token sequence, by the forward recursion, rescaled at every step."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    total, state = np.zeros(len(order)), np.tile(model.start, (len(order), 1))
    for step, places in enumerate(_in_step(bounds[:-1][order], lengths[order])):
        n = len(places)
        state = (state[:n] @ model.moves if step else state[:n]) * model.emits[tokens[places]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.zeros(len(order))
    out[order] = total
    return out


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into overlapping stretches.

    Returns the place of every token in them, whether it counts there (each token counts once), where
    the stretches start (plus the total), and which of them open a text.
    """
    pieces = -(-np.diff(bounds) // STRETCH)
    text = np.repeat(np.arange(len(pieces)), pieces)
    begin = bounds[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.minimum(begin + STRETCH, bounds[text + 1])
    first, last = np.maximum(begin - CONTEXT, bounds[text]), np.minimum(end + CONTEXT, bounds[text + 1])
    lengths = last - first
    starts = np.concatenate(([0], np.cumsum(lengths)))
    places = np.arange(starts[-1]) + np.repeat(first - starts[:-1], lengths)
    counts = (places >= np.repeat(begin, lengths)) & (places < np.repeat(end, lengths))
    return places, counts, starts, begin == bounds[text]


def expected_counts(model: HiddenMarkovModel, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions of these texts under the model and their log likelihood, as one flat array."""
    at_text, own, bounds, opens = _stretches(bounds)
    tokens = tokens[at_text]
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    places = list(_in_step(bounds[:-1][order], lengths[order]))
    usual = model.start @ np.linalg.matrix_power(model.moves, 64)
    given = model.emits[tokens]
    forward, scales = np.empty_like(given), np.empty((len(tokens), 1), given.dtype)
    state = np.where(opens[order, None], model.start, usual)
    for step, at in enumerate(places):
        state = (state[: len(at)] @ model.moves if step else state) * given[at]
        scale = state.sum(axis=1, keepdims=True)
        state /= scale
        forward[at], scales[at] = state, scale
    given /= scales
    # From here on, given also holds what follows each token, and behind what follows it alone.
    behind = np.ones_like(given)
    for at in reversed(places[1:]):
        after = given[at] * behind[at]
        given[at] = after
        behind[at - 1] = after @ model.moves.T
    inner = own.copy()
    inner[bounds[:-1]] = False
    inner = np.flatnonzero(inner)
    moves = forward[inner - 1].T @ given[inner]
    forward *= behind
    forward *= own[:, None]
    emits = np.stack([np.bincount(tokens, forward[:, k], len(model.emits)) for k in range(STATES)], axis=1)
    starts = forward[bounds[:-1][opens]].sum(axis=0)
    return np.concatenate((starts, (moves * model.moves).ravel(), emits.ravel(), [np.log(scales[own]).sum(dtype=np.float64)]))


def train(texts: DataFrame) -> HiddenMarkovModel:
    """Fit the model on all rows of texts (doc_id, text)."""
    short = texts.where(F.octet_length("text") <= START_TEXT_BYTES)
    some = bounded_sample(short, START_TEXTS, "doc_id").select("text").toPandas()["text"]
    chunks = [token_classes(data, offsets)[:2] for _, data, offsets in text_chunks(pa.array(some, pa.large_string()), WORK_BYTES)]
    model = first_model()
    for _ in range(START_ROUNDS if chunks else 0):
        model = model_from_counts(sum(expected_counts(model, tokens, bounds) for tokens, bounds in chunks))
    size = STATES + STATES**2 + CLASSES * STATES + 1
    before = -np.inf
    while True:
        # Single precision is enough for counts and halves the time.
        current = texts.sparkSession.sparkContext.broadcast(HiddenMarkovModel(*(part.astype(np.float32) for part in model)))

        def count(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[np.ndarray]:
            total = np.zeros(size)
            for batch in batches:
                for _, data, offsets in text_chunks(batch.column(0), WORK_BYTES):
                    total += expected_counts(current.value, *token_classes(data, offsets)[:2])
            yield total

        counts = combine_arrays(texts.select("text"), count, np.zeros(size))
        model, likelihood = model_from_counts(counts), counts[-1]
        n_tokens = counts[STATES + STATES**2 : -1].sum()
        if not likelihood - before > SETTLED * n_tokens:
            return model
        before = likelihood


def _block_words(block: pd.DataFrame) -> pd.DataFrame:
    """Each distinct word of a block with its class and its count in the block's training texts."""
    parts = []
    for row, data, offsets in text_chunks(pa.array(block["text"], pa.large_string())):
        tokens, bounds, words = _words(data, offsets)
        trains = np.repeat(~block["held_out"].to_numpy()[row : row + len(offsets) - 1], np.diff(bounds))
        parts.append(pd.DataFrame({"word": words, "class": tokens, "count": trains.astype(np.int64)}).groupby("word", as_index=False).agg({"class": "first", "count": "sum"}))
    found = pd.concat(parts).groupby("word", as_index=False).agg({"class": "first", "count": "sum"})
    found.insert(0, "block", block["block"].iloc[0])
    return found


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens, bounds, starts, ends = token_classes(data, offsets)
    words = np.full(len(tokens), END_WORD, np.int64)
    words[tokens != END_CLASS] = span_hashes(lower_case(data), starts, ends).view(np.int64)
    return tokens, bounds, words


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its baseline and model score, learned from the rows not held out.

    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens (all of
    them), base_score (add-one unigram) and score, both as log10 probabilities of the text.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = train(given.where(~F.col("held_out")).select("doc_id", "text"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = given.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(size // BLOCK_BYTES + 1)).cast("int"))

    words = stored(blocks.groupBy("block").applyInPandas(_block_words, "block int, word long, class int, count long"))
    totals = stored(words.groupBy("word").agg(F.min("class").alias("class"), F.sum("count").alias("total")))
    by_class = totals.where("total > 0").groupBy("class").agg(F.sum("total").alias("n"), F.count("*").alias("v")).toPandas()
    room = np.ones(CLASSES)
    room[by_class["class"]] += by_class["n"] + by_class["v"]
    train_tokens, vocabulary = int(by_class["n"].sum()), int(by_class["v"].sum())
    known_model = docs.sparkSession.sparkContext.broadcast((model, np.log10(room)))

    def score(block: pd.DataFrame, corpus: pd.DataFrame) -> pd.DataFrame:
        hmm, log_room = known_model.value
        corpus = corpus.sort_values("word")
        listed, totals = corpus["word"].to_numpy(), corpus["total"].to_numpy()
        out = []
        for row, data, offsets in text_chunks(pa.array(block["text"], pa.large_string()), WORK_BYTES):
            tokens, bounds, found = _words(data, offsets)
            counts = totals[np.searchsorted(listed, found)]
            gain = np.log10(counts + 1.0)
            add = lambda x, bounds=bounds: np.add.reduceat(x, bounds[:-1])
            lengths = np.diff(bounds)
            inside = np.where(tokens == END_CLASS, 0, gain - log_room[tokens])
            rows = block.iloc[row : row + len(lengths)]
            out.append(pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "held_out": rows["held_out"].to_numpy(), "n_tokens": lengths,
                "n_known": add((counts > 0).astype(np.int64)), "train_tokens": train_tokens,
                "base_score": add(gain) - lengths * np.log10(train_tokens + vocabulary + 1.0),
                "score": log_likelihoods(hmm, tokens, bounds) / np.log(10) + add(inside),
            }))
        return pd.concat(out)

    kind = given.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    # A common word has a row in every block; adaptive execution divides its rows among tasks.
    corpus_words = words.select("block", "word").join(totals.select("word", "total"), "word").select("block", "word", "total")
    return blocks.groupBy("block").cogroup(corpus_words.groupBy("block")).applyInPandas(score, columns)
