"""Toxicity scores from weak supervision.

Many weak voters look at each text: terms (whole words and beginnings of
words) found to be typical of toxic texts, a list of common insults, and
patterns such as masked swear words or shouting. A generative label model
estimates how often each voter fires on toxic and on clean texts, and how far
voters merely repeat each other; correlated voters share one voice. Its
posterior labels train a linear classifier over the same terms, which scores
whole texts from their words alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckhand.llm.language_id import held_out
from deckhand.llm.tables import broadcast_if_small
from deckhand.llm.words import NOT_ALPHANUMERIC, Block, mix, span_hashes, word_blocks
from deckhand.session import read_table, ship_deckhand

TRAINING_DOCUMENTS = 8_000  # labelled texts used per class, at most about
TERMS = 400
MIN_EVIDENCE = 15.0  # log-likelihood by which a term must favour toxic texts; chance terms rarely reach it
PREFIX_BYTES = (4, 5, 6, 7, 8, 10)
TOXIC_FROM = 0.7
# Common English insults, one voter together.
INSULTS = "bastard bitch clown disgusting dumb fool idiot jerk loser moron pathetic scum stupid trash worthless".split()
PATTERNS = 4


def term_hashes(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """`(word numbers, hashes)` of all whole words, then of their beginnings of each length."""
    length = block.end - block.start
    out = [(np.arange(len(length)), mix(block.hashes() + np.uint64(1)))]
    for k in PREFIX_BYTES:
        at = np.flatnonzero(length >= k)
        out.append((at, span_hashes(block.data, block.start[at], block.start[at] + k)))
    return out


def _text_terms(texts: pa.Array):
    """The distinct term hashes of each text, in row order."""
    for block in word_blocks(texts, NOT_ALPHANUMERIC):
        kinds = [(np.searchsorted(at, block.first), h) for at, h in term_hashes(block)]
        for i in range(len(block.first) - 1):
            yield np.unique(np.concatenate([h[f[i] : f[i + 1]] for f, h in kinds]))


def _count_terms(batches):
    """Number of toxic and of clean texts of a partition that hold each term."""
    terms: list[list[np.ndarray]] = [[], []]
    for batch in batches:
        for toxic, found in zip(batch.column("toxic").to_pylist(), _text_terms(batch.column("text"))):
            terms[toxic].append(found)
    for toxic, found in enumerate(terms):
        if found:
            term, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": term.view(np.int64), "toxic": n * toxic, "clean": n * (1 - toxic)})


def _insult_hashes() -> np.ndarray:
    block = next(word_blocks(pa.array([" ".join(INSULTS)]), NOT_ALPHANUMERIC))
    return np.sort(mix(block.hashes() + np.uint64(1)))


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def text_features(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """A row per text: occurrences of each of the sorted `terms`, then of the `PATTERNS` patterns."""
    rows = []
    insults = _insult_hashes()
    seen = np.zeros(1 << 16, bool)  # by the first 16 bits, which spares most words the search
    seen[(terms >> np.uint64(48)).astype(np.int64)] = True
    for block in word_blocks(texts, NOT_ALPHANUMERIC):
        n, width = len(block.first) - 1, len(terms) + PATTERNS
        counts = np.zeros(n * width)
        text_of = np.repeat(np.arange(n), np.diff(block.first))
        for kind, (at, hashes) in enumerate(term_hashes(block)):
            likely = np.flatnonzero(seen[(hashes >> np.uint64(48)).astype(np.int64)])
            place = np.minimum(np.searchsorted(terms, hashes[likely]), len(terms) - 1) if len(terms) else likely[:0]
            hit = terms[place] == hashes[likely[: len(place)]]
            counts += np.bincount(text_of[at[likely[: len(place)][hit]]] * width + place[hit], minlength=n * width)
            if kind == 0:
                insult = np.isin(hashes, insults)
        counts = counts.reshape(n, width)
        data = block.data
        after = np.append(data[1:], np.uint8(0))
        letter = ~NOT_ALPHANUMERIC[data]
        capital = (data >= 65) & (data <= 90)
        counts[:, -4] = np.bincount(text_of[insult], minlength=n)
        counts[:, -3] = _per_text(letter & (after == ord("*")), block.edges)  # masked words such as f***
        counts[:, -2] = _per_text((data == ord("!")) & (after == ord("!")), block.edges)
        counts[:, -1] = 2 * _per_text(capital, block.edges) > np.maximum(_per_text(letter, block.edges), 1)
        rows.append(counts)
    return np.log1p(np.concatenate(rows)) if rows else np.zeros((0, len(terms) + PATTERNS))


class ToxicityModel(NamedTuple):
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # of terms and patterns
    bias: float


def label_posteriors(votes: np.ndarray, annotated: np.ndarray, weight: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from which voters fired (rows: texts, columns: voters).

    Each text stands for `weight` texts like it.
    A silent voter abstains; one more voter fires where all others are silent.
    The annotators' 0 or 1 counts as the vote of two more, who can err too.
    Expectation-maximisation estimates each voter's firing rates on toxic and on
    clean texts, begun from the annotations. After each round, the squared correlations of
    voters within a class tell how many others say the same as a voter; its
    evidence is divided by that number.
    """
    silent = votes.max(axis=1, initial=0) == 0
    votes = np.column_stack([votes, silent, annotated == 1, annotated == 0]).astype(float)
    prior = (weight * annotated).sum() / weight.sum()
    p = np.where(annotated == 1, 0.9, 0.02)
    for _ in range(rounds):
        totals = np.array([1 - p, p]) * weight
        rates = (totals @ votes + [[0.1]] * 2) / (totals.sum(axis=1, keepdims=True) + 1)
        rest = votes.copy()
        for side in (p > 0.5, p <= 0.5):
            rest[side] -= weight[side] @ votes[side] / max(1, weight[side].sum())
        rest *= np.sqrt(weight)[:, None]
        scale = np.sqrt((rest**2).sum(axis=0)) + 0.1
        together = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1) ** 2
        np.fill_diagonal(together, 1)
        evidence = np.log(rates[1] / rates[0]) / together.sum(axis=0)
        odds = np.log(prior / (1 - prior)) + votes @ evidence
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - p).max(initial=0) < 1e-4:
            return new
        p = new
    return p


def fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1, rounds: int = 15) -> np.ndarray:
    """Weights, the bias last, of a logistic regression on soft labels (Newton's method)."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge)
    keep[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + keep * w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(curve, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def train_toxicity_model(
    labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS, class_sizes: dict[int, int] | None = None
) -> ToxicityModel:
    """Learn from `(text, toxic)`, `toxic` being 0 or 1; rows without text or label are ignored.

    Uses about `max_documents` texts of each class at most, chosen by a hash of
    the text. Where `labelled` is itself a sample, `class_sizes` tells how many
    clean (0) and toxic (1) texts it was drawn from, so that scores follow the
    real share of toxic texts. Only the chosen texts' counts of at most `TERMS`
    terms reach the driver. Without a toxic or without a clean text the score is the share of
    toxic texts, 0 for an empty table.
    """
    ship_deckhand(labelled.sparkSession)
    rows = labelled.filter("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(PATTERNS), 30.0 if toxic else -30.0)
    shares = [min(1.0, max_documents / clean), min(1.0, max_documents / toxic)]
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1e6)
    sample = rows.filter(chance < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))

    counted = sample.mapInArrow(_count_terms, "term long, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = F.log((F.col("toxic") + 0.5) / (toxic * shares[1]) / ((F.col("clean") + 0.5) / (clean * shares[0])))
    telling = counted.filter("toxic > 1").withColumn("lift", lift).withColumn("evidence", F.col("toxic") * F.col("lift"))
    best = telling.filter((F.col("lift") > 2) & (F.col("evidence") > MIN_EVIDENCE)).orderBy(F.desc("evidence"), "term").limit(TERMS)
    terms = np.sort(np.array([r["term"] for r in best.collect()], np.int64).view(np.uint64))

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def features(texts: pa.Array) -> pa.Array:
        found = text_features(texts, terms).astype(np.float32)
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    table = sample.select("toxic", features("text").alias("x")).toArrow()
    y = table.column("toxic").to_numpy()
    x = np.concatenate([c.flatten().to_numpy() for c in table.column("x").chunks]).reshape(len(y), -1).astype(float)
    drawn_from = sizes | (class_sizes or {})
    weight = np.where(y == 1, drawn_from[1] / (toxic * shares[1]), drawn_from[0] / (clean * shares[0]))
    posterior = label_posteriors(x > 0, y, weight)
    w = fit_linear(x, posterior, weight)
    return ToxicityModel(terms, w[:-1], float(w[-1]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null or empty text has the score of no evidence."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        odds = text_features(texts, model.terms) @ model.weights + model.bias
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out of training."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    known = labels.filter(~held_out(1, 3) & F.col("toxic").isNotNull())
    # A fixed number of labels is enough to train on, so the texts need no shuffle to meet them.
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", "toxic"), F.lit(1_000_000)) / F.lit(1e6)
    share = F.coalesce(*[F.when(F.col("toxic") == k, min(1.0, TRAINING_DOCUMENTS / n)) for k, n in sizes.items()], F.lit(0.0))
    chosen = broadcast_if_small(known.filter(chance < share).select("doc_id", "toxic"))
    model = train_toxicity_model(docs.join(chosen, "doc_id").select("text", "toxic"), class_sizes=sizes)
    scored = docs.select("doc_id", held_out(1, 3).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
