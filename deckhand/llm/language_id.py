"""Language of whole texts, and of the spans of a text that mixes languages.

Each word is scored in every known language by the bytes it is made of:
log-probabilities of byte trigrams, learned from labelled texts. The scripts
of its letters leave only languages that are written in them. A Viterbi pass
over the words then finds the best sequence of languages, where each change of
language costs `SWITCH_PENALTY`, so short foreign-looking words do not break a
span while real passages in another language do.

A text's language is the one that labels most of its letters; its score is
that language's share of all letters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckhand.llm.words import Block, word_blocks
from deckhand.session import read_table, ship_deckhand

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
TRAINING_DOCUMENTS = 2_000  # labelled texts used per language, about
PIECE_WORDS = 2_000  # texts of many times as many words are labelled in pieces
_GRAMS = 1 << 16

# Unicode script ranges: first code point of each range and the script it holds ("" for none).
SCRIPT_RANGES = [
    (0x0000, ""), (0x0041, "Latin"), (0x005B, ""), (0x0061, "Latin"), (0x007B, ""), (0x00AA, "Latin"), (0x00AB, ""),
    (0x00B5, "Greek"), (0x00B6, ""), (0x00BA, "Latin"), (0x00BB, ""), (0x00C0, "Latin"), (0x00D7, ""), (0x00D8, "Latin"),
    (0x00F7, ""), (0x00F8, "Latin"), (0x02B0, ""), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0531, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, "Syriac"), (0x0750, "Arabic"), (0x0780, "Thaana"), (0x07C0, "Nko"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"),
    (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x13A0, "Cherokee"), (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, ""), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, ""), (0x2C60, "Latin"), (0x2C80, ""), (0x2DE0, "Cyrillic"), (0x2E00, ""), (0x3040, "Kana"),
    (0x3100, ""), (0x3130, "Hangul"), (0x3190, ""), (0x3400, "Han"), (0xA000, ""), (0xA640, "Cyrillic"), (0xA6A0, ""),
    (0xA720, "Latin"), (0xA800, ""), (0xAC00, "Hangul"), (0xD7B0, ""), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, ""), (0xFE70, "Arabic"), (0xFF00, ""), (0xFF21, "Latin"), (0xFF3B, ""),
    (0xFF41, "Latin"), (0xFF5B, ""), (0xFF66, "Kana"), (0xFFA0, ""), (0x20000, "Han"), (0x30000, ""),
]
SCRIPTS = ["", "Latin", *sorted({name for _, name in SCRIPT_RANGES} - {"", "Latin"})]
_RANGE_STARTS = np.array([first for first, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.uint8)

# Bytes as the trigrams see them: letters in lower case, all other ASCII as a gap.
_CODE = np.arange(256, dtype=np.uint32)
_CODE[65:91] += 32
_CODE[:128][[not chr(c).isalpha() for c in range(128)]] = 32


def letter_scripts(data: np.ndarray) -> np.ndarray:
    """Script number of the letter that begins at each byte; 0 for other characters and inner bytes."""
    out = np.where(_CODE[data] != 32, np.uint8(1), np.uint8(0))
    out[data >= 0x80] = 0
    lead = np.flatnonzero(data >= 0xC0)
    b = [data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F for k in range(4)]
    first = data[lead].astype(np.int64)
    point = np.where(first < 0xE0, (first & 0x1F) << 6 | b[1], (first & 0x0F) << 12 | b[1] << 6 | b[2])
    point = np.where(first >= 0xF0, (first & 0x07) << 18 | b[1] << 12 | b[2] << 6 | b[3], point)
    out[lead] = _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, point, "right") - 1]
    return out


def byte_trigrams(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hashed trigram that ends at each byte; `_GRAMS` where the byte is no part of a letter."""
    last = _CODE[data]
    starts = edges[:-1][edges[:-1] < len(data)]
    back = []
    previous = last
    for _ in range(2):
        previous = np.concatenate([[np.uint32(32)], previous[:-1]]).astype(np.uint32)
        previous[starts] = 32
        back.append(previous)
    gram = (back[1] << np.uint32(16) | back[0] << np.uint32(8) | last) * np.uint32(2654435761) >> np.uint32(16)
    return np.where(last == 32, np.uint32(_GRAMS), gram)


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # log-probability of each trigram (rows) in each language (columns); the last row is 0
    written_in: np.ndarray  # whether a script (rows) is used by a language (columns)


def _word_scores(block: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its score in each language, its letters, and whether its script belongs to any language."""
    grams = byte_trigrams(block.data, block.edges)
    scripts = letter_scripts(block.data)
    scores = np.add.reduceat(model.grams[grams], block.start, axis=0)
    letters = np.add.reduceat((scripts > 0).astype(np.int64), block.start)
    allowed = model.written_in[np.maximum.reduceat(scripts, block.start)]
    known = allowed.any(axis=1)
    scores[known] = np.where(allowed[known], scores[known], -1e6)
    return scores, letters, known


def _steps(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts by falling length, their first words in that order, and how many have a t-th word."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
    return order, first[:-1][order], active


def _forward(scores: np.ndarray, first: np.ndarray, total: np.ndarray, penalty: float, came_from: np.ndarray | None = None) -> np.ndarray:
    """Best sum of scores in each language after the last word of each text, from the sums in `total` before it.

    Step t handles the t-th word of every text that has one. `came_from` receives
    the language before each word; ties go to the earlier language.
    """
    order, begins, active = _steps(first)
    total = total[order]
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        rows, now = begins[:n] + t, total[:n]
        top = now.argmax(axis=1)
        entry = now[np.arange(n), top][:, None] - penalty
        if came_from is not None:
            came_from[rows] = np.where(now < entry, top[:, None], own)
        total[:n] = np.maximum(now, entry) + scores[rows]
    out = np.empty_like(total)
    out[order] = total
    return out


def _backward(came_from: np.ndarray, first: np.ndarray, label: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Language before the first word of each text that ends in `label`; `out` receives that of each word."""
    order, begins, active = _steps(first)
    label = label[order]
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = begins[:n] + t
        if out is not None:
            out[rows] = label[:n]
        label[:n] = came_from[rows, label[:n]]
    before = np.empty_like(label)
    before[order] = label
    return before


def best_languages(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY, piece_words: int = PIECE_WORDS) -> np.ndarray:
    """Viterbi: the best language of each word, for all texts of a block at once.

    Text i holds the rows first[i]:first[i + 1]. Very long texts are cut into
    pieces that are handled side by side: what a piece adds is found for each
    language before it, which gives the sums at every cut, and with these
    the pieces give the same labels as the whole text.
    """
    lengths, languages = np.diff(first), scores.shape[1]
    came_from, out = np.empty(scores.shape, np.int16), np.empty(len(scores), np.int16)
    if lengths.max(initial=0) <= (languages + 1) * piece_words:
        total = _forward(scores, first, np.zeros((len(lengths), languages)), penalty, came_from)
        _backward(came_from, first, total.argmax(axis=1), out)
        return out
    pieces = np.maximum(1, -(-lengths // piece_words))
    text_of = np.repeat(np.arange(len(lengths)), pieces)
    nth = np.arange(len(text_of)) - (np.cumsum(pieces) - pieces)[text_of]
    cuts = np.append(first[text_of] + nth * piece_words, first[-1])
    added = np.empty((len(text_of), languages, languages))
    for k in range(languages):
        before = np.full((len(text_of), languages), -np.inf)
        before[:, k] = 0
        added[:, k] = _forward(scores, cuts, before, penalty)
    entry = np.zeros((len(text_of), languages))
    for p in np.flatnonzero(nth):
        entry[p] = (entry[p - 1][:, None] + added[p - 1]).max(axis=0)
    label = _forward(scores, cuts, entry, penalty, came_from).argmax(axis=1)
    before = np.stack([_backward(came_from, cuts, np.full(len(text_of), k)) for k in range(languages)], axis=1)
    for p in np.flatnonzero(nth)[::-1]:
        label[p - 1] = before[p, label[p]]
    _backward(came_from, cuts, label, out)
    return out


_SPAN = T.StructType().add("start", "integer").add("end", "integer").add("language", "string")
_FOUND = T.StructType().add("language", "string").add("score", "double").add("spans", T.ArrayType(_SPAN))


def _label_texts(texts: pa.Array, model: LanguageModel, with_spans: bool) -> pa.Array:
    names = model.languages
    found, scores, span_counts, spans = [], [], [], [[], [], []]
    for block in word_blocks(texts):
        n = len(block.first) - 1
        if not len(block.start):
            found += [UNDETERMINED] * n
            scores += [0.0] * n
            span_counts += [0] * n
            continue
        words, letters, known = _word_scores(block, model)
        labels = best_languages(words, block.first)
        text_of = np.repeat(np.arange(n), np.diff(block.first))
        per_text = np.bincount(text_of * len(names) + labels, letters * known, n * len(names)).reshape(n, -1)
        all_letters = np.bincount(text_of, letters, n)
        best = per_text.argmax(axis=1)
        for i in range(n):
            if not all_letters[i]:
                # The ranges cover common scripts; any other letter still makes this a text in some language.
                other = any(c.isalpha() for c in (texts[block.row + i].as_py() or ""))
                found.append(names[0] if other else UNDETERMINED)
                scores.append(0.0)
            else:
                found.append(names[best[i]])
                scores.append(per_text[i, best[i]] / all_letters[i])
        begins = np.ones(len(labels), bool)
        begins[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
        at = np.flatnonzero(begins)
        span_counts += np.bincount(text_of[at], minlength=n).tolist()
        if with_spans:
            # Positions count characters of the text, not bytes.
            chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            origin = chars[block.edges[text_of[at]]]
            ends = block.end[np.append(at[1:], len(labels)) - 1]
            spans[0] += (chars[block.start[at]] - origin).tolist()
            spans[1] += (chars[ends] - origin).tolist()
            spans[2] += [names[k] for k in labels[at]]
    offsets = np.cumsum([0, *(span_counts if with_spans else [0] * len(found))], dtype=np.int32)
    rows = pa.StructArray.from_arrays(
        [pa.array(spans[0], pa.int32()), pa.array(spans[1], pa.int32()), pa.array(spans[2], pa.string())],
        ["start", "end", "language"],
    )
    return pa.StructArray.from_arrays(
        [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(offsets), rows)],
        ["language", "score", "spans"],
    )


def detect_language(model: LanguageModel, text: Column, with_spans: bool = False) -> Column:
    """Struct `language`, `score` (0 to 1) and `spans` (character `start`, `end`, `language`) of a text column.

    A null text, or one without a letter, is `und` with score 0. A text whose
    letters are all in scripts of no known language gets a known language with
    score 0. Spans stay empty unless asked for.
    """
    if not model.languages:
        nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.array().cast(T.ArrayType(_SPAN)).alias("spans"))
        return nothing

    @F.arrow_udf(_FOUND)
    def label(texts: pa.Array) -> pa.Array:
        return _label_texts(texts, model, with_spans)

    # Script ranges hold digits and marks as well; a text needs a letter.
    return label(F.when(text.rlike(r"\p{L}"), text))


def _count_grams(batches):
    """Counts of trigrams and, above `_GRAMS`, of scripts in each language of a partition."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            texts = batch.column("text").filter(pa.array(langs == lang))
            row = total.setdefault(lang, np.zeros(_GRAMS + len(SCRIPTS), np.int64))
            for block in word_blocks(texts):
                row[:_GRAMS] += np.bincount(byte_trigrams(block.data, block.edges), minlength=_GRAMS + 1)[:_GRAMS]
                row[_GRAMS:] += np.bincount(letter_scripts(block.data), minlength=len(SCRIPTS))
    for lang, row in total.items():
        seen = np.flatnonzero(row)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "gram": seen, "n": row[seen]})


def train_language_model(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn a model from `(text, lang)`; rows without text or language are ignored.

    Uses about `max_documents` texts of each language, chosen by a hash of the
    text, so a frequent language does not outweigh the others and reruns agree.
    What reaches the driver is one table of counts per language. An empty table
    gives a model that calls every text undetermined.
    """
    ship_deckhand(labelled.sparkSession)
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((_GRAMS + 1, 0)), np.zeros((len(SCRIPTS), 0), bool))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_documents / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1e6)
    sample = rows.filter(chance < share[F.col("lang")])
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    names = sorted(set(found["lang"]))
    table = np.zeros((_GRAMS + len(SCRIPTS), len(names)))
    table[found["gram"], found["lang"].map({k: i for i, k in enumerate(names)})] = found["n"]
    grams, scripts = table[:_GRAMS], table[_GRAMS:].copy()
    scripts[0] = 0
    logs = np.log(grams + 0.5) - np.log(grams.sum(axis=0) + 0.5 * _GRAMS)
    used = scripts > 0.02 * scripts.sum(axis=0)
    used[0] = True
    return LanguageModel(names, np.vstack([logs, np.zeros(len(names))]).astype(np.float32), used)


def held_out(fold: int, folds: int, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fold that training must not see."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(~held_out(2, 4)).select("text", "lang"))
    found = docs.select("doc_id", held_out(2, 4).alias("held_out"), detect_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
