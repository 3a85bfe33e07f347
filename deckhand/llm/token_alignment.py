"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers encode a text with a space before it. Where a token of each ends
at the same byte, a group ends; most groups hold one token of each. The aligner
compares the two lists of token ends at the current shift of their indexes and
doubles its stride while they agree, so stretches of such groups are jumped over.
Where the lists differ, it steps to the next common end, which closes an
irregular group and sets the new shift.

Texts repeat their words, so each distinct word of a batch is encoded once. This
is exact for byte-level BPE files and for sentencepiece models without pieces
that go on after a word's end; other models encode texts whole.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckhand.llm.shared_arrays import find_counts, share_counts, stored
from deckhand.session import read_table, ship_deckhand

BATCH_BYTES = 1 << 24  # of texts whose distinct words are encoded together
BLOCK_BYTES = 1 << 21  # of texts aligned together
ENCODED_TOGETHER = 4_000  # strings per call of a tokenizer
WIDE_GROUP = 1 << 12  # links of a group that are counted by distinct tokens

_SPACE = 0x20
# Second last bytes of UTF-8 characters that may be white space.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0x80, 0x81, 0x9A]] = True


class Encoded(NamedTuple):
    """Token ids and byte lengths of some strings; string i has `ids[first[i]:first[i + 1]]`."""

    ids: np.ndarray
    length: np.ndarray
    first: np.ndarray
    exact: np.ndarray  # whether the tokens' bytes are those of the string


def _encoded(strings: pa.Array, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]) -> Encoded:
    """Encode strings, a few thousand at a time, as the tokenizers' own objects take much more room than arrays."""
    lengths = np.fromiter(map(len, spelled), np.int32, len(spelled))
    flat, counts, exact = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(0, bool)]
    for at in range(0, len(strings), ENCODED_TOGETHER):
        some = strings.slice(at, ENCODED_TOGETHER).to_pylist()
        ids = encode(some)
        flat.append(np.fromiter((t for x in ids for t in x), np.int32))
        counts.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        exact.append(np.array([b"".join([spelled[t] for t in x]) == s.encode() for x, s in zip(ids, some)], bool))
    ids = np.concatenate(flat)
    return Encoded(ids, lengths[ids], np.cumsum(np.concatenate(counts)), np.concatenate(exact))


class ByteLevelTokenizer:
    """A `tokenizers` file whose vocabulary spells bytes as printable characters."""

    word_by_word = True

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        # Printable bytes stand for themselves, the others for characters from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        entries = [self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size())]
        self.spelled = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in entries]

    def encode(self, strings: pa.Array) -> Encoded:
        encode = lambda some: [e.ids for e in self.model.encode_batch_fast(some, add_special_tokens=False)]
        return _encoded(strings, encode, self.spelled)


class PieceTokenizer:
    """A sentencepiece model, which adds the space before a text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.word_by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, strings: pa.Array) -> Encoded:
        return _encoded(strings, lambda some: self.model.encode([s[1:] for s in some], num_threads=1), self.spelled)


class TokenizerFiles(NamedTuple):
    """Names under which executors find the two files, and the sizes of the vocabularies."""

    byte_level: str
    pieces: str
    byte_level_size: int
    pieces_size: int


def share_tokenizers(spark: SparkSession, byte_level_file: str, piece_file: str) -> TokenizerFiles:
    """Send two tokenizer files of this machine to all executors."""
    for path in (byte_level_file, piece_file):
        spark.sparkContext.addFile(path)
    sizes = len(ByteLevelTokenizer(byte_level_file).spelled), len(PieceTokenizer(piece_file).spelled)
    return TokenizerFiles(os.path.basename(byte_level_file), os.path.basename(piece_file), *sizes)


@functools.lru_cache(maxsize=2)
def _tokenizers(files: TokenizerFiles) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(SparkFiles.get(files.byte_level)), PieceTokenizer(SparkFiles.get(files.pieces))


def irregular_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups that do not hold one token of each side, as rows `(first a, end a, first b, end b)`.

    Takes the token ends of both sides, which increase and have the same last value.
    """
    raw_a, raw_b, ends_a, ends_b = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes(), a.tolist(), b.tolist()
    i = j = 0
    found = []
    while i < len(ends_a):
        stride = 1
        while i < len(ends_a) and raw_a[4 * i : 4 * (i + stride)] == raw_b[4 * j : 4 * (j + stride)]:
            i, j, stride = i + stride, j + stride, stride * 2
        if i >= len(ends_a):
            break
        while stride > 1:
            stride //= 2
            if raw_a[4 * i : 4 * (i + stride)] == raw_b[4 * j : 4 * (j + stride)]:
                i, j = i + stride, j + stride
        first_a, first_b, x, y = i, j, ends_a[i], ends_b[j]
        while x != y:
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        i, j = i + 1, j + 1
        found.append((first_a, i, first_b, j))
    return np.array(found, np.int64).reshape(-1, 4)


class Alignment(NamedTuple):
    """Aligned tokens of the texts `row` up to `row + len(a_of) - 2`.

    Text i has the tokens `a[a_of[i]:a_of[i + 1]]` and `b[b_of[i]:b_of[i + 1]]`, and the groups
    `groups_of[i]:groups_of[i + 1]`; group g ends before the tokens `a_end[g]` and `b_end[g]`.
    """

    row: int
    a: np.ndarray
    b: np.ndarray
    a_of: np.ndarray
    b_of: np.ndarray
    groups_of: np.ndarray
    a_end: np.ndarray
    b_end: np.ndarray


def _gather(encoded: Encoded, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and lengths of the tokens of many strings one after another, and where each string's begin."""
    n = np.diff(encoded.first)[strings]
    begin = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begin[-1]) + np.repeat(encoded.first[strings] - begin[:-1], n)
    return encoded.ids[at], encoded.length[at], begin


def _words(texts: pa.Array, word_by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Texts with a space before each, cut before spaces that follow a word, and the first part of each text."""
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    _, offsets, values = spaced.buffers()
    edges = np.frombuffer(offsets, np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(values, np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    cut = np.zeros(len(data), bool)
    if word_by_word and len(data) > 2:
        last, before = data[1:-1], data[:-2]
        solid = ((last > _SPACE) & (last < 0x7F)) | ((last >= 0x80) & ~_MAYBE_SPACE[before])
        cut[2:] = (data[2:] == _SPACE) & solid
        cut[edges[1:] - 1] = False  # a last space alone would be no string for a sentencepiece model
    cut[edges[:-1]] = True
    starts = np.append(np.flatnonzero(cut), len(data))
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return words, np.searchsorted(starts, edges)


def _pieces(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of at most `most` bytes in all, or one longer text."""
    ends = np.cumsum(lengths)
    lo = 0
    while lo < len(ends):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - lengths[lo] + most, "right")))
        yield lo, hi
        lo = hi


def align_texts(texts: pa.Array, files: TokenizerFiles) -> Iterator[Alignment]:
    """Tokens and groups of all texts; one that either tokenizer does not give back exactly has none."""
    byte_level, pieces = _tokenizers(files)
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    for lo, hi in _pieces(sizes, BATCH_BYTES):
        words, first_word = _words(texts.slice(lo, hi - lo), pieces.word_by_word)
        distinct = words.dictionary_encode()
        word = distinct.indices.to_numpy()
        a, b = byte_level.encode(distinct.dictionary), pieces.encode(distinct.dictionary)
        usable = np.logical_and.reduceat((a.exact & b.exact)[word], first_word[:-1]) & (sizes[lo:hi] > 0)
        for x, y in _pieces(sizes[lo:hi], BLOCK_BYTES):
            own = word[first_word[x] : first_word[y]]
            words_of = np.diff(first_word[x : y + 1])
            kept = np.repeat(usable[x:y], words_of)
            edges = np.concatenate([[0], np.cumsum(np.where(usable[x:y], words_of, 0))])
            ids_a, length_a, begin_a = _gather(a, own[kept])
            ids_b, length_b, begin_b = _gather(b, own[kept])
            odd = irregular_groups(np.cumsum(length_a), np.cumsum(length_b))
            # Every token ends a group but those of an irregular group before its last.
            ends = []
            for n, first, end in ((len(ids_a), odd[:, 0], odd[:, 1]), (len(ids_b), odd[:, 2], odd[:, 3])):
                inside = np.zeros(n + 1, np.int64)
                np.add.at(inside, first, 1)
                np.add.at(inside, end - 1, -1)
                ends.append(np.flatnonzero(np.cumsum(inside)[:n] == 0) + 1)
            a_of, b_of = begin_a[edges], begin_b[edges]
            yield Alignment(lo + x, ids_a, ids_b, a_of, b_of, np.searchsorted(ends[0], a_of, "right"), *ends)


def _spelled_groups(al: Alignment, numbers: pa.Array, sizes: tuple[int, int]) -> list[str]:
    """Per text, the SHA-256 of its groups written as `a1,a2|b1;a3|b2`; empty without tokens.

    `numbers` holds each id of the first vocabulary with `,` and with `|` after it, then each of the second with `,` and `;`.
    """
    groups = len(al.a_end)
    last_a, last_b = np.zeros(len(al.a), np.int64), np.zeros(len(al.b), np.int64)
    last_a[al.a_end - 1] = last_b[al.b_end - 1] = 1
    group_a = np.cumsum(last_a) - last_a
    group_b = np.cumsum(last_b) - last_b
    code = np.empty(len(al.a) + len(al.b), np.int64)
    b_before = np.concatenate([[0], al.b_end])[:groups]
    code[np.arange(len(al.a)) + b_before[group_a]] = al.a + last_a * sizes[0]
    code[np.arange(len(al.b)) + al.a_end[group_b]] = al.b + last_b * sizes[1] + 2 * sizes[0]
    text = numbers.take(pa.array(code))
    _, offsets, values = text.buffers()
    at = np.frombuffer(offsets, np.int64)[text.offset + al.a_of + al.b_of]
    view = memoryview(values) if values else b""
    return [hashlib.sha256(view[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(at.tolist(), at[1:].tolist())]


def _links(al: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """`(text, a, b, n)`: linked ids of each group with their number; a pair can come more than once."""
    first_a, first_b = (np.concatenate([[0], e])[:-1] for e in (al.a_end, al.b_end))
    p, q = al.a_end - first_a, al.b_end - first_b
    text = np.repeat(np.arange(len(al.groups_of) - 1), np.diff(al.groups_of))
    g = np.flatnonzero(p * q <= WIDE_GROUP)
    n = (p * q)[g]
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    g = np.repeat(g, n)
    rows = [(text[g], al.a[first_a[g] + k // q[g]], al.b[first_b[g] + k % q[g]], np.ones(len(g), np.int64))]
    for g in np.flatnonzero(p * q > WIDE_GROUP):
        a, n_a = np.unique(al.a[first_a[g] : al.a_end[g]], return_counts=True)
        b, n_b = np.unique(al.b[first_b[g] : al.b_end[g]], return_counts=True)
        rows.append((np.full(len(a) * len(b), text[g]), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(n_a, n_b).ravel()))
    return tuple(np.concatenate(c) for c in zip(*rows))


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """Add the aligned tokens of each text: `tokens` with the arrays `a`, `b`, `a_in_group` and `b_in_group`.

    `a` and `b` are the ids that the byte-level file and the sentencepiece model
    give; the other two tell how many of them each group holds. Null and empty
    texts, and those that a tokenizer does not give back exactly, have empty
    arrays. A column `tokens` in `docs` is replaced.
    """
    ship_deckhand(docs.sparkSession)
    files = share_tokenizers(docs.sparkSession, byte_level_file, piece_file)

    @F.arrow_udf("a array<int>, b array<int>, a_in_group array<int>, b_in_group array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        out = []
        for al in align_texts(texts, files):
            counts = [np.diff(e, prepend=0).astype(np.int32) for e in (al.a_end, al.b_end)]
            columns = [_lists(al.a, al.a_of), _lists(al.b, al.b_of), *(_lists(c, al.groups_of) for c in counts)]
            out.append(pa.StructArray.from_arrays(columns, ["a", "b", "a_in_group", "b_in_group"]))
        return pa.concat_arrays(out)

    return docs.withColumn("tokens", tokens(F.col(text_col)))


_SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, pair_links array<int>"


def _summaries(texts: pa.Array, files: TokenizerFiles) -> Iterator[tuple[int, pa.StructArray]]:
    """`_SUMMARY` of neighbouring texts, some at a time, each time with the first one's row."""
    sizes = files.byte_level_size, files.pieces_size
    numbers = pa.array([f"{i}{c}" for n, marks in zip(sizes, (",|", ",;")) for c in marks for i in range(n)], pa.large_string())
    for al in align_texts(texts, files):
        text, a, b, n = _links(al)
        rows = len(al.a_of) - 1
        keys, place = np.unique((text * sizes[0] + a) * sizes[1] + b, return_inverse=True)
        owner, pair = np.divmod(keys, sizes[0] * sizes[1])
        edges = np.searchsorted(owner, np.arange(rows + 1))
        columns = {
            "n_a": np.diff(al.a_of), "n_b": np.diff(al.b_of), "n_groups": np.diff(al.groups_of),
            "n_links": np.bincount(text, n, rows).astype(np.int64), "groups_sha256": pa.array(_spelled_groups(al, numbers, sizes), pa.string()),
            "pairs": _lists(pair, edges), "pair_links": _lists(np.bincount(place, n, len(keys)).astype(np.int32), edges),
        }
        yield al.row, pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def alignment_summary(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """Replace the text by what its alignment comes to, with links weighed by how common they are.

    A link is a pair of tokens, one of each side, in the same group. The count of
    a pair of ids is the number of rows of `docs` that hold it linked.
    `n_best` are the links whose pair has the highest count of all with its first id,
    and `count_sum` is the sum of the counts over all links. Texts without tokens
    (see `align_tokens`) have zeros and an empty `groups_sha256`. Columns of these
    names in `docs` are replaced.
    """
    spark = docs.sparkSession
    ship_deckhand(spark)
    files = share_tokenizers(spark, byte_level_file, piece_file)
    sizes = files.byte_level_size, files.pieces_size

    added = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    kept = [c for c in docs.columns if c not in added and c != text_col]
    row = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows go on as soon as they are done, so a task never holds the pairs of a whole batch.
        for batch in batches:
            for first, found in _summaries(batch.column("text"), files):
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, len(found)), found], ["row", "s"])

    aligned = stored(row.mapInArrow(summarise, T.StructType([row.schema["row"], T.StructField("s", T.StructType.fromDDL(_SUMMARY))])))

    counts = aligned.select(F.explode("s.pairs").alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    best = F.max("n").over(Window.partitionBy(F.floor(F.col("key") / sizes[1])))
    # The lowest bit of the shared number tells the best pairs.
    shared = share_counts(counts.select("key", (F.col("n") * 2 + (F.col("n") == best).cast("int")).alias("n")))

    @F.arrow_udf("n_best long, count_sum long")
    def weigh(pairs: pa.Array, links: pa.Array) -> pa.Array:
        n = find_counts(shared, pairs.flatten().to_numpy(zero_copy_only=False))
        times = links.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(pc.list_value_length(pairs).to_numpy(zero_copy_only=False))
        total = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[ends], prepend=0)
        return pa.StructArray.from_arrays([pa.array(total(times * (n & 1))), pa.array(total(times * (n >> 1)))], ["n_best", "count_sum"])

    weighed = aligned.withColumn("w", weigh("s.pairs", "s.pair_links"))
    return weighed.select("row.*", "s.n_a", "s.n_b", "s.n_groups", "s.n_links", "w.n_best", "w.count_sum", "s.groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return alignment_summary(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
