"""Byte-level BPE encoding and decoding through a global shuffle of distinct words.

Texts are split into words (the matches of the split pattern) in blocks of documents.  Each
block sends its distinct words, with the positions they stand at, to the tasks that own them;
an owner encodes a distinct word once, whichever blocks it comes from, and returns the ids to
the blocks, which put them back by position.  A word that is frequent in a block travels as
several runs of positions dealt over all owners, so no owner gets all of a common word.

A null text encodes like an empty one, to no ids.  Ids of documents may be null or repeated:
each input row gives one output row.
"""

from __future__ import annotations

import base64
import os
import pickle
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.llm.common import table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Unicode white space, which the pattern's \s stands for.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: A block ends with the document that takes it over so many pieces of text.
BLOCK_PIECES = 5_000_000
#: An owner forgets the words that it has encoded after so many, to bound its memory.
KNOWN_WORDS = 250_000
#: Words put back at their places in one step.
STEP = 250_000
#: Positions of one word that travel together.
RUN = 512
#: Words with fewer positions than each of these are packed apart from the others.
KINDS = (4, 24, 128, RUN)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: A space with white space on both sides: there a run of white space must stay whole.
INNER_SPACE = re.compile(f"[{SPACE}] [{SPACE}]|\0")


#: Marks that form one word when they follow letters; an apostrophe may start a contraction.
MARKS = string.punctuation.replace("'", "")


class Pieces(dict):
    """Numbers the pieces of text between spaces, and the words of each piece.

    No word crosses from other characters into a space, so a text may be cut before each
    space and equal pieces looked up, unless the space is inside a run of white space.
    """

    def __init__(self) -> None:
        import regex

        # Python's \s also holds four separators that are not white space in Unicode.
        pattern = SPLIT_PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(
            r"(?!\S)", f"(?![^{SPACE}])").replace(r"\s", f"[{SPACE}]")
        self.find = regex.compile(pattern).findall
        self.words: dict[str, int] = {}
        self.flat = array("i")
        self.ends = array("q", [0])

    def __missing__(self, piece: str) -> int:
        words = self.words
        word = piece.rstrip(MARKS)
        if word[:1] == " " and word[1:].isalpha():  # the usual case: letters, then marks
            found = (word, piece[len(word):]) if len(word) < len(piece) else (word,)
        else:
            found = self.find(piece)
        for word in found:
            self.flat.append(words.setdefault(word, len(words)))
        self.ends.append(len(self.flat))
        self[piece] = number = len(self.ends) - 2
        return number

    def of(self, text: str) -> np.ndarray:
        """The numbers of the pieces of ``text``, in order."""
        if INNER_SPACE.search(text):
            return np.array([self[text]], np.int32)
        return np.array([self[p] for p in text.replace(" ", "\0 ").split("\0")], np.int32)

    def expand(self, pieces: np.ndarray) -> np.ndarray:
        """The words of a run of pieces."""
        ends = np.frombuffer(self.ends, np.int64)
        sizes = ends[pieces + 1] - ends[pieces]
        return np.frombuffer(self.flat, np.int32)[ranges(ends[pieces], sizes)]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def pack(*parts) -> bytes:
    return zstandard.compress(pickle.dumps(parts, 5), 6)


def unpack(data: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(data))


def to_planes(steps: np.ndarray, uses: np.ndarray) -> list[bytes]:
    """Steps between positions, ``uses`` of them for each word, in compressed planes of bytes.

    Steps are small for frequent words and large for others, so each kind is packed by itself.
    """
    kind = np.repeat(np.searchsorted(KINDS, uses, side="right"), uses)
    planes = steps.astype("<u4").view(np.uint8).reshape(-1, 4)
    return [zstandard.compress(np.ascontiguousarray(planes[kind == k, byte]).tobytes(), 6)
            for k in range(len(KINDS) + 1) for byte in range(4)]


def from_planes(data: list[bytes], uses: np.ndarray) -> np.ndarray:
    kind = np.repeat(np.searchsorted(KINDS, uses, side="right"), uses)
    planes = np.empty((len(kind), 4), np.uint8)
    for i, plane in enumerate(data):
        planes[kind == i // 4, i % 4] = np.frombuffer(zstandard.decompress(plane), np.uint8)
    return planes.view("<u4").ravel().astype(np.int64)


SHUFFLED = pa.schema([("owner", pa.int32()), ("block", pa.string()), ("docs", pa.binary()),
                      ("words", pa.binary())])


def deal_words(owners: int, block_pieces: int):
    """Blocks of documents to rows for each owner: its words and their positions."""

    def rows_of(ids: list, texts: list[np.ndarray], pieces: Pieces,
                block: str) -> pa.RecordBatch:
        pieces.clear()
        texts = [pieces.expand(t) for t in texts]
        counts = np.array([len(t) for t in texts])
        words = sorted(pieces.words)  # neighbours are alike and compress well together
        place = np.empty(len(words), np.int32)
        place[[pieces.words[w] for w in words]] = np.arange(len(words), dtype=np.int32)
        codes = place[np.concatenate(texts)]
        del texts
        order = np.argsort(codes, kind="stable")
        uses = np.bincount(codes, minlength=len(words))
        runs = -(-uses // RUN)
        word_of = np.repeat(np.arange(len(words)), runs)
        nth = np.arange(len(word_of)) - np.repeat(np.cumsum(runs) - runs, runs)
        starts = (np.cumsum(uses) - uses)[word_of] + nth * RUN
        sizes = np.minimum(uses[word_of] - nth * RUN, RUN)
        owner = np.fromiter((zlib.crc32(w.encode()) for w in words), np.int64, len(words))
        owner = (owner[word_of] + nth) % owners
        out = [(zlib.crc32(block.encode()) % owners, block, pack(ids, counts), None)]
        by_owner = np.argsort(owner, kind="stable")
        for mine in np.split(by_owner, np.flatnonzero(np.diff(owner[by_owner])) + 1):
            if not len(mine):
                continue
            n = sizes[mine]
            offsets = np.cumsum(n) - n
            places = order[np.arange(n.sum()) + np.repeat(starts[mine] - offsets, n)]
            steps = np.diff(places, prepend=0)
            steps[offsets] = places[offsets]
            out.append((int(owner[mine[0]]), block, None,
                        pack([words[w] for w in word_of[mine]], n.astype(np.uint16),
                             to_planes(steps, n))))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*out), SHUFFLED)], schema=SHUFFLED)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, made = TaskContext.get().partitionId(), 0
        ids, texts, size, pieces = [], [], 0, Pieces()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc.as_py())
                texts.append(pieces.of(text.as_py() or ""))
                size += len(texts[-1])
                if size > block_pieces or len(pieces.flat) > block_pieces:
                    yield rows_of(ids, texts, pieces, f"{part}.{made}")
                    made += 1
                    ids, texts, size, pieces = [], [], 0, Pieces()
        if ids:
            yield rows_of(ids, texts, pieces, f"{part}.{made}")

    return deal


def encode_words(ranks_path: str):
    """Owner's side: the ids of each distinct word, made once, for every block that asks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = read_ranks(ranks_path)
        bpe = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                special_tokens={})
        kind = np.min_scalar_type(max(ranks.values()))
        known: dict[str, bytes] = {}
        for batch in batches:
            replies = []
            for words in batch.column("words"):
                if not words.is_valid:
                    replies.append(None)
                    continue
                asked, uses, places = unpack(words.as_py())
                for word in asked:
                    if word not in known:
                        known[word] = array(kind.char, bpe.encode_ordinary(word)).tobytes()
                found = [known[word] for word in asked]
                replies.append(pack(b"".join(found), np.array(
                    [len(x) // kind.itemsize for x in found], np.uint32), uses, places, kind.str))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            yield batch.set_column(3, SHUFFLED.field(3), pa.array(replies, pa.binary()))

    return encode


def put_back(id_type: pa.DataType):
    """A block's rows to its documents, each with its ids in order."""
    schema = pa.schema([("doc", id_type), ("token_ids", pa.list_(pa.int32()))])

    def assemble(rows: pa.Table) -> pa.Table:
        ids, counts = unpack(next(x.as_py() for x in rows["docs"] if x.is_valid))
        total = int(counts.sum())
        flat, start, length = [], np.zeros(total, np.int32), np.zeros(total, np.int32)
        at = 0
        for reply in rows["words"]:
            if not reply.is_valid:
                continue
            tokens, sizes, uses, steps, kind = unpack(reply.as_py())
            sizes, uses, steps = sizes.astype(np.int64), uses.astype(np.int64), from_planes(steps, uses)
            run = np.cumsum(steps)
            offsets = np.cumsum(uses) - uses
            places = run - np.repeat(run[offsets] - steps[offsets], uses)
            start[places] = np.repeat(at + np.cumsum(sizes) - sizes, uses)
            length[places] = np.repeat(sizes, uses)
            flat.append(np.frombuffer(tokens, kind).astype(np.int32))
            at += len(flat[-1])
        found = np.concatenate([np.empty(0, np.int32), *flat])
        del flat
        ends = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        tokens = np.empty(ends[-1], np.int32)
        for at in range(0, total, STEP):
            tokens[ends[at]:ends[min(at + STEP, total)]] = found[ranges(
                start[at:at + STEP], length[at:at + STEP])]
        ends = ends[np.concatenate([[0], np.cumsum(counts)])]
        return pa.Table.from_arrays([pa.array(ids, id_type), pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))], schema=schema)

    return assemble


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
           text_col: str = "text", block_pieces: int | None = None) -> DataFrame:
    """(``id_col``, ``token_ids``): each row's whole text as the ids that the ranks give.

    Blocks end after ``block_pieces`` pieces of text (``BLOCK_PIECES`` by default); smaller ones
    take less memory but shuffle more.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    owners = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType
    dealt = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        deal_words(owners, block_pieces or BLOCK_PIECES),
        "owner int, block string, docs binary, words binary")
    replies = dealt.repartition("owner").mapInArrow(encode_words(ranks_path), dealt.schema)
    schema = T.StructType([T.StructField("doc", kind),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    out = replies.groupBy("block").applyInArrow(put_back(to_arrow_type(kind)), schema)
    return out.withColumnRenamed("doc", id_col)


def token_joiner(ranks_path: str) -> Callable[[np.ndarray], bytes]:
    """Joins ids with the table of token bytes, one row per vocabulary entry."""
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return lambda ids: b"".join(map(tokens.__getitem__, ids.tolist()))


def id_arrays(column: pa.Array) -> Iterator[np.ndarray | None]:
    return (x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in column)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids",
           out_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``out_col``: the bytes that its ids stand for (null for null ids)."""
    schema = T.StructType([*[f for f in encoded.schema if f.name != out_col],
                           T.StructField(out_col, T.BinaryType())])
    kept = [f.name for f in schema][:-1]

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = token_joiner(ranks_path)
        for batch in batches:
            out = [None if ids is None else join(ids) for ids in id_arrays(batch.column(ids_col))]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(out, pa.binary())],
                names=[*kept, out_col])

    return encoded.mapInArrow(join_bytes, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of the bytes they decode to.

    Decoded texts are digested where they arise, so that they needn't leave their task.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = token_joiner(ranks_path)
        for batch in batches:
            rows = [(len(ids), sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                     sha256(join(ids)).hexdigest()) for ids in id_arrays(batch.column(1))]
            sizes, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_bytes, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType())])
    return encode(docs, ranks_path).mapInArrow(digest, schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every whole text of ``documents``."""
    return token_digests(table(spark, tables_dir, "documents"), default_ranks())
