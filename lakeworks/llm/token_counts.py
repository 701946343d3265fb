"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the
model sees.  Here the whole document is encoded once, the byte span of every
token follows from the token lengths, and an interval join in sorted order
attributes the tokens to sections.  A token that crosses a boundary is
counted once, by an explicit rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import read_table

#: How the byte-pair vocabulary cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space too long for the pattern's look-ahead.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

RULES = ("start", "end", "most")


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of a text.

    The pattern takes a run of white space as one piece, but for its last
    character if a word follows; long runs are cut out here in the same way.
    """
    tokens, done = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += coder.encode_ordinary(text[done:run.start()])
        tokens += coder._encode_single_piece(text[run.start():end])
        done = end
    return tokens + coder.encode_ordinary(text[done:])


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each section.

    ``ends`` holds the end offset of every token, ``bounds`` the end offset of
    every section; both cover the text without gaps.  A crossing token goes
    to the section of its first byte (``start``), of its last byte (``end``),
    or to the one that holds most of its bytes, the earlier of equals (``most``).
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(bounds, starts, side="right")
    last = np.searchsorted(bounds, ends - 1, side="right")
    chosen = {"start": first, "end": last}.get(rule)
    if chosen is None:
        chosen = first.copy()
        for t in np.flatnonzero(last > first):
            edges = np.clip(np.concatenate([[starts[t]], bounds[first[t]:last[t]], [ends[t]]]), starts[t], ends[t])
            chosen[t] = first[t] + int(np.argmax(np.diff(edges)))
    return np.bincount(chosen, minlength=len(bounds))


def line_ends(text: bytes) -> np.ndarray:
    """End offset of every line, its line break included; an empty text is one empty line."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def section_tokens(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id",
                   fields: tuple[str, ...] = ("text",), rule: str = "start") -> DataFrame:
    """Tokens per field and line: ``key``, ``field``, ``line``, ``n_bytes``, ``n_tokens``.

    The fields of a row are joined by line breaks and encoded as one text;
    the break counts with the field before it.  Null and empty fields have
    one empty line with no tokens of their own.  The counts of a row add up
    to the length of its encoding.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    kind = dict(docs.dtypes)[key]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        lengths = np.zeros(max(shared.value.values()) + 1, dtype=np.int64)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)
        for batch in batches:
            row_of, field_of, line_of, n_bytes, n_tokens = [], [], [], [], []
            for row, texts in enumerate(zip(*(batch[f"f{i}"].to_pylist() for i in range(len(fields))), strict=True)):
                whole = "\n".join(texts)
                ends = np.cumsum(lengths[np.array(encode(coder, whole), dtype=np.int64)])
                bounds, field, line, offset = [], [], [], 0
                for i, text in enumerate(texts):
                    raw = text.encode()
                    cuts = line_ends(raw)
                    field.append(np.full(len(cuts), i))
                    line.append(np.arange(len(cuts)))
                    cuts[-1] += i + 1 < len(texts)
                    bounds.append(cuts + offset)
                    offset += len(raw) + 1
                bounds = np.concatenate(bounds)
                row_of.append(np.full(len(bounds), row))
                field_of.extend(field)
                line_of.extend(line)
                n_bytes.append(np.diff(bounds, prepend=0))
                n_tokens.append(attribute(ends, bounds, rule) if len(ends) else np.zeros(len(bounds), dtype=np.int64))
            if row_of:
                named = pa.DictionaryArray.from_arrays(pa.array(np.concatenate(field_of), pa.int32()), pa.array(fields))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(np.concatenate(row_of))), named.dictionary_decode(),
                     pa.array(np.concatenate(line_of), pa.int64()), pa.array(np.concatenate(n_bytes), pa.int64()),
                     pa.array(np.concatenate(n_tokens), pa.int64())],
                    names=[key, "field", "line", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), *(F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f"f{i}")
                                                  for i, f in enumerate(fields)))
    return rows.mapInArrow(count, f"`{key}` {kind}, field string, line long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document under a byte-pair vocabulary.

    ``vocabulary`` names a rank file; by default the multilingual one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return section_tokens(read_table(spark, tables_dir, "documents"), read_ranks(path))
