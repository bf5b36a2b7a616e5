"""Token counts of whole texts, for a tokenizer file that the caller names.

Texts are encoded in batches of about equal bytes inside Arrow functions, and only the
lengths come back. A long text is cut where no token can reach across.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BATCH_BYTES = 1 << 20
# Byte-level BPE never joins a letter with the space behind it, so a text may be cut there.
_CUT = re.compile(r"[A-Za-z](?= )")
# How byte-level BPE splits texts before it merges bytes.
_PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def library(path: str, plain: bool = False):
    """The tokenizers library's own encoder; ``plain`` reads special strings inside texts as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    slow = Tokenizer.from_file(path)
    slow.no_truncation()
    slow.no_padding()
    slow.encode_special_tokens = plain
    return slow


@cache
def byte_level(path: str, plain: bool = False) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes]] | None:
    """For a byte-level BPE file: a fast function from texts to token ids, and each token's bytes.

    None for other kinds of tokenizers. The same merges run in tiktoken, several times
    faster than in the tokenizers library, which takes over where tiktoken gives up on a
    very long run of white space.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    before = spec.get("pre_tokenizer") or {}
    added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
    if not (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not spec.get("normalizer") and not any(re.search(r"\s", x) for x in added)
            and not any(x[k] for x in spec.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word"))):
        return None
    import tiktoken
    letter = _byte_of_letter()
    ranks = {bytes(letter[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("own", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens=added)

    def encode(texts: list[str]) -> list[list[int]]:
        try:
            return [fast.encode(t, allowed_special=set() if plain else "all", disallowed_special=()) for t in texts]
        except ValueError:
            return [x.ids for x in library(path, plain).encode_batch(texts, add_special_tokens=False)]

    return encode, {i: token for token, i in ranks.items()}


@cache
def encoder(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether long texts may be cut for it."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], False
    if fast := byte_level(path):
        return lambda texts: [len(x) for x in fast[0](texts)], True
    return lambda texts: [len(x) for x in library(path).encode_batch(texts, add_special_tokens=False)], False


def pieces(text: str, size: int) -> list[str]:
    """The text in pieces of about ``size`` characters, cut only before a space behind a letter."""
    out, start = [], 0
    while len(text) - start > size and (m := _CUT.search(text, start + size)):
        out.append(text[start:m.end()])
        start = m.end()
    return [*out, text[start:]]


def text_lengths(texts: list[str], path: str, batch_bytes: int = BATCH_BYTES) -> list[int]:
    """Tokens of each text, encoded in batches of about ``batch_bytes``."""
    encode, cut = encoder(path)
    totals, waiting, owners, held = [0] * len(texts), [], [], 0

    def flush():
        for owner, n in zip(owners, encode(waiting)):
            totals[owner] += n
        waiting.clear(), owners.clear()

    for i, text in enumerate(texts):
        for piece in pieces(text, batch_bytes) if cut else [text]:
            waiting.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= batch_bytes:
                flush()
                held = 0
    flush()
    return totals


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``tokenizer`` is a file that every executor can open: a ``.json`` of the tokenizers
    library or a sentencepiece ``.model``. No begin, end or padding tokens are counted;
    special strings inside a text count as the library takes them by default. A missing
    text counts as empty, repeated rows are counted each, an empty table gives no rows.
    """
    def count(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_lengths(texts, tokenizer), pa.int64())], names=["doc_id", "n_tokens"]
            ).append_column("n_bytes", batch.column("n_bytes"))

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id bigint, n_tokens bigint, n_bytes bigint").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
