"""Format multimodal conversations as training samples with loss masks and attachments."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesflow.llm.chat_template import PartVisitor, parse_turns, unescape
from salesflow.session import configure_session

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ATTACHMENT_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "uri": pa.string(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_SAMPLE_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "section", "sample", "n_turns", "n_tokens"], pa.int64())
    | {
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
    }
    | {
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
# Pre-tokenization pattern for byte-level BPE.
_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Matches long whitespace runs at the same boundaries as _BPE_PATTERN.
# Excludes \x1c-\x1f, which only Python treats as whitespace.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{1024,})(?![\S\x1c-\x1f])")
_OUTPUT_CHARS = 2_000_000


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    return F.array(F.named_struct(F.lit("type"), F.lit("text"), F.lit("text"), text))


def make_bpe_counter(ranks_file: str) -> Callable[[str], int]:
    """Build a token counter from a tiktoken ranks file. Only the calling process needs access to the file.

    Counts are exact for any text length. Very long whitespace runs overflow tiktoken's stack unless they end
    the input, so each is encoded separately as a whole pre-token. BPE merges never cross pre-token boundaries.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        map(len, map(encoding.encode_ordinary, _LONG_SPACE.split(text)))
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: tuple[str, ...] = ("assistant",),
    section_turns: int = 1024,
    sample_chars: int = 1_000_000,
) -> DataFrame:
    """Build training samples from ``conv_id``, ``turn``, ``role`` and ``parts``. Other columns are ignored.

    ``parts`` is an array of structs with a ``type`` and any of ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages``. Each sample contains the formatted ``text``, ``loss_spans`` covering the text
    from ``loss_roles``, ``attachments`` in placeholder order, ``n_turns``, and ``n_tokens`` with all
    placeholders expanded. Positions are zero-based character offsets.

    A conversation usually produces one sample. To limit task and row size, a new ``section`` starts every
    ``section_turns`` turn numbers, and within it a new ``sample`` starts once ``sample_chars`` is reached.
    Null turn numbers sort last, ties are broken by role and parts, and duplicate rows count as separate turns.
    A null role or content is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    configure_session(turns_df.sparkSession)
    section = F.floor(F.col("turn") / section_turns).alias("section")
    return (
        turns_df.select(F.col("conv_id").cast("long"), section, "turn", "role", "parts")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "parts")
        .mapInArrow(
            partial(_format_batches, visitor, loss_roles, sample_chars),
            from_arrow_schema(_SAMPLE_SCHEMA),
        )
    )


def audit_conversations(samples_df: DataFrame) -> DataFrame:
    """Parse formatted samples and compute checksums for reconciling each conversation with its source.

    ``turns_sha256`` hashes the role and content of all ``n_turns`` turns, each field followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters in the loss spans. Hashing is order-dependent,
    so each conversation is streamed through a single task, one sample at a time.
    """
    return (
        samples_df.select(
            "conv_id", "section", "sample", "text", "loss_spans", "n_tokens"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "sample")
        .mapInArrow(_audit_batches, from_arrow_schema(_AUDIT_SCHEMA))
    )


class _SampleBuilder:
    """Accumulates formatted turns into one training sample."""

    def __init__(self):
        self.texts = []
        self.loss_spans = []
        self.attachments = []
        self.n_chars = self.n_turns = self.n_tokens = 0

    def add(self, visitor: PartVisitor, turn: dict, learned: bool) -> None:
        prefix, suffix = visitor.frame(turn["role"])
        self.n_turns += 1
        self._append(prefix.text, prefix.n_tokens)
        for text, n_tokens, kind, uri in visitor.flatten(turn["parts"]):
            if kind:
                self.attachments.append((kind, uri, self.n_chars, n_tokens))
            elif learned and text:
                self.loss_spans.append((self.n_chars, self.n_chars + len(text)))
            self._append(text, n_tokens)
        self._append(suffix.text, suffix.n_tokens)

    def row(self) -> dict:
        return vars(self) | {"text": "".join(self.texts)}

    def _append(self, text: str, n_tokens: int) -> None:
        self.texts.append(text)
        self.n_chars += len(text)
        self.n_tokens += n_tokens


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _format_batches(
    visitor: PartVisitor,
    loss_roles: tuple[str, ...],
    sample_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_samples(turns: Iterable[dict]) -> Iterator[_SampleBuilder]:
        sample = _SampleBuilder()
        for turn in turns:
            if sample.n_chars >= sample_chars:
                yield sample
                sample = _SampleBuilder()
            sample.add(visitor, turn, learned=turn["role"] in loss_roles)
        yield sample

    buffer, n_chars = [], 0
    for (conv_id, section), turns in groupby(
        _rows(batches), itemgetter("conv_id", "section")
    ):
        for sample_index, sample in enumerate(build_samples(turns)):
            buffer.append(
                sample.row()
                | {"conv_id": conv_id, "section": section, "sample": sample_index}
            )
            n_chars += sample.n_chars
            if n_chars >= _OUTPUT_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, _SAMPLE_SCHEMA)
                buffer, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _SAMPLE_SCHEMA)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    audits = (
        _compute_digests(samples) | {"conv_id": conv_id}
        for conv_id, samples in conversations
    )
    for chunk in batched(audits, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), _AUDIT_SCHEMA)


def _compute_digests(samples: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0)
    for sample in samples:
        for role, content in parse_turns(sample["text"]):
            turns_hasher.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in sample["loss_spans"]:
            loss_text = unescape(sample["text"][span["start"] : span["end"]])
            loss_hasher.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(sample["text"])
        counts["n_tokens"] += sample["n_tokens"]
    return counts | {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
