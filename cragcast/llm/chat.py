"""Chat formatting over a prefix tree of conversations.

Conversations that begin with the same turns share the tokens of those turns:
each turn is emitted once, in depth-first order, and every conversation names
the stretches of the token stream that it attends to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragcast.llm.common import save
from cragcast.llm.packing import WordEncoder

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL_STRINGS = (TURN_START, TEXT_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
CONTROL = re.compile(rf"([<\[])(\\*)(?={_REST})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def conversation_runs(turns: DataFrame, tokenizer_path: str) -> tuple[DataFrame, DataFrame]:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as a shared token stream.

    Returns ``runs`` and ``members``.  ``members`` maps each ``conv_id`` to its
    run; equal conversations share one.  A run holds the turns that no earlier
    run has: ``token_ids``, ``learned`` (true for the text of assistant turns),
    their place ``stream_start`` in the stream, ``position_ids`` within the
    conversation, and ``attention``: the stretches (run, start, end) of the
    stream that hold the turns before.  Turns are ordered by ``turn``, then role
    and text; null roles and texts count as empty, repeated rows as further turns.
    """
    messages = F.transform(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))),
        lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    conversations = save(turns.groupBy("conv_id").agg(messages.alias("messages")).mapInArrow(
        _with_prefixes, "conv_id long, messages array<struct<role string, text string>>, prefixes array<binary>"))
    leaf = F.element_at("prefixes", -1).alias("leaf")
    distinct = conversations.select(leaf, "messages", "prefixes").dropDuplicates(["leaf"])
    # Sorted by prefixes, a conversation follows those with which it shares the most.
    ordered = save(distinct.repartitionByRange("prefixes").sortWithinPartitions("prefixes")
                   .withColumn("run", F.monotonically_increasing_id()))
    nodes = ordered.select("run", F.posexplode("prefixes").alias("depth", "prefix"))
    owners = nodes.groupBy("prefix").agg(F.min("run").alias("owner"))
    shared = save(nodes.join(owners, "prefix").where("owner < run").groupBy("run", "owner")
                  .agg(F.min("depth").alias("first"), (F.max("depth") + 1).alias("last")))
    depth = shared.groupBy("run").agg(F.max("last").alias("shared"))
    tokens = save(_tokenized(ordered.join(depth, "run", "left").select(
        "run", "leaf", F.coalesce("shared", F.lit(0)).alias("shared"), "messages"), tokenizer_path))
    placed = _placed(tokens.select("run", "shared", "turn_ends"))
    started = F.when(F.col("first") > F.col("shared"), F.expr("turn_ends[first - shared - 1]")).otherwise(0)
    stretches = (shared.join(placed.withColumnRenamed("run", "owner"), "owner")
                 .select("run", F.struct(F.col("owner").alias("run"), (F.col("stream_start") + started).alias("start"),
                                         F.expr("stream_start + turn_ends[last - shared - 1]").alias("end")).alias("s"))
                 .groupBy("run").agg(F.array_sort(F.collect_list("s")).alias("attention"),
                                     F.sum(F.col("s.end") - F.col("s.start")).alias("position")))
    runs = (tokens.join(placed.select("run", "stream_start"), "run").join(stretches, "run", "left")
            .withColumn("position", F.coalesce("position", F.lit(0)))
            .select("run", "leaf", "stream_start", "token_ids", "learned",
                    F.when(F.size("token_ids") > 0, F.sequence("position", F.expr("position + size(token_ids) - 1")))
                    .otherwise(F.array().cast("array<long>")).alias("position_ids"),
                    F.coalesce("attention", F.array().cast("array<struct<run:long,start:long,end:long>>"))
                    .alias("attention")))
    return runs, conversations.select("conv_id", leaf).join(runs.select("leaf", "run"), "leaf").select("conv_id", "run")


def _with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every prefix of a conversation; equal digests mean equal turns so far."""
    for batch in batches:
        prefixes = []
        for messages in batch.column("messages").to_pylist():
            digest, chain = b"", []
            for message in messages:
                role, text = message["role"].encode(), message["text"].encode()
                digest = hashlib.blake2b(b"%b%d:%b%b" % (digest, len(role), role, text), digest_size=16).digest()
                chain.append(digest)
            prefixes.append(chain)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prefixes, pa.list_(pa.binary()))],
                                         ["conv_id", "messages", "prefixes"])


def _tokenized(runs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of the turns after the first ``shared`` ones; control strings get ids of their own."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        start, text_start, end = (np.array([encoder.tokenizer.get_vocab_size() + i]) for i in range(3))
        for batch in batches:
            rows = []
            for shared, messages in zip(batch.column("shared").to_pylist(), batch.column("messages").to_pylist()):
                ids, learned, ends = [np.zeros(0, np.int64)], [np.zeros(0, bool)], []
                for message in messages[shared:]:
                    role, text = (encoder.ids(escape(message[part])) for part in ("role", "text"))
                    ids += [start, role, text_start, text, end]
                    mask = np.zeros(len(role) + len(text) + 3, bool)
                    mask[len(role) + 2:-1] = message["role"] == LEARNED_ROLE
                    learned.append(mask)
                    ends.append(len(mask) + (ends[-1] if ends else 0))
                rows.append((np.concatenate(ids), np.concatenate(learned), ends))
            columns = [pa.array([row[i] for row in rows], pa.list_(kind))
                       for i, kind in enumerate((pa.int32(), pa.bool_(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.select(["run", "leaf", "shared"]).columns, *columns],
                                             ["run", "leaf", "shared", "token_ids", "learned", "turn_ends"])

    return runs.mapInArrow(encode, "run long, leaf binary, shared int, token_ids array<int>, learned array<boolean>, "
                                   "turn_ends array<long>")


def _placed(runs: DataFrame) -> DataFrame:
    """Add ``stream_start``, the number of tokens in all runs before.

    The upper bits of a run's number name the sorted partition that it came
    from, so sums within partitions and one offset per partition are enough.
    """
    sized = runs.withColumn("part", F.shiftright("run", 33)).withColumn(
        "tokens", F.coalesce(F.try_element_at("turn_ends", F.lit(-1)), F.lit(0)))
    parts = sized.groupBy("part").agg(F.sum("tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return sized.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(parts, "part").select(
        "run", "shared", "turn_ends", (F.col("base") + F.col("inside")).alias("stream_start"))


def read_back(runs: DataFrame, members: DataFrame, tokenizer_path: str) -> DataFrame:
    """Rebuild every conversation from the stream and digest what it says.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of role, newline, text, newline
    per turn; length and SHA-256 of the text under the loss mask; and
    ``formatted_chars``, the length with template and escapes.
    """
    own = F.struct(F.col("run"), F.col("stream_start").alias("start"),
                   (F.col("stream_start") + F.size("token_ids")).alias("end"))
    parts = runs.select(F.col("run").alias("reader"), F.explode(F.array_append("attention", own)).alias("part"))
    stretch = "slice({}, cast(part.start - stream_start + 1 as int), cast(part.end - part.start as int))"
    read = (parts.withColumn("run", F.col("part.run")).join(runs.select("run", "stream_start", "token_ids", "learned"), "run")
            .select("reader", F.struct("part.start", F.expr(stretch.format("token_ids")).alias("ids"),
                                       F.expr(stretch.format("learned")).alias("learned")).alias("piece"))
            .groupBy("reader").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
            .select(F.col("reader").alias("run"), F.flatten("pieces.ids").alias("ids"),
                    F.flatten("pieces.learned").alias("learned")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordEncoder(tokenizer_path).tokenizer
        for batch in batches:
            rows = [_digest(np.array(ids.values), np.array(learned.values), tokenizer)
                    for ids, learned in zip(batch.column("ids"), batch.column("learned"))]
            yield pa.RecordBatch.from_arrays([batch.column("run"), *map(pa.array, zip(*rows))] if rows else
                                             [batch.column("run"), *(pa.array([], kind) for kind in kinds)], names)

    names = ["run", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    digests = read.mapInArrow(digest, "run long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
    return members.join(digests, "run").drop("run")


def _digest(ids: np.ndarray, learned: np.ndarray, tokenizer) -> tuple[int, str, int, str, int]:
    first = tokenizer.get_vocab_size()
    marks = np.flatnonzero(ids >= first).reshape(-1, 3)
    turns, loss, formatted = hashlib.sha256(), [], 0
    for start, text_start, end in marks:
        role, text = (tokenizer.decode(ids[a + 1:b].tolist(), skip_special_tokens=False)
                      for a, b in ((start, text_start), (text_start, end)))
        formatted += len(TURN_START + role + TEXT_START + text + TURN_END)
        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        masked = ids[text_start + 1:end][learned[text_start + 1:end]]
        if len(masked):
            loss.append(unescape(tokenizer.decode(masked.tolist(), skip_special_tokens=False)))
    said = "".join(loss)
    return len(marks), turns.hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest(), formatted


def formatted_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format ``turns`` and return the digests of each conversation as read back from the stream."""
    runs, members = conversation_runs(turns, tokenizer_path)
    return read_back(save(runs), members, tokenizer_path)
