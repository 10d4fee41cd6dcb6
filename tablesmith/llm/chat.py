"""Chat formatting at token level: conversations become token ids with a loss mask.

Every turn is encoded on its own and framed with reserved ids that lie above the tokenizer's
vocabulary, so no text can ever produce a control token. Strings that look like control strings in
the rendered template are escaped inside turns, reversibly. The loss mask is the running sum of +1
where an assistant's text starts and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.common import record_batch

# Control strings of the template and of common chat formats, escaped wherever a text holds them.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL_STRINGS = (TURN, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TOKENIZER_FILE = "byte_bpe_50k.json"
_ESCAPE = "\x1a"
_SEGMENTS = "conv_id long, position long, role string, ids array<int>, loss_mask array<tinyint>, start long"


def escape(text: str) -> str:
    """Break up control strings with an escape character; ``unescape`` restores the text exactly."""
    out = text.replace(_ESCAPE, _ESCAPE + "0")
    for control in CONTROL_STRINGS:
        if control in out:
            out = out.replace(control, control[0] + _ESCAPE + "1" + control[1:])
    return out


def unescape(text: str) -> str:
    """The text that was given to ``escape``."""
    return text.replace(_ESCAPE + "1", "").replace(_ESCAPE + "0", _ESCAPE)


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _load(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _assemble(roles: list[str], texts: list[str], tokenizer) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Token ids and loss mask of each turn: TURN role TEXT content END."""
    first = tokenizer.get_vocab_size()
    role_ids = {r: tokenizer.encode(escape(r), add_special_tokens=False).ids for r in set(roles)}
    contents = [e.ids for e in tokenizer.encode_batch([escape(t) for t in texts], add_special_tokens=False)]
    all_ids, masks = [], []
    for role, content in zip(roles, contents, strict=True):
        head = [first, *role_ids[role], first + 1]
        ids = np.array([*head, *content, first + 2], dtype=np.int32)
        change = np.zeros(len(ids), dtype=np.int8)
        if role == "assistant" and content:
            change[len(head)] = 1
            change[len(head) + len(content)] = -1
        all_ids.append(ids)
        masks.append(np.cumsum(change, dtype=np.int8))
    return all_ids, masks


def format_conversations(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format rows (conv_id, turn, role, text) as token segments, one per turn.

    Returns ``conv_id, position`` (0-based in the conversation), ``role``, ``ids``, ``loss_mask``
    and ``start`` (ids of the conversation before this turn). The segments of a conversation in order of position are its
    token sequence, so a conversation of any length needs no single row.

    Turns are ordered by (turn, role, text), nulls first; repeated rows stay as repeated turns. A
    null role or text counts as empty, a null conv_id is one conversation of its own. Other columns
    are ignored. An empty table gives no rows.
    """
    turns = df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    encoded_type = "conv_id long, turn long, role string, text string, ids array<int>, loss_mask array<tinyint>"
    encoded_schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.int8()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(tokenizer_path)
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            ids, masks = _assemble(roles, texts, tokenizer)
            yield record_batch(encoded_schema, [batch.column("conv_id"), batch.column("turn"), roles, texts, ids, masks])

    # Encoding runs where the rows lie; the digest of the text only breaks ties between equal turns.
    encoded = turns.mapInArrow(encode, encoded_type).withColumn("text", F.sha2(F.col("text").cast("binary"), 256))
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    out_schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.int8())), ("start", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, start = (), 0, 0
        for batch in batches:
            positions, starts = [], []
            for conv, n in zip(batch.column("conv_id").to_pylist(), batch.column("ids").value_lengths().to_pylist(), strict=True):
                if current != (conv,):
                    current, position, start = (conv,), 0, 0
                positions.append(position)
                starts.append(start)
                position, start = position + 1, start + n
            yield record_batch(out_schema, [batch.column("conv_id"), positions, batch.column("role"), batch.column("ids"), batch.column("loss_mask"), starts])

    return ordered.mapInArrow(place, _SEGMENTS)


def _digest_turn(ids: np.ndarray, mask: np.ndarray, tokenizer, first: int) -> tuple[str, str, str, int]:
    """Role, text and masked text read back from the ids of one turn, and the characters of its text form."""
    split = int(np.flatnonzero(ids == first + 1)[0])
    decode = lambda part: tokenizer.decode(part.tolist(), skip_special_tokens=False) if len(part) else ""
    role, content = decode(ids[1:split]), decode(ids[split + 1 : -1])
    text = unescape(content)
    learned = ids[mask == 1]
    same = len(learned) == len(ids) - split - 2 and bool(mask[split + 1 : -1].all())
    return unescape(role), text, text if same else unescape(decode(learned)), len(TURN + role + TEXT + content + END)


def conversation_digests(segments: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read formatted conversations back: per conversation its number of turns, checksums of all turns
    and of the text under the loss mask, and the characters of its text form.

    Turns pass through in order and only running checksums are kept, so long conversations need no
    more memory than short ones. An assistant turn without text has nothing under the mask.
    """
    out_type = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    out_schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(tokenizer_path)
        first = tokenizer.get_vocab_size()
        state: dict = {}
        for batch in batches:
            done = []
            columns = [batch.column(c) for c in ("conv_id", "ids", "loss_mask")]
            for conv, ids, mask in zip(*columns, strict=True):
                conv = conv.as_py()
                if not state or state["conv"] != conv:
                    done += [state] if state else []
                    state = {"conv": conv, "turns": 0, "all": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "formatted": 0}
                role, text, learned, chars = _digest_turn(ids.values.to_numpy(), mask.values.to_numpy(), tokenizer, first)
                state["all"].update(f"{role}\n{text}\n".encode())
                state["loss"].update(learned.encode())
                state["turns"] += 1
                state["chars"] += len(learned)
                state["formatted"] += chars
            yield _digests(done, out_schema)
        yield _digests([state] if state else [], out_schema)

    ordered = segments.select("conv_id", "position", "ids", "loss_mask")
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(read, out_type)


def _digests(states: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return record_batch(schema, [
        [s["conv"] for s in states],
        [s["turns"] for s in states],
        [s["all"].hexdigest() for s in states],
        [s["chars"] for s in states],
        [s["loss"].hexdigest() for s in states],
        [s["formatted"] for s in states],
    ])
