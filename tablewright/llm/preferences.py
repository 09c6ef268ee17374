"""Training examples from pairs of a chosen and a rejected conversation.

The turns that both begin with are rendered once, as the prompt.  The rest of
each becomes a completion, with the places that count for the loss: what the
assistant says in it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a turn is written, before and after its text.
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"
_TEXT = "struct<text: string, learned: array<struct<first: long, last: long>>>"


def render(turns: list[dict]) -> dict:
    """Text of the turns, and the first character and the one after the last of each learned part."""
    text, learned = "", []
    for turn in turns:
        role, said = turn["role"] or "", turn["text"] or ""
        text += TURN_START.format(role=role)
        if role == LEARNED_ROLE:
            # The end mark is learned too, so that the model learns to stop.
            learned.append({"first": len(text), "last": len(text) + len(said + TURN_END)})
        text += said + TURN_END
    return {"text": text, "learned": learned}


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, shared_turns, prompt, chosen and rejected.

    ``turns`` has pair_id, chosen (boolean), turn, role and text.  Turns are
    equal if role and text are, nulls being empty; repeated rows count once.
    Pairs that lack a side, or whose sides are equal, teach nothing and are
    left out, as are rows without pair_id or chosen.
    """
    sides = (
        turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL")
        .groupBy("pair_id")
        .agg(*(F.sort_array(F.collect_set(F.when(F.col("chosen") == side, F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))).alias(name) for name, side in (("chosen", True), ("rejected", False))))
        .where("size(chosen) > 0 AND size(rejected) > 0")
    )
    spoken = pa.struct([("text", pa.string()), ("learned", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])

    def convert(batches):
        for batch in batches:
            rows = []
            for pair, chosen, rejected in zip(*(column.to_pylist() for column in batch.columns)):
                same = 0
                while same < min(len(chosen), len(rejected)) and all(chosen[same][part] == rejected[same][part] for part in ("role", "text")):
                    same += 1
                if same < max(len(chosen), len(rejected)):
                    rows.append((pair, same, render(chosen[:same])["text"], render(chosen[same:]), render(rejected[same:])))
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), spoken, spoken]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["pair_id", "shared_turns", "prompt", "chosen", "rejected"])

    kind = sides.schema["pair_id"].dataType.simpleString()
    return sides.mapInArrow(convert, f"pair_id {kind}, shared_turns long, prompt string, chosen {_TEXT}, rejected {_TEXT}")
