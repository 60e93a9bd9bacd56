"""Preference pairs as training text: one prompt, two completions, and which parts to learn from.

The turns that a chosen and a rejected conversation have in common are rendered once, as the
prompt. What follows them is rendered for each side, in segments; the loss counts on segments that
the assistant wrote and is masked on all others. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_TYPE = "struct<role: string, text: string>"
LEARNED_ROLE = "assistant"


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns): the rows of ``turns(key, turn, role, text)`` as one array per conversation, in
    order of ``turn`` (NULL first; equal numbers by role, then text). Exact repeats count once."""
    listed = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy(key).agg(F.transform(listed, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations share from the start on; NULL equals NULL."""
    shorter = F.least(F.size(a), F.size(b))
    differing = F.filter(F.sequence(F.lit(1), shorter), lambda i: ~F.get(a, i - 1).eqNullSafe(F.get(b, i - 1)))
    return F.when(shorter > 0, F.coalesce(F.get(differing, F.lit(0)) - 1, shorter)).otherwise(0)


def render_turn(turn: Column) -> Column:
    """One turn between its role's marker and an end marker. Missing parts are empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(
        render_turn(t).alias("text"), F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned")))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with its turn arrays ``chosen`` and ``rejected`` rendered.

    Added: n_common (turns in the prompt) and prompt; chosen and rejected become arrays of segments
    (text, learned) whose texts, joined, continue the prompt. A missing conversation counts as one
    without turns. Equal conversations leave both completions empty, and where one is the start
    of the other, its completion is empty. Columns named n_common or prompt are replaced.
    """
    empty = F.array().cast(f"array<{TURN_TYPE}>")
    others = [c for c in pairs.columns if c not in ("chosen", "rejected", "n_common", "prompt")]
    sides = pairs.select(*others, *[F.coalesce(F.col(c).cast(f"array<{TURN_TYPE}>"), empty).alias(c)
                                    for c in ("chosen", "rejected")])
    counted = sides.withColumn("n_common", common_turns(F.col("chosen"), F.col("rejected")))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("n_common") + 1, F.size(side))

    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_common")), render_turn), "")
    return counted.select(*others, "n_common", prompt.alias("prompt"), _segments(rest("chosen")).alias("chosen"),
                          _segments(rest("rejected")).alias("rejected"))
