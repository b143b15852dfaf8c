"""Convert conversations into training examples: one per reply, with all earlier turns as context.

Each turn is serialized as ``<turn role="user">text</turn>`` followed by a newline. Delimiter
characters in roles and text are XML-escaped, which prevents text from injecting a turn and makes
the round trip lossless.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    get,
    isnotnull,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from wardlens.llm.frames import sanitize_text
from wardlens.operators.ordered import OrderedGroups, after, before

REPLY_ROLE = "assistant"
OPEN = '<turn role="'
BEGIN_TEXT = '">'
CLOSE = "</turn>\n"
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ('"', "&quot;"))
_LAST_PART_SENTINEL = 2**63 - 1


def _replace_all(text: Column, replacements: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def unescape(text: Column) -> Column:
    return _replace_all(
        text, tuple((entity, char) for char, entity in reversed(_ROLE_ESCAPES))
    )


def format_turn(turn: Column) -> Column:
    role = _replace_all(turn["role"], _ROLE_ESCAPES)
    text = _replace_all(turn["text"], _TEXT_ESCAPES)
    return concat(lit(OPEN), role, lit(BEGIN_TEXT), text, lit(CLOSE))


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array with one struct of ``role`` and ``text`` per turn."""

    def parse_turn(turn: Column) -> Column:
        opening_tag = substring_index(turn, BEGIN_TEXT, 1)
        role = substr(opening_tag, lit(len(OPEN) + 1))
        text = substr(turn, length(opening_tag) + len(BEGIN_TEXT) + 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted_text, CLOSE), ""), parse_turn)


def _compute_part_metadata(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Compute each part's first example index and its conversation's totals without reading the text."""
    turn_sort_key = struct("part", "turn", "role")
    parts = turns.groupBy("conv_id", "part").agg(
        count_if(col("role") == REPLY_ROLE).alias("replies"),
        F.max(turn_sort_key).alias("ending"),
    )
    cumulative_stats = OrderedGroups.of(parts, ["conv_id"], ["part"]).scan(
        first_example=before(F.sum, col("replies")),
        later_replies=after(F.sum, col("replies")),
        earlier_parts=before(F.sum, lit(1)),
        later_parts=after(F.sum, lit(1)),
        later_ending=after(F.max, col("ending")),
    )
    has_unanswered_example = lit(keep_unanswered) & (
        coalesce("later_ending", "ending")["role"] != REPLY_ROLE
    )
    n_examples = (
        expr("first_example + replies + later_replies")
        + has_unanswered_example.cast("long")
    ).alias("n_examples")
    metadata = struct(
        "first_example", n_examples, expr("earlier_parts + 1 + later_parts AS n_parts")
    )
    return cumulative_stats.select("conv_id", "part", metadata.alias("outline"))


def build_prefix_examples(
    conversations: DataFrame, keep_unanswered: bool = False, turns_per_part: int = 64
) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example contains all turns up to and including its reply, and ``example`` is its zero-based
    index among the conversation's ``n_examples``. Only the reply text is trainable: the code points
    of ``text`` in ``[loss_start, loss_end)``. With ``keep_unanswered``, turns after the last reply
    produce an extra example with an empty loss span, so the output covers the whole conversation.

    Conversations are split into ``n_parts`` chunks, each a range of ``turns_per_part`` turn numbers.
    An example has one row per ``part`` it spans, to be concatenated in ``part`` order. This avoids
    holding an entire long conversation in one row or task, although the total size of its examples
    grows quadratically with its length.

    Null text and roles become empty strings, and text is never truncated. Turns with the same number
    are ordered by role and text, duplicates are kept, and null turn numbers sort last. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    if turns_per_part < 1:
        raise ValueError(f"a part has one turn or more, not {turns_per_part}")
    part = expr(
        f"coalesce(bigint(turn) DIV {turns_per_part}, {_LAST_PART_SENTINEL}L) AS part"
    )
    turns = conversations.select(
        "conv_id",
        part,
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    reply_indices = transform(
        "said", lambda turn, index: when(turn["role"] == REPLY_ROLE, index)
    )
    # Attach the part metadata with a union and groupBy instead of a join so the text is shuffled only once.
    parts = (
        turns.select("conv_id", "part", struct("turn", "role", "text").alias("said"))
        .unionByName(
            _compute_part_metadata(turns, keep_unanswered), allowMissingColumns=True
        )
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("said")).alias("said"),
            first("outline", ignorenulls=True).alias("outline"),
        )
        .select(
            "conv_id",
            "part",
            "outline.*",
            transform("said", format_turn).alias("formatted"),
            array_compact(reply_indices).alias("replies"),
        )
    )
    loss_length = length(get("formatted", "reply")) - len(
        OPEN + REPLY_ROLE + BEGIN_TEXT + CLOSE
    )
    return (
        parts.filter("first_example < n_examples")
        .withColumn("example", expr("explode(sequence(first_example, n_examples - 1))"))
        .withColumn("reply", expr("get(replies, int(example - first_example))"))
        .withColumn(
            "text",
            expr(
                "array_join(slice(formatted, 1, coalesce(reply + 1, size(formatted))), '')"
            ),
        )
        .withColumn(
            "loss_end",
            when(isnotnull("reply"), length("text") - len(CLOSE)).otherwise(0),
        )
        .withColumn("loss_start", col("loss_end") - zeroifnull(loss_length))
        .select(
            "conv_id",
            "example",
            "part",
            "text",
            "loss_start",
            "loss_end",
            "n_examples",
            "n_parts",
        )
    )
