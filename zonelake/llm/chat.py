"""Format conversations as training windows that fit a token budget.

Prefix sums of token counts assign each turn to one span without iterating over the conversation.
A window is a span preceded by its context: the system turn and the most recent earlier turns.
Context is excluded from the loss, so each assistant message is a training target exactly once.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.corpus import estimated_tokens, null_to_empty
from zonelake.llm.expressions import expand_struct_once, let, prefix_sums, total
from zonelake.operators.ordered import OrderedGroups, Scan, sum_before

SYSTEM, ASSISTANT = "system", "assistant"

# Sort keys are sampled and broadcast, so they include only a prefix and a hash of the text.
_SORTED_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Render a turn as ``turn_start``, role, ``role_end``, a newline, text and ``turn_end``.

    These markers and the ``reserved`` strings never occur in an escaped role or text: a backslash
    is inserted after their first character, and existing backslashes are doubled. The loss covers
    the assistant's text. ``loss_on_turn_end`` adds the end marker so the model learns to stop.
    """

    turn_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    marker_tokens: int = 4
    loss_on_turn_end: bool = False

    def __post_init__(self):
        for control in self.controls:
            overlaps_itself = any(
                control.endswith(control[:n]) for n in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} could not be escaped and found again reliably"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            backslash_escaped,
            f"(?={'|'.join(map(re.escape, self.controls))}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(f"{self.role_end}\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted window into the original ``role`` and ``text`` of each turn."""

        def unescape_turn(parts: Column) -> Column:
            return F.struct(*(self.unescape(parts[i]) for i in range(2)))

        def parse_turn(rendered_turn: Column) -> Column:
            without_prefix = F.substr(rendered_turn, F.lit(len(self.turn_start) + 1))
            return let(
                F.split(without_prefix, re.escape(f"{self.role_end}\n"), 2),
                unescape_turn,
            )

        rendered_turns = F.array_remove(
            F.split(formatted, re.escape(self.turn_end)), ""
        )
        return F.transform(rendered_turns, parse_turn).cast(
            "array<struct<role: string, text: string>>"
        )


@dataclass(frozen=True)
class TokenBudget:
    """Token limit per window, with token and turn limits for the history it may repeat."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError("the history must leave room for new turns")


def format_conversations(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build training windows from ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each window has ``conv_id``, ``first_turn`` (zero-based index of its first new turn), ``text``,
    ``n_tokens``, ``n_context_turns``, ``loss_spans`` (``start`` and ``end`` of each new assistant
    message, in code points) and ``over_budget``. ``token_count`` is the size of a turn's text,
    estimated from its length by default. A leading system turn is repeated at the start of every
    window of its conversation.

    Turns are never split: a turn that exceeds the budget gets its own window, flagged
    ``over_budget``. A null text or role is treated as empty, a null ``turn`` sorts last, and a null
    ``conv_id`` is a regular grouping key. All rows that tie on ``turn``, including duplicates, are
    kept and ordered by role, text prefix and text hash. Other columns are ignored, and empty input
    yields empty output. Very long conversations are distributed across multiple tasks.
    """
    spans_df = _with_history(
        _split_into_spans(_index_turns(turns_df, template, token_count), budget), budget
    )
    new_turns = F.col("own")
    system_turns = F.col("pinned")
    remaining_tokens = (
        budget.tokens - total(new_turns.tokens) - total(system_turns.tokens)
    )
    min_offset = new_turns[0].offset - F.least(
        F.lit(budget.history_tokens), remaining_tokens
    )
    history = F.filter(
        "history",
        lambda turn: (turn.offset >= min_offset) & (turn.place >= F.size(system_turns)),
    )
    window = let(
        F.concat(system_turns, history),
        lambda context: _build_window(context, new_turns, template),
    )
    return spans_df.select(
        "conv_id", "first_turn", expand_struct_once(window)
    ).withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def parse_windows(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` (excluding context) and ``loss_text`` columns parsed from each window's text."""
    text = F.col("text")
    turns = F.filter(template.parse(text), lambda _, i: i >= F.col("n_context_turns"))
    target_texts = F.transform(
        "loss_spans", lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    loss_text = template.unescape(F.concat_ws("", target_texts))
    return windows_df.withColumns({"turns": turns, "loss_text": loss_text})


def _index_turns(
    turns_df: DataFrame, template: ChatTemplate, token_count: Column | None
) -> DataFrame:
    """Render each ``turn`` with its index and token offset, and attach the ``pinned`` system turn."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    token_count = (
        estimated_tokens(text) if token_count is None else F.zeroifnull(token_count)
    )
    sort_keys = {
        "unnumbered": F.isnull("turn"),
        "number": F.col("turn"),
        "role": role,
        "opening": F.substring(text, 1, _SORTED_CHARS),
        "hash": F.xxhash64(text),
    }
    keyed_df = turns_df.select(
        "conv_id",
        *(key.alias(name) for name, key in sort_keys.items()),
        text.alias("text"),
        F.greatest(token_count + template.marker_tokens, F.lit(1))
        .cast("long")
        .alias("tokens"),
    )

    def build_turn(index: Column, offset: Column) -> Column:
        return F.struct(
            index.cast("long").alias("place"),
            offset.cast("long").alias("offset"),
            "tokens",
            template.header(F.col("role")).alias("header"),
            template.escape(F.col("text")).alias("body"),
            (F.col("role") == ASSISTANT).alias("is_target"),
        )

    system_turns = F.when(
        F.col("role") == SYSTEM, F.array(build_turn(F.lit(0), F.lit(0)))
    )
    scanned_df = OrderedGroups(keyed_df, ["conv_id"], list(sort_keys)).scan(
        keyed_df,
        place=sum_before(F.lit(1)),
        offset=sum_before(F.col("tokens")),
        pinned=_first_preceding_value(system_turns.otherwise(F.array())),
    )
    turn = build_turn(F.col("place"), F.col("offset")).alias("turn")
    return scanned_df.select(
        "conv_id", turn, F.coalesce("pinned", F.array()).alias("pinned")
    )


def _first_preceding_value(value: Column) -> Scan:
    """Build a scan that yields the value of a group's first row, or null for that row itself."""
    return Scan(
        value,
        over=lambda column, window: F.first(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=F.min_by,
        combine=lambda local_value, carry: F.coalesce(carry, local_value),
    )


def _split_into_spans(indexed_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Split turns into spans at the full token budget, then at strides that leave room for context.

    A turn is assigned to the token bucket in which it ends, and its tokens before that bucket count
    against the history budget. A turn that overflows that allowance forms its own span.
    """
    turn = F.col("turn")
    system_turns = F.col("pinned")
    capacity = F.greatest(budget.tokens - total(system_turns.tokens), F.lit(1))
    stride = F.greatest(capacity - budget.history_tokens, F.ceil(capacity / 2))
    bucket = F.greatest(
        F.ceil((turn.offset + turn.tokens - budget.tokens) / stride), F.lit(0)
    )
    overflows = (bucket > 0) & (
        turn.offset < budget.tokens + bucket * stride - capacity
    )
    span_id = F.when(turn.place == 0, 0).otherwise(2 * bucket - overflows.cast("int"))
    return indexed_df.groupBy("conv_id", span_id.alias("span")).agg(
        F.sort_array(F.collect_list(turn)).alias("own"),
        F.min_by(system_turns, turn.place).alias("pinned"),
    )


def _with_history(spans_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Attach the last turns of the preceding span to each span as ``history``."""
    new_turns = F.col("own")
    field_names = ("own", "pinned", "history")
    last_turns = F.filter(
        new_turns, lambda _, i: i >= F.size(new_turns) - budget.history_turns
    )

    def build_part(first_turn: Column, **turn_arrays: Column) -> Column:
        fields = (
            turn_arrays.get(name, F.slice(new_turns, 1, 0)).alias(name)
            for name in field_names
        )
        return F.struct(first_turn.alias("first_turn"), *fields)

    parts = F.array(
        build_part(new_turns[0].place, own=new_turns, pinned=F.col("pinned")),
        build_part(new_turns[0].place + F.size(new_turns), history=last_turns),
    )
    return (
        spans_df.select("conv_id", F.inline(parts))
        .groupBy("conv_id", "first_turn")
        .agg(*(F.flatten(F.collect_list(name)).alias(name) for name in field_names))
        .where(F.size("own") > 0)
    )


def _build_window(context: Column, new_turns: Column, template: ChatTemplate) -> Column:
    def render_turns(turns: Column) -> Column:
        return F.transform(
            turns, lambda t: F.concat(t.header, t.body, F.lit(template.turn_end))
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        body_end = turn_end - len(template.turn_end)
        bounds = body_end - F.length(turn.body), (
            turn_end if template.loss_on_turn_end else body_end
        )
        span = F.struct(*bounds).cast("struct<start: int, end: int>")
        return F.when(turn.is_target & (turn.place >= new_turns[0].place), span)

    turns = F.concat(context, new_turns)
    end_offsets = prefix_sums(
        F.transform(render_turns(turns), lambda turn: F.length(turn))
    )
    return F.struct(
        F.concat_ws("", render_turns(turns)).alias("text"),
        total(turns.tokens).alias("n_tokens"),
        F.size(context).alias("n_context_turns"),
        F.array_compact(F.zip_with(turns, end_offsets, get_loss_span)).alias(
            "loss_spans"
        ),
    )
