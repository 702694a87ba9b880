"""Rebuild conversations from their event logs, and render them for training with a loss mask.

An event has ``conv_id``, ``seq`` (its order in the conversation), ``turn`` (the message it applies
to), ``kind``, ``role`` and ``text``. The kinds are:

- ``message`` starts a message with its text, which is empty if it will be streamed;
- ``delta`` appends its text;
- ``edit`` and ``regenerate`` restart the message with their text, and discard the later turns
  that were based on the previous version.

Only the DataFrame API is used. The log is shuffled once, by conversation. A conversation too large
for one task is split across tasks and rendered in parts of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tidevault.llm.columns import empty_if_null
from tidevault.operators.frames import materialize
from tidevault.operators.ordered import (
    OrderedGroups,
    running_count,
    running_max,
    running_sum,
    scan,
)

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
PART_CHARS = 1 << 18
_MIN_INT64 = -(1 << 63)


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``role_start``, role, ``role_end``, a newline, text, ``turn_end``.

    These three delimiters and the ``reserved`` strings are control strings. In message text, each
    is escaped with a backslash after its first character, as is any sequence that already looks
    escaped. All other text is unchanged. Roles are URL-encoded, which leaves ordinary ones intact.

    Attributes:
        learned_roles: the roles whose text the loss mask covers.
        learn_turn_end: whether the mask also covers the ``turn_end`` of those turns.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column | str) -> Column:
        return regexp_replace(text, self._after_first_character(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text, f"({self._after_first_character(r'\\')})" + r"\\", "$1"
        )

    def parse(self, rendered: Column | str) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            role_and_text = substr(rendered_turn, lit(len(self.role_start) + 1))
            role, text = (
                split(role_and_text, _quote_regex(self.role_end + "\n"), 2)[i]
                for i in (0, 1)
            )
            return struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(rendered, _quote_regex(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, rendered: Column | str, loss_spans: Column | str) -> Column:
        """Return all text covered by the loss mask, unescaped."""

        def extract_span(span: Column) -> Column:
            return self.unescape(substr(rendered, span["start"] + 1, span["length"]))

        return array_join(transform(loss_spans, extract_span), "")

    def _after_first_character(self, escape_pattern: str) -> str:
        """Build a regex that matches the first character of a control string.

        It must be followed by ``escape_pattern``, any backslashes, and the rest of that string.
        """
        return "|".join(
            rf"{_quote_regex(control[0])}(?={escape_pattern}\\*+{_quote_regex(control[1:])})"
            for control in self.controls
        )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each conversation's final messages; see ``get_final_messages`` for edge cases.

    Returns ``conv_id``, ``offset``, ``n_turns``, ``text`` and ``loss_spans``. Each span has a
    zero-based ``start`` and a ``length`` in code points. A conversation is normally one row, at
    offset 0. One that exceeds ``part_chars`` is split into more rows at turn boundaries, with
    ``offset`` giving the start of each part.
    """
    conversations = _group_by_conversation(events)
    role = url_encode("role")
    header = concat(lit(template.role_start), role, lit(template.role_end + "\n"))
    turn_length = length("head") + length("body") + len(template.turn_end)
    turns = _apply_events(events, conversations)
    turns = turns.withColumns({"head": header, "body": template.escape("text")})
    turns = conversations.scan(turns, end=running_sum(turn_length)).withColumn(
        "at", col("end") - turn_length
    )

    loss_length = length("body") + (
        len(template.turn_end) if template.learn_turn_end else 0
    )
    span = struct(
        (col("at") + length("head")).alias("start"), loss_length.alias("length")
    )
    rendered_turn = struct(
        "at", concat("head", "body", lit(template.turn_end)).alias("text")
    )
    is_learned_role = col("role").isin(*template.learned_roles)
    parts = turns.groupBy("conv_id", floor(col("at") / part_chars)).agg(
        F.min("at").alias("offset"),
        count("*").alias("n_turns"),
        _concat_in_order(rendered_turn).alias("text"),
        sort_array(collect_list(when(is_learned_role, span))).alias("spans"),
    )
    spans = transform("spans", lambda s: s.withField("start", s.start - col("offset")))
    return parts.select(
        "conv_id", "offset", "n_turns", "text", spans.alias("loss_spans")
    )


def get_final_messages(events: DataFrame) -> DataFrame:
    """Replay an event log into each message's final ``conv_id``, ``turn``, ``role`` and ``text``.

    Events are deduplicated, and those with an unknown or null kind are ignored. Ties on ``seq`` are
    broken by applying deltas last, then by text. A null ``seq`` or ``turn`` sorts first, and a null
    ``conv_id`` is treated as a regular conversation. Null text is treated as empty. A message takes
    its latest non-null role, or an empty string if there is none. Other columns are ignored.
    """
    return _apply_events(events, _group_by_conversation(events))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert finished conversations to one ``message`` per row, renumbered from 1 by ``turn``.

    Rows that share a turn, including duplicates, are all kept and ordered by role and text hash.
    """
    hashed_turns = turns.select(
        "conv_id", "turn", "role", "text", xxhash64("text").alias("tie")
    )
    numbered_turns = scan(
        hashed_turns, ["conv_id"], ["turn", "role", "tie"], seq=running_count()
    )
    turn = col("seq").alias("turn")
    kind = lit(MESSAGE).alias("kind")
    return numbered_turns.select("conv_id", "seq", turn, kind, "role", "text")


def compute_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute the sizes and hashes used to verify each one.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each turn, and
    ``loss_sha256`` covers the text in the loss mask. SHA-256 can't be combined from partial hashes,
    so unlike rendering, this check requires each conversation's text to fit in a single value.
    """

    def concat_by_offset(text: Column) -> Column:
        return _concat_in_order(struct("offset", text.alias("text")))

    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    conversations = (
        formatted.withColumn("turns", template.parse("text"))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            concat_by_offset(array_join(lines, "")).alias("said"),
            concat_by_offset(template.masked_text("text", "loss_spans")).alias(
                "learned"
            ),
            F.sum(length("text")).alias("formatted_chars"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _group_by_conversation(events: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(events, ["conv_id"], ["turn"])


def _apply_events(events: DataFrame, conversations: OrderedGroups) -> DataFrame:
    seq, kind = col("seq"), col("kind")
    valid_events = events.filter(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE)).select(
        "conv_id",
        "turn",
        coalesce(seq.cast("long"), lit(_MIN_INT64)).alias("seq"),
        "kind",
        "role",
        empty_if_null("text").alias("text"),
    )
    last_start = F.max(when(kind != DELTA, seq)).over(
        Window.partitionBy("conv_id", "turn")
    )
    deduped_events = (
        conversations.gather(valid_events).distinct().withColumn("started", last_start)
    )

    # Collect only the deltas since a message's last start, so the list is bounded by its text.
    initial_text = F.max(when((kind != DELTA) & (seq == col("started")), col("text")))
    is_current_delta = (kind == DELTA) & (seq >= coalesce("started", seq))
    streamed_text = _concat_in_order(when(is_current_delta, struct(seq, "text")))
    non_null_role = when(isnotnull("role"), struct(seq, "role"))
    messages = deduped_events.groupBy("conv_id", "turn").agg(
        empty_if_null(F.max(non_null_role)["role"]).alias("role"),
        concat(empty_if_null(initial_text), streamed_text).alias("text"),
        coalesce(F.max("started"), F.min(seq)).alias("started"),
        F.max(when(kind.isin(EDIT, REGENERATE), seq)).alias("revised"),
    )
    with_branch_seq = conversations.scan(
        messages, branched=running_max("revised", inclusive=False)
    )
    is_current = col("started") >= coalesce("branched", "started")
    current_messages = with_branch_seq.filter(is_current).select(
        "conv_id", "turn", "role", "text"
    )
    # A sliced scan reads its input twice; materialize to avoid replaying the log twice.
    return materialize(current_messages) if conversations.hot else current_messages


def _concat_in_order(fragments: Column) -> Column:
    """Collect structs, sort them by their fields, and concatenate their ``text``."""
    return array_join(sort_array(collect_list(fragments))["text"], "")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
