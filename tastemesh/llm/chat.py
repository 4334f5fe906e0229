"""Format conversations as training text, with a per-segment loss flag and turn order validation.

A template declares the delimiters around each role's text and a finite-state machine over the roles. Both compile to
column expressions. Long conversations are formatted in chunks, identified by `piece`. Each chunk computes its end state
for every possible start state, so chunks are processed independently and only their small summaries are combined.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.frames import stored
from tastemesh.operators.joins import lookup_table, lookup_table_or_none


@dataclass(frozen=True)
class TurnFormat:
    """The delimiters around one role's text, and which segments count toward the training loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how conversations are formatted and which role sequences are valid.

    `transitions` maps a state and a role to the next state; its first key is the initial state. For a role missing
    from `roles`, the role name goes between the first two `other_role` delimiters, and the third closes its text.

    A delimiter inside a text is escaped with a backslash after its first character. One that already has backslashes
    there gets one more, so escaping is reversible and leaves all other text unchanged.
    """

    begin: str
    roles: Mapping[str, TurnFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]

    def __post_init__(self) -> None:
        if not all(self.closings) or len(set(self.closings)) < len(self.closings):
            raise ValueError("every role needs a closing mark of its own")
        reserved_chars = {delimiter[0] for delimiter in self.marks}
        if any(
            len(delimiter) < 2
            or "\\" in delimiter
            or reserved_chars & set(delimiter[1:])
            for delimiter in self.marks
        ):
            raise ValueError(
                "a mark needs two characters or more, no backslash, and no mark's first character inside"
            )
        if any(
            longer.startswith(shorter)
            for shorter, longer in permutations(self.marks, 2)
        ):
            raise ValueError("no mark may begin with another mark")

    @property
    def closings(self) -> list[str]:
        return [
            *(turn_format.closing for turn_format in self.roles.values()),
            self.other_role[-1],
        ]

    @property
    def marks(self) -> list[str]:
        openings = [turn_format.opening for turn_format in self.roles.values()]
        return sorted({self.begin, *openings, *self.closings, *self.other_role} - {""})

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters_of_marks(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._first_characters_of_marks()})\\", "$1")

    def _first_characters_of_marks(self) -> str:
        return "|".join(
            rf"{re.escape(delimiter[0])}(?=\\*+{re.escape(delimiter[1:])})"
            for delimiter in self.marks
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("", "</s>", loss_on_text=True),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_piece: int = 256,
) -> DataFrame:
    """Format `conv_id, turn, role, text` rows into chunks of at most `turns_per_piece` turns of one conversation.

    Returns `conv_id`, `piece` (a range of turn numbers), `segments` (an array of `text, loss`), their concatenated
    `text`, and the conversation-level `valid` and `accepted_turns` (the number of turns before the first out-of-order
    one). Invalid conversations are formatted too. A null text or role is treated as empty, null turn numbers form a
    final chunk with a null `piece`, and null ids are grouped as one conversation. Rows with duplicate turn numbers are
    all kept, ordered by role and text. If that makes a chunk too large, it is split into rows with ascending `part`.
    """
    turns_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.floor(F.col("turn") / turns_per_piece).alias("piece"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns_df = _split_oversized_pieces(turns_df, turns_per_piece)
    pieces_df = _collect_piece_turns(turns_df, "role", "text").join(
        lookup_table(_validate_role_sequences(turns_df, template)), "conversation"
    )
    bos_token = F.when(piece_order() == F.col("first_place"), template.begin)
    turn_segments = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    segments = F.filter(
        F.array_prepend(turn_segments, _build_segment(bos_token)),
        lambda segment: segment["text"] != "",
    )
    validation_cols = ["valid", "accepted_turns"]
    formatted_df = pieces_df.select(
        "conversation.conv_id",
        "piece",
        "part",
        segments.alias("segments"),
        *validation_cols,
    )
    return formatted_df.withColumn("text", F.array_join("segments.text", ""))


def piece_order() -> Column:
    """Return the sort key for the rows of a formatted conversation."""
    return F.struct(F.isnull("piece").alias("unnumbered"), "piece", "part")


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse formatted text back into an array of `role, text` structs."""

    def strip_delimiters(turn: Column, opening: str, closing: str) -> Column:
        return turn.substr(
            F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing)
        )

    def parse_turn(turn: Column) -> Column:
        opening, separator, closing = template.other_role
        fields = F.split(strip_delimiters(turn, opening, closing), re.escape(separator))
        for role, turn_format in template.roles.items():
            role_fields = F.array(
                F.lit(role),
                strip_delimiters(turn, turn_format.opening, turn_format.closing),
            )
            fields = F.when(turn.endswith(turn_format.closing), role_fields).otherwise(
                fields
            )
        return F.transform(fields, template.unescape)

    body = F.regexp_replace(text, f"^{re.escape(template.begin)}", "")
    turns = F.transform(
        F.regexp_extract_all(
            body, F.lit(f"(?s).*?(?:{_build_alternation_regex(template.closings)})"), 0
        ),
        parse_turn,
    )
    return F.transform(
        turns, lambda fields: F.struct(fields[0].alias("role"), fields[1].alias("text"))
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Concatenate the unescaped text of the segments that have the loss flag set."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(loss_segments["text"], template.unescape), "")


def _build_alternation_regex(delimiters: Iterable[str]) -> str:
    return "|".join(map(re.escape, delimiters))


def _split_oversized_pieces(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a `part` column. It is 0 except in oversized chunks, which are globally sorted and split by row position."""
    keyed_df = turns_df.withColumn("key", F.struct("conversation", "piece"))
    oversized_keys = lookup_table_or_none(
        keyed_df.groupBy("key").count().where(F.col("count") > max_turns)
    )
    if oversized_keys is None:
        return turns_df.withColumn("part", F.lit(0).cast("long"))
    sorted_df = keyed_df.join(oversized_keys, "key", "left_semi").orderBy(
        "key", "turn", "role", "text"
    )
    split_df = stored(
        sorted_df.withColumn(
            "part", F.expr(f"monotonically_increasing_id() div {max_turns}")
        )
    )
    return (
        keyed_df.join(oversized_keys, "key", "left_anti")
        .withColumn("part", F.lit(0))
        .unionByName(split_df)
        .drop("key")
    )


def _collect_piece_turns(turns_df: DataFrame, *fields: str) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", *fields)))
    return turns_df.groupBy("conversation", "piece", "part").agg(
        sorted_turns.alias("turns")
    )


def _build_segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    text = template.escape(turn["text"])
    opening, separator, closing = template.other_role
    header = F.concat(F.lit(opening), template.escape(turn["role"]), F.lit(separator))
    segments = F.array(
        _build_segment(header), _build_segment(text), _build_segment(closing)
    )
    for role, turn_format in template.roles.items():
        role_segments = F.array(
            _build_segment(turn_format.opening),
            _build_segment(text, turn_format.loss_on_text),
            _build_segment(turn_format.closing, turn_format.loss_on_closing),
        )
        segments = F.when(turn["role"] == role, role_segments).otherwise(segments)
    return segments


def _validate_role_sequences(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine over each conversation's roles. States are indices, with one extra for the reject state."""
    target_states = [
        target
        for transitions in template.transitions.values()
        for target in transitions.values()
    ]
    states = list(
        dict.fromkeys([*template.transitions, *target_states, *template.final_states])
    )
    reject_state = len(states)

    def build_accumulator(state: Column | int, num_turns: Column | int) -> Column:
        return F.struct(
            F.lit(state).alias("state"), F.lit(num_turns).cast("long").alias("turns")
        )

    def apply_turn(acc: Column, role: Column) -> Column:
        next_state = F.lit(reject_state)
        for source, transitions in template.transitions.items():
            for role_name, target in transitions.items():
                is_match = (acc["state"] == states.index(source)) & (role == role_name)
                next_state = F.when(is_match, states.index(target)).otherwise(
                    next_state
                )
        return build_accumulator(
            next_state, acc["turns"] + (next_state != reject_state).cast("long")
        )

    def apply_piece(acc: Column, outcomes: Column) -> Column:
        outcome = outcomes[acc["state"]]
        return build_accumulator(outcome["state"], acc["turns"] + outcome["turns"])

    outcomes = F.transform(
        F.lit(list(range(reject_state + 1))),
        lambda state: F.aggregate(
            "turns.role", build_accumulator(state, 0), apply_turn
        ),
    )
    summary = F.struct(piece_order().alias("place"), outcomes.alias("outcomes"))
    summaries_df = _collect_piece_turns(turns_df, "role").select(
        "conversation", summary.alias("summary")
    )
    conversations_df = summaries_df.groupBy("conversation").agg(
        F.sort_array(F.collect_list("summary")).alias("pieces")
    )
    end_states_df = conversations_df.withColumn(
        "end", F.aggregate("pieces.outcomes", build_accumulator(0, 0), apply_piece)
    )
    is_final = F.col("end.state").isin(
        [states.index(state) for state in template.final_states]
    )
    return end_states_df.select(
        "conversation",
        F.col("pieces")[0]["place"].alias("first_place"),
        is_final.alias("valid"),
        F.col("end.turns").alias("accepted_turns"),
    )
