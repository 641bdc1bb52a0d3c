"""Render conversations as training text from which every turn can be recovered exactly.

A template also defines a grammar, which is parsed deterministically from left to right:

    conversation = turn*
    turn         = opening field separator field closing
    field        = (escape special | a character at which no control string begins)*

Each turn is rendered unescaped, parsed back and compared with its source. A turn is escaped only
if that round trip fails, using the lowest level that succeeds. Code and formulas therefore keep
their backslashes, while no text can terminate its turn early or inject a turn for another role.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    format_string,
    left,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from pagelake.llm.conversations import TURN_ORDER, normalize_turns


class EscapeLevel(IntEnum):
    """How much of a turn is escaped."""

    NOTHING = 0
    # Escape the last character of each control string, so tokenizers cannot match it either.
    CONTROL_STRINGS = 1
    # Needed when the end of a text and the following marker together form a control string.
    ALL_SPECIALS = 2


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn's role and text.

    The control strings, which no field may contain, are `opening`, `closing` and any `reserved`
    strings, with or without their whitespace. A role may not contain the `separator` either. The
    first and last characters of all these are special, as is `escape`; before any other character
    `escape` is treated as a literal.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    reserved: tuple[str, ...] = ()
    escape: str = "\\"

    def __post_init__(self):
        markers = [self.opening, self.separator, self.closing, *self.reserved]
        if len(self.escape) != 1 or not all(markers) or self.escape in "".join(markers):
            raise ValueError(
                "need markers that aren't empty, and an escape character not in them"
            )

    def render(self, role: Column, text: Column, level: EscapeLevel) -> Column:
        """Render a turn as a struct of `head` (through the separator), `body` and `escaping`."""
        role = self._escaped(role, self._role_controls, level)
        head = concat(lit(self.opening), role, lit(self.separator))
        body = self._escaped(text, self._controls, level)
        return struct(
            head.alias("head"), body.alias("body"), lit(+level).alias("escaping")
        )

    def parse(self, rendered: Column) -> Column:
        """Parse each turn's `role` and `text`. A trailing null element marks unparseable input."""
        head = self._field(self._role_controls) + _escape_regex(self.separator)
        body = self._field(self._controls)
        turn_pattern = f"(?s){_escape_regex(self.opening)}({head}{body}){_escape_regex(self.closing)}|.++"

        def split_fields(fields: Column) -> Column:
            head_len = F.length(regexp_extract(fields, rf"(?s)\A{head}", 0))
            role = left(fields, head_len - len(self.separator))
            text = substr(fields, head_len + 1)
            turn = struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )
            return when(fields != "", turn)

        return transform(
            regexp_extract_all(rendered, lit(turn_pattern), 1), split_fields
        )

    def unescaped(self, field: Column) -> Column:
        """Unescape a rendered role or text."""
        plain = regexp_replace(
            field, f"{_escape_regex(self.escape)}({self._special})", "$1"
        )
        return when(field.contains(self.escape), plain).otherwise(field)

    def _escaped(
        self, field: Column, controls: Sequence[str], level: EscapeLevel
    ) -> Column:
        if level == EscapeLevel.NOTHING:
            return field
        patterns = [self._special]
        if level == EscapeLevel.CONTROL_STRINGS:
            patterns = [
                f"{_escape_regex(control[-1])}(?<={_escape_regex(control)})"
                for control in controls
            ]
            patterns.append(rf"{_escape_regex(self.escape)}(?={self._special}|\z)")
        return regexp_replace(field, "|".join(patterns), f"\\{self.escape}$0")

    def _field(self, controls: Sequence[str]) -> str:
        """Build the regex for a field. It never backtracks, so long fields need no deep stack."""
        escape = _escape_regex(self.escape)
        first_chars = "".join(_escape_regex(control[0]) for control in controls)
        any_control = "|".join(map(_escape_regex, controls))
        return f"(?:[^{escape}{first_chars}]++|{escape}{self._special}|(?!{any_control}).)*+"

    @property
    def _controls(self) -> list[str]:
        return _get_marker_variants(self.opening, self.closing, *self.reserved)

    @property
    def _role_controls(self) -> list[str]:
        return self._controls + _get_marker_variants(self.separator)

    @property
    def _special(self) -> str:
        boundary_chars = "".join(
            control[0] + control[-1] for control in self._role_controls
        )
        return f"[{_escape_regex(self.escape + boundary_chars)}]"


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n", ("<|endoftext|>",))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build one training example per conversation: `conv_id`, `text`, `loss_spans`, `n_escaped`.

    Spans are the `start` and `stop` UTF-8 byte offsets in `text` of the content from
    `trained_roles`, excluding markers. `n_escaped` counts the turns that needed escaping. The final
    text is validated by parsing it again, and the job fails if it differs from its source.

    See `normalize_turns` for the handling of nulls, ties and duplicates. Turns are rendered
    map-side and shuffled once. An example is one row, so it is limited to 2 GB. For very long
    conversations set `turns_per_part`: each range of that many turn numbers becomes a row with its
    own `part` number and task, and concatenating the parts in order gives the same text.
    """
    rendered = normalize_turns(turns).withColumn("turn_as", _escape_minimally(template))
    keys = ["conv_id"]
    if turns_per_part:
        rendered = rendered.withColumn("part", expr(f"turn DIV {turns_per_part:d}"))
        keys.append("part")
    turn_text = _render_turn(col("turn_as"), template)
    window = Window.partitionBy(keys).orderBy(*TURN_ORDER)
    end = F.sum(octet_length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    stop = col("end") - len(template.closing.encode())
    span = struct(
        (stop - octet_length("turn_as.body")).alias("start"), stop.alias("stop")
    )
    segment = struct(
        "end", turn_text.alias("text"), struct("role", "text").alias("source")
    )
    examples = (
        rendered.withColumn("end", end)
        .groupBy(keys)
        .agg(
            sort_array(collect_list(segment)).alias("pieces"),
            collect_list(when(col("role").isin(list(trained_roles)), span)).alias(
                "spans"
            ),
            count_if(col("turn_as.escaping") > 0).alias("n_escaped"),
        )
    )
    text = array_join("pieces.text", "")
    error = raise_error(format_string("conversation %s cannot be read back", "conv_id"))
    validated = when(template.parse(text) == col("pieces.source"), text).otherwise(
        error
    )
    return examples.select(
        *keys,
        validated.alias("text"),
        sort_array("spans").alias("loss_spans"),
        "n_escaped",
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed `turns` and `loss_text` to formatted examples.

    `loss_text` is the unescaped text of all loss spans, concatenated without a separator.
    """

    def extract_span(data: Column, span: Column) -> Column:
        start, length = (
            n.cast("int") for n in (span["start"], span["stop"] - span["start"])
        )
        return template.unescaped(substr(data, start + 1, length).cast("string"))

    # Bind the text to a lambda argument so it is cast to binary once rather than once per span.
    loss_texts = transform(
        array(col("text").cast("binary")),
        lambda data: array_join(
            transform("loss_spans", lambda span: extract_span(data, span)), ""
        ),
    )
    return examples.withColumns(
        {"turns": template.parse(col("text")), "loss_text": loss_texts[0]}
    )


def compute_example_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and template-independent SHA-256 digests of formatted examples.

    `turns_sha256` hashes each turn's role and text, both followed by a line feed, and `loss_sha256`
    hashes the `loss_text`. Sizes are in code points.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parse_examples(examples, template).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def _escape_minimally(template: ChatTemplate) -> Column:
    """Render each row's turn at the lowest escape level that round-trips through the parser."""
    candidates = [
        template.render(col("role"), col("text"), level) for level in EscapeLevel
    ]
    source = array(struct("role", "text"))
    validated = [
        when(template.parse(_render_turn(turn, template)) == source, turn)
        for turn in candidates
    ]
    return coalesce(*validated[:-1], candidates[-1])


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return concat(turn["head"], turn["body"], lit(template.closing))


def _get_marker_variants(*markers: str) -> list[str]:
    variants = (
        variant or marker
        for marker in markers
        for variant in (marker.rstrip(), marker.strip())
    )
    return list(dict.fromkeys(variants))


def _escape_regex(text: str) -> str:
    return "".join(
        char if ord(char) > 0xFFFF else rf"\u{ord(char):04X}" for char in text
    )
